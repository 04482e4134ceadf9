"""Exact deduplication using Patricia tries whose terminal nodes store the row to keep for each text.

Texts are compared byte for byte in the tries; hashes only determine the partition. The same step runs before and
after the shuffle, so each input task shuffles a text's bytes roughly once, however many duplicates it has.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, length, lit, when, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from procurelens.llm.arrays import ROW_BYTES, SLICE_BYTES, split_text_batches
from procurelens.llm.documents import doc_id
from procurelens.llm.radix_trie import RadixTrie
from procurelens.operators.keyed import join_dimension, union_by_name
from procurelens.sources.checkpoints import materialize_as_parquet

# A candidate represents `copies` rows with the same text. Rows marked as duplicates have null `copies` and `text`.
_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_sha256": pa.string(),
        "merit": pa.int64(),
        "copies": pa.int64(),
        "text": pa.binary(),
    }
)


class _Candidate(NamedTuple):
    doc_id: int | None
    text_sha256: str
    merit: int
    copies: int | None

    def rank(self) -> tuple:
        return -self.merit, self.doc_id is None, self.doc_id or 0


def find_exact_duplicates(
    docs: DataFrame,
    compare: Column | str = "text",
    merit: Column | None = None,
    trie_bytes: int = 32 << 20,
) -> DataFrame:
    """Return one row per input row: `doc_id`, its group's `keep_id` and `group_size`, `kept` and `text_sha256`.

    Rows are grouped by the text in `compare`, treating null as empty. The row with the highest integer `merit`
    score is kept, with ties broken by the smallest id (nulls last). Exactly one row per group is marked `kept`,
    even if rows are identical. Other columns are ignored, and empty input produces empty output.

    `trie_bytes` limits the memory used by each task's trie and does not affect the result.
    """
    candidates = docs.select(
        doc_id(),
        coalesce(lit(merit).cast("long"), lit(0)).alias("merit"),
        coalesce(compare, lit("")).cast("binary").alias("text"),
    ).selectExpr(
        "doc_id", "sha2(text, 256) AS text_sha256", "merit", "1L AS copies", "text"
    )
    schema = from_arrow_schema(_CANDIDATE_SCHEMA)
    resolved = materialize_as_parquet(
        candidates.mapInArrow(
            partial(_deduplicate_partition, trie_bytes=trie_bytes, is_final=False),
            schema,
        )
        .repartition(
            length("text"), xxhash64("text", when(isnull("text"), col("doc_id")))
        )
        .sortWithinPartitions("text")
        .mapInArrow(
            partial(_deduplicate_partition, trie_bytes=trie_bytes, is_final=True),
            schema,
        )
        .selectExpr(
            "doc_id",
            "text_sha256",
            "copies AS group_size",
            "copies IS NOT NULL AS kept",
        )
    )
    canonical_docs = resolved.where("kept").withColumn("keep_id", col("doc_id"))
    groups = canonical_docs.where("group_size > 1").select(
        "text_sha256", "keep_id", "group_size"
    )
    duplicates = join_dimension(
        resolved.where("NOT kept").drop("group_size"),
        groups,
        "text_sha256",
        how="inner",
    )
    return union_by_name(canonical_docs, duplicates).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _deduplicate_partition(
    batches: Iterable[pa.RecordBatch], trie_bytes: int, is_final: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows with duplicates marked and their counts merged. The final pass omits the texts."""
    rows, batch_bytes = [], 0
    for text, candidate in _resolve_candidates(batches, trie_bytes):
        if batch_bytes > SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_CANDIDATE_SCHEMA)
            rows, batch_bytes = [], 0
        rows.append((*candidate, None if is_final else text))
        batch_bytes += ROW_BYTES + len(rows[-1][-1] or b"")
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_CANDIDATE_SCHEMA)


def _resolve_candidates(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[tuple[bytes | None, _Candidate]]:
    """Yield duplicates immediately, and each retained candidate with its text when it is flushed from the trie.

    Candidates spilled before the shuffle are merged with later duplicates on the reduce side. After the shuffle,
    texts arrive in byte order, so a subtree that sorts before the current text can receive no more rows.
    """
    trie = RadixTrie()
    for batch in split_text_batches(batches):
        for *fields, text in zip(*(column.to_pylist() for column in batch.columns)):
            candidate = _Candidate(*fields)
            if text is None:
                yield None, candidate
                continue
            terminal = trie.terminal(text)
            if terminal.value is not None:
                canonical, duplicate = sorted(
                    (terminal.value, candidate), key=_Candidate.rank
                )
                candidate = canonical._replace(
                    copies=canonical.copies + duplicate.copies
                )
                yield None, duplicate._replace(copies=None)
            terminal.value = candidate
            if trie.size > trie_bytes:
                yield from trie.spill(keep=text)
    yield from trie.items()
