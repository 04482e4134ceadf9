"""Substring deduplication: remove passages that also occur in an earlier document, using fixed-block anchors.

Each text is split into non-overlapping blocks of half the minimum passage length, so that every duplicate passage
contains a complete block of its source. Then:

1. Every block-length sliding window probes the index of all blocks, using a short hash.
2. Each matching window and each matched block is extended to every full-length window that contains it.
   Extensions are compared by a long hash, and occurrences outside the earliest document are duplicates.
3. Overlapping duplicates are merged into maximal spans and removed.

Matches are never extended pairwise against each copy of a block, so the cost is linear rather than quadratic in the
number of documents sharing a passage. Documents are partitioned into *shards* and hashes into as many *buckets*,
both of bounded size. Each shard pre-aggregates its hashes and sends one binary row per bucket. The texts are
shuffled once, and all three steps reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from procurelens.llm.arrays import (
    ROW_BYTES,
    from_blobs,
    bounds_to_row_indices,
    concat_ranges,
    find_run_bounds,
    to_blobs,
    to_lists,
    to_utf8_bytes,
)
from procurelens.llm.documents import doc_id
from procurelens.llm.words import CASE_SENSITIVE, Words, split_words

_PROBES_SCHEMA = "bucket long, shard long, keys binary"
_HITS_SCHEMA = "bucket long, shard long, is_hit binary"
_EXTENSIONS_SCHEMA = "bucket long, shard long, digests binary, doc_ids binary, starts binary, repeats binary"
_REPEATS_SCHEMA = "shard long, repeats binary"
_SPANS_SCHEMA = "array<struct<first_word: long, n_words: long>>"
_RESULT_SCHEMA = f"doc_id long, text binary, n_words long, n_removed long, spans {_SPANS_SCHEMA}, copies long"
_COPIES_PER_ROW = 1 << 22


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = 6 << 20
) -> DataFrame:
    """Return one row per input row: `doc_id`, deduplicated `text`, `n_words`, `n_removed` and the removed `spans`.

    Words are delimited by ASCII whitespace. A word and its trailing whitespace are removed if the word is part of
    `min_words` consecutive words that also occur in a document with a smaller id. Matching uses the original texts.

    Duplicates within a document or across rows with the same id are kept, and rows with a null id are excluded from
    deduplication. A null text has no words and stays null. Other columns are ignored; empty input gives empty output.
    `shard_bytes` controls how much text a task holds in memory at a time and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts, total_bytes = _collapse_skewed_duplicates(docs, shard_bytes)
    dedup = _ShardDeduplicator(
        min_words,
        block_words=(min_words + 1) // 2,
        buckets=total_bytes // shard_bytes + 1,
    )
    shards = texts.withColumn(
        "shard", pmod(xxhash64("doc_id", "text"), lit(dedup.buckets))
    ).groupBy("shard")

    def cogroup_shards(
        matches_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        return shards.cogroup(matches_df.groupBy("shard")).applyInArrow(
            lambda shard, matches: func(shard, matches), schema
        )

    probes = shards.applyInArrow(lambda shard: dedup.probe(shard), _PROBES_SCHEMA)
    hits = probes.groupBy("bucket").applyInArrow(_match_blocks, _HITS_SCHEMA)
    extensions = cogroup_shards(hits, dedup.extend, _EXTENSIONS_SCHEMA)
    duplicates = extensions.groupBy("bucket").applyInArrow(
        _match_extensions, _REPEATS_SCHEMA
    )
    result = cogroup_shards(duplicates, dedup.cut, _RESULT_SCHEMA)
    decoded = result.withColumn("text", col("text").cast("string"))
    return decoded.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies"
    )


def _collapse_skewed_duplicates(
    docs: DataFrame, shard_bytes: int
) -> tuple[DataFrame, int]:
    """Return the rows with a `copies` count, and the input size in bytes.

    Identical rows hash to the same shard, so they are collapsed first if any row's duplicates exceed `shard_bytes`.
    """
    texts = docs.select(doc_id(), "text")
    row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    row_counts = texts.groupBy(
        "doc_id", xxhash64("text"), row_bytes.alias("size")
    ).count()
    total_bytes, max_duplicate_bytes = (
        row_counts.selectExpr("sum(size * count)", "max(size * (count - 1))")
        .fillna(0)
        .first()
    )
    if max_duplicate_bytes <= shard_bytes:
        return texts.withColumn("copies", lit(1).cast("long")), total_bytes
    split_expr = f"explode(sequence(count, 1, -{_COPIES_PER_ROW})) AS to_go"
    collapsed = (
        texts.groupBy("doc_id", "text").count().selectExpr("doc_id", "text", split_expr)
    )
    return (
        collapsed.selectExpr(
            "doc_id", "text", f"least(to_go, {_COPIES_PER_ROW}) AS copies"
        ),
        total_bytes,
    )


class _ShardDeduplicator(NamedTuple):
    """The three deduplication steps that run on each shard of documents."""

    min_words: int
    block_words: int
    buckets: int

    def probe(self, shard: pa.Table) -> pa.Table:
        """Return the 32-bit keys of the shard's sliding windows, one row per bucket."""
        _, keys = self._keys(_read(shard)[1])
        keys = _cap_key_repeats(keys)
        buckets = self._bucket_of(keys)
        bounds = find_run_bounds(buckets)
        return _build_shuffle_table(
            shard, buckets[bounds[:-1]], keys=to_blobs(keys.astype("<u4"), bounds)
        )

    def extend(self, shard: pa.Table, hits: pa.Table) -> pa.Table:
        """Extend hits to full windows, by bucket. Shard-local duplicates go in `repeats`; the rest are candidates."""
        shard, words = _read(shard)
        starts = self._windows_around(
            self._anchors(words, hits), words, shard["doc_id"].is_valid().to_numpy()
        )
        buckets = self._bucket_of(words.window_hashes(starts, self.min_words, seed=1))
        order = np.argsort(buckets, kind="stable")
        starts, buckets = starts[order], buckets[order]
        digests = words.window_hashes(starts, self.min_words, seed=2)
        doc_ids = (
            shard["doc_id"]
            .fill_null(0)
            .to_numpy()[bounds_to_row_indices(words.bounds)[starts]]
        )

        is_duplicate = _has_earlier_occurrence(digests, doc_ids)
        bounds = find_run_bounds(buckets)
        return _build_shuffle_table(
            shard,
            buckets[bounds[:-1]],
            digests=_filter_to_blobs(digests, ~is_duplicate, bounds),
            doc_ids=_filter_to_blobs(doc_ids, ~is_duplicate, bounds),
            starts=_filter_to_blobs(starts.astype("<u4"), ~is_duplicate, bounds),
            repeats=_filter_to_blobs(starts.astype("<u4"), is_duplicate, bounds),
        )

    def cut(self, shard: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge duplicate windows into maximal spans and remove them from the texts."""
        shard, words = _read(shard)
        starts = np.sort(from_blobs(duplicates["repeats"], "<u4")[0]).astype(np.int64)
        rows = bounds_to_row_indices(words.bounds)[starts]
        run_bounds = find_run_bounds(
            rows + np.cumsum(np.diff(starts, prepend=0) > self.min_words)
        )
        span_starts = starts[run_bounds[:-1]]
        span_ends = starts[run_bounds[1:] - 1] + self.min_words
        rows = rows[run_bounds[:-1]]

        end_offsets = np.minimum(
            np.append(words.offsets, words.text_offsets[-1])[span_ends],
            words.text_offsets[rows + 1],
        )
        byte_ranges = (
            np.stack([words.offsets[span_starts], end_offsets], axis=1)
            - words.text_offsets[rows, None]
        )
        texts = to_utf8_bytes(shard["text"])
        bounds = np.searchsorted(span_starts, words.bounds)
        for row in np.unique(rows):
            slice_bounds = [
                0,
                *byte_ranges[bounds[row] : bounds[row + 1]].ravel().tolist(),
                None,
            ]
            texts[row] = b"".join(
                texts[row][start:end]
                for start, end in zip(slice_bounds[::2], slice_bounds[1::2])
            )
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "text": pa.array(
                    texts, pa.binary(), mask=shard["text"].is_null().to_numpy()
                ),
                "n_words": np.diff(words.bounds),
                "n_removed": np.bincount(
                    rows, span_ends - span_starts, len(shard)
                ).astype(np.int64),
                "spans": to_lists(
                    bounds,
                    first_word=span_starts - words.bounds[rows],
                    n_words=span_ends - span_starts,
                ),
                "copies": shard["copies"],
            }
        )

    def _keys(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each sliding window's start and hash key. The key's lowest bit is set if the window is a block."""
        counts = words.window_counts(self.block_words)
        starts = concat_ranges(words.bounds[:-1], counts)
        keys = words.window_hashes(starts, self.block_words) << np.uint64(1)
        keys |= (
            concat_ranges(np.zeros_like(counts), counts).astype(np.uint32)
            % self.block_words
            == 0
        )
        return starts, keys

    def _anchors(self, words: Words, hits: pa.Table) -> np.ndarray:
        """Return the starts of matching windows and matched blocks. `hits` holds one bit per probe key."""
        starts, keys = self._keys(words)
        probe_keys = _cap_key_repeats(keys)
        bitmap, bounds = from_blobs(hits.sort_by("bucket")["is_hit"], "u1")
        is_hit = np.unpackbits(bitmap).view(bool)[
            concat_ranges(
                8 * bounds[:-1], np.diff(find_run_bounds(self._bucket_of(probe_keys)))
            )
        ]
        return starts[
            pc.is_in(keys, pa.array(probe_keys[is_hit])).to_numpy(zero_copy_only=False)
        ]

    def _windows_around(
        self, anchors: np.ndarray, words: Words, has_id: np.ndarray
    ) -> np.ndarray:
        """Return the starts of the full-length windows that contain an anchor."""
        is_candidate = np.zeros(len(words.hashes), bool)
        for offset in range(self.min_words - self.block_words + 1):
            is_candidate[np.maximum(anchors - offset, 0)] = True
        starts = concat_ranges(
            words.bounds[:-1], words.window_counts(self.min_words) * has_id
        )
        return starts[is_candidate[starts]]

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Assign buckets by the high bits, so that sorted hashes are also in bucket order."""
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        ).view(np.int64)


def _match_blocks(probes: pa.Table) -> pa.Table:
    """Build and probe a bucket's block index. Every block matches itself, so a hit needs at least two matches."""
    keys, bounds = from_blobs(probes["keys"], "<u4")
    index = pa.array(keys[keys & 1 == 1])
    block_indices = pc.index_in(keys | 1, index).fill_null(len(index)).to_numpy()
    is_hit = (block_indices < len(index)) & (
        np.bincount(block_indices)[block_indices] > 1
    )
    bitmaps = [
        np.packbits(is_hit[start:end]).tobytes()
        for start, end in pairwise(bounds.tolist())
    ]
    return probes.select(["bucket", "shard"]).append_column("is_hit", pa.array(bitmaps))


def _match_extensions(extensions: pa.Table) -> pa.Table:
    """Return, per shard, the starts of this bucket's windows that also occur in an earlier document."""
    starts, bounds = from_blobs(extensions["starts"], "<u4")
    is_duplicate = _has_earlier_occurrence(
        from_blobs(extensions["digests"], "<u8")[0],
        from_blobs(extensions["doc_ids"], "<i8")[0],
    )
    duplicates = pc.binary_join_element_wise(
        extensions["repeats"], _filter_to_blobs(starts, is_duplicate, bounds), b""
    )
    return pa.table({"shard": extensions["shard"], "repeats": duplicates}).filter(
        pc.not_equal(duplicates, b"")
    )


def _has_earlier_occurrence(digests: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the windows whose digest also occurs with a smaller document id."""
    groups = pc.dictionary_encode(digests).indices.to_numpy()
    min_doc_ids = np.full(len(groups), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    return doc_ids > min_doc_ids[groups]


def _read(shard: pa.Table) -> tuple[pa.Table, Words]:
    """Sort a shard and split it into words. Sorting keeps word indices stable across steps and task attempts."""
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return shard, split_words(shard["text"], CASE_SENSITIVE)


def _cap_key_repeats(keys: np.ndarray) -> np.ndarray:
    """Sort the keys and keep at most two of each, which is enough to detect duplicates."""
    keys = np.sort(keys)
    return np.concatenate([keys[:2], keys[2:][keys[2:] != keys[:-2]]])


def _filter_to_blobs(
    values: np.ndarray, mask: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    indices = np.flatnonzero(mask)
    return to_blobs(values[indices], np.searchsorted(indices, bounds))


def _build_shuffle_table(
    shard: pa.Table, buckets: np.ndarray, **columns: pa.Array
) -> pa.Table:
    return pa.table(
        {
            "bucket": buckets,
            "shard": pa.repeat(shard["shard"][0], len(buckets)),
            **columns,
        }
    )
