"""Pack documents into fixed-capacity sequences using best-fit decreasing, splitting only oversized documents.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). The algorithm is sequential, so documents
are hash-partitioned into *pools* of bounded size, each tokenised and packed by one task. Every pool follows the
corpus's length distribution and is large enough that partitioning costs about one partially filled sequence per pool.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from procurelens.llm.arrays import (
    ROW_BYTES,
    counts_to_bounds,
    bounds_to_row_indices,
    concat_ranges,
    split_text_batches,
    to_blobs,
)
from procurelens.llm.documents import DOCUMENT_KEY, key_columns, key_order
from procurelens.llm.tokens import BATCH_BYTES, make_encoder, read_tokenizer_definition

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    pool_bytes: int = 32 << 20,
) -> DataFrame:
    """Pack documents and return one row per piece: `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id`, `offset`.

    Each document is encoded as its token ids followed by `end_id`, so null or empty text yields only `end_id`. Only
    documents longer than `capacity` are split, into full-length pieces and a remainder. `start` is the piece's token
    offset in its document and `offset` its position in the sequence. `ids` holds little-endian uint32 values.

    Every row is packed, including duplicates and rows with a null id. Pieces of equal length are placed in id order,
    so the result doesn't depend on input partitioning. Other columns are ignored, and empty input produces empty
    output. `pool_bytes` is the approximate amount of text packed per task.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenize_and_split = partial(
        _tokenize_and_split,
        definition=read_tokenizer_definition(tokenizer_path),
        end_id=end_id,
        capacity=capacity,
    )
    pools = _partition_into_pools(docs.select(*key_columns(), "text"), pool_bytes)
    return pools.mapInArrow(
        lambda batches: _pack_pool(
            tokenize_and_split(batches), capacity, max_tokens=pool_bytes
        ),
        _PIECE_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into each sequence's `ids`, `doc_ids` and piece `lengths`, ordered by offset."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (front, ids) -> concat(front, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


class BestFitBins:
    """Bins indexed by remaining capacity for best-fit packing.

    A segment tree has one leaf per amount of free space, and each node stores the maximum free space of any open bin
    in its subtree. A single root-to-leaf traversal finds the best-fitting bin, regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, opening a new one if needed. Return the bin id and item offset."""
        if self._most_room[1] < length:
            bin_id, free_space = self.count, self.capacity
            self.count += 1
        else:
            free_space = self._tightest_room(length)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._bins_by_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self.capacity - free_space

    def _tightest_room(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._leaves

    def _refresh(self, free_space: int) -> None:
        tree = self._most_room
        node = self._leaves + free_space
        max_free_space = free_space if self._bins_by_room[free_space] else 0
        while node and tree[node] != max_free_space:
            tree[node] = max_free_space
            max_free_space = max(max_free_space, tree[node ^ 1])
            node = node // 2


def _partition_into_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Assign each row a `pool` and repartition into one partition per pool, sorted by id.

    Duplicate rows hash to the same pool. If any row's duplicates would overflow a pool, duplicates are counted and
    distributed round-robin across all pools to avoid skew.
    """
    row_size = coalesce(octet_length("text"), lit(0)) + ROW_BYTES
    row_counts = texts.groupBy(*DOCUMENT_KEY, row_size.alias("size")).count()
    total_bytes, max_duplicate_bytes = (
        row_counts.selectExpr("sum(size * count)", "max(size * (count - 1))")
        .fillna(0)
        .first()
    )
    n_pools = total_bytes // pool_bytes + 1
    base_pool_id = pmod(xxhash64(*DOCUMENT_KEY), lit(n_pools))

    def repartition_by_pool(df: DataFrame, pool_id: Column) -> DataFrame:
        with_pool = df.withColumn("pool", pool_id.cast("int"))
        return with_pool.repartitionById(n_pools, "pool").sortWithinPartitions(
            *key_order()
        )

    if max_duplicate_bytes <= pool_bytes:
        return repartition_by_pool(texts, base_pool_id)
    text_counts = texts.groupBy(*DOCUMENT_KEY, "text").count()
    salted_texts = text_counts.withColumn(
        "turn", expr(f"explode(sequence(0L, least(count, {n_pools}) - 1))")
    )
    copy_indices = expr(f"explode(sequence(turn, count - 1, {n_pools}))")
    return (
        repartition_by_pool(salted_texts, (base_pool_id + col("turn")) % n_pools)
        .withColumn("copy", copy_indices)
        .select(*DOCUMENT_KEY, "text", "pool")
    )


def _tokenize_and_split(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_text_batches(batches, BATCH_BYTES):
        encoder = encoder or make_encoder(definition, end_id)
        token_ids, bounds = encoder.encode(batch["text"])
        piece_counts = -(-np.diff(bounds) // capacity)
        row_indices = bounds_to_row_indices(counts_to_bounds(piece_counts))
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_bounds = np.append(
            bounds[row_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_bounds),
                "ids": to_blobs(token_ids, piece_bounds),
                "pool": batch["pool"].take(row_indices),
            }
        )


def _pack_pool(
    batches: Iterable[pa.RecordBatch], capacity: int, max_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Pack a pool's pieces, longest first. If very long texts make a pool oversized, pack it in several batch groups."""
    n_sequences = 0
    for batch_group in _group_batches_by_tokens(batches, max_tokens):
        lengths = np.concatenate([batch["length"] for batch in batch_group])
        bins = BestFitBins(capacity)
        placements = np.empty((2, len(lengths)), np.int64)
        for piece_index in np.argsort(-lengths, kind="stable").tolist():
            placements[:, piece_index] = bins.place(int(lengths[piece_index]))
        placements[0] += (batch_group[0]["pool"][0].as_py() << 32) + n_sequences
        n_sequences += bins.count
        for batch, start in zip(
            batch_group, counts_to_bounds([len(batch) for batch in batch_group])
        ):
            sequence_ids, offsets = map(
                pa.array, placements[:, start : start + len(batch)]
            )
            yield batch.drop_columns("pool").append_column(
                "sequence_id", sequence_ids
            ).append_column("offset", offsets)


def _group_batches_by_tokens(
    batches: Iterable[pa.RecordBatch], max_tokens: int
) -> Iterator[list[pa.RecordBatch]]:
    batch_group, n_tokens = [], 0
    for batch in batches:
        if n_tokens > max_tokens:
            yield batch_group
            batch_group, n_tokens = [], 0
        batch_group.append(batch)
        n_tokens += batch["length"].sum().as_py()
    if batch_group:
        yield batch_group
