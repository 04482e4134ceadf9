"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it. So, following Zhu et al.,
"LSH Ensemble" (2016), items are partitioned by shingle set size, and for each partition documents are split into
windows no larger than its smallest set. If a document contains a fraction c of an item's shingles, at any positions,
then under each permutation one of its windows matches the item's MinHash with probability at least c / 2.
Every candidate is then verified by computing its exact containment in the whole document.

The index is broadcast, so the corpus is only scanned. A benchmark too large to broadcast is processed in blocks.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from procurelens.llm.arrays import (
    ROW_BYTES,
    counts_to_bounds,
    make_hash_multipliers,
    bounds_to_row_indices,
    concat_ranges,
    find_run_bounds,
    make_text_udf,
    to_lists,
)
from procurelens.llm.documents import (
    DOCUMENT_KEY,
    nest_rows_with_key,
    key_columns,
    join_results,
)
from procurelens.llm.words import WITHOUT_PUNCTUATION, Words, split_words
from procurelens.operators.keyed import union_by_name
from procurelens.sources.checkpoints import materialize_as_parquet

_MATCHES_SCHEMA = "array<struct<item_id: long, containment: double>>"
_MAX_WINDOW_SIZE = 64


class DecontaminationConfig(NamedTuple):
    """Matching thresholds and search settings for benchmark decontamination.

    Word comparison ignores case and ASCII punctuation. A document contains an item if it has at least
    `min_containment` of the item's distinct shingles of `shingle_words` words. Shorter items must appear in full,
    and items with fewer than `min_item_words` words are ignored as too short to indicate contamination.

    `miss_rate` bounds the false negative probability for an item exactly at the threshold. `block_bytes` sets how
    much benchmark text is indexed and broadcast at a time and does not affect the result.
    """

    shingle_words: int = 5
    min_containment: float = 0.5
    min_item_words: int = 3
    miss_rate: float = 1e-6
    block_bytes: int = 8 << 20


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Add a `matches` column with the `item_id` and `containment` of each benchmark item found in the text.

    `benchmark` has an integer `item_id` and a `text` column. Its rows are deduplicated, and items with a null id
    still match. Null or empty texts on either side produce no matches, as does an empty benchmark. Matching
    depends only on the text. All rows and columns are preserved, except that an existing `matches` is replaced.
    """
    marked = _with_matches(docs, benchmark, config)
    return marked.select(
        col("row").withField("matches", col("matches")).alias("row")
    ).select("row.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows for which `mark_contaminated` finds a match and return the rest unchanged."""
    return (
        _with_matches(docs, benchmark, config)
        .filter("size(matches) = 0")
        .select("row.*")
    )


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    if not 0 < config.min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = benchmark.selectExpr(
        "bigint(item_id) AS item_id", "make_valid_utf8(text) AS text"
    ).distinct()
    items = items.filter("text IS NOT NULL")
    num_blocks = (
        items.agg(F.sum(octet_length("text") + ROW_BYTES)).first()[0] or 0
    ) // config.block_bytes + 1
    if num_blocks == 1:
        matches = _match_item_block(items, col("row.text"), config)
        return nest_rows_with_key(docs).withColumn(
            "matches", sort_array(array_distinct(matches))
        )

    block_matches = []
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        matches = _match_item_block(block_items, col("text"), config)
        pairs = docs.select(*key_columns(), explode_outer(matches).alias("match"))
        block_matches.append(materialize_as_parquet(pairs.filter("match IS NOT NULL")))
    doc_matches = (
        union_by_name(*block_matches)
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("match")).alias("matches"))
    )
    return join_results(docs, doc_matches).withColumn(
        "matches", coalesce("matches", array())
    )


def _match_item_block(
    items: DataFrame, text: Column, config: DecontaminationConfig
) -> Column:
    """Index and broadcast one block of benchmark items, and return a column of the matches in each text."""
    block = items.toArrow()
    num_permutations = math.ceil(
        math.log(config.miss_rate) / math.log(1 - config.min_containment / 2)
    )
    permutations = make_hash_multipliers(num_permutations, seed=3).astype(np.uint32)
    word_counts = np.diff(_split_normalized_words(block["text"]).bounds)
    widths = np.minimum(word_counts, config.shingle_words) * (
        word_counts >= config.min_item_words
    )
    indexes = [
        _build_index(block.filter(widths == width), width, permutations)
        for width in set(widths.tolist()) - {0}
    ]
    broadcast_indexes = items.sparkSession.sparkContext.broadcast(
        [tuple(index) for index in indexes]
    )

    def find_matches(texts: pa.Array) -> pa.Array:
        words = _split_normalized_words(texts)
        matches = [
            _MinHashIndex(*index).search(words, config.min_containment)
            for index in broadcast_indexes.value
        ]
        rows, item_ids, containments = pa.concat_batches(matches).sort_by("row").columns
        return to_lists(
            np.searchsorted(rows, np.arange(len(texts) + 1)),
            item_id=item_ids,
            containment=containments,
        )

    return (
        make_text_udf(find_matches, _MATCHES_SCHEMA)(make_valid_utf8(text))
        if indexes
        else array().cast(_MATCHES_SCHEMA)
    )


class _MinHashIndex(NamedTuple):
    """MinHash index and shingle sets for benchmark items with the same shingle width.

    Partitions are keyed by window size. For every permutation, each stores its sorted MinHashes and their item
    indices. A Bloom filter on the MinHashes' low bits avoids the binary search for nearly all windows.
    """

    width: int
    permutations: np.ndarray
    item_ids: pa.Array
    shingles: np.ndarray
    bounds: np.ndarray
    partitions: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    def search(self, words: Words, min_containment: float) -> pa.RecordBatch:
        """Return the `row`, `item_id` and exact `containment` of each candidate that meets the threshold."""
        counts = words.window_counts(self.width)
        shingles = words.window_hashes(
            concat_ranges(words.bounds[:-1], counts), self.width
        )
        bounds = counts_to_bounds(counts)
        rows, items = np.divmod(
            self._candidates(shingles.astype(np.uint32), bounds), len(self.item_ids)
        )
        sizes = np.diff(self.bounds)[items]
        containments = np.empty(len(items))
        for start, end in pairwise(find_run_bounds(rows).tolist()):
            doc_shingles = np.sort(
                shingles[bounds[rows[start]] : bounds[rows[start] + 1]]
            )
            item_shingles = self.shingles[
                concat_ranges(self.bounds[items[start:end]], sizes[start:end])
            ]
            is_present = (
                doc_shingles.take(
                    np.searchsorted(doc_shingles, item_shingles), mode="clip"
                )
                == item_shingles
            )
            containments[start:end] = (
                np.add.reduceat(is_present, counts_to_bounds(sizes[start:end])[:-1])
                / sizes[start:end]
            )
        candidates = pa.record_batch(
            {
                "row": rows,
                "item_id": self.item_ids.take(items),
                "containment": containments,
            }
        )
        return candidates.filter(containments >= min_containment)

    def _candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the sorted (text, item) pairs that share a MinHash, encoded as row * number of items + item."""
        max_size = max(self.partitions)
        window_counts = -(-np.diff(bounds) // max_size)
        rows = bounds_to_row_indices(counts_to_bounds(window_counts))
        starts = (
            bounds[rows]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * max_size
        )
        # One column per window of the largest size; each text's last window is padded with its last shingle.
        windows = shingles[
            np.minimum(starts + np.arange(max_size)[:, None], bounds[rows + 1] - 1)
        ]

        pairs = np.empty(0, np.int64)
        for perm_idx, multiplier in enumerate(self.permutations):
            minima = windows * multiplier
            for size, (minhashes, items, bloom_filter) in self.partitions.items():
                while len(minima) * size > max_size:
                    minima = np.minimum(minima[0::2], minima[1::2])
                bloom_hits = np.flatnonzero(
                    bloom_filter.take(minima & np.uint32(len(bloom_filter) - 1))
                )
                probe_hashes = minima.ravel()[bloom_hits]
                hit_starts = np.searchsorted(minhashes[perm_idx], probe_hashes)
                hit_counts = (
                    np.searchsorted(minhashes[perm_idx], probe_hashes, side="right")
                    - hit_starts
                )
                hit_rows = np.repeat(rows[bloom_hits % max(len(rows), 1)], hit_counts)
                pairs = np.union1d(
                    pairs,
                    hit_rows * len(self.item_ids)
                    + items[perm_idx, concat_ranges(hit_starts, hit_counts)],
                )
        return pairs


def _build_index(
    items: pa.Table, width: int, permutations: np.ndarray
) -> _MinHashIndex:
    shingles, bounds = _split_normalized_words(items["text"]).shingle_sets(width)
    shingles32 = shingles.astype(np.uint32)
    signatures = np.stack(
        [
            np.minimum.reduceat(shingles32 * multiplier, bounds[:-1])
            for multiplier in permutations
        ]
    )
    window_sizes = np.minimum(
        2 ** np.log2(np.diff(bounds)).astype(int), _MAX_WINDOW_SIZE
    )
    partitions = {}
    for size in np.unique(window_sizes).tolist():
        item_indices = np.flatnonzero(window_sizes == size).astype(np.int32)
        minhashes = signatures[:, item_indices]
        bloom_filter = np.zeros(1 << min(minhashes.size.bit_length() + 7, 24), bool)
        bloom_filter[minhashes % len(bloom_filter)] = True
        partitions[size] = (
            np.sort(minhashes, axis=1).copy(order="C"),
            item_indices[np.argsort(minhashes, axis=1)],
            bloom_filter,
        )
    return _MinHashIndex(
        width,
        permutations,
        items["item_id"].combine_chunks(),
        shingles,
        bounds,
        partitions,
    )


def _split_normalized_words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), WITHOUT_PUNCTUATION)
