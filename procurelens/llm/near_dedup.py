"""Near-duplicate detection using min-max hashing, with every match verified against the full shingle sets.

Each permutation yields two signature values, its minimum and its maximum, which halves the hashing cost for a given
signature length (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013). Signatures are split into LSH bands, and
sets that match in a band share a *bucket*. Candidate pairs are never materialised as rows:

1. Documents with identical shingle sets are collapsed into one *node*.
2. Each bucket selects as its *centre* the member with the most collisions across all buckets. Buckets with the same
   centre form a *candidate group*, so nodes that share many buckets are still compared about once.
3. Each group is compared in *tiles* of bounded size. Every tile includes the centre and returns a spanning forest.
4. In groups with multiple tiles, *non-central* nodes (those not connected to the centre) are compared with all
   other members, block by block. This misses no edges and adds no work for a group of true duplicates of any size.
5. Pages that share a template can produce many non-central nodes. In that case, the shingles unique to each node
   (its *private* shingles) are counted first, and nodes with too many to reach the threshold are pruned.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from procurelens.functions.numbers import clip
from procurelens.llm.arrays import (
    counts_to_bounds,
    mix64,
    make_hash_multipliers,
    bounds_to_row_indices,
    split_text_batches,
)
from procurelens.llm.documents import (
    DOCUMENT_KEY,
    nest_rows_with_key,
    key_columns,
    key_order,
    select_texts_by_key,
)
from procurelens.llm.words import LOWER_CASE, split_words
from procurelens.operators.keyed import join_null_safe, keep_first, union_by_name
from procurelens.operators.linkage import connected_components
from procurelens.sources.checkpoints import materialize_as_parquet

_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, node binary, n_shingles long, buckets array<long>"
)
_FOREST_SCHEMA = (
    "centre binary, node binary, n_shingles long, leader binary, is_central boolean"
)
_SHINGLE_OWNER_SCHEMA = "shingle long, holder long"
_CELLS_PER_PRODUCT = 1 << 22
# Above this many non-central blocks, counting a group's shingles is cheaper than comparing its blocks pairwise.
_CROWDED_BLOCKS = 4


class SimilarityConfig(NamedTuple):
    """Settings for near-duplicate matching and candidate generation.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Each document is represented by its distinct
    shingles of `shingle_words` words, or by a single shingle if it has fewer words. Two sets match if their Jaccard
    similarity is at least `threshold`.

    Each band uses `band_permutations` permutations, and the band count is chosen so that a pair exactly at the
    threshold is missed with a probability of about `miss_rate`. A block holds about `block_shingles` shingles or
    `block_nodes` nodes, whichever limit is reached first. Block size never affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_permutations: int = 3
    miss_rate: float = 1e-6
    block_shingles: int = 500_000
    block_nodes: int = 500

    def bands(self) -> int:
        collision_prob = self.threshold ** (2 * self.band_permutations)
        return (
            1
            if collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log(1 - collision_prob))
        )

    def links(
        self, intersection_size: np.ndarray | Column, union_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether Jaccard similarity meets the threshold, using integer arithmetic to be exact at the boundary."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that is the row's own
    id. Text that is null or has no words has an empty shingle set and matches nothing. `component_id` is null only
    if the component has no non-null id. Duplicate rows get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    return _assign_representatives(docs, similarity).selectExpr(
        "doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one unmodified row per `find_near_duplicates` component, even with duplicate ids or rows."""
    duplicate_keys = (
        _assign_representatives(docs, similarity)
        .filter(~struct(*DOCUMENT_KEY).eqNullSafe(col("keeper")))
        .select(*DOCUMENT_KEY)
    )
    # Deduplicate and anti-join on the same struct key so that both steps share one shuffle.
    unique_rows = keep_first(
        nest_rows_with_key(docs).select(struct(*DOCUMENT_KEY).alias("key"), "row"),
        ["key"],
        ["key"],
    )
    return unique_rows.join(
        duplicate_keys.select(struct(*DOCUMENT_KEY).alias("key")).distinct(),
        "key",
        "left_anti",
    ).select("row.*")


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's key, `n_shingles` and `keeper`, the first document key in its connected component."""
    if not 0 < similarity.threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(*key_columns(), "text")
    sketches = materialize_as_parquet(
        texts.mapInArrow(
            partial(_compute_sketches, similarity=similarity), _SKETCH_SCHEMA
        )
    )
    non_empty_sketches = sketches.filter("n_shingles > 0")
    candidate_groups = materialize_as_parquet(
        _build_candidate_groups(keep_first(non_empty_sketches, ["node"], key_order()))
    )
    components = connected_components(
        _build_similarity_edges(candidate_groups, texts, similarity)
    ).toDF("node", "root")

    members = join_null_safe(non_empty_sketches, components, ["node"]).selectExpr(
        *DOCUMENT_KEY, "n_shingles", "coalesce(root, node) AS root"
    )
    representatives = keep_first(members, ["root"], key_order()).select(
        "root", struct(*DOCUMENT_KEY).alias("keeper")
    )
    empty_docs = sketches.filter("n_shingles = 0").select(
        *DOCUMENT_KEY, "n_shingles", struct(*DOCUMENT_KEY).alias("keeper")
    )
    return union_by_name(
        join_null_safe(members, representatives, ["root"], "inner").drop("root"),
        empty_docs,
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return one row per `centre` and node in the buckets assigned to it, including the centre itself."""
    members = nodes.select(
        "node", *DOCUMENT_KEY, "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    members = materialize_as_parquet(
        join_null_safe(members, shared_buckets, ["bucket"], "inner").withColumn(
            "mates", F.sum(col("count") - 1).over(Window.partitionBy("node"))
        )
    )
    centres = members.groupBy("bucket").agg(
        expr("max(struct(mates, node)).node AS centre")
    )
    return (
        join_null_safe(members, centres, ["bucket"], "inner")
        .select("centre", "node", *DOCUMENT_KEY, "n_shingles")
        .distinct()
    )


def _build_similarity_edges(
    candidate_groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (`high`, `low`) edges that preserve the connectivity of the verified matches in each candidate group."""
    node_texts = select_texts_by_key(
        texts, candidate_groups.select("node", *DOCUMENT_KEY).distinct()
    ).select("node", "text")
    indexed_texts = keep_first(node_texts, ["node"], ["node"]).withColumn(
        "holder", monotonically_increasing_id()
    )
    node_texts = materialize_as_parquet(indexed_texts)

    def compare_within_tiles(tiles: DataFrame) -> DataFrame:
        tiles_with_text = join_null_safe(
            tiles.select("centre", "tile", "node"),
            node_texts.drop("holder"),
            ["node"],
            "inner",
        )
        return tiles_with_text.groupBy("centre", "tile").applyInArrow(
            lambda tile: _find_tile_components(tile, similarity), _FOREST_SCHEMA
        )

    block_counts = candidate_groups.groupBy("centre").agg(
        _count_blocks(lit(True), similarity).alias("blocks")
    )
    tile_ids_expr = "IF(node = centre, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    tiles = join_null_safe(
        candidate_groups, block_counts, ["centre"], "inner"
    ).withColumn("tile", explode(expr(tile_ids_expr)))
    forests = materialize_as_parquet(compare_within_tiles(tiles))
    unresolved = materialize_as_parquet(_find_unresolved_members(forests, similarity))
    max_outer_blocks = unresolved.agg(F.max("outer")).first()[0] or 0
    if max_outer_blocks > _CROWDED_BLOCKS:
        prunable_nodes = _find_prunable_nodes(
            unresolved.filter(col("outer") > _CROWDED_BLOCKS), node_texts, similarity
        )
        unresolved = materialize_as_parquet(
            unresolved.join(prunable_nodes, ["centre", "node"], "left_anti")
        )
    if max_outer_blocks:
        forests = union_by_name(
            forests,
            compare_within_tiles(
                materialize_as_parquet(
                    _crossing_tiles(unresolved.drop("outer"), similarity)
                )
            ),
        )
    return forests.filter("node != leader").selectExpr("node AS high", "leader AS low")


def _find_unresolved_members(
    forests: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of multi-tile groups with non-central nodes. `outer` is the group's non-central block count."""
    members = forests.drop("leader").distinct()
    block_counts = members.groupBy("centre").agg(
        _count_blocks(lit(True), similarity).alias("blocks"),
        _count_blocks(~col("is_central"), similarity).alias("outer"),
    )
    return join_null_safe(
        members,
        block_counts.filter("blocks > 1 AND outer > 0").drop("blocks"),
        ["centre"],
        "inner",
    )


def _find_prunable_nodes(
    members: DataFrame, node_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the `centre` and `node` of non-central nodes that cannot match any member of their group.

    Uses an upper bound on Jaccard similarity. The intersection excludes a node's private shingles. The other node
    adds to the union at least its own private shingles, and at least all of its shingles outside that intersection.
    """
    texts = node_texts.join(members.select("node"), "node", "left_semi")
    shingle_owners = texts.select("holder", "text").mapInArrow(
        partial(_find_shingle_owners, similarity=similarity), _SHINGLE_OWNER_SCHEMA
    )
    private_shingles = (
        shingle_owners.groupBy("shingle")
        .agg(expr("IF(count(*) = 1, max(holder), NULL) AS holder"))
        .dropna()
    )
    private_counts = (
        private_shingles.groupBy("holder")
        .count()
        .join(node_texts.drop("text"), "holder")
    )
    member_stats = materialize_as_parquet(
        members.filter("node != centre")
        .join(private_counts, "node", "left")
        .selectExpr(
            "centre",
            "node",
            "is_central",
            "n_shingles",
            "coalesce(count, 0) AS private",
        )
    )
    group_minimums = (
        member_stats.groupBy("centre")
        .min("private", "n_shingles")
        .toDF("centre", "least_private", "smallest")
    )
    max_intersection = col("n_shingles") - col("private")
    min_union = col("n_shingles") + greatest(
        "least_private", col("smallest") - max_intersection
    )
    non_central_stats = join_null_safe(
        member_stats.filter("NOT is_central"), group_minimums, ["centre"], "inner"
    )
    return non_central_stats.filter(
        ~similarity.links(max_intersection, min_union)
    ).select("centre", "node")


def _crossing_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build tiles that pair each non-central block with every other block in its candidate group."""
    block_counts = members.groupBy("centre").agg(
        _count_blocks(col("is_central"), similarity).alias("inner"),
        _count_blocks(~col("is_central"), similarity).alias("outer"),
    )
    block_id_expr = "IF(is_central, outer + pmod(xxhash64(node), inner), pmod(xxhash64(node), outer))"
    return (
        join_null_safe(members, block_counts.filter("outer > 0"), ["centre"], "inner")
        .withColumn("block", expr(block_id_expr))
        .withColumn(
            "other",
            expr("explode(sequence(0L, IF(is_central, outer, outer + inner) - 1))"),
        )
        .filter("block != other")
        .selectExpr(
            "centre",
            "node",
            "least(block, other) * (outer + inner) + greatest(block, other) AS tile",
        )
    )


def _count_blocks(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate counting the blocks needed for nodes matching `condition`, at most one per node."""
    weight = clip(
        col("n_shingles"),
        similarity.block_shingles // similarity.block_nodes,
        similarity.block_shingles,
    )
    return ceil(F.sum(when(condition, weight).otherwise(0)) / similarity.block_shingles)


def min_max_signatures(
    shingles: np.ndarray, starts: np.ndarray, n_permutations: int
) -> np.ndarray:
    """Return each non-empty set's minimum and maximum hash under each permutation, in adjacent columns."""
    shingles_u32 = shingles.astype(np.uint32)
    signatures = np.empty((len(starts), 2 * n_permutations), np.uint64)
    for i, multiplier in enumerate(
        make_hash_multipliers(n_permutations, seed=4).astype(np.uint32)
    ):
        permuted = shingles_u32 * multiplier
        signatures[:, 2 * i] = np.minimum.reduceat(permuted, starts)
        signatures[:, 2 * i + 1] = np.maximum.reduceat(permuted, starts)
    return signatures


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the 128-bit digest (the node id), size and per-band LSH buckets of each text's shingle set."""
    n_bands = similarity.bands()
    values_per_band = 2 * similarity.band_permutations
    for batch in split_text_batches(batches):
        shingles, bounds = split_words(batch["text"], LOWER_CASE).shingle_sets(
            similarity.shingle_words
        )
        set_sizes = np.diff(bounds)
        signatures = min_max_signatures(
            shingles, bounds[:-1][set_sizes > 0], n_bands * similarity.band_permutations
        )
        buckets = (
            mix64(signatures + make_hash_multipliers(n_bands * values_per_band, seed=5))
            .reshape(-1, values_per_band)
            .sum(axis=1)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "node": [
                    xxhash.xxh3_128_digest(shingles[start:end])
                    for start, end in pairwise(bounds.tolist())
                ],
                "n_shingles": set_sizes,
                "buckets": pa.ListArray.from_arrays(
                    counts_to_bounds((set_sizes > 0) * n_bands), buckets.view(np.int64)
                ),
            }
        )


def _find_shingle_owners(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles with the `holder` id of the containing text, or null if there are several."""
    for batch in split_text_batches(batches):
        shingles, bounds = split_words(batch["text"], LOWER_CASE).shingle_sets(
            similarity.shingle_words
        )
        distinct_shingles, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        owner_ids = batch["holder"].take(
            pa.array(bounds_to_row_indices(bounds)[first_indices], mask=counts > 1)
        )
        yield pa.record_batch(
            {"shingle": distinct_shingles.view(np.int64), "holder": owner_ids}
        )


def _find_tile_components(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Label each node with the smallest node in its tile-local component and whether it is connected to the centre."""
    tile = tile.sort_by("node")
    shingles, bounds = split_words(tile["text"], LOWER_CASE).shingle_sets(
        similarity.shingle_words
    )
    set_sizes = np.diff(bounds)
    intersection_sizes = _count_shared_shingles(shingles, bounds)
    adjacency = similarity.links(
        intersection_sizes, set_sizes[:, None] + set_sizes - intersection_sizes
    )

    roots = np.full(len(tile), -1)
    for node in range(len(tile)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    is_central = np.isin(
        roots, roots[pc.equal(tile["node"], tile["centre"]).to_numpy()]
    )
    columns = [
        tile["centre"],
        tile["node"],
        set_sizes,
        tile["node"].take(roots),
        is_central,
    ]
    return pa.table(columns, ["centre", "node", "n_shingles", "leader", "is_central"])


def _count_shared_shingles(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose in chunks.

    Only the off-diagonal entries are valid, because shingles that occur in a single set are skipped.
    """
    codes = pc.dictionary_encode(shingles).indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    shared_indices = np.flatnonzero(is_shared[codes])
    row_indices = bounds_to_row_indices(bounds)[shared_indices]
    intersection_sizes = np.zeros((len(bounds) - 1,) * 2, np.int64)
    chunk_ids, col_indices = np.divmod(
        (np.cumsum(is_shared) - 1)[codes[shared_indices]],
        _CELLS_PER_PRODUCT // len(intersection_sizes),
    )
    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        in_chunk = chunk_ids == chunk_id
        incidence = np.zeros(
            (len(intersection_sizes), col_indices[in_chunk].max() + 1), np.float32
        )
        incidence[row_indices[in_chunk], col_indices[in_chunk]] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
