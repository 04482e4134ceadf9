"""Fuzzy matching of vendor names by the Jaccard similarity of their character trigrams.

Candidate pairs come from MinHash LSH (Broder 1997; Indyk and Motwani 1998) and are then verified exactly,
so there are no false positives. Names with identical trigram sets are deduplicated under one `spelling` key.

Spark's size estimates ignore that a name explodes into dozens of trigrams and bands, so it would collect these tables
on the driver to broadcast them. Joins with tables that grow with the number of names therefore use sort-merge joins.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    greatest,
    least,
    md5,
    pandas_udf,
    row_number,
)

from procurelens.functions.text import normalize_name
from procurelens.operators.keyed import join_dimension, skew_join, union_by_name
from procurelens.sources.checkpoints import materialize

# Approximate similarity of two unrelated company names, given shared words such as "pvt ltd".
_BACKGROUND_SIMILARITY = 0.2


def find_similar_names(
    vendors: DataFrame,
    threshold: float = 0.8,
    miss_rate: float = 0.001,
    crowded_above: int = 32,
) -> DataFrame:
    """Return vendor pairs with name similarity of at least `threshold`, flagging those that share a GSTIN.

    `miss_rate` is the false negative rate at the threshold. It is far lower for more similar pairs, and
    zero for identical trigram sets. `crowded_above` only affects performance; see `_candidates`.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must lie between 0 and 1, got {threshold}")
    trigrams = "array_sort(array_distinct(regexp_extract_all(name, '(?=(...))', 1)))"
    vendor_trigrams = materialize(
        vendors.select(
            "vendor_id", "gstin", normalize_name("vendor_name").alias("name")
        )
        .where("vendor_id IS NOT NULL AND length(name) >= 3")
        .selectExpr("vendor_id", "gstin", f"{trigrams} AS trigrams")
        .withColumn("spelling", md5(concat_ws("", "trigrams")))
    )
    spellings = vendor_trigrams.select("spelling", "trigrams").dropDuplicates(
        ["spelling"]
    )
    similarity = "size(array_intersect(trigrams_a, trigrams_b)) / size(array_union(trigrams_a, trigrams_b))"
    candidates = _candidates(
        spellings, vendor_trigrams.count(), threshold, miss_rate, crowded_above
    )
    fuzzy_matches = (
        _join_pair_attributes(candidates, spellings)
        .selectExpr("spelling_a", "spelling_b", f"{similarity} AS similarity")
        .where(col("similarity") >= threshold)
    )
    duplicates = vendor_trigrams.groupBy("spelling").count().where("count > 1")
    exact_matches = duplicates.selectExpr(
        "spelling AS spelling_a", "spelling AS spelling_b", "1D AS similarity"
    )
    vendor_keys = vendor_trigrams.drop("trigrams")
    matches = union_by_name(fuzzy_matches, exact_matches).hint("merge")
    with_vendor_a = materialize(
        join_dimension(
            _suffix_columns(vendor_keys, "a"), matches, "spelling_a", how="inner"
        )
    )
    return (
        skew_join(with_vendor_a, _suffix_columns(vendor_keys, "b"), "spelling_b")
        .where("spelling_a != spelling_b OR vendor_id_a < vendor_id_b")
        .select(
            least("vendor_id_a", "vendor_id_b").alias("vendor_id_a"),
            greatest("vendor_id_a", "vendor_id_b").alias("vendor_id_b"),
            "similarity",
            expr("coalesce(gstin_a = gstin_b, false)").alias("same_gstin"),
        )
    )


def choose_lsh_params(
    num_names: int, threshold: float, miss_rate: float
) -> tuple[int, int]:
    """Return the number of LSH bands and the number of hashes per band.

    Band size grows logarithmically with `num_names`, so each name collides with about one unrelated
    name per band. The band count is the minimum needed to meet `miss_rate`.
    """
    band_size = max(
        4, math.ceil(math.log(max(num_names, 1)) / -math.log(_BACKGROUND_SIMILARITY))
    )
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_size))),
        band_size,
    )


def _candidates(
    spellings: DataFrame,
    num_names: int,
    threshold: float,
    miss_rate: float,
    crowded_above: int,
) -> DataFrame:
    """Return candidate pairs of spellings that share an LSH bucket.

    A common phrase can skew a bucket with otherwise dissimilar names. Buckets larger than `crowded_above`
    are split by their members' rarest trigrams, which loses no true matches; see `_rarest_trigrams`.
    Sub-buckets that are still large are compared in blocks across many tasks by a skew join.
    """
    hashed_trigrams = expr("transform(trigrams, trigram -> xxhash64(trigram))")
    band_keys = _lsh_band_keys(
        hashed_trigrams, *choose_lsh_params(num_names, threshold, miss_rate)
    )
    signatures = materialize(spellings.select("spelling", band_keys.alias("band_keys")))
    members = signatures.selectExpr("spelling", "explode(band_keys) AS key").selectExpr(
        "spelling", "hex(key) AS bucket"
    )
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    collisions = materialize(
        join_dimension(members, bucket_sizes.hint("merge"), "bucket", how="inner")
    )
    is_skewed = col("count") > crowded_above
    keys = collisions.where(~is_skewed).select("spelling", "bucket")
    pairs = keys.toDF("spelling_a", "bucket").join(
        keys.toDF("spelling_b", "bucket").hint("merge"), "bucket"
    )
    skewed = collisions.where(is_skewed)
    if not skewed.isEmpty():
        rare_trigrams = _rarest_trigrams(
            spellings.join(skewed.hint("merge"), "spelling", "left_semi"), threshold
        )
        sub_buckets = skewed.join(rare_trigrams.hint("merge"), "spelling")
        keys = materialize(
            sub_buckets.select("spelling", concat("bucket", "trigram").alias("bucket"))
        )
        join_sides = (keys.toDF(f"spelling_{side}", "bucket") for side in "ab")
        pairs = union_by_name(pairs, skew_join(*join_sides, "bucket"))
    return pairs.where("spelling_a < spelling_b").drop("bucket").distinct()


def _rarest_trigrams(spellings: DataFrame, threshold: float) -> DataFrame:
    """Return each spelling's rarest trigrams for prefix filtering.

    Keeping one more trigram than a similar name can be missing guarantees that true matches share one.
    """
    exploded = spellings.selectExpr(
        "spelling", "size(trigrams) AS size", "explode(trigrams) AS trigram"
    )
    # Safe to broadcast: letters, digits and the space form at most 37^3 trigrams.
    frequencies = broadcast(exploded.groupBy("trigram").count())
    rarity_rank = row_number().over(
        Window.partitionBy("spelling").orderBy("count", "trigram")
    )
    max_missing = floor(col("size") * (1 - threshold) + 1e-9)
    ranked = exploded.join(frequencies, "trigram").withColumn("rarity", rarity_rank)
    return ranked.where(col("rarity") <= max_missing + 1).select("spelling", "trigram")


def _lsh_band_keys(hashed_trigrams: Column, num_bands: int, band_size: int) -> Column:
    """Compute one key per LSH band. Two non-empty sets share a key when all of the band's MinHash values match."""
    multipliers = np.random.default_rng(0).integers(
        0, 2**64, (num_bands, band_size), dtype=np.uint64
    ) | np.uint64(1)

    def compute_band_keys(token_sets: pd.Series) -> pd.Series:
        sizes = token_sets.map(len).to_numpy()
        offsets = sizes.cumsum() - sizes
        tokens = np.concatenate(token_sets.to_numpy()).view(np.uint64)
        keys = np.zeros((num_bands, len(token_sets)), np.uint64)
        for key, band_multipliers in zip(keys, multipliers):
            for multiplier in band_multipliers:
                key += np.minimum.reduceat(tokens * multiplier, offsets)
        return pd.Series(list(np.ascontiguousarray(keys.T).view(np.int64)))

    return pandas_udf(compute_band_keys, "array<bigint>")(hashed_trigrams)


def _join_pair_attributes(pairs: DataFrame, spellings: DataFrame) -> DataFrame:
    """Join both sides of each pair to `spellings`, which must have one row per spelling."""
    for side in "ab":
        pairs = join_dimension(
            pairs,
            _suffix_columns(spellings, side).hint("merge"),
            f"spelling_{side}",
            how="inner",
        )
    return pairs


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))
