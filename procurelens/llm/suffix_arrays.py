"""A generalized suffix array with longest common prefixes (LCP) over integer sequences, in pure Spark SQL.

The array is built by prefix doubling: once prefixes of length k are ranked, the ranks at positions i and i + k
order the prefixes of length 2k. To reduce shuffles, each pass quadruples the length by sorting on four ranks, as
recommended by Dementiev et al. in "Better External Memory Suffix Array Construction" (2008). A sequence is filtered
out once the prefix length covers it, so later passes process only the few long sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
)

from procurelens.operators.keyed import join_null_safe, union_by_name
from procurelens.operators.ordering import add_row_number
from procurelens.sources.checkpoints import materialize_as_parquet

_RANKS_PER_KEY = 4


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return `sequence`, `position`, `rank` and `lcp` per suffix, given a unique `sequence` id and its `symbols`.

    Positions are 0-based; ranks are 1-based, in lexicographic order. `lcp` is the length of the longest common
    prefix with the previous suffix in rank order. Suffixes never cross sequence boundaries.
    """
    levels = _build_doubling_levels(sequences)
    finished = [
        level.filter(col("length") <= span * _RANKS_PER_KEY)
        for span, level in levels.items()
    ]
    suffixes = union_by_name(*finished).select("sequence", "position", "length", "keys")
    ranked = add_row_number(suffixes, "rank", ["keys", "sequence", "position"]).drop(
        "keys"
    )
    predecessors = ranked.selectExpr(
        "rank + 1 AS rank", "sequence AS other_sequence", "position AS other_position"
    )
    return _with_lcp(ranked.join(predecessors, "rank", "left"), levels)


def _build_doubling_levels(sequences: DataFrame) -> dict[int, DataFrame]:
    """Map each span to its unfinished suffixes, each with a `key`: the ranks of its leading blocks of that length.

    Ranks past the end of a sequence are null and sort first. `keys` concatenates a suffix's keys from all levels so
    far, so suffixes that finish at different levels remain comparable.
    """
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    suffixes = sequences.select(
        "sequence", posexplode("symbols").alias("position", "symbol"), "symbols"
    )
    key = array(
        *(get("symbols", col("position") + step) for step in range(_RANKS_PER_KEY))
    )
    level = suffixes.select(
        "sequence",
        "position",
        size("symbols").alias("length"),
        key.alias("key"),
        key.alias("keys"),
    )

    levels, span = {1: level}, _RANKS_PER_KEY
    sequence_window = Window.partitionBy("sequence").orderBy("position")
    while span < max_length:
        unfinished = level.filter(col("length") > span)
        # Deduplicate keys before sorting. Ranks only need to be increasing, so gaps are fine.
        ranks = (
            unfinished.select("key")
            .distinct()
            .orderBy("key")
            .withColumn("rank", monotonically_increasing_id())
        )
        next_ranks = [
            lead("rank", step * span).over(sequence_window)
            for step in range(1, _RANKS_PER_KEY)
        ]
        level = levels[span] = materialize_as_parquet(
            join_null_safe(unfinished, materialize_as_parquet(ranks), ["key"], "inner")
            .withColumn("key", array("rank", *next_ranks))
            .selectExpr(
                "sequence", "position", "length", "key", "concat(keys, key) AS keys"
            )
        )
        span *= _RANKS_PER_KEY
    return levels


def _with_lcp(pairs: DataFrame, levels: dict[int, DataFrame]) -> DataFrame:
    """Compute `lcp` from the largest span to the smallest, advancing past leading blocks with equal ranks."""
    n_matching_ranks = coalesce(
        *(
            expr(f"IF(get(key, {step}) = get(other_key, {step}), NULL, {step})")
            for step in range(_RANKS_PER_KEY)
        ),
        lit(_RANKS_PER_KEY),
    )
    pairs = pairs.withColumn("lcp", lit(0))
    for span, level in reversed(levels.items()):
        for side in ("", "other_"):
            keys = level.selectExpr(
                "sequence AS at_sequence",
                "position AS at_position",
                f"key AS {side}key",
            )
            join_condition = expr(
                f"{side}sequence = at_sequence AND {side}position + lcp = at_position"
            )
            pairs = pairs.join(keys, join_condition, "left").drop(
                "at_sequence", "at_position"
            )
        pairs = pairs.withColumn("lcp", col("lcp") + span * n_matching_ranks).drop(
            "key", "other_key"
        )
    return pairs.selectExpr(
        "sequence", "position", "rank", "least(lcp, length - position) AS lcp"
    )
