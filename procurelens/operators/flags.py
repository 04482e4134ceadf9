"""Six rules that produce risk flags: rows of `vendor_id`, `vendor_name`, `flag`, `severity` and `detail`.

Five rules are evaluated per vendor and run individually or together through `apply_flag_rules`, e.g.
`apply_flag_rules(scorecard, low_score(55))`. The sixth, `flag_spend_concentration`, aggregates across vendors.
All threshold comparisons are strict.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    asc,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from procurelens.functions.numbers import decimal_literal, round_score
from procurelens.functions.text import format_one_decimal, format_rupees
from procurelens.operators.keyed import join_null_safe, union_by_name
from procurelens.operators.spend import top_spend_vendors
from procurelens.policy import DEFAULT_POLICY, Policy

# Severities, most urgent first. The built-in rules use the first two.
HIGH, MEDIUM, LOW = SEVERITIES = ("High", "Medium", "Low")

CONCENTRATION = "Spend concentration risk"


class FlagRule(NamedTuple):
    """A condition (`fires`) on a DataFrame with one row per vendor, and the flag to emit when it is true."""

    flag: str
    severity: str
    fires: Column
    detail: Column


def low_score(threshold: float = DEFAULT_POLICY.min_composite_score) -> FlagRule:
    """Build a scorecard rule that flags a composite score below `threshold`."""
    return _build_score_rule(
        "Low composite score", HIGH, "composite_score", "Score", threshold
    )


def poor_delivery(threshold: float = DEFAULT_POLICY.min_delivery_score) -> FlagRule:
    """Build a scorecard rule that flags a delivery score below `threshold` (frequent late or short deliveries)."""
    return _build_score_rule(
        "Poor delivery performance",
        MEDIUM,
        "delivery_score",
        "Delivery score",
        threshold,
    )


def low_gst_compliance(threshold: float = DEFAULT_POLICY.min_gst_score) -> FlagRule:
    """Build a scorecard rule that flags a GST score below `threshold` (too few invoices filed as booked)."""
    return _build_score_rule(
        "Low GST compliance", MEDIUM, "gst_score", "GST score", threshold
    )


def invalid_gstin_rule() -> FlagRule:
    """Build a vendor master rule that flags a missing or malformed GSTIN."""
    detail = concat_ws(" ", lit("GSTIN"), "gstin", lit("failed format check"))
    return FlagRule("Invalid GSTIN", HIGH, ~col("gstin_valid"), detail)


def itc_at_risk(threshold: float = DEFAULT_POLICY.max_itc_at_risk) -> FlagRule:
    """Build an ITC summary rule that flags more than `threshold` rupees of credit at risk."""
    detail = concat(format_rupees("itc_at_risk"), lit(" ITC at risk"))
    return FlagRule(
        "ITC at risk", HIGH, col("itc_at_risk") > decimal_literal(threshold), detail
    )


def apply_flag_rules(df: DataFrame, *rules: FlagRule) -> DataFrame:
    """Evaluate `rules` in a single scan of `df` and return one flag per row and triggered rule."""
    flag_structs = [
        when(
            rule.fires,
            struct(
                lit(rule.flag).alias("flag"),
                lit(rule.severity).alias("severity"),
                rule.detail.alias("detail"),
            ),
        )
        for rule in rules
    ]
    return df.select("vendor_id", "vendor_name", inline(array(*flag_structs))).filter(
        "flag IS NOT NULL"
    )


def flag_spend_concentration(
    spend: DataFrame,
    top_n: int = DEFAULT_POLICY.concentration_vendors,
    threshold_pct: float = DEFAULT_POLICY.max_concentration_pct,
) -> DataFrame:
    """Return one flag listing the `top_n` vendors by spend if their combined share exceeds `threshold_pct`."""
    vendor_ids_sql = "array_join(sort_array(collect_list(struct(position, vendor_id))).vendor_id, ', ')"
    share = format_one_decimal(round_score(col("concentration_pct")))
    top_vendors = (
        top_spend_vendors(spend, top_n, threshold_pct)
        .groupBy("concentration_pct", "is_concentrated")
        .agg(
            expr(vendor_ids_sql).alias("vendor_id"),
            lit("Multiple").alias("vendor_name"),
        )
    )
    detail = concat(lit(f"Top {top_n} vendors = "), share, lit("% of total spend"))
    return apply_flag_rules(
        top_vendors, FlagRule(CONCENTRATION, MEDIUM, col("is_concentrated"), detail)
    )


def risk_flags(
    scores: DataFrame,
    vendors: DataFrame,
    itc_summary: DataFrame,
    spend: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply all six rules and return their flags, unordered."""
    score_rules = (
        low_score(policy.min_composite_score),
        poor_delivery(policy.min_delivery_score),
        low_gst_compliance(policy.min_gst_score),
    )
    return union_by_name(
        apply_flag_rules(scores, *score_rules),
        apply_flag_rules(vendors, invalid_gstin_rule()),
        apply_flag_rules(itc_summary, itc_at_risk(policy.max_itc_at_risk)),
        flag_spend_concentration(
            spend, policy.concentration_vendors, policy.max_concentration_pct
        ),
    )


def severity_sort_order() -> list[Column]:
    """Return the sort order for triaging flags: highest severity first, then by flag and vendor."""
    return [_severity_rank(), asc("flag"), asc_nulls_last("vendor_id")]


def detect_flag_changes(
    previous_flags: DataFrame, current_flags: DataFrame
) -> DataFrame:
    """Return the flags `raised` or `cleared` between two runs. Changes to `detail` alone are ignored."""
    join_keys = ["flag", "vendor_id"]
    raised = join_null_safe(
        current_flags, previous_flags.select(*join_keys), join_keys, "left_anti"
    )
    cleared = join_null_safe(
        previous_flags, current_flags.select(*join_keys), join_keys, "left_anti"
    )
    return union_by_name(
        raised.withColumn("change_type", lit("raised")),
        cleared.withColumn("change_type", lit("cleared")),
    )


def build_risk_digest(
    flags: DataFrame, scores: DataFrame, spend: DataFrame, itc_summary: DataFrame
) -> DataFrame:
    """Build one alert record per flagged vendor, with a message listing its flags, its score, spend and ITC at risk."""
    flag_struct = struct(
        _severity_rank(),
        "flag",
        "severity",
        concat_ws(": ", "flag", "detail").alias("text"),
    )
    return (
        flags.filter(col("vendor_id").isNotNull() & (col("flag") != CONCENTRATION))
        .groupBy("vendor_id")
        .agg(
            F.max("vendor_name").alias("vendor_name"),
            sort_array(collect_list(flag_struct)).alias("one_per_rule"),
        )
        .selectExpr(
            "vendor_id",
            "vendor_name",
            "one_per_rule[0].severity AS top_severity",
            "bigint(size(one_per_rule)) AS flag_count",
            "array_join(one_per_rule.text, '; ') AS message",
        )
        .join(
            scores.select("vendor_id", "composite_score", "tier"), "vendor_id", "left"
        )
        .join(spend, "vendor_id", "left")
        .join(itc_summary.select("vendor_id", "itc_at_risk"), "vendor_id", "left")
    )


def _build_score_rule(
    flag: str, severity: str, score_column: str, label: str, threshold: float
) -> FlagRule:
    score = col(score_column)
    return FlagRule(
        flag,
        severity,
        score < threshold,
        concat(lit(f"{label}: "), format_one_decimal(score)),
    )


def _severity_rank() -> Column:
    return array_position(lit(list(SEVERITIES)), col("severity"))
