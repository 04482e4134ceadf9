"""Patch operations. A patch has at most one row per key: an upsert, or a delete if `is_deleted` is true."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, isnotnull, isnull, lit, struct

from procurelens.operators.keyed import join_null_safe, keep_first, union_by_name

# Columns that order the changes to a key by recency.
VERSION_COLUMNS = ("changed_at", "change_no")


def get_latest_changes(changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest change per key by `changed_at`, breaking ties by latest arrival."""
    return keep_first(changes, key_cols, [desc(name) for name in VERSION_COLUMNS])


def filter_newer_changes(
    changes: DataFrame, applied_changes: DataFrame, key_col: str
) -> DataFrame:
    """Return the changes that are newer than all changes already applied to their key, if any."""
    versions = applied_changes.selectExpr(
        f"{key_col} AS _key", "struct(changed_at, change_no) AS _version"
    )
    return changes.join(
        versions,
        expr(f"{key_col} = _key AND struct(changed_at, change_no) <= _version"),
        "left_anti",
    )


def to_upsert_patch(df: DataFrame) -> DataFrame:
    """Build a patch that upserts every row of `df`."""
    return df.withColumn("is_deleted", lit(False))


def get_upserted_rows(patch: DataFrame) -> DataFrame:
    """Return the rows that a patch upserts."""
    return patch.filter("NOT is_deleted").drop("is_deleted")


def apply_patch(
    table: DataFrame, patch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the table with the patch's upserts and deletes applied."""
    return union_by_name(
        join_null_safe(table, patch.select(*key_cols), key_cols, "left_anti"),
        get_upserted_rows(patch),
    )


def apply_patch_bucketed(table: DataFrame, patch: DataFrame, key_col: str) -> DataFrame:
    """Like `apply_patch`, for a table bucketed by its key. Only the patch is shuffled, even if it is large.

    A null-safe join can't use bucketing, so the null key is handled separately.
    """
    patch_keys = patch.selectExpr(f"{key_col} AS _patched")
    patch_has_null_key = patch_keys.selectExpr("count(*) > count(_patched)").scalar()
    unchanged = table.join(patch_keys, col(key_col) == col("_patched"), "left_anti")
    return union_by_name(
        unchanged.filter(isnotnull(key_col) | ~patch_has_null_key),
        get_upserted_rows(patch),
    )


def merge_patches(
    earlier: DataFrame, later: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Merge two patches into one that is equivalent to applying `earlier` and then `later`."""
    return union_by_name(
        join_null_safe(earlier, later.select(*key_cols), key_cols, "left_anti"), later
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter the table with a null-safe semi join on all columns of `keys`."""
    return join_null_safe(table, keys, keys.columns, "left_semi")


def difference(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Compute the minimal patch that turns `before` into `after`."""
    row_struct = struct(*after.columns)
    return (
        join_null_safe(
            after.withColumn("_new", row_struct),
            before.select(*key_cols, row_struct.alias("_old")),
            key_cols,
            "full",
        )
        .filter("NOT _new <=> _old")
        .select(*after.columns, isnull("_new").alias("is_deleted"))
    )
