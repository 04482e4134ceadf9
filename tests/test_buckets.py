"""Test that bucketed tables return the same rows as unbucketed ones and are joined without being shuffled."""

from __future__ import annotations

from pathlib import Path

import pytest
from procurelens.jobs.refresh import full_refresh
from procurelens.operators.patches import to_upsert_patch
from procurelens.operators.reconciliation import with_filing
from procurelens.sources.store import TableStore
from procurelens.sources.tables import Table
from tests.comparison import assert_same_rows

NOTES_TABLE = Table("notes", ("item",))


def test_large_patch_does_not_shuffle_bucketed_table(
    spark, tmp_path, as_on_a_cluster, plan_of
):
    store = TableStore(spark, str(tmp_path / "buyer's books"))
    notes_df = spark.createDataFrame(
        [(None, "old"), ("a", "old"), ("b", "old")], "item string, `the.note` string"
    )
    store.write(NOTES_TABLE, notes_df, buckets=8)
    store.upsert(
        NOTES_TABLE,
        to_upsert_patch(spark.createDataFrame([("a", "new")], notes_df.schema)),
    )
    assert plan_of(store.read(NOTES_TABLE)).count("Exchange hashpartitioning") == 1
    assert_same_rows(
        store.read(NOTES_TABLE), [(None, "old"), ("a", "new"), ("b", "old")]
    )

    store.upsert(
        NOTES_TABLE,
        to_upsert_patch(spark.createDataFrame([(None, "new")], notes_df.schema)),
    )
    assert_same_rows(
        store.read(NOTES_TABLE), [(None, "new"), ("a", "new"), ("b", "old")]
    )


@pytest.mark.parametrize(("buckets", "markers"), [(None, []), (2, ["_BUCKETS_2"])])
def test_overwrite_discards_previous_buckets_and_patches(
    spark, store, buckets, markers
):
    items_df = spark.range(20).selectExpr("string(id) AS item")
    store.write(NOTES_TABLE, items_df.limit(0), buckets=5)
    assert store.read(NOTES_TABLE).isEmpty()
    store.upsert(
        NOTES_TABLE,
        to_upsert_patch(items_df.selectExpr("concat('patched ', item) AS item")),
    )
    store.write(NOTES_TABLE, items_df, buckets)
    assert [
        marker.name for marker in Path(store.path(NOTES_TABLE)).glob("_BUCKETS_*")
    ] == markers
    assert_same_rows(store.read(NOTES_TABLE), items_df)
