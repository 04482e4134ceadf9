"""Test the query plan properties required to run at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from procurelens.books import Books
from procurelens.operators.keyed import keep_first, join_dimension, skew_join
from procurelens.operators.patches import to_upsert_patch, filter_by_keys
from procurelens.plans import changes, dashboard, reconciliation, risk, scores, spend
from procurelens.session import temporary_settings
from procurelens.sources.csv_feeds import read_feed
from procurelens.sources.feeds import INVOICES
from procurelens.sources.tables import Table
from procurelens.streaming.batches import add_to_stored_totals
from tests.builders import make_invoice, write_csv_file
from tests.comparison import assert_agrees_with_sql, assert_same_rows


def test_scoring_scans_each_feed_once_and_shuffles_each_fact_table_once(
    spark, awkward_folder, as_on_a_cluster, plan_of
):
    plan = plan_of(Books(spark, awkward_folder).scores)
    shuffle_keys = re.findall(r"Exchange (?:hashpartitioning\()?(\w+)", plan)
    assert plan.count("FileScan") == 4
    assert sorted(shuffle_keys) == [
        "invoice_id",
        "invoice_number",
        "vendor_id",
        "vendor_id",
        "vendor_id",
    ]
    assert plan.count("row_number(), 1, Partial") == 3
    assert "po_number" not in plan


@pytest.mark.parametrize(
    "report",
    [
        reconciliation.gst_reconciliation,
        risk.risk_flags,
        dashboard.overview_kpis,
        spend.daily_open_payables,
    ],
)
def test_reports_avoid_python_udfs_and_use_equi_joins(
    spark, awkward_folder, plan_of, report
):
    assert not re.search(
        "EvalPython|Cartesian|NestedLoop", plan_of(report(spark, awkward_folder))
    )


def test_dimension_join_splits_skewed_partition_between_operations_on_join_key(
    spark, as_on_a_cluster, configure, plan_of
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = "string(if(id % 3 = 0, 0, id % 999)) AS key"
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        skewed_key, "hash(id) AS n"
    )
    dimension_df = keep_first(
        spark.range(999).selectExpr("string(id) AS key", "id"), ["key"], ["id"]
    )
    totals_df = (
        join_dimension(fact_df, dimension_df, "key").groupBy("key", "id").sum("n")
    )
    totals_df.collect()
    assert "skew=true" in plan_of(totals_df)


@pytest.mark.parametrize(
    ("report", "feeds"),
    [
        (dashboard.overview_kpis, ["deliveries", "gstr2a", "invoices", "vendors"]),
        (risk.risk_flags, ["deliveries", "gstr2a", "invoices", "vendors"]),
        (changes.invoice_vendor_as_of, ["invoices", "vendors"]),
    ],
)
def test_report_scans_each_feed_once_including_checkpoints(
    spark, awkward_folder, plan_of, monkeypatch, report, feeds
):
    plans, dataframe_cls = [], type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plans.append(plan_of(report(spark, awkward_folder)))
    assert sorted(re.findall(r"raw_(\w+)\.parquet", "".join(plans))) == feeds


def test_skew_join_distributes_many_to_many_hot_key_across_tasks(spark):
    left_df, right_df = (
        spark.range(600).selectExpr("if(id < 599, 'hot', NULL) AS key", f"id AS {side}")
        for side in "ab"
    )
    joined_df = skew_join(left_df, right_df, "key", block_rows=50).selectExpr(
        "a * 599 + b AS n"
    )
    partition_stats = (
        joined_df.groupBy(spark_partition_id()).agg(F.count("*"), F.sum("n")).collect()
    )
    assert sum(total for _, _, total in partition_stats) == sum(range(599**2))
    assert max(count for _, count, _ in partition_stats) < 599**2 / 4


@pytest.mark.parametrize("can_broadcast", [True, False])
def test_vendor_filter_is_pushed_below_aggregation_only_when_broadcast(
    spark, configure, plan_of, can_broadcast
):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "10k" if can_broadcast else "-1"}
    )
    totals_df = (
        spark.range(50_000)
        .selectExpr("id % 999 AS vendor_id")
        .groupBy("vendor_id")
        .count()
    )
    plan = plan_of(filter_by_keys(totals_df, spark.range(3).toDF("vendor_id")))
    assert (plan.index("partial_count") < plan.index("LeftSemi")) == can_broadcast


def test_small_batch_shuffles_only_its_own_keys(
    spark, store, configure, plan_of, tmp_path
):
    table = Table("totals", ("id",))
    df = spark.range(50_000).selectExpr("id", "id AS amount")
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    store.write(table, df)
    totals_df = add_to_stored_totals(
        store, table, df.filter("id IN (3, 7)"), 0, str(tmp_path / "scratch")
    )
    assert re.search(
        r"Exchange hashpartitioning.*BroadcastHashJoin[^\n]*LeftSemi",
        plan_of(totals_df),
        re.DOTALL,
    )
    assert plan_of(totals_df).count("Exchange hashpartitioning") == 1
    assert_same_rows(totals_df, [(3, 6), (7, 14)])


def test_reading_table_with_small_patch_avoids_shuffle(spark, store, plan_of):
    table = Table("numbers", ("id",))
    df = spark.range(100)
    store.write(table, df)
    store.upsert(table, to_upsert_patch(df.limit(1)))
    assert "Exchange hashpartitioning" not in plan_of(store.read(table))


def test_line_numbering_raises_when_input_splits_change(spark, configure, tmp_path):
    for part in "ab":
        write_csv_file(
            tmp_path / "invoices.csv" / f"{part}.csv",
            list(INVOICES.columns),
            [make_invoice(part)],
        )
    numbered_df = read_feed(spark, str(tmp_path), INVOICES).rows
    configure({"spark.sql.files.minPartitionNum": "1"})
    with pytest.raises(Exception, match="split differently"):
        numbered_df.collect()


@pytest.mark.parametrize(
    "report", [scores.quarterly_scorecard, dashboard.flag_report, spend.spend_pareto]
)
def test_results_do_not_depend_on_session_settings(
    spark, awkward_folder, as_on_a_cluster, configure, report
):
    configure(
        {
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    assert_agrees_with_sql(spark, report, awkward_folder)
