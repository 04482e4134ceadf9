"""Assertion helpers that compare a report with its reference SQL, or two DataFrames with each other."""

from __future__ import annotations

import math
from collections.abc import Callable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from procurelens.jobs.refresh import refresh_derived_tables
from procurelens.plans import changes
from procurelens.plans.output import to_report
from procurelens.plans.sql import load_report_sql
from procurelens.sources.store import TableStore
from procurelens.sources.tables import CLEAN_TABLES, DERIVED_TABLES, GSTR2A, INVOICES

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
}


def run_sql(statement: str, folder: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a statement in DuckDB over a folder of exports and return its Spark-style dtypes and its rows."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(statement)
        types = [
            SPARK_TYPES.get(str(duckdb_type), str(duckdb_type))
            for duckdb_type in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_agrees_with_sql(spark: SparkSession, report: Callable, folder: str) -> None:
    """Assert that a report returns the same columns, types and rows as its reference SQL."""
    expected_dtypes, expected_rows = run_sql(load_report_sql(report), folder)
    result_df = report(spark, folder)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df, expected_rows)


def assert_up_to_date(store: TableStore, exports_folder: str) -> None:
    """Assert that a store contains all exported changes and that its derived tables match a full refresh."""
    for table, report in (
        (INVOICES, changes.invoice_upsert),
        (GSTR2A, changes.filing_upsert),
    ):
        merged_df = to_report(store.read(table).drop("line_no", "changed_at"))
        assert_same_rows(merged_df, run_sql(load_report_sql(report), exports_folder)[1])
    fresh_store = TableStore(store.spark, f"{store.folder}-fresh")
    for table in CLEAN_TABLES:
        fresh_store.write(table, store.read(table))
    refresh_derived_tables(fresh_store)
    for table in DERIVED_TABLES:
        assert_same_rows(store.read(table), fresh_store.read(table))


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that rows are equal ignoring order, with a float tolerance for differences in summation order."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for ours, theirs in zip(actual, expected):
        assert len(ours) == len(theirs) and all(
            map(_values_match, ours, theirs)
        ), f"{ours} != {theirs}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def collect_rows(data: DataFrame | list) -> list[tuple]:
    """Return the rows as plain tuples, preserving order."""
    return [
        tuple(row) for row in (data.collect() if isinstance(data, DataFrame) else data)
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12, abs_tol=1e-9)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    non_numeric = [str(value) for value in row if not hasattr(value, "__float__")]
    return non_numeric, [
        float(f"{value:.11e}") if hasattr(value, "__float__") else -math.inf
        for value in row
    ]
