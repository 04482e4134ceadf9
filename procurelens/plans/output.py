"""Output type conversion for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def to_report(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double for compatibility with downstream tools."""
    return df.selectExpr(
        *(
            (
                f"double(`{name}`) AS `{name}`"
                if dtype.startswith("decimal")
                else f"`{name}`"
            )
            for name, dtype in df.dtypes
        )
    )
