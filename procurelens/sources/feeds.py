"""Definitions of the four raw feeds: their required columns, column parsers and keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, trim, try_to_date

from procurelens.functions.parsing import (
    ColumnParser,
    read_amount,
    read_date,
    read_number,
    read_text,
    read_whole_number,
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Definition of a raw feed, in which every value is a string.

    Feeds with a `key` also include `line_no`, the row's position in the export, because
    deduplication keeps the first row for each key.
    """

    name: str
    key: str | None
    columns: Mapping[str, ColumnParser]

    @property
    def raw_schema(self) -> str:
        """The DDL schema of the feed's raw export."""
        return self._schema("line_no bigint") if self.key else self._schema()

    @property
    def change_schema(self) -> str:
        """The DDL schema of the feed's change records: version columns, a delete flag and the full new row."""
        return self._schema(
            "change_no bigint", "changed_at timestamp_ntz", "is_deleted boolean"
        )

    def missing_columns(self, header: Iterable[str]) -> list[str]:
        """Return the required columns missing from `header`, sorted. Matching is case- and whitespace-sensitive."""
        return sorted(set(self.columns).difference(header))

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse the required columns into their target types. Other columns pass through unchanged."""
        passthrough_exprs = {
            name: "`{}`".format(name.replace("`", "``")) for name in raw_df.columns
        }
        parse_exprs = {
            name: f"{parser.sql(name)} AS {name}"
            for name, parser in self.columns.items()
        }
        return raw_df.selectExpr(*(passthrough_exprs | parse_exprs).values())

    def with_iso_dates(self, raw_df: DataFrame, date_format: str) -> DataFrame:
        """Normalize dates matching a Spark pattern, such as `dd/MM/yyyy HH:mm`, to `yyyy-MM-dd` strings."""
        date_columns = [
            name for name, parser in self.columns.items() if parser is read_date
        ]
        iso_dates = {
            name: try_to_date(trim(name), date_format).cast("string")
            for name in date_columns
        }
        return raw_df.withColumns(
            {name: coalesce(iso_date, name) for name, iso_date in iso_dates.items()}
        )

    def _schema(self, *metadata_fields: str) -> str:
        return ", ".join(
            [*metadata_fields, *(f"{name} string" for name in self.columns)]
        )


VENDORS = Feed(
    "vendors",
    key="vendor_id",
    columns={
        "vendor_id": read_text,
        "vendor_name": read_text,
        "category": read_text,
        "gstin": read_text,
        "state": read_text,
        "city": read_text,
        "onboarded_date": read_date,
        "payment_terms_days": read_whole_number,
        "contact_email": read_text,
    },
)

INVOICES = Feed(
    "invoices",
    key="invoice_id",
    columns={
        "invoice_id": read_text,
        "vendor_id": read_text,
        "invoice_date": read_date,
        "due_date": read_date,
        "invoice_amount": read_amount,
        "taxable_amount": read_amount,
        "gst_rate": read_number,
        "gst_amount": read_amount,
        "total_amount": read_amount,
        "payment_date": read_date,
        "status": read_text,
        "po_number": read_text,
    },
)

GSTR2A = Feed(
    "gstr2a",
    key="invoice_number",
    columns={
        "gstin": read_text,
        "supplier_gstin": read_text,
        "invoice_number": read_text,
        "invoice_date": read_date,
        "taxable_amount": read_amount,
        "gst_amount": read_amount,
        "total_amount": read_amount,
        "filing_status": read_text,
        "filing_date": read_date,
    },
)

DELIVERIES = Feed(
    "deliveries",
    key=None,
    columns={
        "delivery_id": read_text,
        "vendor_id": read_text,
        "po_number": read_text,
        "promised_date": read_date,
        "actual_date": read_date,
        "quantity_ordered": read_number,
        "quantity_delivered": read_number,
        "quality_score": read_number,
        "defect_rate_pct": read_number,
    },
)

FEEDS = (VENDORS, INVOICES, GSTR2A, DELIVERIES)
