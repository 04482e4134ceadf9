"""Builders for raw rows with valid defaults, and file writers for them. All names, ids and addresses are synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from procurelens.sources.feeds import DELIVERIES, GSTR2A, INVOICES, VENDORS, Feed

GSTIN = "41ABCDE1234F1ZA"
OTHER_GSTIN = "42PQRST5678K1ZA"

_LINE_FIELDS = [("line_no", pa.int64())]
_CHANGE_FIELDS = [
    ("change_no", pa.int64()),
    ("changed_at", pa.timestamp("us")),
    ("is_deleted", pa.bool_()),
]


def _schema(leading_fields: list, string_columns) -> pa.Schema:
    return pa.schema(
        [*leading_fields, *((name, pa.string()) for name in string_columns)]
    )


EXPORTS = {
    "vendors": ("raw_vendors", _schema(_LINE_FIELDS, VENDORS.columns)),
    "invoices": ("raw_invoices", _schema(_LINE_FIELDS, INVOICES.columns)),
    "gstr2a": ("raw_gstr2a", _schema(_LINE_FIELDS, GSTR2A.columns)),
    "deliveries": ("raw_deliveries", _schema([], DELIVERIES.columns)),
    "invoice_updates": ("invoice_updates", _schema(_CHANGE_FIELDS, INVOICES.columns)),
    "gstr2a_updates": ("gstr2a_updates", _schema(_CHANGE_FIELDS, GSTR2A.columns)),
    "vendor_updates": (
        "vendor_updates",
        _schema([_CHANGE_FIELDS[0], ("effective_date", pa.date32())], VENDORS.columns),
    ),
    "uploads": (
        "feed_files",
        _schema([("file_id", pa.int64())], ["feed", "file_name", "content"]),
    ),
}


def make_vendor(vendor_id="V1", **overrides) -> dict:
    defaults = [
        vendor_id,
        f"Firm {vendor_id}",
        "Packaging",
        GSTIN,
        "North",
        "Town",
        "2020-01-01",
        30,
        None,
    ]
    return dict(zip(VENDORS.columns, defaults)) | overrides


def make_invoice(invoice_id="I1", vendor_id="V1", **overrides) -> dict:
    defaults = [
        invoice_id,
        vendor_id,
        "2024-05-01",
        "2024-05-31",
        1000,
        1000,
        18,
        180,
        1180,
        "2024-05-20",
        "Paid",
    ]
    return dict(zip(INVOICES.columns, [*defaults, f"PO-{invoice_id}"])) | overrides


def make_filing(invoice_number="I1", **overrides) -> dict:
    defaults = [
        GSTIN,
        GSTIN,
        invoice_number,
        "2024-05-01",
        1000,
        180,
        1180,
        "Filed",
        "2024-06-05",
    ]
    return dict(zip(GSTR2A.columns, defaults)) | overrides


def make_delivery(vendor_id="V1", **overrides) -> dict:
    defaults = ["D1", vendor_id, "PO-I1", "2024-05-10", "2024-05-10", 100, 100, 5, 0]
    return dict(zip(DELIVERIES.columns, defaults)) | overrides


def make_change(change_no: int, day: int, row: dict, is_deleted: bool = False) -> dict:
    """Build a change record dated the given day of April 2025."""
    return {
        "change_no": change_no,
        "changed_at": datetime(2025, 4, day),
        "is_deleted": is_deleted,
        **row,
    }


def make_vendor_update(change_no: int, effective_date: str, row: dict) -> dict:
    return {
        "change_no": change_no,
        "effective_date": date.fromisoformat(effective_date),
        **row,
    }


def to_arrow_table(export_type: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an export's schema, casting raw values to strings and numbering rows sequentially by default."""
    schema = EXPORTS[export_type][1]
    string_columns = {field.name for field in schema if field.type == pa.string()}
    records = [
        {"line_no": row_number, "file_id": row_number} | row
        for row_number, row in enumerate(rows, 1)
    ]
    for record in records:
        record.update(
            {
                name: str(record[name])
                for name in string_columns
                if record.get(name) is not None
            }
        )
    return pa.Table.from_pylist(records, schema)


def write_exports(folder: Path, **tables: list[dict]) -> str:
    for export_type, (name, _) in EXPORTS.items():
        pq.write_table(
            to_arrow_table(export_type, tables.pop(export_type, [])),
            folder / f"{name}.parquet",
        )
    assert not tables
    return str(folder)


def write_csv_file(path: Path, header: list[str], rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, header, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)


def write_csv_feeds(folder: Path, feeds: dict[Feed, list[dict]]) -> str:
    for feed, rows in feeds.items():
        write_csv_file(folder / f"{feed.name}.csv", list(feed.columns), rows)
    return str(folder)


def read_exported_rows(folder: str, export_type: str) -> list[dict]:
    """Read an export's rows, sorted by line or change number if it has one."""
    table = pq.read_table(f"{folder}/{EXPORTS[export_type][0]}.parquet")
    return (
        table if export_type == "deliveries" else table.sort_by(table.column_names[0])
    ).to_pylist()
