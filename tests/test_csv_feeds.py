"""Test CSV feed parsing against Python's CSV reader, using byte-exact files with synthetic values and corruption."""

from __future__ import annotations

import csv
import gzip
import io
import random
from datetime import date

import pytest

from procurelens.jobs.ingest import ingest_feeds
from procurelens.policy import YEAR_END
from procurelens.sources.csv_feeds import UnreadableFeedError, read_feed
from procurelens.sources.feeds import DELIVERIES, FEEDS, GSTR2A, INVOICES, VENDORS
from procurelens.sources.tables import get_clean_table
from tests.builders import (
    make_delivery,
    make_filing,
    make_invoice,
    make_vendor,
    write_csv_file,
    write_csv_feeds,
)
from tests.comparison import assert_same_rows, collect_rows


def random_csv_text(seed: int) -> str:
    rng = random.Random(seed)

    def random_field() -> str:
        text = "".join(
            rng.choices(
                ["x", "é", " ", ",", '"', "\n", "\r\n", "\\"], k=rng.randrange(6)
            )
        )
        return rng.choice(['"' + text.replace('"', '""') + '"', "plain", '5" pipe', ""])

    records = (
        ",".join(random_field() for _ in range(rng.randrange(5))) for _ in range(150)
    )
    return "a,b,c\n" + "".join(
        record + rng.choice(["\n", "\r\n"]) for record in records
    )


FILES = {
    "single lines": [
        "\N{BOM}a,b,c\r\n1,2,3\n4,5,PO0\r\n   \n\r\n6\n",
        "",
        '\n\n"a",b,c\n7,"8,9",10,11\r\n"",,""""',
    ],
    "broken values": [
        'a,b,c\r\n1,"x\r\ny",3\r\n"' + "long\n\n" * 40 + '",2,"\n"\r\n',
        random_csv_text(1),
        "a,b,c",
    ],
    "broken ends": [
        'a,b,c\n1,2,"x\n\ny"\n',
        '\n\na,b,c\n"4\n",5,6\n7,8,"\n"',
        "\n" * 99 + 'a,b,c\n"\n\n9"\n10\n',
    ],
    "broken header": ['a,"b\nb",c\n1,2,3\n', 'a,"b\nb",c\r\n4,5,6'],
}


@pytest.mark.parametrize("split_bytes", [2**27, 61])
@pytest.mark.parametrize("case", FILES)
def test_parsed_records_are_independent_of_split_size(
    spark, configure, tmp_path, case, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    folder, expected = tmp_path / "invoices.csv", []
    folder.mkdir()
    for file_index, content in enumerate(FILES[case]):
        (folder / f"{file_index}.csv").write_bytes(content.encode())
    for content in filter(None, FILES[case]):
        header, *records = filter(
            None, csv.reader(io.StringIO(content.removeprefix("\N{BOM}"), newline=""))
        )
        expected += [
            tuple(value or None for value in [*record, "", ""][:3])
            for record in records
        ]

    records = read_feed(spark, str(tmp_path), INVOICES)
    assert records.rows.columns == ["line_no", *header]
    assert [row[1:] for row in sorted(collect_rows(records.rows))] == expected
    assert records.count() == len(expected)


def test_single_multiline_file_is_read_in_parallel(
    spark, configure, as_on_a_cluster, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    raw_dir = write_csv_feeds(
        tmp_path,
        {
            INVOICES: [
                make_invoice(n, status="Paid" if n % 9 else "two\nlines")
                for n in range(99)
            ]
        },
    )
    partition_counts = (
        read_feed(spark, raw_dir, INVOICES)
        .rows.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < 50


def test_unnamed_and_duplicate_extra_columns_are_preserved(spark, store, tmp_path):
    header = ["", "Status", *INVOICES.columns, "status", "note", "NOTE", ""]
    values = [
        "0",
        "extra",
        *map(str, make_invoice().values()),
        "second",
        "small",
        "capital",
        "",
    ]
    (tmp_path / "invoices.csv").write_text(f"{','.join(header)}\n{','.join(values)}\n")
    assert (
        ingest_feeds(spark, str(tmp_path), store.folder, YEAR_END)[1].status == "stored"
    )
    stored_row = store.read(get_clean_table(INVOICES)).first().asDict()
    extra_columns = {
        "_c0": "0",
        "source_Status": "extra",
        "source_source_status": "second",
        "source_NOTE": "capital",
    }
    assert (
        stored_row.items()
        >= {**extra_columns, "status": "Paid", "note": "small", "_c17": None}.items()
    )


def test_unreadable_feeds_are_reported_without_overwriting_tables(
    spark, store, tmp_path
):
    valid_feeds = {
        VENDORS: [make_vendor()],
        INVOICES: [make_invoice()],
        GSTR2A: [make_filing()],
        DELIVERIES: [make_delivery()],
    }
    ingest_feeds(
        spark, write_csv_feeds(tmp_path / "sound", valid_feeds), store.folder, YEAR_END
    )
    raw_dir = tmp_path / "faulty"
    write_csv_feeds(raw_dir, {VENDORS: [make_vendor("V1"), make_vendor("V2")]})
    (raw_dir / "invoices.csv").write_text(
        ",".join(INVOICES.columns) + '\nI1\nI2,"never closed\nI3\n'
    )
    (raw_dir / "gstr2a.csv").mkdir()
    (raw_dir / "gstr2a.csv" / "cut off.csv.gz").write_bytes(
        gzip.compress(random_csv_text(2).encode())[:-50]
    )
    for part, header in enumerate(
        [list(DELIVERIES.columns), list(reversed(DELIVERIES.columns))]
    ):
        write_csv_file(
            raw_dir / "deliveries.csv" / f"{part}.csv", header, [make_delivery()]
        )

    reports = ingest_feeds(spark, str(raw_dir), store.folder, YEAR_END)
    assert [report.status for report in reports] == [
        "stored",
        "unreadable",
        "unreadable",
        "unreadable",
    ]
    assert "quote, 2 lines below" in str(reports[1]) and "different headers" in str(
        reports[3]
    )
    assert [store.read(get_clean_table(feed)).count() for feed in FEEDS] == [2, 1, 1, 1]


@pytest.mark.parametrize("content", [b"a,b\r1,2\r3,4\r", b"a,b\n1,2\r3,4\r"])
def test_rejects_bare_cr_line_endings(spark, tmp_path, content):
    (tmp_path / "invoices.csv").write_bytes(content)
    with pytest.raises(UnreadableFeedError):
        read_feed(spark, str(tmp_path), INVOICES)


def test_parses_day_first_dates_with_custom_format(spark, store, tmp_path):
    expected_dates = {
        " 01/05/2024": date(2024, 5, 1),
        "13/05/2024 17:45": date(2024, 5, 13),
        "2024-05-02": date(2024, 5, 2),
    }
    expected_dates |= {"30/02/2024": None, "NA": None}
    raw_dir = write_csv_feeds(
        tmp_path,
        {
            INVOICES: [
                make_invoice(n, invoice_date=text)
                for n, text in enumerate(expected_dates)
            ]
        },
    )
    ingest_feeds(
        spark, raw_dir, store.folder, YEAR_END, date_format="dd/MM/yyyy[ HH:mm]"
    )
    stored_df = store.read(get_clean_table(INVOICES)).select("line_no", "invoice_date")
    assert_same_rows(stored_df, list(enumerate(expected_dates.values(), 1)))
