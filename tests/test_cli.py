"""End-to-end CLI tests, from CSV ingestion to report output."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from procurelens import plans
from procurelens.cli import main
from procurelens.sources.feeds import DELIVERIES, GSTR2A, INVOICES, VENDORS
from procurelens.sources.tables import RISK_FLAGS, VENDOR_HISTORY, WEEKLY_SPEND
from tests.builders import (
    to_arrow_table,
    make_change,
    make_delivery,
    make_filing,
    make_invoice,
    make_vendor,
    make_vendor_update,
    write_csv_feeds,
)


def test_cli_commands_end_to_end(spark, store, exports, tmp_path, capsys):
    feeds = {
        VENDORS: [make_vendor()],
        INVOICES: [make_invoice()],
        GSTR2A: [],
        DELIVERIES: [make_delivery()],
    }
    raw_dir = write_csv_feeds(tmp_path / "raw", feeds)
    state_update = make_vendor_update(1, "2024-01-01", make_vendor(state="South"))
    updates_dir = exports(
        gstr2a_updates=[make_change(1, 1, make_filing())], vendor_updates=[state_update]
    )
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        to_arrow_table("invoices", [make_invoice()]),
        tmp_path / "inbox" / "first.parquet",
    )

    def run_cli(command: str) -> None:
        assert main([*command.split(), "--processed", store.folder]) == 0

    def count_itc_flags() -> int:
        return store.read(RISK_FLAGS).filter("flag = 'ITC at risk'").count()

    run_cli(f"refresh --raw {raw_dir} --as-of 2025-03-31")
    assert count_itc_flags() == 0
    Path(store.folder, "policy.json").write_text('{\n"max_itc_at_risk": 100\n}')
    run_cli("flag")
    assert count_itc_flags() == 1
    run_cli(f"apply-changes --filings {updates_dir}/gstr2a_updates.parquet")
    assert count_itc_flags() == 0
    run_cli(f"vendor-history --updates {updates_dir}/vendor_updates.parquet")
    assert store.read(VENDOR_HISTORY).count() == 2
    run_cli(f"stream weekly-spend --inbox {tmp_path}/inbox")
    assert store.read(WEEKLY_SPEND).first().spend == 1180
    run_cli(f"table gst_recon --out {tmp_path}/plain")
    assert pq.read_table(tmp_path / "plain")["recon_status"].to_pylist() == ["Matched"]
    run_cli("compact")
    assert pq.read_table(f"{store.folder}/gst_recon.parquet")[
        "recon_status"
    ].to_pylist() == ["Matched"]
    run_cli(f"controls --out {tmp_path}/controls")
    controls = {
        row.pop("table_name"): row
        for row in pq.read_table(tmp_path / "controls").to_pylist()
    }
    assert len(controls) == 8 and controls["gstr2a"] == {
        "row_count": 1,
        "control_total": 180,
    }

    assert main(["report", "top_vendors", store.folder, "--set", "top_n=1"]) == 0
    assert "Excellent" in capsys.readouterr().out
    output_dir = str(tmp_path / "payables")
    main(
        [
            "report",
            "daily_open_payables",
            store.folder,
            "--as-of",
            "2024-04-30",
            "--out",
            output_dir,
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(output_dir, header=True).count() == 396


def test_errors_return_nonzero_exit_code(store, tmp_path):
    for command in (f"ingest --raw {tmp_path}", f"refresh --raw {tmp_path}", "score"):
        assert main([*command.split(), "--processed", store.folder]) == 1
    assert main(["report", "top_vendors", store.folder]) == 1
    with pytest.raises(SystemExit, match="no option top; it takes top_n"):
        main(["report", "top_vendors", store.folder, "--set", "top=3"])


def test_every_report_is_listed_with_a_description(capsys):
    main(["reports"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(plans.catalogue())
