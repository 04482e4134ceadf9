"""Command-line interface for the library's batch jobs, streams and reports."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from procurelens import plans
from procurelens.jobs import refresh
from procurelens.jobs.changes import apply_changes, compact_tables
from procurelens.jobs.controls import compute_control_totals
from procurelens.jobs.history import merge_vendor_updates
from procurelens.jobs.ingest import STORED, IncompleteBatchError, ingest_feeds
from procurelens.policy import Policy
from procurelens.session import get_session
from procurelens.sources.csv_feeds import write_csv
from procurelens.sources.policies import read_policy
from procurelens.sources.store import TableStore
from procurelens.sources.tables import TABLES
from procurelens.streaming import deliveries, invoices, payables, reconciliation
from procurelens.streaming.batches import FileStreamSource

log = logging.getLogger("procurelens")

REFRESH_STEPS = {
    "score": refresh.refresh_scorecard,
    "reconcile": refresh.refresh_reconciliation,
    "flag": refresh.refresh_flags,
}

STREAMS = {
    "invoices": invoices.ingest_invoices,
    "reconciliation": reconciliation.reconcile_continuously,
    "delivery-scores": deliveries.score_deliveries,
    "weekly-spend": invoices.track_weekly_spend,
    "itc-alerts": invoices.alert_on_itc_at_risk,
    "open-payables": payables.track_open_payables,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a feed was skipped or an input is missing or invalid."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except (IncompleteBatchError, FileNotFoundError, AnalysisException) as error:
        log.error("stopped: %s", error)
        return 1


def _run_ingest(args: argparse.Namespace) -> int:
    """Clean and store the valid feeds in a CSV batch, skipping invalid ones."""
    return int(
        any(report.status != STORED for report in _run_batch_job(ingest_feeds, args))
    )


def _refresh(args: argparse.Namespace) -> None:
    """Build all eight stored tables from a CSV batch."""
    _run_batch_job(
        refresh.load_or_refresh if args.if_missing else refresh.full_refresh, args
    )


def _run_batch_job(job: Callable, args: argparse.Namespace):
    options = {"date_format": args.date_format, "buckets": args.buckets}
    return job(
        get_session(),
        args.raw,
        args.processed,
        args.as_of,
        _load_policy(args),
        **options,
    )


def _run_refresh_step(args: argparse.Namespace) -> None:
    REFRESH_STEPS[args.command](_open_store(args), _load_policy(args))


def _apply_changes(args: argparse.Namespace) -> None:
    """Merge invoice and filing changes into the stored tables."""
    store = _open_store(args)
    changes = (
        store.spark.read.parquet(path) if path else None
        for path in (args.invoices, args.filings)
    )
    apply_changes(store, args.as_of, *changes, policy=_load_policy(args))


def _compact(args: argparse.Namespace) -> None:
    """Compact incremental patches into their base tables so that any Parquet reader sees current rows."""
    log.info("compacted: %s", ", ".join(compact_tables(_open_store(args))) or "nothing")


def _update_vendor_history(args: argparse.Namespace) -> None:
    """Merge vendor updates into the stored vendor master history."""
    store = _open_store(args)
    merge_vendor_updates(store, store.spark.read.parquet(args.updates))


def _run_stream(args: argparse.Namespace) -> None:
    start_fn = STREAMS[args.stream]
    options = vars(args) | {"store": _open_store(args), "policy": _load_policy(args)}
    options |= {
        name: FileStreamSource(options[name], args.files_per_batch)
        for name in options
        if name.endswith("inbox")
    }
    start_fn(
        **{name: options[name] for name in _get_parameter_names(start_fn)}
    ).awaitTermination()


def _run_report(args: argparse.Namespace) -> None:
    """Show a report's first rows, or write the full report to a new folder."""
    report = plans.catalogue()[args.name]
    supported = _get_parameter_names(report)[2:]
    if unknown := sorted(dict(args.set).keys() - supported):
        raise SystemExit(
            f"{args.name} has no option {', '.join(unknown)}; it takes {', '.join(supported) or 'none'}"
        )
    as_of_option = {"as_of": args.as_of} if "as_of" in supported else {}
    _show_or_write(
        report(get_session(), args.folder, **(as_of_option | dict(args.set))), args
    )


def _show_or_export_table(args: argparse.Namespace) -> None:
    """Show a stored table's first rows, or export it to a new folder with its patches applied."""
    _show_or_write(_open_store(args).read(TABLES[args.name]), args)


def _show_control_totals(args: argparse.Namespace) -> None:
    """Show the row count and control total of each of the eight stored tables."""
    _show_or_write(compute_control_totals(_open_store(args)), args)


def _show_or_write(df: DataFrame, args: argparse.Namespace) -> None:
    if not args.out:
        df.show(args.rows, truncate=60)
    elif args.format == "csv":
        write_csv(df, args.out)
    else:
        df.write.parquet(args.out)


def _list_reports(args: argparse.Namespace) -> None:
    """List the reports with their options."""
    for name, report in plans.catalogue().items():
        print(
            f"{name}({', '.join(_get_parameter_names(report)[2:])})\n    {_get_doc_summary(report)}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="procurelens", description="Supplier scoring and tax reconciliation."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        doc_source: Callable | None = None,
        subparsers=commands,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(doc_source or handler),
            description=inspect.getdoc(doc_source or handler),
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_batch_options(add_command("ingest", _run_ingest))
    refresh_parser = _add_batch_options(add_command("refresh", _refresh))
    refresh_parser.add_argument(
        "--if-missing",
        action="store_true",
        help="do nothing if all eight tables are there",
    )
    for name, step in REFRESH_STEPS.items():
        _add_job_options(add_command(name, _run_refresh_step, step))

    changes_parser = _add_job_options(
        add_command("apply-changes", _apply_changes), dated=True
    )
    changes_parser.add_argument("--invoices", help="Parquet path of invoice changes")
    changes_parser.add_argument("--filings", help="Parquet path of filing changes")
    _add_job_options(add_command("compact", _compact))
    history_parser = _add_job_options(
        add_command("vendor-history", _update_vendor_history)
    )
    history_parser.add_argument(
        "--updates", required=True, help="Parquet path of vendor updates"
    )

    streams = commands.add_parser("stream", help="Keep a table current as files land.")
    streams = streams.add_subparsers(dest="stream", required=True)
    for name, start_fn in STREAMS.items():
        stream_parser = _add_job_options(
            add_command(name, _run_stream, start_fn, subparsers=streams),
            dated="as_of" in _get_parameter_names(start_fn),
        )
        for inbox in (
            option
            for option in _get_parameter_names(start_fn)
            if option.endswith("inbox")
        ):
            stream_parser.add_argument(
                f"--{inbox.replace('_', '-')}",
                required=True,
                help="folder in which files land",
            )
        stream_parser.add_argument(
            "--every",
            help="interval such as '5 minutes'; without it, drain the inbox and end",
        )
        stream_parser.add_argument(
            "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
        )

    add_command("reports", _list_reports)
    report_parser = add_command("report", _run_report)
    report_parser.add_argument(
        "name",
        choices=plans.catalogue(),
        metavar="name",
        help="see the reports command",
    )
    report_parser.add_argument(
        "folder", help="a processed folder, or a folder of raw Parquet exports"
    )
    _add_as_of_option(report_parser)
    report_parser.add_argument(
        "--set", action="append", type=_parse_option, default=[], metavar="OPTION=VALUE"
    )
    table_parser = _add_job_options(add_command("table", _show_or_export_table))
    table_parser.add_argument("name", choices=TABLES)
    for output_parser in (
        report_parser,
        table_parser,
        _add_job_options(add_command("controls", _show_control_totals)),
    ):
        output_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        output_parser.add_argument("--out", help="folder to create")
        output_parser.add_argument(
            "--format", choices=("parquet", "csv"), default="parquet"
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, dated: bool = False
) -> argparse.ArgumentParser:
    parser.add_argument(
        "--processed",
        required=True,
        help="folder of the stored tables and any policy.json",
    )
    if dated:
        _add_as_of_option(parser)
    return parser


def _add_as_of_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day that decides what is overdue (today)",
    )


def _add_batch_options(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--raw", required=True, help="folder of the four CSV feeds")
    parser.add_argument(
        "--date-format",
        help="a Spark pattern such as dd/MM/yyyy, read besides yyyy-MM-dd",
    )
    parser.add_argument(
        "--buckets",
        type=int,
        help="store invoices and filings in buckets, to join without a shuffle",
    )
    return _add_job_options(parser, dated=True)


def _open_store(args: argparse.Namespace) -> TableStore:
    return TableStore(get_session(), args.processed)


def _load_policy(args: argparse.Namespace) -> Policy:
    return read_policy(get_session(), args.processed)


def _parse_option(text: str) -> tuple[str, object]:
    """Parse `name=value`, where the value is an ISO date, JSON or plain text."""
    name, value = text.split("=", 1)
    for parse in (date.fromisoformat, json.loads) if "-" in value else (json.loads,):
        with suppress(ValueError):
            return name, parse(value)
    return name, value


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
