"""Command-line interface for running scheduled jobs and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from shelfcheck.dates import DateRange, get_comparison_date_range
from shelfcheck.functions.comparison import Thresholds
from shelfcheck.operators.schedule import customers_due
from shelfcheck.plans import loads
from shelfcheck.plans.exception_log import ExceptionLog
from shelfcheck.plans.export import export_search_history
from shelfcheck.plans.report import ReportJob
from shelfcheck.queries import by_name
from shelfcheck.schemas import PRODUCT_HISTORY, SCHEDULE, SEARCH_HISTORY
from shelfcheck.session import build_session
from shelfcheck.sources import JdbcSource, ParquetSource, Source

log = logging.getLogger(__name__)

# Product history loaders, keyed by the `--keep` option.
_LOADERS = {
    "all": loads.load_product_history,
    "valid": loads.quarantine_history,
    "latest": loads.compact_history,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcheck").setLevel(logging.INFO)
    arguments.run(SparkSession.getActiveSession() or build_session(), arguments)


def _run_report(spark: SparkSession, arguments: argparse.Namespace) -> None:
    summary = _build_report_job(spark, arguments).run(arguments.run_date)
    summary.customers_due.toDF("customers_due").orderBy("customers_due").show()


def _run_resume(spark: SparkSession, arguments: argparse.Namespace) -> None:
    written = _build_report_job(spark, arguments).resume(arguments.days)
    log.info("%d of %d run dates had pages missing", len(written), len(arguments.days))


def _run_backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source, _ = _build_sources(spark, arguments)
    history_dfs = (
        source.read(table, get_comparison_date_range(arguments.days))
        for table in (PRODUCT_HISTORY, SEARCH_HISTORY)
    )
    exception_log = ExceptionLog(
        spark, arguments.output, Thresholds(**dict(arguments.threshold))
    )
    exception_log.record(*history_dfs, arguments.days)
    log.info(
        "stored the exceptions of %d run dates in %s",
        len(arguments.days),
        exception_log.table.folder.path,
    )


def _run_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source, _ = _build_sources(spark, arguments)
    _LOADERS[arguments.keep](source, arguments.output, arguments.days)
    log.info(
        "stored %d days of product history below %s",
        len(arguments.days),
        arguments.output,
    )


def _run_export(spark: SparkSession, arguments: argparse.Namespace) -> None:
    source, metadata = _build_sources(spark, arguments)
    customers = arguments.customers or customers_due(
        metadata.read(SCHEDULE), arguments.due_on
    )
    log.info(
        "exported to %s",
        export_search_history(source, customers, arguments.days, arguments.output),
    )


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    query = by_name()[arguments.name]
    needs_run_date = "run_date" in inspect.signature(query).parameters
    if needs_run_date != (arguments.run_date is not None):
        raise SystemExit(
            f"{arguments.name} {'needs' if needs_run_date else 'takes no'} --run-date"
        )
    result_df = query(
        spark, arguments.source, *([arguments.run_date] if needs_run_date else [])
    )
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _build_report_job(spark: SparkSession, arguments: argparse.Namespace) -> ReportJob:
    source, metadata = _build_sources(spark, arguments)
    thresholds = Thresholds(**dict(arguments.threshold))
    return ReportJob(
        source,
        arguments.output,
        arguments.regions,
        metadata,
        thresholds,
        arguments.per_customer,
    )


def _build_sources(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[Source, Source]:
    """Return the history source and the metadata source."""
    options = (
        json.loads(arguments.jdbc_options.read_text()) if arguments.jdbc_options else {}
    )

    def open_source(location: str) -> Source:
        if location.startswith("jdbc:"):
            return JdbcSource(spark, location, options)
        return ParquetSource(spark, location)

    return open_source(arguments.source), open_source(
        arguments.metadata or arguments.source
    )


def _parse_date_range(text: str) -> DateRange:
    first, _, last = text.partition("..")
    try:
        date_range = DateRange(
            date.fromisoformat(first), date.fromisoformat(last or first)
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if not date_range:
        raise argparse.ArgumentTypeError(f"{last} is before {first}")
    return date_range


def _parse_threshold(text: str) -> tuple[str, float]:
    name, _, value = text.partition("=")
    valid_names = [field.name for field in fields(Thresholds)]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(
            f"{name!r} is none of {', '.join(valid_names)}"
        )
    try:
        return name, float(value)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"{name} needs a number, not {value!r}"
        ) from error


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--source", required=True, help="folder of Parquet tables, or a JDBC URL"
    )
    io_parser.add_argument(
        "--metadata", help="where the catalogue and schedule are, if not in the source"
    )
    io_parser.add_argument(
        "--jdbc-options",
        type=Path,
        metavar="FILE",
        help="JSON with the login and other options",
    )
    io_parser.add_argument("--output", required=True, help="folder to write below")

    date_range_parser = argparse.ArgumentParser(add_help=False)
    date_range_parser.add_argument(
        "--days",
        required=True,
        type=_parse_date_range,
        metavar="FIRST..LAST",
        help="both included",
    )

    threshold_parser = argparse.ArgumentParser(add_help=False)
    threshold_parser.add_argument(
        "--threshold",
        action="append",
        default=[],
        type=_parse_threshold,
        metavar="NAME=VALUE",
    )

    report_options_parser = argparse.ArgumentParser(add_help=False)
    report_options_parser.add_argument(
        "--regions", nargs="+", help="by default, those found in the catalogue"
    )
    report_options_parser.add_argument(
        "--per-customer",
        action="store_true",
        help="compute sections 4 and 6 per customer",
    )

    parser = argparse.ArgumentParser(
        prog="shelfcheck", description="Quality checks for retail snapshots."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name, handler, description, *parents):
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    report_parser = add_command(
        "report",
        _run_report,
        "write one day's page for each region",
        io_parser,
        threshold_parser,
        report_options_parser,
    )
    report_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="by default, today",
    )
    add_command(
        "resume",
        _run_resume,
        "write the pages that some days still lack",
        io_parser,
        date_range_parser,
        threshold_parser,
        report_options_parser,
    )
    add_command(
        "backfill",
        _run_backfill,
        "store the exceptions of some days as a table",
        io_parser,
        date_range_parser,
        threshold_parser,
    )

    load_parser = add_command(
        "load",
        _run_load,
        "store some days of product history in a table by day",
        io_parser,
        date_range_parser,
    )
    load_parser.add_argument(
        "--keep", choices=_LOADERS, default="all", help="other rows go to a side table"
    )

    export_parser = add_command(
        "export",
        _run_export,
        "write search history as one CSV file per customer",
        io_parser,
        date_range_parser,
    )
    customer_group = export_parser.add_mutually_exclusive_group(required=True)
    customer_group.add_argument("--customers", nargs="+", type=int, metavar="ID")
    customer_group.add_argument(
        "--due-on",
        type=date.fromisoformat,
        metavar="DATE",
        help="those due a report then",
    )

    query_parser = add_command("query", _run_query, "run a ready-made query")
    query_parser.add_argument("name", choices=sorted(by_name()), metavar="NAME")
    query_parser.add_argument(
        "--source", required=True, help="folder of Parquet tables"
    )
    query_parser.add_argument(
        "--run-date", type=date.fromisoformat, help="for queries about one day"
    )
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are shown",
    )
    return parser
