"""Run a batch job, streaming job or named query on a directory of input tables."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basinscope.errors import DataQualityError
from basinscope.jobs import exports
from basinscope.jobs.exploration import REJECTED, read_study, run_studies
from basinscope.jobs.fetch import fetch_markets
from basinscope.jobs.observation_store import ObservationStore
from basinscope.jobs.release_store import OutlookHistory, RevisionHistory
from basinscope.jobs.repair import UNUSED, publish_repaired_history, read_repaired
from basinscope.jobs.reports import (
    publish_from_service,
    publish_reports,
    read_quarantine,
)
from basinscope.jobs.scorecard_store import ScorecardStore
from basinscope.jobs.screening import validate_dump, validate_responses
from basinscope.operators.price_lags import DEFAULT_LAGS
from basinscope.operators.scorecard import ALL_METRICS
from basinscope.plans.registry import discover_queries
from basinscope.session import build_session
from basinscope.sources.outlook import OutlookSource
from basinscope.sources.service import LiveService, Service, StoredService
from basinscope.sources.tables import InputTables
from basinscope.streaming import observations, releases, responses

logger = logging.getLogger(__name__)

ACCESS_KEY_VARIABLE = "BASINSCOPE_ACCESS_KEY"

# Maps each stream name to its job, its streaming source table and any static input tables.
STREAMS = {
    "ingest": (responses.ingest_responses, "api_responses"),
    "fetch-health": (responses.watch_fetch_health, "api_responses"),
    "shares": (observations.track_yearly_shares, "observations", "markets"),
    "outliers": (observations.track_outlier_years, "observations"),
    "latest": (releases.track_latest_values, "release_values"),
    "alerts": (releases.raise_revision_alerts, "release_values"),
    "price-match": (
        releases.match_prices,
        "release_values",
        "series_catalog",
        "markets",
    ),
}


def _log_rejection_counts(rows: DataFrame) -> None:
    for reason, count in sorted(rows.groupBy("reason").count().collect()):
        logger.warning("Set aside as %s: %d", reason, count)


def _access_key() -> str:
    return os.environ.get(ACCESS_KEY_VARIABLE, "")


def _service(tables: InputTables, args: argparse.Namespace) -> Service:
    return (
        LiveService(args.url, connections=args.connections)
        if args.url
        else StoredService(tables.api_responses)
    )


def _run_pipeline(tables: InputTables, args: argparse.Namespace) -> None:
    """Run the end-to-end pipeline from the API or the response log to all CSV reports."""
    options = {
        name: getattr(args, name)
        for name in ("predictor", "start_year", "strict", "metrics", "lags")
    }
    print(
        publish_from_service(
            _service(tables, args),
            tables.markets,
            args.output,
            _access_key(),
            **options,
        )
    )
    _log_rejection_counts(read_quarantine(tables.spark, args.output))


def _fetch(tables: InputTables, args: argparse.Namespace) -> None:
    """Call the API for every market and append the responses to the log."""
    service = LiveService(args.url, connections=args.connections)
    print(
        f"{fetch_markets(tables.spark, tables.folder, service, _access_key(), args.resume)} responses logged"
    )


def _read_series(tables: InputTables, args: argparse.Namespace) -> None:
    """Write the raw records of the given series as Parquet, from the API or the response log."""
    source = OutlookSource(
        _service(tables, args), args.codes, _access_key(), args.strict
    )
    source.read(tables.spark).records.write.parquet(args.output)


def _read_dump(tables: InputTables, args: argparse.Namespace) -> None:
    """Read the input directory as JSON Lines files and quarantine malformed lines."""
    print(
        f"{validate_dump(tables.spark, tables.folder, args.output, args.strict).unreadable.count()} lines unreadable"
    )


def _validate(tables: InputTables, args: argparse.Namespace) -> None:
    """Validate every response and quarantine the rejected ones."""
    print(
        f"{validate_responses(tables.api_responses, args.output, args.strict).refused.count()} responses refused"
    )


def _report(tables: InputTables, args: argparse.Namespace) -> None:
    """Publish the CSV reports from each market's latest valid responses."""
    options = {
        "metrics": args.metrics,
        "lags": args.lags,
        "fetched_since": args.fetched_since,
    }
    print(
        publish_reports(
            tables.spark, tables.folder, args.output, args.strict, **options
        )
    )
    _log_rejection_counts(read_quarantine(tables.spark, args.output))


def _explore(tables: InputTables, args: argparse.Namespace) -> None:
    """Publish the exploratory share, outlier and price studies from the raw records."""
    print(run_studies(tables.spark, tables.folder, args.output, args.strict))
    _log_rejection_counts(read_study(tables.spark, args.output, REJECTED))


def _export(tables: InputTables, args: argparse.Namespace) -> None:
    """Export the observations, or the indexed monthly table, as CSV."""
    export = (
        exports.export_monthly_table if args.monthly else exports.export_observations
    )
    print(export(tables.observations, args.output))


def _load(tables: InputTables, args: argparse.Namespace) -> None:
    """Merge the raw records into the store of current monthly values."""
    ObservationStore(tables.spark, args.output).load(tables.raw_records)


def _merge_releases(tables: InputTables, args: argparse.Namespace) -> None:
    """Merge the release feed into the outlook history and the revision history."""
    history = OutlookHistory(tables.spark, f"{args.output}/history")
    history.start_from(tables.observations)
    history.merge(tables.release_values)
    RevisionHistory(tables.spark, f"{args.output}/revisions").merge(
        tables.release_values
    )


def _refresh(tables: InputTables, args: argparse.Namespace) -> None:
    """Refresh the stored scorecard with newly loaded observations."""
    ScorecardStore(tables.spark, args.output).refresh(tables, args.loaded_before)


def _repair(tables: InputTables, args: argparse.Namespace) -> None:
    """Publish the history as a gap-free monthly table with consistent units."""
    print(
        publish_repaired_history(
            tables.observations, tables.series_catalog, args.output
        )
    )
    _log_rejection_counts(read_repaired(tables.spark, args.output, UNUSED))


def _stream(tables: InputTables, args: argparse.Namespace) -> None:
    """Update a table from a file stream, resuming from the last checkpoint."""
    start_stream, source_table, *static_tables = STREAMS[args.name]
    stream_df = tables.stream(source_table, args.files_per_batch)
    start_stream(
        stream_df, *map(tables.read, static_tables), args.output, args.every
    ).query.awaitTermination()


def _query(tables: InputTables, args: argparse.Namespace) -> None:
    """Run a named query, and show its first rows or write the full result as Parquet."""
    result_df = discover_queries()[args.name](tables.spark, tables.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="basinscope", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, requires_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--input", required=True, help="the folder of the input tables"
        )
        if requires_output:
            subparser.add_argument(
                "--output",
                required=True,
                help="the folder that this job keeps its results in",
            )
        return subparser

    def add_validating_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--strict", action="store_true", help="fail instead of setting input aside"
        )
        return subparser

    def add_service_args(
        subparser: argparse.ArgumentParser, requires_url: bool = False
    ) -> argparse.ArgumentParser:
        subparser.add_argument(
            "--url",
            required=requires_url,
            help=f"the service's address; the key is {ACCESS_KEY_VARIABLE}",
        )
        subparser.add_argument(
            "--connections",
            type=int,
            default=LiveService.connections,
            help="calls made at a time",
        )
        return subparser

    def add_report_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = add_validating_command(name, handler)
        subparser.add_argument(
            "--metrics",
            nargs="*",
            choices=ALL_METRICS,
            default=ALL_METRICS,
            help="families to show",
        )
        subparser.add_argument(
            "--lags",
            nargs="*",
            type=int,
            default=DEFAULT_LAGS,
            help="the price's delays in months",
        )
        return subparser

    run_parser = add_service_args(add_report_command("run", _run_pipeline))
    run_parser.add_argument(
        "--predictor", help="the series to take as every market's price"
    )
    run_parser.add_argument(
        "--start-year", type=int, help="the first year of the lagged months"
    )
    fetch_parser = add_service_args(
        add_command("fetch", _fetch, requires_output=False), requires_url=True
    )
    fetch_parser.add_argument(
        "--resume",
        action="store_true",
        help="ask only for what is missing, failed or cut off",
    )
    add_service_args(add_validating_command("read-series", _read_series)).add_argument(
        "codes", nargs="+", help="the series to read"
    )
    add_validating_command("read-dump", _read_dump)
    add_validating_command("screen", _validate)
    report_parser = add_report_command("report", _report)
    report_parser.add_argument(
        "--fetched-since",
        type=datetime.fromisoformat,
        help="ignore the responses before this time",
    )
    add_validating_command("explore", _explore)
    add_command("export", _export).add_argument(
        "--monthly", action="store_true", help="one row per series and month"
    )
    add_command("load", _load)
    add_command("merge-releases", _merge_releases)
    add_command("refresh", _refresh).add_argument(
        "--loaded-before",
        type=datetime.fromisoformat,
        help="leave the loads from this time on to a later refresh",
    )
    add_command("repair", _repair)
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="keep running and look for new files this often, such as '10 minutes'",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most files that one micro-batch takes"
    )
    query_parser = add_command("query", _query, requires_output=False)
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="a name from the list command",
    )
    query_parser.add_argument("--output", help="a new folder for the result")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if the input fails strict validation."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:27}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("basinscope").setLevel(logging.INFO)
    try:
        args.run(InputTables(spark or build_session(args.master), args.input), args)
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
