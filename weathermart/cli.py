"""Command-line interface with one subcommand per job and one for running named queries."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from weathermart.catalog import discover_queries
from weathermart.config import UK_RULES, Rules
from weathermart.jobs.gold import build_gold, read_and_verify_tables
from weathermart.jobs.marts import build_marts
from weathermart.jobs.refresh import DailyRefresh
from weathermart.jobs.rolling import RollingWarehouse
from weathermart.jobs.silver import build_silver
from weathermart.jobs.staging import RETAIL_FORMATS, read_staged, stage_sources
from weathermart.jobs.streams import STREAM_JOBS
from weathermart.session import build_session
from weathermart.sources.feeds import DEFAULT_FEED_FILES, FeedFiles
from weathermart.sources.landing import read_landed_retail, read_landed_weather
from weathermart.sources.sinks import (
    CatalogWarehouse,
    ConnectorWarehouse,
    FolderWarehouse,
    Warehouse,
    sink_parquet,
)
from weathermart.streaming.runtime import StreamRun

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("weathermart").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
    else:
        args.run(build_session(f"weathermart {args.command}"), args)


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the four sources from the landing zone into the staging zone."""
    feed_files = _get_feed_files(args)
    stage_sources(
        spark,
        args.landing,
        args.staging,
        feed_files,
        args.retail_format,
        args.multiline,
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the silver datasets from the staging zone."""
    report = build_silver(spark, args.staging, args.silver, _load_rules(args))
    report.quality.show(_MAX_DISPLAY_ROWS, truncate=False)


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the star schema from the silver datasets."""
    published = build_gold(spark, args.silver, _create_warehouse(args), args.checks)
    if args.verify:
        read_and_verify_tables(published, _create_warehouse(args))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the stage, silver and gold jobs in sequence, with retries."""
    refresh = DailyRefresh(
        args.landing,
        args.staging,
        args.silver,
        _create_warehouse(args),
        checks_path=args.checks,
        names=_get_feed_files(args),
        retail_format=args.retail_format,
        multiline=args.multiline,
        rules=_load_rules(args),
        retries=args.retries,
        retry_seconds=args.retry_seconds,
    )
    refresh.run(spark).show(truncate=False)


def _marts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the dashboard tables from the silver sales."""
    build_marts(spark, args.silver, _create_warehouse(args))


def _start(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the staged snapshot into a new rolling warehouse."""
    RollingWarehouse(spark, args.store, _load_rules(args)).start(
        read_staged(spark, args.staging)
    )


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply delivered retail and weather files to a rolling warehouse."""
    retail = read_landed_retail(spark, *args.retail)
    weather = read_landed_weather(spark, *args.weather)
    RollingWarehouse(spark, args.store, _load_rules(args)).update(retail, weather)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the files that have landed since the last run, or run continuously."""
    run_config = StreamRun(args.checkpoint, args.interval, args.max_batch_bytes)
    STREAM_JOBS[args.job](
        spark, args.landing, args.output, run_config
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a directory of raw tables."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        sink_parquet(result, args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weathermart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Describe the named queries.")
    silver_options = [_staging_option, _silver_option, _rules_option]
    options_by_command = {
        _stage: [_landing_options, _staging_option],
        _silver: silver_options,
        _gold: [_silver_option, _publish_options, _verify_option],
        _refresh: [_landing_options, *silver_options, _publish_options, _retry_options],
        _marts: [_silver_option, _warehouse_options],
        _start: [_staging_option, _store_option, _rules_option],
        _update: [_store_option, _delivery_options, _rules_option],
        _stream: [_stream_options],
        _query: [_query_options],
    }
    for handler, options in options_by_command.items():
        command = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_option in options:
            add_option(command)
    return parser


def _landing_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--landing", required=True, help="folder in which the sources land"
    )
    command.add_argument("--retail-format", choices=RETAIL_FORMATS, default="parquet")
    command.add_argument(
        "--multiline", action="store_true", help="CSV values hold line breaks"
    )
    for source, file_name in vars(DEFAULT_FEED_FILES).items():
        option = f"--{source.replace('_', '-')}"
        command.add_argument(
            option, default=file_name, metavar="FILE", help=f"default: {file_name}"
        )


def _staging_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--staging", required=True, help="folder of the staged sources"
    )


def _silver_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--silver", required=True, help="folder of the silver datasets"
    )


def _rules_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--rules-file", type=Path, help="JSON object of rules to change"
    )


def _warehouse_options(command: argparse.ArgumentParser) -> None:
    target = command.add_mutually_exclusive_group(required=True)
    target.add_argument("--gold", help="publish as Parquet datasets in this folder")
    target.add_argument("--database", help="publish as tables of this catalog database")
    target.add_argument(
        "--connector", help="publish through this Spark data source, such as jdbc"
    )
    command.add_argument(
        "--options-file", type=Path, help="JSON object of options for the target"
    )


def _publish_options(command: argparse.ArgumentParser) -> None:
    _warehouse_options(command)
    command.add_argument(
        "--checks", help="check the tables first and store the results here"
    )


def _verify_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--verify", action="store_true", help="read the tables back and compare"
    )


def _retry_options(command: argparse.ArgumentParser) -> None:
    command.add_argument("--retries", type=int, default=DailyRefresh.retries)
    command.add_argument(
        "--retry-seconds", type=float, default=DailyRefresh.retry_seconds
    )


def _store_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--store", required=True, help="folder of the rolling warehouse"
    )


def _delivery_options(command: argparse.ArgumentParser) -> None:
    for option, help_text in (
        ("--retail", "retail Parquet files"),
        ("--weather", "weather CSV files"),
    ):
        command.add_argument(
            option, nargs="+", default=[], metavar="PATH", help=help_text
        )


def _stream_options(command: argparse.ArgumentParser) -> None:
    job_help = " ".join(f"{name}: {job.__doc__}" for name, job in STREAM_JOBS.items())
    command.add_argument("job", choices=STREAM_JOBS, help=job_help.replace("`", ""))
    command.add_argument("--landing", required=True, help="folder to watch")
    command.add_argument("--output", required=True, help="folder of the job's tables")
    command.add_argument(
        "--checkpoint", required=True, help="folder that records its progress"
    )
    command.add_argument(
        "--interval", help="keep running and look this often, such as '1 minute'"
    )
    command.add_argument(
        "--max-batch-bytes", type=int, default=StreamRun.max_batch_bytes
    )


def _query_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one from the list"
    )
    command.add_argument(
        "--data", required=True, help="folder of the raw Parquet tables"
    )
    command.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )


def _get_feed_files(args: argparse.Namespace) -> FeedFiles:
    return FeedFiles(
        **{source: getattr(args, source) for source in vars(DEFAULT_FEED_FILES)}
    )


def _load_rules(args: argparse.Namespace) -> Rules:
    return Rules.from_json(args.rules_file.read_text()) if args.rules_file else UK_RULES


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    # Read options from a file to keep credentials out of the process list and scheduler logs.
    options = json.loads(args.options_file.read_text()) if args.options_file else {}
    if args.connector:
        return ConnectorWarehouse(args.connector, options)
    if args.database:
        return CatalogWarehouse(args.database, options=options)
    return FolderWarehouse(args.gold, options=options)
