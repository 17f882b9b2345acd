"""Command-line interface for scheduled jobs, the streaming sales job, and queries over an extract."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_date, utc_now
from tillhouse.operators.audits import table_stats
from tillhouse.operators.rollups import (
    category_activity,
    recent_activity,
    window_measures,
)
from tillhouse.plans import curation, dashboard, reporting, scheduled, staging, trading
from tillhouse.plans.landing import read_product_file
from tillhouse.queries.directory import discover_queries
from tillhouse.schemas import CUSTOMER, DATASETS, DATED_WINDOW, ORDER, REQUEST
from tillhouse.session import build_session
from tillhouse.sources.extract import Extract
from tillhouse.sources.files import list_files
from tillhouse.sources.lake import Lake
from tillhouse.sources.operational import OperationalTables
from tillhouse.sources.stores import JdbcStore
from tillhouse.sources.tables import empty_table
from tillhouse.sources.topics import FolderTopic, KafkaTopic, Topic
from tillhouse.streaming.category_sales import CategorySales
from tillhouse.streaming.job import LIVE_TRIGGER, TriggerConfig

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    # The lake's curated tables must persist across sessions, so they need a Hive metastore.
    settings = {"spark.sql.catalogImplementation": "hive"} if "lake" in args else {}
    args.command(
        SparkSession.getActiveSession() or build_session(settings=settings), args
    )


def _run_initial_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all sources through the RAW, STAGE and curated layers and build the initial reports."""
    scheduled.run_initial_load(
        _build_lake(spark, args), _build_sources(spark, args), args.now
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest all sources, then replace the purchase statistics and the fact table."""
    scheduled.run_daily(_build_lake(spark, args), _build_sources(spark, args), args.now)


def _run_incremental(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest unconsumed purchase messages into RAW and promote them."""
    scheduled.run_incremental(_build_lake(spark, args), _build_topic(spark, args.topic))


def _run_promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the files in a RAW bucket and copy the valid ones to STAGE."""
    lake = _build_lake(spark, args)
    print(
        f"Promoted {staging.promote_to_stage(list_files(spark, args.bucket), lake.stage_root, lake.set_aside)} files"
    )


def _run_curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean STAGE data, write the curated tables, and reload the category, customer and product reports."""
    curation.run_curation(_build_lake(spark, args), utc_date(args.now))


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the daily and monthly statistics and replace the fact table."""
    reporting.run_reports(_build_lake(spark, args), utc_date(args.now))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream sales windows and rollups to the reporting store, using the latest curated products."""
    lake = _build_lake(spark, args)
    topic = _build_topic(spark, args.topic)
    clock = (lambda: args.now) if args.drain else utc_now
    job = CategorySales(
        topic,
        lake.dimensions,
        lake.stream_folder("category_sales"),
        lake.reports,
        clock=clock,
    )
    job.run(
        TriggerConfig(
            None if args.drain else timedelta(seconds=args.interval), args.max_messages
        )
    )


def _run_trade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply catalogue changes, orders and cancellations to the current operational tables."""
    shop_tables = OperationalTables(
        spark, args.shop, Extract(spark, args.initial).operational_tables()
    )
    requests_df = spark.read.schema(REQUEST).parquet(args.requests)
    orders_df = spark.read.schema(ORDER).parquet(args.orders)
    trading.run_trading(shop_tables, args.run_id, requests_df, orders_df)


def _run_expire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete window and rollup rows that are past their retention period."""
    report_store = _build_lake(spark, args).reports
    dashboard.expire_windows(report_store, args.now, args.window_days)
    dashboard.expire_rollups(report_store, args.now)


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the top categories, recent hourly sales and curated table sizes."""
    lake = _build_lake(spark, args)
    has_windows = lake.reports.has(dashboard.WINDOWS)
    windows_df = (
        lake.reports.read(dashboard.WINDOWS)
        if has_windows
        else empty_table(spark, DATED_WINDOW)
    )
    category_activity(window_measures(windows_df)).orderBy("amount_rank").show(
        5, truncate=False
    )
    recent_activity(windows_df, args.now).filter("is_latest").drop("is_latest").orderBy(
        "hour_start"
    ).show(truncate=False)
    table_stats({dataset: lake.curated(dataset).read() for dataset in DATASETS}).show(
        truncate=False
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query over an extract, then preview the result or write it to Parquet."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    lake_options, topic_options, source_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_options.add_argument("--lake", required=True, help="root folder of the lake")
    lake_options.add_argument(
        "--database", help="catalog database of the curated tables"
    )
    lake_options.add_argument(
        "--table-format", default="parquet", help="format of the curated tables"
    )
    lake_options.add_argument(
        "--reports",
        metavar="JDBC_URL",
        help="database for the reports (default: a folder of the lake)",
    )
    lake_options.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=utc_now(),
        help="run time; repeat it for a retry",
    )
    topic_options.add_argument(
        "--topic", required=True, help="kafka://SERVERS/NAME, or the folder of a topic"
    )
    source_options.add_argument(
        "--customers",
        required=True,
        help="JDBC URL of the shop's database, or a Parquet table",
    )
    source_options.add_argument(
        "--products", required=True, help="the delivered product file"
    )

    add_command(
        "initial-load", _run_initial_load, lake_options, topic_options, source_options
    )
    add_command("daily", _run_daily, lake_options, topic_options, source_options)
    add_command("incremental", _run_incremental, lake_options, topic_options)
    add_command("promote", _run_promote, lake_options).add_argument(
        "--bucket", required=True, help="root folder of the RAW files"
    )
    add_command("curate", _run_curate, lake_options)
    add_command("report", _run_report, lake_options)
    stream_parser = add_command("stream", _run_stream, lake_options, topic_options)
    stream_parser.add_argument(
        "--interval",
        type=float,
        default=LIVE_TRIGGER.interval.total_seconds(),
        help="seconds between batches",
    )
    stream_parser.add_argument(
        "--max-messages",
        type=int,
        default=LIVE_TRIGGER.max_messages,
        help="messages per batch, 0 for all",
    )
    stream_parser.add_argument(
        "--drain", action="store_true", help="stop when the backlog is done"
    )
    trade_parser = add_command("trade", _run_trade)
    trade_parser.add_argument(
        "--shop", required=True, help="folder in which the operational tables are kept"
    )
    trade_parser.add_argument(
        "--initial",
        required=True,
        help="extract with the tables as they were before the first run",
    )
    trade_parser.add_argument(
        "--requests", required=True, help="Parquet table of requests"
    )
    trade_parser.add_argument("--orders", required=True, help="Parquet table of orders")
    trade_parser.add_argument(
        "--run-id", required=True, help="name of the run; repeat it for a retry"
    )
    add_command("expire", _run_expire, lake_options).add_argument(
        "--window-days", type=int, default=dashboard.WINDOW_RETENTION_DAYS
    )
    add_command("monitor", _run_monitor, lake_options)
    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query_parser.add_argument("--data", required=True, help="folder of the extract")
    query_parser.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    report_store = (
        _build_jdbc_store(spark, args.reports, "REPORTS") if args.reports else None
    )
    return Lake(
        spark,
        args.lake,
        database=args.database,
        reports=report_store,
        table_format=args.table_format,
    )


def _build_sources(spark: SparkSession, args: argparse.Namespace) -> scheduled.Sources:
    products_df = read_product_file(spark, args.products, args.now)
    return scheduled.Sources(
        _customers(spark, args.customers), products_df, _build_topic(spark, args.topic)
    )


def _customers(spark: SparkSession, location: str) -> DataFrame:
    if location.startswith("jdbc:"):
        return _build_jdbc_store(spark, location, "SHOP").read_in_ranges(
            "customers", "customer_id"
        )
    return spark.read.schema(CUSTOMER).parquet(location)


def _build_topic(spark: SparkSession, location: str) -> Topic:
    if location.startswith("kafka://"):
        return KafkaTopic(spark, *location.removeprefix("kafka://").rsplit("/", 1))
    return FolderTopic(spark, location)


def _build_jdbc_store(spark: SparkSession, url: str, role: str) -> JdbcStore:
    """Build a JDBC store, reading credentials from environment variables to keep them out of the process list."""
    credentials = {
        option: os.environ.get(f"TILLHOUSE_{role}_{option.upper()}")
        for option in ("user", "password")
    }
    return JdbcStore(
        spark,
        url,
        {option: value for option, value in credentials.items() if value is not None},
    )
