"""Command-line interface: `python -m tellerline --help`. On a cluster, run `tellerline/__main__.py` with spark-submit."""

import logging
import re
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tellerline import schemas
from tellerline.operators.live_risk import select_live_risk_customers
from tellerline.operators.monitoring import MONTHLY_CREDIT_QUOTA
from tellerline.plans import daily, marts, publishing, repairs
from tellerline.plans.staging import store_staging
from tellerline.plans.storage import cluster_transactions, import_inputs
from tellerline.plans.views import VIEWS
from tellerline.queries.catalog import QUERIES, run_query
from tellerline.queries.facts import HIGH_PROFILE_RISK
from tellerline.queries.snapshot import Snapshot
from tellerline.session import build_session
from tellerline.sources.csv_files import FEEDS
from tellerline.sources.inputs import BankInputs
from tellerline.sources.warehouse import Warehouse
from tellerline.streaming import aggregates, changes, scoring, whole_run
from tellerline.streaming.landed_files import load_landed_files
from tellerline.streaming.runner import UNTIL_DRAINED, read_feed_stream

# Input schema and streaming job for each stream.
STREAMS = {
    "customer-changes": (schemas.CUSTOMER_CHANGES, changes.stream_customer_changes),
    "facts": (schemas.TRANSACTION_CHANGES, changes.stream_transaction_facts),
    "replica": (schemas.TRANSACTION_CHANGES, changes.stream_transaction_replica),
    "live-risk": (schemas.RAW_TRANSACTIONS, scoring.stream_live_risk),
    "fraud-alerts": (schemas.RAW_TRANSACTIONS, scoring.stream_fraud_alerts),
    "velocity-alerts": (schemas.TRANSACTION_CHANGES, aggregates.stream_velocity_alerts),
    "daily-totals": (schemas.RAW_TRANSACTIONS, aggregates.stream_daily_totals),
    "customer-quality": (schemas.CUSTOMER_CHANGES, aggregates.stream_customer_quality),
    "query-health": (schemas.QUERY_HISTORY, aggregates.stream_query_health),
}
# Schema of each feed, keyed by the subdirectory from which multi-feed commands read its Parquet files.
FEED_SCHEMAS = {
    "customer_changes": schemas.CUSTOMER_CHANGES,
    "transaction_changes": schemas.TRANSACTION_CHANGES,
    "transactions": schemas.RAW_TRANSACTIONS,
    "scores": schemas.CREDIT_SCORES,
}


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on the input tables, or read a warehouse table or view."""
    table_readers = _get_table_readers(spark, options)
    if options.name not in table_readers:
        raise SystemExit(f"Choose one of: {', '.join(table_readers)}")
    _write_or_show(table_readers[options.name](), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL statement. Anything that `query` can read is available as a temporary view."""
    table_readers = _get_table_readers(spark, options)
    for name in table_readers.keys() & set(
        re.findall(r"\w+", options.statement.lower())
    ):
        table_readers[name]().createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.statement), options)


def import_tables(spark: SparkSession, options: Namespace) -> None:
    """Initialise the raw layer and the account master from a directory of input tables."""
    import_inputs(
        Warehouse(spark, options.warehouse), BankInputs(spark, options.folder)
    )


def load_files(spark: SparkSession, options: Namespace) -> None:
    """Load a feed's new CSV files into the raw layer."""
    load_landed_files(
        Warehouse(spark, options.warehouse), options.feed, options.folder, options.as_of
    )


def stage(spark: SparkSession, options: Namespace) -> None:
    """Load raw customers into the staging table, keeping those already staged. Run this before streaming changes."""
    warehouse, sources = _open_warehouse(spark, options)
    print("Customers staged:", store_staging(warehouse, sources.staged_customers))


def cluster(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the clustered table with the raw transactions. Run this before streaming alerts."""
    warehouse, sources = _open_warehouse(spark, options)
    print(
        "Rows clustered:",
        cluster_transactions(warehouse, sources.transactions, options.as_of),
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in a directory."""
    warehouse, (schema, job) = (
        Warehouse(spark, options.warehouse),
        STREAMS[options.name],
    )

    def load_customers() -> DataFrame:
        if not options.data:
            return scoring.stored_live_risk_customers(warehouse, options.as_of)
        _, sources = _open_warehouse(spark, options)
        return select_live_risk_customers(
            sources.staged_customers, sources.credit_scores
        )

    job_kwargs = _get_trigger_kwargs(options)
    if job is changes.stream_transaction_facts:
        job_kwargs["dimensions"] = lambda: marts.read_current_dimensions(
            warehouse, _open_warehouse(spark, options)[1].accounts
        )
    if job is scoring.stream_live_risk:
        job_kwargs["customers"] = load_customers
    job(
        read_feed_stream(spark, options.folder, schema),
        warehouse=warehouse,
        **job_kwargs,
    ).awaitTermination()


def sync_live_risk(spark: SparkSession, options: Namespace) -> None:
    """Ingest the feeds in the customer_changes, scores and transactions subdirectories, and keep live risk in sync."""
    feed_names = ("customer_changes", "scores", "transactions")
    feeds = (
        read_feed_stream(spark, f"{options.folder}/{name}", FEED_SCHEMAS[name])
        for name in feed_names
    )
    warehouse = Warehouse(spark, options.warehouse)
    scoring.stream_live_risk_sources(
        *feeds, warehouse, **_get_trigger_kwargs(options)
    ).awaitTermination()


def run_all(spark: SparkSession, options: Namespace) -> None:
    """Load landed files, populate every layer, drain the feeds, archive, publish and print control totals."""
    warehouse = Warehouse(spark, options.warehouse)
    feed_names = ("customer_changes", "transaction_changes", "transactions")
    feeds = (
        whole_run.folder_feed(spark, options.feeds, name, FEED_SCHEMAS[name])
        for name in feed_names
    )
    whole_run.load_landing_area(warehouse, options.landing, options.as_of)
    whole_run.run_warehouse(
        warehouse,
        whole_run.Feeds(*feeds, datetime.max),
        options.as_of,
        options.high_risk_above,
    )
    whole_run.control_totals(warehouse, options.as_of).show(truncate=False)


def bootstrap(spark: SparkSession, options: Namespace) -> None:
    """Build the star schema from the full history."""
    marts.bootstrap_marts(
        *_open_warehouse(spark, options), options.as_of, options.high_risk_above
    ).show()


def run_day(spark: SparkSession, options: Namespace) -> None:
    """Load and validate one day of data. Exit with an error if any step fails."""
    report_df = daily.run_daily_etl(
        *_open_warehouse(spark, options),
        options.day,
        options.as_of,
        options.high_risk_above,
    )
    report_df.show(truncate=80)
    if not report_df.filter(report_df["status"] == daily.FAILED).isEmpty():
        raise SystemExit("At least one step failed")


def nightly(spark: SparkSession, options: Namespace) -> None:
    """Load the previous day's data, resuming after the last completed task."""
    tasks = daily.run_nightly_chain(
        *_open_warehouse(spark, options), options.as_of, options.high_risk_above
    )
    print("Tasks run:", ", ".join(tasks) or "none")


def catch_up(spark: SparkSession, options: Namespace) -> None:
    """Backfill late-arriving transactions received since a given time, and recompute the affected daily summaries."""
    affected_days = marts.backfill_late_arrivals(
        *_open_warehouse(spark, options),
        options.since,
        options.as_of,
        options.high_risk_above,
    )
    print("Days redone:", len(affected_days))


def archive(spark: SparkSession, options: Namespace) -> None:
    """Migrate a date range into the archive."""
    print(
        "Rows migrated:",
        marts.archive_days(
            *_open_warehouse(spark, options), options.start, options.end, options.as_of
        ),
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish masked customer tables for each role and, if entitlements are given, the rows each reader may access."""
    warehouse = Warehouse(spark, options.warehouse)
    sources = marts.MartSources.from_warehouse(warehouse, options.as_of)
    staged_df = sources.staged_customers
    publishing.publish_masked_customers(
        warehouse, warehouse.raw_customers.read(), staged_df
    )
    if options.entitlements:
        entitlements_df = spark.read.schema(schemas.READER_ENTITLEMENTS).parquet(
            options.entitlements
        )
        publishing.publish_entitled_rows(
            warehouse, staged_df, sources.transactions, entitlements_df, options.as_of
        )


def repair(spark: SparkSession, options: Namespace) -> None:
    """Repair corrupt history in the customer dimension, and remap the surrogate keys in facts and summaries."""
    warehouse = Warehouse(spark, options.warehouse)
    repairs.repair_customer_dimension(warehouse, options.as_of).show(truncate=False)
    print("Facts moved to a surviving version:", repairs.remap_replaced_keys(warehouse))
    print(
        "Facts rekeyed: {}, still unknown: {}".format(
            *repairs.rekey_late_customers(warehouse)
        )
    )


def _get_table_readers(
    spark: SparkSession, options: Namespace
) -> dict[str, Callable[[], DataFrame]]:
    if options.data:
        query_kwargs = {"as_of": options.as_of, "quota": options.quota}
        return {
            name: partial(run_query, name, spark, options.data, **query_kwargs)
            for name in QUERIES
        }
    warehouse = Warehouse(spark, options.warehouse)
    view_readers = {
        name: partial(view, warehouse, options.as_of) for name, view in VIEWS.items()
    }
    return {
        name: table.read for name, table in warehouse.written_tables().items()
    } | view_readers


def _get_trigger_kwargs(options: Namespace) -> dict:
    return {"trigger": options.trigger} if options.trigger else {}


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _open_warehouse(
    spark: SparkSession, options: Namespace
) -> tuple[Warehouse, marts.MartSources]:
    warehouse = Warehouse(spark, options.warehouse)
    if options.data:
        return warehouse, Snapshot(spark, options.data, options.as_of).mart_sources
    return warehouse, marts.MartSources.from_warehouse(warehouse, options.as_of)


def _build_parser() -> ArgumentParser:
    (
        query_flags,
        warehouse_flags,
        data_flags,
        trigger_flags,
        risk_flags,
        publish_flags,
    ) = (ArgumentParser(add_help=False) for _ in range(6))
    source_group = query_flags.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of input tables")
    source_group.add_argument("--warehouse", help="root folder of the stored tables")
    query_flags.add_argument(
        "--quota",
        type=int,
        default=MONTHLY_CREDIT_QUOTA,
        help="the warehouses' credits a month",
    )
    query_flags.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show the first rows)",
    )
    warehouse_flags.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    data_flags.add_argument(
        "--data", help="folder of input tables (default: the warehouse's own)"
    )
    trigger_flags.add_argument(
        "--trigger", help=f"an interval such as '5 minutes', or '{UNTIL_DRAINED}'"
    )
    high_risk_help = "summaries count facts above this risk score, which runs from 5 to 27 (default: %(default)s)"
    risk_flags.add_argument(
        "--high-risk-above", type=int, default=HIGH_PROFILE_RISK, help=high_risk_help
    )
    publish_flags.add_argument(
        "--entitlements", help="Parquet table of the readers' roles and regions"
    )

    parser = ArgumentParser(prog="tellerline")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str,
        job: Callable,
        parents: list[ArgumentParser],
        /,
        **positional_args: dict,
    ) -> None:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="default: now",
        )
        for arg_name, arg_kwargs in positional_args.items():
            subparser.add_argument(arg_name, **arg_kwargs)

    date_arg = {"type": date.fromisoformat}
    add_command("query", query, [query_flags], name={})
    add_command("sql", sql, [query_flags], statement={})
    add_command(
        "import",
        import_tables,
        [warehouse_flags],
        folder={"help": "folder of input tables"},
    )
    add_command(
        "load-files",
        load_files,
        [warehouse_flags],
        feed={"choices": FEEDS},
        folder={"help": "landing folder"},
    )
    add_command("stage", stage, [warehouse_flags, data_flags])
    add_command("cluster", cluster, [warehouse_flags, data_flags])
    add_command("bootstrap", bootstrap, [warehouse_flags, data_flags, risk_flags])
    add_command(
        "stream",
        stream,
        [warehouse_flags, data_flags, trigger_flags],
        name={"choices": STREAMS},
        folder={"help": "watched folder"},
    )
    add_command(
        "sync-live-risk",
        sync_live_risk,
        [warehouse_flags, trigger_flags],
        folder={"help": "folder of watched folders"},
    )
    add_command(
        "daily", run_day, [warehouse_flags, data_flags, risk_flags], day=date_arg
    )
    add_command("nightly", nightly, [warehouse_flags, data_flags, risk_flags])
    add_command(
        "catch-up",
        catch_up,
        [warehouse_flags, data_flags, risk_flags],
        since={"type": datetime.fromisoformat},
    )
    add_command(
        "archive", archive, [warehouse_flags, data_flags], start=date_arg, end=date_arg
    )
    add_command("publish", publish, [warehouse_flags, publish_flags])
    add_command("repair", repair, [warehouse_flags])
    landing_arg = {"help": "folder with a subfolder per CSV feed"}
    feeds_arg = {"help": "folder with a subfolder per stream"}
    add_command(
        "run-all",
        run_all,
        [warehouse_flags, risk_flags],
        landing=landing_arg,
        feeds=feeds_arg,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, reusing the active SparkSession if there is one."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query_fn in QUERIES.items():
            print(f"{name:30}{query_fn.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tellerline").setLevel(logging.INFO)
    options.job(SparkSession.getActiveSession() or build_session(), options)
