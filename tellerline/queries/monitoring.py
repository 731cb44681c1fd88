"""Platform monitoring queries: health, performance and cost."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerline.operators import monitoring, utilization
from tellerline.operators.staging import filter_inserted_rows, merge_customer_changes
from tellerline.queries.snapshot import SNAPSHOT_TIME, Snapshot


def operational_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute six KPIs covering data quality, load time, query latency, cost, customer risk and fraud."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return monitoring.operational_dashboard(
        snapshot.staged,
        snapshot.query_history,
        snapshot.metering,
        snapshot.risk_profile,
        snapshot.anomalies,
        as_of,
    )


def platform_health(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Derive an overall health status from customer data freshness and quality and the last hour's query latency."""
    snapshot = Snapshot(spark, data_dir, as_of)
    merged_df = merge_customer_changes(
        snapshot.staged, snapshot.customer_changes, as_of
    )
    loads_df = snapshot.customers.unionByName(
        filter_inserted_rows(snapshot.customer_changes)
    )
    return monitoring.platform_health(
        merged_df, loads_df, snapshot.query_history, as_of
    )


def performance_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rank the last seven days of warehouse queries by duration, slowest first."""
    return monitoring.performance_metrics(
        Snapshot(spark, data_dir).query_history, as_of
    )


def query_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail query latency per warehouse and day."""
    return monitoring.query_latency(Snapshot(spark, data_dir).query_history)


def warehouse_cost_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each warehouse's metered credits to the users who ran queries on it."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.cost_by_user(snapshot.query_history, snapshot.metering)


def warehouse_utilization(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_TIME,
    suspend_seconds: int = 300,
) -> DataFrame:
    """Report query concurrency, busy and idle time, and metered credits per warehouse and hour."""
    snapshot = Snapshot(spark, data_dir)
    suspend_delay = timedelta(seconds=suspend_seconds)
    return utilization.warehouse_utilization(
        snapshot.query_history, snapshot.metering, as_of, suspend_delay
    )


def credit_quota_usage(
    spark: SparkSession, data_dir: str, quota: int = monitoring.MONTHLY_CREDIT_QUOTA
) -> DataFrame:
    """Report cumulative monthly credit quota usage, the days that trigger a warning or suspension, and their queries."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.credit_quota_usage(
        snapshot.query_history, snapshot.metering, quota
    )
