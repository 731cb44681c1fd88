"""Business reporting queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tellerline.functions.clock import in_date_range
from tellerline.operators import reports, trends
from tellerline.operators.facts import (
    Dimensions,
    derive_transaction_measures,
    split_accepted_and_rejected,
)
from tellerline.operators.fixed_dimensions import build_date_dimension
from tellerline.queries.snapshot import SNAPSHOT_TIME, Snapshot


def customer_insights(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each profiled customer with display labels for risk, usage, credit and activity."""
    return reports.customer_insights(
        Snapshot(spark, data_dir, as_of).risk_profile, as_of
    )


def fraud_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the past week's anomalies for investigators, with a masked customer ID and a primary alert reason."""
    return reports.fraud_dashboard(Snapshot(spark, data_dir, as_of).anomalies, as_of)


def summary_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return counts of valid customers, transactions, high-risk customers and anomalies."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return reports.summary_report(
        snapshot.staged,
        snapshot.transactions,
        snapshot.risk_profile,
        snapshot.anomalies,
    )


def fiscal_star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction volumes by fiscal period, region, merchant group and channel type, with subtotals."""
    snapshot = Snapshot(spark, data_dir)
    accepted_df, _ = split_accepted_and_rejected(snapshot.transactions)
    dimensions = Dimensions.around(snapshot.customer_versions)
    return reports.fiscal_rollup(
        derive_transaction_measures(accepted_df),
        dimensions,
        build_date_dimension(spark),
    )


def high_risk_merchant_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top 100 customers per risk category by spend at high-risk merchants over the past year."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return reports.high_risk_merchant_exposure(
        snapshot.facts("merchant_category"), snapshot.risk_profile, as_of
    )


def transaction_trends(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute monthly volume, mean, median and distinct customers by transaction type and merchant category."""
    return trends.transaction_trends(
        _archive_through_yesterday(Snapshot(spark, data_dir, as_of)), as_of
    )


def transaction_trends_approx(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute monthly trends using an approximate median and distinct count."""
    return trends.approximate_trends(
        _archive_through_yesterday(Snapshot(spark, data_dir, as_of)), as_of
    )


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily distinct-count sketches and use them to estimate daily, weekly and monthly active customers."""
    snapshot = Snapshot(spark, data_dir)
    sketch_table = snapshot.warehouse.activity_sketches
    sketch_table.replace(trends.daily_activity_sketches(snapshot.transactions))
    return trends.active_customers(sketch_table.read())


def _archive_through_yesterday(snapshot: Snapshot) -> DataFrame:
    """Return the transactions an up-to-date archive would hold for the trend period, through the end of yesterday."""
    start_date = date(snapshot.as_of.year - trends.TREND_YEARS, 1, 1)
    return trends.with_archive_period(
        snapshot.transactions.filter(
            in_date_range("transaction_date", start_date, snapshot.yesterday)
        )
    )
