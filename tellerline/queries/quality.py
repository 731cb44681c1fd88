"""Data quality queries: flags, completeness, integrity checks and reconciliation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tellerline.operators import quality
from tellerline.operators.summaries import late_arrivals
from tellerline.queries.snapshot import SNAPSHOT_TIME, Snapshot


def data_quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count staged customers by data quality flag."""
    return quality.data_quality_report(Snapshot(spark, data_dir, as_of).staged)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in each column of the three raw tables."""
    snapshot = Snapshot(spark, data_dir)
    raw_tables = {
        "bank_transactions": snapshot.transactions,
        "customer_profiles": snapshot.customers,
        "credit_scores": snapshot.credit_scores,
    }
    return quality.column_completeness(raw_tables)


def marts_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four integrity checks on the customer dimension and the facts that reference it."""
    snapshot = Snapshot(spark, data_dir)
    return quality.validate_marts(
        snapshot.customer_versions, snapshot.facts_by_customer_key()
    )


def dimension_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with an invalid SCD Type 2 history and the issues found."""
    return quality.audit_history(Snapshot(spark, data_dir).customer_versions)


def transaction_reconciliation(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Reconcile daily counts and totals between the raw layer and the facts, optionally for a single day."""
    snapshot = Snapshot(spark, data_dir)
    return quality.reconcile_transactions(snapshot.transactions, snapshot.facts(), day)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days with transactions that missed the nightly load, so their facts and summaries can be backfilled."""
    return late_arrivals(Snapshot(spark, data_dir).facts("loaded_at"))
