"""Queries on credit bureau scores and credit events."""

from pyspark.sql import DataFrame, SparkSession

from tellerline.operators import credit
from tellerline.queries.snapshot import Snapshot


def current_credit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current bureau score, as used by the customer dimension and both risk models."""
    return credit.get_current_scores(Snapshot(spark, data_dir).credit_scores)


def credit_score_banding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every score with the bank's risk category, and count mismatches with the bureaus' own categories."""
    snapshot = Snapshot(spark, data_dir)
    banded_table = snapshot.warehouse.banded_scores
    banded_table.replace(credit.band_credit_scores(snapshot.credit_scores))
    return credit.compute_band_agreement(banded_table.read())


def credit_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row profile of the score table: coverage, date range, distribution and categories."""
    return credit.credit_insights(Snapshot(spark, data_dir).credit_scores)


def credit_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the customer's bureau score before and after each credit event."""
    snapshot = Snapshot(spark, data_dir)
    return credit.compute_credit_event_impact(
        snapshot.credit_events, snapshot.credit_scores
    )
