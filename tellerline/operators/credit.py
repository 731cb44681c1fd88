"""Credit bureau scores: current score selection, banding, profiling, and credit event impact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    isnull,
    last,
    sort_array,
    struct,
    unix_date,
    when,
)

from tellerline.functions.customers import HIGHEST_SCORE, LOWEST_SCORE, score_band
from tellerline.functions.statistics import Moments
from tellerline.operators.percentiles import exact_percentile
from tellerline.operators.reshaping import (
    drop_null_rows,
    combine_single_row_results,
    union_by_name,
)
from tellerline.operators.skew import min_row_per_key, skew_aware_join

PRIMARY_BUREAU = "Equifax"
CURRENT_SCORE_TYPE = "Current"


def get_current_scores(scores: DataFrame, bureau: str = PRIMARY_BUREAU) -> DataFrame:
    """Return the bureau's latest Current score for each customer, as reported.

    The customer dimension and the risk models use this score. Ties are broken by the lowest score and then the
    lowest risk category, with nulls last.
    """
    sort_keys = {
        "undated": isnull("score_date"),
        "age": -unix_date("score_date"),
        "unscored": isnull("credit_score"),
        "credit_score": col("credit_score"),
        "unlabelled": isnull("risk_category"),
        "risk_category": col("risk_category"),
    }
    candidates = (
        _filter_by_bureau(scores, bureau)
        .filter(col("score_type") == CURRENT_SCORE_TYPE)
        .withColumns(sort_keys)
    )
    latest_scores = min_row_per_key(
        candidates, ["customer_id"], [*sort_keys, "score_date"]
    )
    return latest_scores.select(
        "customer_id", "credit_score", "score_date", "risk_category"
    )


def get_score_history(scores: DataFrame, bureau: str = PRIMARY_BUREAU) -> DataFrame:
    """Return the bureau's lowest score per customer and day, across both current and historical scores."""
    non_null_scores = drop_null_rows(
        _filter_by_bureau(scores, bureau), "score_date", "credit_score"
    )
    return non_null_scores.groupBy("customer_id", "score_date").agg(
        F.min("credit_score").alias("credit_score")
    )


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Keep the rows whose credit score is within the valid bureau range."""
    return scores.filter(col("credit_score").between(LOWEST_SCORE, HIGHEST_SCORE))


def band_credit_scores(scores: DataFrame) -> DataFrame:
    """Add `banded_category`, the bank's own risk category for the score."""
    return scores.withColumn("banded_category", score_band(col("credit_score")))


def compute_band_agreement(banded_scores: DataFrame) -> DataFrame:
    """Compare each bureau's reported risk categories with the bank's own categories."""
    grouped = banded_scores.groupBy(
        "bureau_name", col("risk_category").alias("sent_category"), "banded_category"
    )
    counts = grouped.agg(
        count("*").alias("record_count"),
        F.min("credit_score").alias("min_score"),
        F.max("credit_score").alias("max_score"),
    )
    return counts.withColumn(
        "agrees", col("sent_category").eqNullSafe(col("banded_category"))
    )


def credit_insights(scores: DataFrame) -> DataFrame:
    """Return a single-row summary of the score table's coverage and the distribution of its Current scores."""
    current_scores = scores.filter(col("score_type") == CURRENT_SCORE_TYPE).withColumn(
        "score", col("credit_score").cast("decimal(10,0)")
    )
    coverage = scores.agg(
        count("*").alias("total_records"),
        count_distinct("customer_id").alias("unique_customers"),
    )
    bureau_stats = (
        scores.groupBy("bureau_name")
        .agg(F.min("score_date").alias("first"), F.max("score_date").alias("last"))
        .agg(
            sort_array(collect_list("bureau_name")).alias("bureaus_covered"),
            F.min("first").alias("earliest_date"),
            F.max("last").alias("latest_date"),
        )
    )
    moments = Moments.of(col("score"))
    score_stats = current_scores.agg(
        moments.mean.alias("score_mean"),
        moments.stddev.alias("score_std"),
        F.min("credit_score").alias("score_min"),
        F.max("credit_score").alias("score_max"),
    )
    sorted_counts = sort_array(collect_list(struct("risk_category", "count")))
    category_stats = (
        drop_null_rows(current_scores, "risk_category")
        .groupBy("risk_category")
        .count()
        .agg(
            sorted_counts["risk_category"].alias("risk_categories"),
            sorted_counts["count"].alias("risk_category_counts"),
        )
    )
    median = exact_percentile(current_scores, [], "score", 50, "score_median")
    distribution_columns = [
        "score_mean",
        "score_median",
        "score_std",
        "score_min",
        "score_max",
    ]
    return combine_single_row_results(
        coverage, bureau_stats, score_stats, median, category_stats
    ).select(
        *coverage.columns,
        *bureau_stats.columns,
        *distribution_columns,
        *category_stats.columns
    )


def compute_credit_event_impact(
    events: DataFrame, scores: DataFrame, bureau: str = PRIMARY_BUREAU
) -> DataFrame:
    """For each distinct credit event, return the last score before its date and the first score on or after it.

    Events and scores are unioned into a timeline with one row per customer and day, avoiding a many-to-many join.
    """
    event_keys = ["customer_id", "event_type", "event_date"]
    distinct_events = (
        drop_null_rows(events, *event_keys)
        .groupBy(*event_keys)
        .agg(F.min("impact_score").alias("reported_impact"))
    )
    history = get_score_history(filter_valid_scores(scores), bureau).withColumnRenamed(
        "score_date", "event_date"
    )
    timeline = (
        union_by_name(history, distinct_events.select("customer_id", "event_date"))
        .groupBy("customer_id", "event_date")
        .agg(
            F.min("credit_score").alias("credit_score"),
            bool_or(isnull("credit_score")).alias("has_event"),
        )
    )

    dated_score = when(
        col("credit_score").isNotNull(), struct("event_date", "credit_score")
    )
    customer_window = Window.partitionBy("customer_id")
    before_window = customer_window.orderBy("event_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    on_or_after_window = customer_window.orderBy(desc("event_date")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    before, after = (
        last(dated_score, ignorenulls=True).over(window)
        for window in (before_window, on_or_after_window)
    )
    adjacent_scores = timeline.select(
        "customer_id",
        "event_date",
        "has_event",
        before["event_date"].alias("date_before"),
        before["credit_score"].alias("score_before"),
        after["event_date"].alias("date_after"),
        after["credit_score"].alias("score_after"),
    )
    joined = skew_aware_join(
        distinct_events,
        adjacent_scores.filter("has_event").drop("has_event"),
        ["customer_id", "event_date"],
    )
    return joined.withColumn("score_change", col("score_after") - col("score_before"))


def _filter_by_bureau(scores: DataFrame, bureau: str) -> DataFrame:
    return scores.filter(
        (col("bureau_name") == bureau) & col("customer_id").isNotNull()
    )
