"""Platform health, performance and cost metrics derived from the query log, credit metering and loaded data."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    isnull,
    lit,
    percentile_approx,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tellerline.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    in_time_range,
    hour_start,
    timestamp_literal,
)
from tellerline.functions.rules import at_least, first_matching_label
from tellerline.functions.statistics import percentage, rounded_ratio
from tellerline.operators.fraud import is_suspicious
from tellerline.operators.numbering import add_row_numbers
from tellerline.operators.reshaping import (
    drop_null_rows,
    combine_single_row_results,
    union_by_name,
)
from tellerline.operators.skew import skew_aware_join
from tellerline.operators.staging import (
    QUALITY_RULES,
    VALID,
    flag_customer_quality,
    filter_inserted_rows,
    is_valid,
)
from tellerline.schemas import MONEY_TOTAL

HEALTHY = "HEALTHY"
DEGRADED = "DEGRADED"
STALE = "STALE"
SLOW = "SLOW"
WARNING = "WARNING"
# Platform health thresholds.
MIN_VALID_PERCENT = 95
MAX_MEAN_QUERY_MS = 30_000
MAX_DATA_AGE = timedelta(hours=2)

# Substring that identifies customer load runs in the query log.
CUSTOMER_LOAD_MARKER = "PROCESS_CUSTOMER_DATA"
UNATTRIBUTED = "UNATTRIBUTED"
# Monthly credit quota shared by all warehouses, and the action triggered at each usage percentage.
MONTHLY_CREDIT_QUOTA = 100
QUOTA_ACTIONS = {100: "SUSPEND_IMMEDIATE", 90: "SUSPEND", 75: "NOTIFY"}
LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 2_000


def filter_warehouse_queries(
    query_log: DataFrame, as_of: datetime, lookback: timedelta
) -> DataFrame:
    """Return the queries within the `lookback` period that used warehouse compute."""
    return drop_null_rows(query_log, "warehouse_name").filter(
        in_time_range("start_time", as_of - lookback, as_of)
    )


def performance_metrics(query_log: DataFrame, as_of: datetime) -> DataFrame:
    """Rank the last seven days of warehouse queries by execution time, with `slowness_rank` 1 for the slowest."""
    sort_order = [desc_nulls_last("execution_time"), "query_id"]
    ranked_df = add_row_numbers(
        filter_warehouse_queries(query_log, as_of, WEEK), "slowness_rank", sort_order
    )
    return ranked_df.select(
        "query_id",
        "slowness_rank",
        *(name for name in query_log.columns if name != "query_id"),
    )


def query_latency(query_log: DataFrame) -> DataFrame:
    """Compute approximate median and tail latencies per warehouse and day."""
    quantiles = percentile_approx(
        "execution_time", list(LATENCY_QUANTILES.values()), LATENCY_ACCURACY
    )
    timed_queries = drop_null_rows(query_log, "warehouse_name", "execution_time")
    return timed_queries.groupBy(
        "warehouse_name", to_date("start_time").alias("query_date")
    ).agg(
        count("*").alias("query_count"),
        *(
            quantiles[index].cast("double").alias(name)
            for index, name in enumerate(LATENCY_QUANTILES)
        ),
        F.max("execution_time").alias("max_ms"),
    )


def hourly_query_health(query_log: DataFrame) -> DataFrame:
    """Aggregate query performance per warehouse and clock hour. Supports batch and streaming input."""
    mean_ms = try_divide(_total_execution_ms().cast("double"), count("execution_time"))
    grouped = drop_null_rows(query_log, "warehouse_name").groupBy(
        "warehouse_name", hour_start("start_time").alias("hour_start")
    )
    return grouped.agg(
        count("*").alias("query_count"),
        (mean_ms / 1000).alias("avg_query_seconds"),
        (F.max("execution_time") / 1000).alias("max_query_seconds"),
        _speed_status_expr().alias("performance_status"),
    )


def hourly_customer_quality(changes: DataFrame, as_of: datetime | None) -> DataFrame:
    """Count incoming customer records by quality flag per clock hour of ingestion. Supports batch and streaming input."""
    flagged_df = flag_customer_quality(filter_inserted_rows(changes), as_of)
    quality_flag = col("data_quality_flag")
    return flagged_df.groupBy(hour_start("loaded_at").alias("hour_start")).agg(
        count("*").alias("record_count"),
        *(
            count_if(quality_flag == name).alias(f"{name.lower()}_count")
            for name in (VALID, *QUALITY_RULES)
        ),
        _quality_status_expr().alias("quality_status"),
    )


def cost_by_user(query_log: DataFrame, metering: DataFrame) -> DataFrame:
    """Allocate each warehouse's hourly credits to users in proportion to execution time. Idle hours are UNATTRIBUTED."""
    join_keys = ["warehouse_name", "hour"]
    hourly_credits = (
        metering.withColumn("hour", hour_start("start_time"))
        .groupBy(*join_keys)
        .agg(zeroifnull(F.sum("credits_used")).cast("double").alias("slot_credits"))
    )
    user_usage = (
        query_log.filter(col("execution_time") > 0)
        .withColumn("hour", hour_start("start_time"))
        .groupBy(*join_keys, "user_name")
        .agg(
            count("*").alias("query_count"),
            F.sum("execution_time").alias("execution_time"),
        )
    )
    hourly_totals = hourly_credits.join(
        user_usage.groupBy(*join_keys).agg(F.sum("execution_time").alias("slot_time")),
        join_keys,
        "left",
    )
    usage_share = coalesce(col("execution_time") / col("slot_time"), lit(1.0))
    return (
        union_by_name(
            skew_aware_join(user_usage, hourly_totals, join_keys, "inner"),
            hourly_totals.filter(isnull("slot_time")),
        )
        .groupBy(
            "warehouse_name",
            coalesce("user_name", lit(UNATTRIBUTED)).alias("user_name"),
        )
        .agg(
            zeroifnull(F.sum("query_count")).alias("query_count"),
            zeroifnull(F.sum("execution_time")).alias("execution_time"),
            F.sum(col("slot_credits") * usage_share).alias("credits"),
        )
    )


def credit_quota_usage(
    query_log: DataFrame, metering: DataFrame, quota: int = MONTHLY_CREDIT_QUOTA
) -> DataFrame:
    """Return daily warehouse query counts and credits, with month-to-date credits and the resulting quota action."""
    usage_date = col("usage_date")
    queries = drop_null_rows(query_log, "warehouse_name").select(
        "start_time", "query_id"
    )
    daily_usage = (
        union_by_name(queries, metering)
        .groupBy(to_date("start_time").alias("usage_date"))
        .agg(
            count("query_id").alias("query_count"),
            zeroifnull(F.sum("credits_used")).alias("credits"),
        )
    )
    month_to_date_window = Window.partitionBy(trunc(usage_date, "month")).orderBy(
        usage_date
    )
    cumulative_usage = daily_usage.withColumn(
        "month_to_date_credits", F.sum("credits").over(month_to_date_window)
    )
    percent_used = col("month_to_date_credits") * 100 / quota
    return cumulative_usage.withColumn(
        "quota_action", at_least(percent_used, QUOTA_ACTIONS, "NONE")
    )


def operational_dashboard(
    staged_customers: DataFrame,
    query_log: DataFrame,
    metering: DataFrame,
    risk_profile: DataFrame,
    anomalies: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return six operational metrics, one per row. Despite its name, "Fraud Alerts (24h)" counts the whole week's alerts."""
    row_count = count("*")
    latest_start = F.max("start_time")
    now = timestamp_literal(as_of)

    def build_metric(
        df: DataFrame,
        labels: tuple,
        value: Column,
        total_records: Column,
        last_updated: Column,
    ) -> DataFrame:
        category, name, unit = labels
        return df.agg(
            lit(category).alias("metric_category"),
            lit(name).alias("metric_name"),
            value.cast(MONEY_TOTAL).alias("metric_value"),
            lit(unit).alias("unit"),
            total_records.alias("total_records"),
            last_updated.alias("last_updated"),
        )

    is_customer_load = col("query_text").contains(CUSTOMER_LOAD_MARKER)
    return union_by_name(
        build_metric(
            staged_customers,
            ("Data Quality", "Customer Data Quality %", "%"),
            value=percentage(count_if(is_valid()), row_count),
            total_records=row_count,
            last_updated=now,
        ),
        build_metric(
            query_log.filter(
                in_time_range("start_time", as_of - WEEK, as_of) & is_customer_load
            ),
            ("ETL Performance", "Average ETL Runtime (min)", "minutes"),
            value=_mean_execution_time(timedelta(minutes=1)),
            total_records=row_count,
            last_updated=latest_start,
        ),
        build_metric(
            filter_warehouse_queries(query_log, as_of, DAY),
            ("System Performance", "Average Query Time (sec)", "seconds"),
            value=_mean_execution_time(timedelta(seconds=1)),
            total_records=row_count,
            last_updated=latest_start,
        ),
        build_metric(
            metering.filter(in_time_range("start_time", as_of - DAY, as_of)),
            ("Cost Management", "Daily Credits Used", "credits"),
            value=F.sum("credits_used"),
            total_records=count_distinct("warehouse_name"),
            last_updated=latest_start,
        ),
        build_metric(
            risk_profile,
            ("Business Metrics", "High Risk Customers", "count"),
            value=count_if(col("final_risk_category").isin("HIGH", "VERY_HIGH")),
            total_records=row_count,
            last_updated=now,
        ),
        build_metric(
            anomalies.filter(is_suspicious()),
            ("Security", "Fraud Alerts (24h)", "alerts"),
            value=row_count,
            total_records=count_distinct("customer_id"),
            last_updated=now,
        ),
    )


def platform_health(
    staged_customers: DataFrame, loads: DataFrame, query_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Derive overall health from `loads` freshness (by `loaded_at`), customer data quality and the last hour's query latency."""
    last_load = F.max("loaded_at")
    freshness_df = loads.agg(
        when(last_load >= timestamp_literal(as_of - MAX_DATA_AGE), HEALTHY)
        .otherwise(STALE)
        .alias("data_freshness_status"),
        last_load.alias("last_data_load"),
    )
    quality_df = staged_customers.agg(
        _quality_status_expr().alias("data_quality_status"),
        count("*").alias("total_customer_records"),
    )
    performance_df = filter_warehouse_queries(query_log, as_of, HOUR).agg(
        _speed_status_expr().alias("query_performance_status"),
        _mean_execution_time(timedelta(seconds=1)).alias("avg_query_time_seconds"),
        count("*").alias("queries_last_hour"),
    )
    status_conditions = {
        DEGRADED: (col("data_freshness_status") == STALE)
        | (col("data_quality_status") == DEGRADED),
        WARNING: col("query_performance_status") == SLOW,
    }
    return combine_single_row_results(freshness_df, quality_df, performance_df).select(
        "data_freshness_status",
        "data_quality_status",
        "query_performance_status",
        first_matching_label(status_conditions, HEALTHY).alias(
            "overall_platform_health"
        ),
        "total_customer_records",
        "last_data_load",
        "avg_query_time_seconds",
        "queries_last_hour",
        timestamp_literal(as_of).alias("health_check_time"),
    )


def _quality_status_expr() -> Column:
    row_count = count("*")
    return when(
        (row_count > 0) & (count_if(is_valid()) * 100 >= row_count * MIN_VALID_PERCENT),
        HEALTHY,
    ).otherwise(DEGRADED)


def _speed_status_expr() -> Column:
    return when(
        _total_execution_ms() <= count("execution_time") * MAX_MEAN_QUERY_MS, HEALTHY
    ).otherwise(SLOW)


def _mean_execution_time(unit: timedelta) -> Column:
    return rounded_ratio(
        _total_execution_ms(),
        count("execution_time") * (unit // timedelta(milliseconds=1)),
    ).cast(MONEY_TOTAL)


def _total_execution_ms() -> Column:
    return F.sum(col("execution_time").cast("decimal(19,0)"))
