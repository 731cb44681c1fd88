"""DuckDB reference SQL for the monitoring queries."""

from tellerline.queries.customers_sql import CUSTOMER_CHANGE_MERGE, CUSTOMER_STAGING
from tellerline.queries.fraud_sql import TRANSACTION_ANOMALIES
from tellerline.queries.risk_sql import CUSTOMER_RISK_PROFILE
from tellerline.queries.snapshot_sql import NOW, rounded_ratio_sql

_VALID_COUNT = "count(*) FILTER (data_quality_flag = 'VALID')"


def _started_within_sql(interval: str) -> str:
    return f"start_time BETWEEN {NOW} - INTERVAL {interval} AND {NOW}"


def _mean_execution_time_sql(unit_ms: int) -> str:
    return rounded_ratio_sql(
        "sum(execution_time)", f"{unit_ms} * count(execution_time)", "DECIMAL(25, 2)"
    )


OPERATIONAL_DASHBOARD = f"""
WITH indicators(metric_category, metric_name, metric_value, unit, total_records, last_updated) AS (
    FROM ({CUSTOMER_STAGING})
    SELECT 'Data Quality', 'Customer Data Quality %', {rounded_ratio_sql(f"100 * {_VALID_COUNT}", "count(*)", "DECIMAL(25, 2)")},
           '%', count(*), {NOW}
    UNION ALL
    FROM query_history
    SELECT 'ETL Performance', 'Average ETL Runtime (min)', {_mean_execution_time_sql(60_000)}, 'minutes', count(*), max(start_time)
    WHERE {_started_within_sql("7 DAY")} AND contains(query_text, 'PROCESS_CUSTOMER_DATA')
    UNION ALL
    FROM query_history
    SELECT 'System Performance', 'Average Query Time (sec)', {_mean_execution_time_sql(1000)}, 'seconds', count(*), max(start_time)
    WHERE {_started_within_sql("1 DAY")} AND warehouse_name IS NOT NULL
    UNION ALL
    FROM warehouse_metering
    SELECT 'Cost Management', 'Daily Credits Used', round(sum(credits_used), 2)::DECIMAL(25, 2), 'credits',
           count(DISTINCT warehouse_name), max(start_time)
    WHERE {_started_within_sql("1 DAY")}
    UNION ALL
    FROM ({CUSTOMER_RISK_PROFILE})
    SELECT 'Business Metrics', 'High Risk Customers', count(*) FILTER (final_risk_category IN ('HIGH', 'VERY_HIGH')),
           'count', count(*), {NOW}
    UNION ALL
    FROM ({TRANSACTION_ANOMALIES})
    SELECT 'Security', 'Fraud Alerts (24h)', count(*), 'alerts', count(DISTINCT customer_id), {NOW}
    WHERE fraud_risk_level IN ('HIGH_RISK', 'MEDIUM_RISK')
)
FROM indicators
"""

PLATFORM_HEALTH = f"""
WITH loads AS (
    SELECT max(loaded_at) AS last_data_load
    FROM (FROM customer_profiles UNION ALL BY NAME FROM customer_changes WHERE action = 'INSERT')
), quality AS (
    SELECT count(*) AS total_customer_records, 100 * {_VALID_COUNT} >= 95 * nullif(count(*), 0) AS clean
    FROM ({CUSTOMER_CHANGE_MERGE})
), speed AS (
    SELECT count(*) AS queries_last_hour, {_mean_execution_time_sql(1000)} AS avg_query_time_seconds,
           avg(execution_time) <= 30000 AS fast
    FROM query_history WHERE {_started_within_sql("1 HOUR")} AND warehouse_name IS NOT NULL
)
SELECT if(last_data_load >= {NOW} - INTERVAL 2 HOUR, 'HEALTHY', 'STALE') AS data_freshness_status,
       if(clean, 'HEALTHY', 'DEGRADED') AS data_quality_status, if(fast, 'HEALTHY', 'SLOW') AS query_performance_status,
       CASE WHEN data_freshness_status = 'HEALTHY' AND clean AND fast THEN 'HEALTHY'
            WHEN data_freshness_status = 'STALE' OR data_quality_status = 'DEGRADED' THEN 'DEGRADED'
            ELSE 'WARNING' END AS overall_platform_health,
       total_customer_records, last_data_load, avg_query_time_seconds, queries_last_hour, {NOW} AS health_check_time
FROM loads POSITIONAL JOIN quality POSITIONAL JOIN speed
"""

PERFORMANCE_METRICS = f"""
SELECT query_id, row_number() OVER (ORDER BY execution_time DESC NULLS LAST, query_id) AS slowness_rank,
       * EXCLUDE (query_id)
FROM query_history WHERE {_started_within_sql("7 DAY")} AND warehouse_name IS NOT NULL
"""

WAREHOUSE_COST_BY_USER = """
WITH slots AS (
    SELECT warehouse_name, date_trunc('hour', start_time) AS hour, coalesce(sum(credits_used), 0)::DOUBLE AS credits
    FROM warehouse_metering GROUP BY ALL
), shares AS (
    SELECT warehouse_name, user_name, execution_time,
           credits * coalesce(execution_time / sum(execution_time) OVER (PARTITION BY warehouse_name, hour), 1) AS share
    FROM slots
    LEFT JOIN (SELECT *, date_trunc('hour', start_time) AS hour FROM query_history WHERE execution_time > 0)
        USING (warehouse_name, hour)
)
SELECT warehouse_name, coalesce(user_name, 'UNATTRIBUTED') AS user_name, count(execution_time) AS query_count,
       coalesce(sum(execution_time), 0)::BIGINT AS execution_time, sum(share) AS credits
FROM shares GROUP BY 1, 2
"""

CREDIT_QUOTA_USAGE = """
WITH metered AS (SELECT start_time::DATE AS usage_date, sum(credits_used) AS used FROM warehouse_metering GROUP BY 1),
asked AS (
    SELECT start_time::DATE AS usage_date, count(*) AS n FROM query_history WHERE warehouse_name IS NOT NULL GROUP BY 1
)
SELECT usage_date, coalesce(n, 0) AS query_count, coalesce(used, 0)::DECIMAL(28, 6) AS credits,
       sum(credits) OVER (PARTITION BY last_day(usage_date) ORDER BY usage_date) AS month_to_date_credits,
       CASE WHEN month_to_date_credits >= 100 THEN 'SUSPEND_IMMEDIATE' WHEN month_to_date_credits >= 90 THEN 'SUSPEND'
            WHEN month_to_date_credits >= 75 THEN 'NOTIFY' ELSE 'NONE' END AS quota_action
FROM metered FULL JOIN asked USING (usage_date)
"""

WAREHOUSE_UTILIZATION = f"""
WITH runs AS (
    SELECT warehouse_name, start_time, start_time + to_milliseconds(execution_time) AS end_time,
           end_time + INTERVAL 300 SECOND AS sleep_time
    FROM query_history WHERE warehouse_name IS NOT NULL AND execution_time > 0
), by_hour AS (
    SELECT *, unnest(range(date_trunc('hour', start_time), least(sleep_time, {NOW}), INTERVAL 1 HOUR)) AS hour_start
    FROM runs
), clipped AS (
    SELECT warehouse_name, hour_start, epoch_us(greatest(start_time, hour_start)) AS begins,
           greatest(begins, epoch_us(least(end_time, hour_start + INTERVAL 1 HOUR))) AS ends,
           epoch_us(least(sleep_time, hour_start + INTERVAL 1 HOUR)) AS sleeps
    FROM by_hour
), ordered AS (
    SELECT *, greatest(ends - greatest(begins, max(ends) OVER earlier), 0) AS newly_busy,
           greatest(sleeps - greatest(begins, max(sleeps) OVER earlier), 0) AS newly_awake,
           (SELECT count(*) FROM clipped other
            WHERE (other.warehouse_name, other.hour_start) = (own.warehouse_name, own.hour_start)
                AND other.begins <= own.begins AND own.begins < other.ends) AS at_once
    FROM clipped own
    WINDOW earlier AS (
        PARTITION BY warehouse_name, hour_start ORDER BY begins ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), hours AS (
    SELECT warehouse_name, hour_start, count(*) FILTER (begins < ends) AS n, max(at_once) AS peak,
           sum(ends - begins) / 1e6 AS total, sum(newly_busy) / 1e6 AS busy, sum(newly_awake) / 1e6 AS awake
    FROM ordered GROUP BY ALL
), metered AS (
    SELECT warehouse_name, date_trunc('hour', start_time) AS hour_start, sum(credits_used)::DECIMAL(28, 6) AS credits
    FROM warehouse_metering WHERE start_time < {NOW} GROUP BY ALL
)
SELECT warehouse_name, hour_start, coalesce(n, 0) AS running_queries, coalesce(peak, 0) AS peak_concurrency,
       coalesce(total, 0) AS query_seconds, coalesce(busy, 0) AS busy_seconds, coalesce(awake, 0) AS awake_seconds,
       100 * busy / awake AS utilization_pct, credits
FROM hours FULL JOIN metered USING (warehouse_name, hour_start)
"""
