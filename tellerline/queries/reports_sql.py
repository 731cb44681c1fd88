"""DuckDB reference SQL for the business reporting queries."""

from tellerline.queries.customers_sql import CUSTOMER_STAGING, REGION
from tellerline.queries.dimensions_sql import (
    CHANNEL_LIST,
    DATE_DIMENSION,
    MERCHANT_LIST,
)
from tellerline.queries.facts_sql import FACTS
from tellerline.queries.fraud_sql import TRANSACTION_ANOMALIES
from tellerline.queries.risk_sql import CUSTOMER_RISK_PROFILE
from tellerline.queries.snapshot_sql import NOW, TODAY, rounded_ratio_sql

CUSTOMER_INSIGHTS = f"""
WITH means AS (
    SELECT customer_id, {rounded_ratio_sql("100 * sum(amount)", "100 * count(amount)", "DECIMAL(15, 2)")} AS mean
    FROM bank_transactions WHERE transaction_date BETWEEN {TODAY} - INTERVAL 12 MONTH AND {NOW} GROUP BY customer_id
), profiles AS (
    SELECT *, coalesce(total_transactions, 0) AS n, {TODAY} - last_transaction_date::DATE AS idle_days
    FROM ({CUSTOMER_RISK_PROFILE}) LEFT JOIN means USING (customer_id)
)
SELECT customer_id, first_name || ' ' || last_name AS customer_name, customer_age, customer_segment,
       customer_tenure_years, account_status, '🟢 Active' AS status_indicator, n AS total_transactions,
       coalesce(mean, 0) AS average_transaction, coalesce(recent_transactions, 0) AS recent_transactions,
       CASE final_risk_category WHEN 'LOW' THEN '🟢 Low Risk' WHEN 'MEDIUM' THEN '🟡 Medium Risk'
            WHEN 'HIGH' THEN '🟠 High Risk' WHEN 'VERY_HIGH' THEN '🔴 Very High Risk' END AS risk_level,
       composite_risk_score,
       CASE WHEN n > 50 THEN 'Heavy User' WHEN n > 20 THEN 'Regular User' WHEN n > 5 THEN 'Light User'
            ELSE 'Minimal User' END AS usage_category,
       CASE WHEN credit_score >= 800 THEN '⭐ Excellent (800+)' WHEN credit_score >= 750 THEN '🟢 Very Good (750-799)'
            WHEN credit_score >= 700 THEN '🟡 Good (700-749)' WHEN credit_score >= 650 THEN '🟠 Fair (650-699)'
            WHEN credit_score >= 600 THEN '🔴 Poor (600-649)' ELSE '❌ Very Poor (<600)' END AS credit_rating,
       if(customer_tenure_years > 0, {rounded_ratio_sql("n", "customer_tenure_years", "DECIMAL(15, 1)", places=1)}, 0)
           AS transactions_per_year,
       CASE WHEN idle_days <= 7 THEN '🟢 This Week' WHEN idle_days <= 30 THEN '🟡 This Month'
            WHEN idle_days <= 90 THEN '🟠 Last 3 Months' ELSE '🔴 Over 3 Months Ago' END AS last_activity,
       scored_at
FROM profiles
"""

FRAUD_DASHBOARD = f"""
SELECT {TODAY} AS alert_date, hour({NOW})::INT AS alert_hour, customer_id[:8] || '***' AS customer_id_masked,
       transaction_id, amount, merchant_category, channel,
       CASE fraud_risk_level WHEN 'HIGH_RISK' THEN '🔴 High Risk' WHEN 'MEDIUM_RISK' THEN '🟡 Medium Risk'
            WHEN 'LOW_RISK' THEN '🟠 Low Risk' END AS fraud_risk,
       composite_anomaly_score AS anomaly_score,
       CASE WHEN 'AMOUNT_OUTLIER' IN alert_flags THEN '💰 Unusual Amount'
            WHEN 'TIME_ANOMALY' IN alert_flags THEN '⏰ Unusual Time'
            WHEN 'VELOCITY_ALERT' IN alert_flags THEN '⚡ High Frequency'
            WHEN 'LARGE_TRANSACTION' IN alert_flags THEN '📈 Large Transaction'
            ELSE 'Multiple Factors' END AS primary_alert_reason,
       transactions_last_hour, amount_last_24h, {NOW} AS alert_time
FROM ({TRANSACTION_ANOMALIES})
"""

SUMMARY_REPORT = f"""
FROM (VALUES
    ('Total Customers Processed', (SELECT count(*) FROM ({CUSTOMER_STAGING}) WHERE data_quality_flag = 'VALID')),
    ('Total Transactions Analyzed', (SELECT count(*) FROM bank_transactions)),
    ('High Risk Customers Identified',
     (SELECT count(*) FROM ({CUSTOMER_RISK_PROFILE}) WHERE final_risk_category = 'HIGH')),
    ('Anomalous Transactions Detected', (SELECT count(*) FROM ({TRANSACTION_ANOMALIES})))
) counts(metric, metric_value)
"""

_ROLLUP_COLUMNS = "fiscal_year, fiscal_quarter, region, category_group, channel_type"

FISCAL_STAR_ROLLUP = f"""
WITH described AS (
    SELECT f.*, fiscal_year, fiscal_quarter, if(customer_key = -1, 'Unknown', {REGION}) AS region,
           coalesce(category_group, 'Unknown') AS category_group, coalesce(channel_type, 'Unknown') AS channel_type
    FROM ({FACTS}) f
    JOIN ({DATE_DIMENSION}) USING (date_key)
    LEFT JOIN customer_versions USING (customer_key)
    LEFT JOIN ({MERCHANT_LIST}) USING (merchant_key)
    LEFT JOIN ({CHANNEL_LIST}) USING (channel_key)
)
SELECT (5 - bit_count(grouping({_ROLLUP_COLUMNS})))::INT AS depth, {_ROLLUP_COLUMNS}, count(*) AS transaction_count,
       sum(credit_amount)::DECIMAL(25, 2) AS credit_amount, sum(debit_amount)::DECIMAL(25, 2) AS debit_amount,
       count(*) FILTER (hour(transaction_timestamp) < 9 OR hour(transaction_timestamp) >= 18) AS after_hours_count,
       count(DISTINCT customer_id) AS customer_count
FROM described GROUP BY ROLLUP ({_ROLLUP_COLUMNS}) HAVING count(*) > 0
"""

HIGH_RISK_MERCHANT_EXPOSURE = f"""
WITH spending AS (
    SELECT customer_id, (sum(debit_amount) FILTER (is_high_risk))::DECIMAL(25, 2) AS high_risk_debits,
           count(*) FILTER (is_high_risk AND is_debit) AS high_risk_count,
           sum(debit_amount)::DECIMAL(25, 2) AS total_debits
    FROM ({FACTS}) LEFT JOIN ({MERCHANT_LIST}) USING (merchant_key)
    WHERE transaction_timestamp BETWEEN {TODAY} - INTERVAL 12 MONTH AND {NOW}
    GROUP BY customer_id HAVING high_risk_debits > 0
)
SELECT customer_id, final_risk_category,
       (row_number() OVER (PARTITION BY final_risk_category ORDER BY high_risk_debits DESC, customer_id))::INT
           AS exposure_rank,
       high_risk_debits, high_risk_count, total_debits, high_risk_debits::DOUBLE / total_debits AS high_risk_share
FROM spending JOIN ({CUSTOMER_RISK_PROFILE}) USING (customer_id)
QUALIFY exposure_rank <= 100
"""

TREND_ROWS = f"""
SELECT year(transaction_date)::INT AS archive_year, month(transaction_date)::INT AS archive_month, *
FROM bank_transactions WHERE transaction_date >= make_date(year({TODAY}) - 5, 1, 1) AND transaction_date < {TODAY}
"""

TRANSACTION_TRENDS = f"""
SELECT archive_year, archive_month, transaction_type, merchant_category, count(*) AS transaction_count,
       sum(amount)::DECIMAL(25, 2) AS total_amount, avg(amount) AS avg_amount,
       median(amount::DOUBLE) AS median_amount, count(DISTINCT customer_id) AS unique_customers
FROM ({TREND_ROWS}) GROUP BY ALL
"""
