"""DuckDB reference SQL for the fact table queries."""

from tellerline.queries.customers_sql import (
    CUSTOMER_DIMENSION_MERGE,
    CUSTOMER_ENRICHMENT,
)
from tellerline.queries.dimensions_sql import CHANNEL_LIST, MERCHANT_LIST
from tellerline.queries.fraud_sql import TRANSACTION_ANOMALIES
from tellerline.queries.risk_sql import CUSTOMER_RISK_PROFILE
from tellerline.queries.snapshot_sql import (
    NOW,
    TODAY,
    TRANSACTION_FIELDS,
    order_asc_sql,
)

_REQUIRED_FIELDS_NOT_NULL = "transaction_id IS NOT NULL AND customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL"
_DEDUP_WINDOW = f"(PARTITION BY transaction_id ORDER BY {order_asc_sql(f'loaded_at, {TRANSACTION_FIELDS}')})"
YESTERDAYS_ROWS = f"FROM bank_transactions WHERE transaction_date::DATE = {TODAY} - 1"


def deduplicate_transactions_sql(source_sql: str) -> str:
    """Return SQL that drops rows with null required fields and keeps the earliest-loaded row per transaction."""
    return f"FROM ({source_sql}) WHERE {_REQUIRED_FIELDS_NOT_NULL} QUALIFY row_number() OVER {_DEDUP_WINDOW} = 1"


def build_facts_sql(source_sql: str) -> str:
    """Return SQL that builds facts from raw rows, without `transaction_key` and with the retained row's `loaded_at`."""
    return f"""
    SELECT transaction_id,
           (SELECT coalesce(max(customer_key), -1) FROM customer_versions v
            WHERE is_current AND v.customer_id = t.customer_id) AS customer_key,
           coalesce(account_key, -1) AS account_key, strftime(transaction_date, '%Y%m%d')::INT AS date_key,
           ((hour(transaction_date) * 60 + minute(transaction_date)) // 15)::INT AS time_key,
           coalesce(merchant_key, -1) AS merchant_key, coalesce(channel_key, -1) AS channel_key,
           t.customer_id, account_id, t.transaction_date::DATE AS transaction_date,
           t.transaction_date AS transaction_timestamp, transaction_type, amount AS transaction_amount,
           abs(amount) AS abs_transaction_amount, if(amount > 0, amount, 0) AS credit_amount,
           if(amount < 0, -amount, 0) AS debit_amount, amount > 0 AS is_credit, amount < 0 AS is_debit,
           abs(amount) > 10000 AS is_large_transaction, description, loaded_at
    FROM ({deduplicate_transactions_sql(source_sql)}) t
    LEFT JOIN bank_accounts USING (account_id)
    LEFT JOIN ({MERCHANT_LIST}) USING (merchant_category)
    LEFT JOIN ({CHANNEL_LIST}) ON channel = channel_name
    """


def score_facts_sql(facts_sql: str) -> str:
    """Return SQL that adds the risk score, fraud score and fraud flag to the given facts."""
    return f"""
    SELECT f.*, coalesce(composite_risk_score, 0) AS risk_score, coalesce(points, 0)::DECIMAL(5, 2) AS fraud_score,
           coalesce(points >= 3, false) AS is_flagged_transaction
    FROM ({facts_sql}) f
    LEFT JOIN ({CUSTOMER_RISK_PROFILE}) USING (customer_id)
    LEFT JOIN (
        SELECT DISTINCT transaction_id, customer_id, transaction_date AS transaction_timestamp,
               amount AS transaction_amount, composite_anomaly_score AS points
        FROM ({TRANSACTION_ANOMALIES})
    ) USING (transaction_id, customer_id, transaction_timestamp, transaction_amount)
    """


def daily_summary_sql(facts_sql: str) -> str:
    """Return SQL that aggregates the given facts by customer and day."""
    return f"""
    SELECT customer_id, transaction_date AS summary_date, customer_key, date_key, count(*) AS transaction_count,
           sum(credit_amount)::DECIMAL(25, 2) AS total_credit_amount,
           sum(debit_amount)::DECIMAL(25, 2) AS total_debit_amount,
           sum(transaction_amount)::DECIMAL(25, 2) AS net_transaction_amount,
           count(*) FILTER (channel_key = 1) AS atm_transactions,
           count(*) FILTER (channel_key = 2) AS online_transactions,
           count(*) FILTER (channel_key = 3) AS mobile_transactions,
           count(*) FILTER (channel_key = 4) AS branch_transactions,
           count(*) FILTER (risk_score > 15) AS high_risk_transactions,
           count(*) FILTER (is_flagged_transaction) AS flagged_transactions,
           max(abs_transaction_amount) AS max_transaction_amount,
           count(DISTINCT nullif(channel_key, -1)) AS channels_used,
           count(DISTINCT nullif(merchant_key, -1)) AS merchant_categories_used
    FROM ({score_facts_sql(facts_sql)}) GROUP BY ALL
    """


ACCEPTED_ROWS = deduplicate_transactions_sql("FROM bank_transactions")

FACTS = build_facts_sql("FROM bank_transactions")

TRANSACTION_FACTS_WITHOUT_KEYS = f"SELECT * EXCLUDE (loaded_at) FROM ({FACTS})"

SCORED_FACT_LOAD = f"""
SELECT transaction_id, customer_key, customer_id, date_key, transaction_amount, risk_score, fraud_score,
       is_flagged_transaction, description AS merchant_name, 0::DECIMAL(10, 2) AS transaction_fee,
       1 AS transaction_count, false AS is_international, 'Calgary' AS location_city, 'Canada' AS location_country
FROM ({score_facts_sql(FACTS)})
"""

FACT_REJECTS = f"""
SELECT *, 'NULL_' || CASE WHEN transaction_id IS NULL THEN 'TRANSACTION_ID' WHEN customer_id IS NULL THEN 'CUSTOMER_ID'
                          WHEN transaction_date IS NULL THEN 'DATE' ELSE 'AMOUNT' END AS reject_reason
FROM bank_transactions WHERE NOT ({_REQUIRED_FIELDS_NOT_NULL})
UNION ALL
SELECT *, if(struct_pack({TRANSACTION_FIELDS}) IS NOT DISTINCT FROM first(struct_pack({TRANSACTION_FIELDS}))
             OVER {_DEDUP_WINDOW}, 'REPEAT', 'CONFLICT')
FROM bank_transactions WHERE {_REQUIRED_FIELDS_NOT_NULL} QUALIFY row_number() OVER {_DEDUP_WINDOW} > 1
"""

FACT_SURROGATE_KEYS = f"""
SELECT transaction_id, transaction_date,
       1000000 + row_number() OVER (ORDER BY transaction_date, transaction_id) AS transaction_key
FROM ({FACTS})
"""

POINT_IN_TIME_FACTS = f"""
SELECT transaction_id, f.customer_id, transaction_date, coalesce(v.customer_key, -1) AS customer_key,
       customer_segment, account_status, credit_score,
       coalesce(v.customer_key, -1) <> f.customer_key AS differs_from_current
FROM ({FACTS}) f LEFT JOIN customer_versions v
    ON f.customer_id = v.customer_id AND effective_date <= transaction_date
    AND transaction_date < coalesce(expiration_date, DATE 'infinity')
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY effective_date DESC, v.customer_key DESC) = 1
"""

DAILY_CUSTOMER_SUMMARY = daily_summary_sql(FACTS)

ACCOUNT_DAILY_BALANCE = f"""
WITH days AS (SELECT {TODAY} - range::INT AS balance_date FROM range(day({TODAY})))
SELECT a.account_id, balance_date, a.account_key, a.customer_id,
       sum(if(transaction_date < balance_date, transaction_amount, 0))::DECIMAL(25, 2) AS opening_balance,
       sum(if(transaction_date <= balance_date, transaction_amount, 0))::DECIMAL(25, 2) AS closing_balance,
       sum(if(transaction_date = balance_date, credit_amount, 0))::DECIMAL(25, 2) AS daily_credits,
       sum(if(transaction_date = balance_date, debit_amount, 0))::DECIMAL(25, 2) AS daily_debits,
       count(*) FILTER (transaction_date = balance_date) AS daily_transaction_count, credit_limit,
       if(credit_limit > 0, 100 * greatest(-closing_balance, 0)::DOUBLE / credit_limit, NULL) AS credit_utilization_pct
FROM bank_accounts a
JOIN days ON coalesce(account_opened_date <= balance_date, true) AND coalesce(balance_date <= account_closed_date, true)
LEFT JOIN ({FACTS}) f USING (account_id)
GROUP BY a.account_id, balance_date, a.account_key, a.customer_id, credit_limit
"""

MARTS_BOOTSTRAP = f"""
WITH facts AS ({FACTS})
SELECT 'Customer Dimension' AS table_name, count(*) AS record_count, count(*) AS unique_keys, max({NOW}) AS last_updated
FROM ({CUSTOMER_ENRICHMENT})
UNION ALL SELECT 'Transaction Facts', count(*), count(DISTINCT customer_id), max({NOW}) FROM facts
UNION ALL SELECT 'Daily Summaries', count(DISTINCT (customer_id, date_key)), count(DISTINCT customer_id), max({NOW})
FROM facts
UNION ALL SELECT 'Date Dimension', 4018, 4018, TIMESTAMP '2029-12-31'
"""

DAILY_STEP_COUNTS = f"""
WITH facts AS ({build_facts_sql(YESTERDAYS_ROWS)})
SELECT step_name, 'SUCCESS' AS status, records_processed FROM (
    SELECT 'Transaction Facts' AS step_name, count(*) AS records_processed FROM facts
    UNION ALL SELECT 'Daily Summaries', count(DISTINCT customer_id) FROM facts
    UNION ALL SELECT unnest(['Populate Dimensions', 'Customer Dimension', 'Data Quality Validation']), 0
)
"""

LATE_CUSTOMER_REKEY = f"""
WITH merged AS ({CUSTOMER_DIMENSION_MERGE}),
earlier AS (
    SELECT customer_id, customer_key AS earlier_key, count(*) AS fact_count,
           sum(transaction_amount)::DECIMAL(25, 2) AS total_amount, count(DISTINCT transaction_date) AS summary_count
    FROM ({FACTS}) GROUP BY ALL
), rekeyed AS (
    SELECT earlier.*, if(earlier_key = -1, coalesce(current_key, -1), earlier_key) AS new_key
    FROM earlier
    LEFT JOIN (SELECT customer_id, max(customer_key) AS current_key FROM merged WHERE is_current GROUP BY ALL)
        USING (customer_id)
)
SELECT rekeyed.customer_id, earlier_key, new_key AS customer_key,
       CASE WHEN earlier_key <> new_key THEN 'REKEYED' WHEN new_key = -1 THEN 'UNKNOWN' ELSE 'KEPT' END AS rekey_action,
       effective_date AS version_effective_date, customer_segment, credit_score, fact_count, total_amount, summary_count
FROM rekeyed LEFT JOIN merged ON merged.customer_key = nullif(new_key, -1)
"""
