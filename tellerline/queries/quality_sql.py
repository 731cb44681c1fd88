"""DuckDB reference SQL for the data quality queries."""

from tellerline import schemas
from tellerline.queries.customers_sql import CUSTOMER_STAGING, DAMAGED_HISTORIES
from tellerline.queries.facts_sql import FACTS
from tellerline.queries.snapshot_sql import rounded_ratio_sql

DATA_QUALITY_REPORT = f"""
SELECT *, {rounded_ratio_sql("100 * record_count", "sum(record_count) OVER ()", "DECIMAL(5, 2)")} AS percentage
FROM (SELECT data_quality_flag, count(*) AS record_count FROM ({CUSTOMER_STAGING}) GROUP BY ALL)
"""

_RAW_TABLES = {
    "bank_transactions": schemas.RAW_TRANSACTIONS,
    "customer_profiles": schemas.RAW_CUSTOMERS,
    "credit_scores": schemas.CREDIT_SCORES,
}
_COLUMN_COUNTS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER (regexp_full_match({name}::VARCHAR, ' *')) AS blank_count,
           count(DISTINCT {name}) AS distinct_count
    FROM {table}
    """ for table, schema in _RAW_TABLES.items() for name in schema.names)

COLUMN_COMPLETENESS = f"""
SELECT *, {rounded_ratio_sql("100 * (row_count - null_count - blank_count)", "row_count", "DECIMAL(5, 2)")} AS completeness_pct
FROM ({_COLUMN_COUNTS})
"""

MARTS_VALIDATION = f"""
WITH facts AS ({FACTS}),
checks(table_name, check_type, record_count, finding) AS (
    SELECT 'DIM_CUSTOMER', 'Duplicate Check', count(*) - count(DISTINCT (customer_id, effective_date)),
           'versions repeat a customer''s effective date'
    FROM customer_versions
    UNION ALL
    SELECT 'DIM_CUSTOMER', 'SCD Integrity', count(*), 'ordered pairs of current versions overlap'
    FROM customer_versions a JOIN customer_versions b USING (customer_id, is_current)
    WHERE is_current AND a.customer_key <> b.customer_key
        AND a.effective_date <= b.expiration_date AND b.effective_date <= a.expiration_date
    UNION ALL
    SELECT 'FACT_TRANSACTIONS_DAILY', 'Orphan Records', count(*), 'facts point to a missing customer'
    FROM facts ANTI JOIN customer_versions USING (customer_key) WHERE customer_key <> -1
    UNION ALL
    SELECT 'FACT_TRANSACTIONS_DAILY', 'Amount Validation', count(*), 'facts have a missing or implausible amount'
    FROM facts WHERE coalesce(abs_transaction_amount > 1000000, true) OR least(credit_amount, debit_amount) > 0
)
SELECT table_name, check_type, if(record_count > 0, 'FAIL', 'PASS') AS check_result, record_count,
       format('{{}} {{}}.', if(record_count > 0, record_count::VARCHAR, 'No'), finding) AS issue_description
FROM checks
"""

DIMENSION_HISTORY_AUDIT = DAMAGED_HISTORIES

TRANSACTION_RECONCILIATION = f"""
WITH days AS (
    SELECT check_date, raw.n AS raw_count, raw.total AS raw_total, coalesce(marts.n, 0) AS marts_count,
           marts.total AS marts_total
    FROM (
        SELECT transaction_date::DATE AS check_date, count(*) AS n, sum(amount) AS total
        FROM bank_transactions WHERE transaction_date IS NOT NULL GROUP BY ALL
    ) raw LEFT JOIN (
        SELECT transaction_date AS check_date, count(*) AS n, sum(transaction_amount) AS total
        FROM ({FACTS}) GROUP BY ALL
    ) marts USING (check_date)
)
SELECT check_date, unnest(['RAW_LAYER', 'MARTS_LAYER']) AS source_layer,
       unnest([raw_count, marts_count]) AS transaction_count,
       unnest([raw_total, marts_total])::DECIMAL(25, 2) AS total_amount,
       raw_count - marts_count AS variance_count, (raw_total - marts_total)::DECIMAL(25, 2) AS variance_amount
FROM days
"""

LATE_ARRIVAL_REPORT = f"""
SELECT transaction_date AS summary_date, count(*) AS transaction_count, count(*) FILTER (late) AS late_count,
       (sum(transaction_amount) FILTER (late))::DECIMAL(25, 2) AS late_amount,
       count(DISTINCT customer_id) FILTER (late) AS late_customers,
       (max(loaded_at::DATE - transaction_date) FILTER (late))::INT AS max_delay_days, max(loaded_at) AS complete_at
FROM (SELECT *, loaded_at > transaction_date + INTERVAL 26 HOUR AS late FROM ({FACTS}))
GROUP BY transaction_date HAVING late_count > 0
"""
