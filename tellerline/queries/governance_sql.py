"""DuckDB reference SQL for the governance queries."""

from tellerline.queries.customers_sql import CUSTOMER_STAGING, MASKED_EMAIL, REGION
from tellerline.queries.facts_sql import ACCEPTED_ROWS, FACT_REJECTS
from tellerline.queries.snapshot_sql import NOW, rounded_ratio_sql

_MASKED_COLUMNS = f"""
if(role_name = 'COMPLIANCE_OFFICER', sin, 'XXX-XXX-' || right(sin, 3)) AS sin,
if(role_name = 'COMPLIANCE_OFFICER', email, {MASKED_EMAIL}) AS email,
CASE WHEN role_name IN ('COMPLIANCE_OFFICER', 'DATA_ENGINEER', 'SYSADMIN') THEN phone
     WHEN role_name = 'RISK_MANAGER' THEN 'XXX-XXX-' || right(phone, 4) ELSE 'XXX-XXX-XXXX' END AS phone
"""

MASKED_CUSTOMER_VIEWS = f"""
SELECT role_name, customer_id, {_MASKED_COLUMNS}
FROM (
    SELECT *, unnest(['COMPLIANCE_OFFICER', 'DATA_ENGINEER', 'SYSADMIN', 'RISK_MANAGER', 'DATA_ANALYST']) AS role_name
    FROM customer_profiles
)
"""

ROW_LEVEL_ACCESS = f"""
WITH staged AS (
    SELECT *, if({REGION} <> 'Northern' OR province IN ('YT', 'NT', 'NU'), {REGION}, NULL) AS region
    FROM ({CUSTOMER_STAGING})
), decisions AS (
    FROM reader_entitlements WHERE valid_from <= {NOW} AND reader_name <> ''
    QUALIFY valid_from = max(valid_from) OVER (PARTITION BY reader_name)
), granted AS (
    SELECT reader_name AS reader, region,
           if(count(DISTINCT coalesce(role_name, '')) = 1, any_value(role_name), NULL) AS role_name
    FROM (SELECT *, unnest(['Central', 'Western', 'Atlantic', 'Northern']) AS region FROM decisions)
    GROUP BY reader, region HAVING count(*) = count(*) FILTER (list_contains(regions, region))
), grants AS (
    FROM granted UNION ALL SELECT reader, NULL, role_name FROM granted GROUP BY reader, role_name HAVING count(*) = 4
), activity AS (
    SELECT customer_id, count(*) AS n, coalesce(sum(amount), 0)::DECIMAL(25, 2) AS net
    FROM bank_transactions GROUP BY ALL
)
SELECT reader, customer_id, true AS has_profile, province, account_status, {_MASKED_COLUMNS},
       coalesce(n, 0) AS transaction_count, coalesce(net, 0) AS net_amount
FROM staged JOIN grants ON staged.region IS NOT DISTINCT FROM grants.region LEFT JOIN activity USING (customer_id)
UNION ALL
SELECT reader, customer_id, false, NULL, NULL, NULL, NULL, NULL, n, net
FROM activity ANTI JOIN staged USING (customer_id) JOIN grants ON grants.region IS NULL
"""

_PII_COLUMN_REFERENCES = """
SELECT *, coalesce([lower(word) FOR word IN regexp_split_to_array(query_text, '[^A-Za-z0-9_]')
                    IF lower(word) IN ('sin', 'email', 'phone')], []) AS named
FROM query_history
"""

PERSONAL_DATA_ACCESS_AUDIT = f"""
SELECT user_name, start_time::DATE AS access_date, count(*) AS total_queries,
       count(*) FILTER (named <> []) AS personal_queries, count(*) FILTER ('sin' IN named) AS sin_queries,
       count(*) FILTER ('email' IN named) AS email_queries, count(*) FILTER ('phone' IN named) AS phone_queries
FROM ({_PII_COLUMN_REFERENCES}) GROUP BY 1, 2 HAVING personal_queries > 0
"""

COMPLIANCE_REPORT = f"""
WITH staged AS ({CUSTOMER_STAGING}),
checked(moment, area, money, verdicts) AS (
    SELECT {NOW}, 'Customers', NULL, MAP {{
        'Fails a data quality rule': data_quality_flag <> 'VALID',
        'Insurance number, birth date or address missing':
            date_of_birth IS NULL OR coalesce(trim(sin, ' ') = '' OR trim(address, ' ') = '', true),
        'Suspended': account_status = 'Suspended'
    }} FROM staged
    UNION ALL
    SELECT loaded_at, 'Transactions', abs(amount), MAP {{
        'Above the reporting limit': abs(amount) > 10000,
        'Just under the reporting limit': abs(amount) BETWEEN 9000 AND 10000,
        'High-risk merchant': merchant_category IN ('Cash Advance', 'Gaming', 'Crypto'),
        'Customer missing or unknown': processed_at IS NULL,
        'Customer not active': processed_at IS NOT NULL AND account_status IS DISTINCT FROM 'Active'
    }} FROM ({ACCEPTED_ROWS}) LEFT JOIN staged USING (customer_id)
    UNION ALL
    SELECT loaded_at, 'Deliveries', NULL, MAP {{
        'Required column missing': reject_reason LIKE 'NULL%',
        'Repeats a transaction': reject_reason = 'REPEAT',
        'Contradicts a transaction': reject_reason = 'CONFLICT'
    }} FROM (FROM ({ACCEPTED_ROWS}) UNION ALL BY NAME FROM ({FACT_REJECTS}))
    UNION ALL
    SELECT start_time, 'Data access', NULL, MAP {{
        'Names personal data': named <> [],
        'Names personal data outside business hours':
            named <> [] AND (isodow(start_time) > 5 OR hour(start_time) NOT BETWEEN 9 AND 17),
        'Names personal data without a known user': named <> [] AND user_name IS NULL
    }} FROM ({_PII_COLUMN_REFERENCES})
)
SELECT date_trunc('month', moment)::DATE AS report_month, area, verdict.key AS control, count(*) AS records_checked,
       count(*) FILTER (verdict.value) AS findings,
       {rounded_ratio_sql("100 * findings", "records_checked", "DECIMAL(5, 2)")} AS finding_pct,
       (sum(money) FILTER (verdict.value))::DECIMAL(25, 2) AS amount_involved
FROM (SELECT *, unnest(map_entries(verdicts)) AS verdict FROM checked WHERE moment <= {NOW})
GROUP BY 1, 2, 3
"""
