"""DuckDB reference SQL for the customer queries."""

from tellerline.queries.credit_sql import CURRENT_CREDIT_SCORES
from tellerline.queries.snapshot_sql import CUSTOMER_FIELDS, NOW, TODAY, order_desc_sql

LATEST_RECORD_ORDER = order_desc_sql(f"loaded_at, {CUSTOMER_FIELDS}")
STANDARDIZE_CLAUSE = """REPLACE (
    upper(trim(first_name, ' ')) AS first_name, upper(trim(last_name, ' ')) AS last_name,
    lower(trim(email, ' ')) AS email
)"""
QUALITY_FLAG = f"""
CASE WHEN email NOT LIKE '%@%.%' THEN 'INVALID_EMAIL' WHEN date_of_birth > {TODAY} THEN 'INVALID_DOB'
     WHEN customer_since > {TODAY} THEN 'INVALID_START_DATE' ELSE 'VALID' END
"""
MASKED_EMAIL = "if(contains(email[3:], '@'), email[:2] || '****@' || string_split(email, '@')[-1], email)"
# Map each province to its sales region.
REGION = """
CASE WHEN province IN ('ON', 'QC') THEN 'Central' WHEN province IN ('BC', 'AB', 'SK', 'MB') THEN 'Western'
     WHEN province IN ('NB', 'NS', 'PE', 'NL') THEN 'Atlantic' ELSE 'Northern' END
"""

CUSTOMER_STAGING = f"""
SELECT * {STANDARDIZE_CLAUSE}, {NOW} AS processed_at, {QUALITY_FLAG} AS data_quality_flag
FROM (
    SELECT customer_id, {CUSTOMER_FIELDS} FROM customer_profiles WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_RECORD_ORDER}) = 1
)
"""


def first_change_sql(order: str) -> str:
    """Return SQL for each customer's first CDC insert by `order`, standardized and flagged as in the merge."""
    return f"""
    SELECT * {STANDARDIZE_CLAUSE}, replace({QUALITY_FLAG}, 'INVALID_START_DATE', 'VALID') AS data_quality_flag
    FROM (
        SELECT customer_id, {CUSTOMER_FIELDS} FROM customer_changes
        WHERE action = 'INSERT' AND customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {order}) = 1
    )
    """


CUSTOMER_CHANGE_MERGE = f"""
WITH staged AS (SELECT * EXCLUDE (processed_at) FROM ({CUSTOMER_STAGING})),
latest AS ({first_change_sql(LATEST_RECORD_ORDER)})
SELECT *, 'UNTOUCHED' AS merge_action FROM staged ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT *, 'INSERTED' FROM latest ANTI JOIN staged USING (customer_id)
UNION ALL
SELECT s.* REPLACE (c.first_name AS first_name, c.last_name AS last_name, c.email AS email), 'UPDATED'
FROM staged s JOIN latest c USING (customer_id)
"""

CUSTOMER_ENRICHMENT = f"""
WITH known AS (
    SELECT *, (year({TODAY}) - year(date_of_birth))::INT AS age, (year({TODAY}) - year(customer_since))::INT AS years
    FROM ({CUSTOMER_STAGING}) LEFT JOIN ({CURRENT_CREDIT_SCORES}) USING (customer_id)
    WHERE data_quality_flag = 'VALID'
)
SELECT customer_id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       {MASKED_EMAIL} AS email_masked, 'XXX-XXX-XXXX' AS phone_masked, date_of_birth,
       CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54'
            WHEN age < 65 THEN '55-64' ELSE '65+' END AS age_group,
       age AS customer_age, address, city, province, postal_code, {REGION} AS region, customer_since,
       years AS customer_tenure_years,
       CASE WHEN years >= 10 THEN 'Long-term (10+ years)' WHEN years >= 5 THEN 'Established (5-9 years)'
            WHEN years >= 2 THEN 'Developing (2-4 years)' ELSE 'New (0-1 years)' END AS tenure_category,
       CASE WHEN age >= 65 THEN 'Senior Banking' WHEN age >= 45 THEN 'Established Banking'
            WHEN age >= 30 THEN 'Prime Banking' ELSE 'Young Professional' END AS customer_segment,
       account_status, credit_score, risk_category,
       CASE WHEN credit_score >= 750 THEN 1 WHEN credit_score >= 650 THEN 2 WHEN credit_score >= 550 THEN 3
            ELSE 4 END AS risk_tier
FROM known
"""

_TRACKED_STATE = """[
    coalesce(first_name, ''), coalesce(last_name, ''), coalesce(customer_segment, ''),
    coalesce(account_status, ''), coalesce(credit_score, 0)::VARCHAR, coalesce(risk_category, '')
]"""
_VERSIONED_COLUMNS = "first_name, last_name, province, customer_segment, account_status, credit_score, risk_category"

CUSTOMER_DIMENSION_MERGE = f"""
WITH heads AS (
    SELECT customer_id, if(effective_date = {TODAY}, customer_key, NULL) AS reused_key, {_TRACKED_STATE} AS state
    FROM customer_versions WHERE is_current
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)
), changed AS (
    FROM ({CUSTOMER_ENRICHMENT}) LEFT JOIN heads USING (customer_id) WHERE state IS DISTINCT FROM {_TRACKED_STATE}
), others AS (
    SELECT *, coalesce(is_current, false) AND customer_id IN (SELECT customer_id FROM changed) AS expires
    FROM customer_versions ANTI JOIN changed ON customer_key = reused_key
)
SELECT customer_id, coalesce(reused_key, -1) AS stored_key,
       coalesce(
           reused_key,
           (SELECT coalesce(max(customer_key), 0) FROM customer_versions)
               + row_number() OVER (PARTITION BY reused_key ORDER BY customer_id)
       ) AS customer_key,
       {_VERSIONED_COLUMNS}, {TODAY} AS effective_date, DATE '2099-12-31' AS expiration_date, true AS is_current,
       if(reused_key IS NULL, 'INSERTED', 'OVERWRITTEN') AS merge_action
FROM changed
UNION ALL
SELECT customer_id, customer_key, customer_key, {_VERSIONED_COLUMNS}, effective_date,
       if(expires, {TODAY}, expiration_date), if(expires, false, is_current), if(expires, 'EXPIRED', 'UNTOUCHED')
FROM others
"""

CUSTOMER_HISTORY_BACKFILL = f"""
WITH records AS (
    SELECT * {STANDARDIZE_CLAUSE}, loaded_at::DATE AS day
    FROM (
        FROM (FROM customer_profiles UNION ALL BY NAME FROM customer_changes WHERE action = 'INSERT')
        WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, loaded_at::DATE ORDER BY {LATEST_RECORD_ORDER}) = 1
    )
), profiles AS (
    SELECT *, if(day = min(day) OVER (PARTITION BY customer_id), DATE '0001-01-01', day) AS applies_from FROM records
), scores AS (
    SELECT customer_id, score_date AS day, min(credit_score) AS credit_score FROM credit_scores
    WHERE bureau_name = 'Equifax' AND credit_score IS NOT NULL AND score_date IS NOT NULL
    GROUP BY ALL
), states AS (
    SELECT e.customer_id, e.day, first_name, last_name, account_status, credit_score,
           [coalesce(first_name, ''), coalesce(last_name, ''), coalesce(account_status, ''),
            coalesce(credit_score, 0)::VARCHAR] AS state
    FROM (SELECT customer_id, day FROM records UNION SELECT customer_id, day FROM scores) e
    ASOF JOIN profiles p ON e.customer_id = p.customer_id AND e.day >= p.applies_from
    ASOF LEFT JOIN scores s ON e.customer_id = s.customer_id AND e.day >= s.day
), changes AS (
    FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY day)
)
SELECT customer_id, day AS effective_date, lead(day, 1, DATE '2099-12-31') OVER timeline AS expiration_date,
       lead(day) OVER timeline IS NULL AS is_current, first_name, last_name, account_status, credit_score
FROM changes
WINDOW timeline AS (PARTITION BY customer_id ORDER BY day)
"""

DAMAGED_HISTORIES = """
WITH versions AS (
    SELECT * REPLACE (coalesce(expiration_date, DATE 'infinity') AS expiration_date) FROM customer_versions
), days AS (
    SELECT customer_id, unnest(range(min(effective_date), max(effective_date), INTERVAL 1 DAY))::DATE AS day
    FROM versions GROUP BY customer_id
), uncovered AS (
    FROM days d ANTI JOIN versions v
        ON d.customer_id = v.customer_id AND effective_date <= day AND day < expiration_date
), pairs AS (
    SELECT customer_id FROM versions a JOIN versions b USING (customer_id)
    WHERE a.customer_key < b.customer_key
        AND greatest(a.effective_date, b.effective_date) < least(a.expiration_date, b.expiration_date)
), audited AS (
    SELECT customer_id, count(*) AS version_count, count(*) - count(DISTINCT effective_date) AS duplicate_versions,
           count(*) FILTER (is_current) AS current_versions,
           (SELECT count(*) FROM pairs p WHERE p.customer_id = v.customer_id) AS overlapping_pairs,
           (SELECT count(*) FROM uncovered u WHERE u.customer_id = v.customer_id) AS uncovered_days
    FROM versions v GROUP BY customer_id
)
FROM audited WHERE current_versions <> 1 OR duplicate_versions > 0 OR overlapping_pairs > 0 OR uncovered_days > 0
"""

DIMENSION_HISTORY_REPAIR = f"""
WITH damaged AS ({DAMAGED_HISTORIES}),
survivors AS (
    SELECT *, list(customer_key) OVER same_day AS keys_of_the_day
    FROM customer_versions SEMI JOIN damaged USING (customer_id)
    WINDOW same_day AS (PARTITION BY customer_id, effective_date)
    QUALIFY row_number() OVER (same_day ORDER BY coalesce(is_current, false) DESC, customer_key DESC) = 1
), chained AS (
    SELECT *, lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS next_start FROM survivors
), judged AS (
    SELECT *, coalesce(next_start, DATE '2099-12-31') AS new_end, next_start IS NULL AS is_last,
           list_sort([other FOR other IN keys_of_the_day IF other <> customer_key]) AS replaced_keys,
           len(keys_of_the_day) > 1 OR expiration_date IS DISTINCT FROM new_end OR is_current IS DISTINCT FROM is_last
               AS repaired
    FROM chained
)
SELECT customer_key, customer_id, {_VERSIONED_COLUMNS}, effective_date, new_end AS expiration_date, is_last AS is_current,
       if(repaired, {NOW}, updated_at) AS updated_at, replaced_keys, repaired
FROM judged
UNION ALL
SELECT *, [], false FROM customer_versions ANTI JOIN damaged USING (customer_id)
"""

LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE staged AS ({CUSTOMER_STAGING}),
details AS (
    SELECT customer_id, 'sin' AS kind, regexp_replace(sin, '[^0-9]', '', 'g') AS detail FROM staged
    UNION ALL SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM staged
    UNION ALL SELECT customer_id, 'email', email FROM staged WHERE data_quality_flag <> 'INVALID_EMAIL'
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM details a JOIN details b USING (kind, detail) WHERE trim(detail, '0') <> ''
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM staged
    UNION SELECT customer_id, other FROM reach JOIN links ON reached = one
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
"""
