"""DuckDB reference SQL for the storage queries."""

from tellerline.queries.customers_sql import CUSTOMER_STAGING
from tellerline.queries.risk_sql import CUSTOMER_RISK_PROFILE
from tellerline.queries.snapshot_sql import NOW, TODAY
from tellerline.sources.csv_files import FEEDS

# Maps each Spark type to its DuckDB type and the regex that a CSV field must match.
_FIELD_TYPES = {
    "string": ("VARCHAR", "(?s).*"),
    "date": ("DATE", r"\d{4}-\d\d-\d\d"),
    "timestamp_ntz": (
        "TIMESTAMP",
        r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?",
    ),
    "decimal(15,2)": ("DECIMAL(15, 2)", r"-?\d{1,13}(\.\d\d?)?"),
    "int": ("INT", r"-?\d+"),
}
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def parse_records_sql(feed: str) -> str:
    """Build SQL that parses a feed's landed records into typed columns and a `reject_reason`."""
    field_types = {
        field.name: _FIELD_TYPES[field.dataType.simpleString()] for field in FEEDS[feed]
    }
    record_pattern = f"^{','.join([_CSV_FIELD_PATTERN] * len(field_types))}$"
    text_columns = ", ".join(
        f"""nullif(if(raw.{name}[1] = '"', replace(raw.{name}[2:-2], '""', '"'), raw.{name}), '') AS {name}_text"""
        for name in field_types
    )
    typed_columns = ", ".join(
        f"if(regexp_full_match({name}_text, '{pattern}'), try_cast({name}_text AS {sql_type}), NULL) AS {name}"
        for name, (sql_type, pattern) in field_types.items()
    )
    type_checks = " ".join(
        f"WHEN {name} IS NULL AND {name}_text IS NOT NULL THEN 'UNFIT_{name.upper()}'"
        for name in field_types
    )
    return f"""
    SELECT file_name, line_number, feed, line_text, {typed_columns},
           CASE WHEN NOT regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') THEN 'STRAY_QUOTE'
                WHEN NOT regexp_matches(line_text, '{record_pattern}') THEN 'FIELD_COUNT' {type_checks} END AS reject_reason
    FROM (
        SELECT *, {text_columns}
        FROM (SELECT *, regexp_extract(line_text, '{record_pattern}', {list(field_types)}) AS raw FROM landed_lines)
        WHERE feed = '{feed}' AND line_number > 1 AND line_text <> ''
    )
    """


_PARSED_RECORDS = " UNION ALL ".join(
    f"SELECT file_name, line_number, feed, reject_reason, line_text FROM ({parse_records_sql(feed)})"
    for feed in FEEDS
)

LANDED_FILE_REPORT = f"""
SELECT file_name, feed, count(line_number) AS records_read,
       count(line_number) FILTER (reject_reason IS NULL) AS records_accepted, count(reject_reason) AS records_rejected
FROM (SELECT DISTINCT file_name, feed FROM landed_lines WHERE feed IN {tuple(FEEDS)})
LEFT JOIN ({_PARSED_RECORDS}) USING (file_name, feed)
GROUP BY file_name, feed
"""

UNREADABLE_RECORD_REPORT = f"FROM ({_PARSED_RECORDS}) WHERE reject_reason IS NOT NULL"

TRANSACTION_CSV_EXPORT = """
SELECT nullif(transaction_id, '') AS transaction_id, nullif(customer_id, '') AS customer_id,
       nullif(account_id, '') AS account_id, transaction_date, nullif(transaction_type, '') AS transaction_type,
       amount, nullif(merchant_category, '') AS merchant_category, nullif(description, '') AS description,
       nullif(channel, '') AS channel
FROM bank_transactions
"""

TRANSACTION_CLUSTERING = f"""
SELECT * EXCLUDE (loaded_at), transaction_date::DATE AS transaction_day,
       date_trunc('month', transaction_date)::DATE AS transaction_month, {NOW} AS created_at
FROM bank_transactions
"""

TRANSACTION_ARCHIVE = f"""
SELECT transaction_id, customer_id, account_id, transaction_date, amount, transaction_type, merchant_category,
       channel, description, 'Canada' AS location_country, city AS location_city,
       coalesce(composite_risk_score, 0) AS risk_score, {TODAY} AS processed_date,
       year(transaction_date)::INT AS archive_year, month(transaction_date)::INT AS archive_month
FROM bank_transactions
LEFT JOIN ({CUSTOMER_STAGING}) USING (customer_id)
LEFT JOIN ({CUSTOMER_RISK_PROFILE}) USING (customer_id)
WHERE transaction_date::DATE BETWEEN DATE '2019-01-01' AND DATE '2025-06-29'
"""
