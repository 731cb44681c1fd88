"""Shared fragments for the DuckDB reference SQL, which runs only in tests and favors readability over speed."""

from tellerline.queries.snapshot import SNAPSHOT_TIME

NOW = f"TIMESTAMP '{SNAPSHOT_TIME}'"
TODAY = f"DATE '{SNAPSHOT_TIME.date()}'"

CUSTOMER_FIELDS = (
    "first_name, last_name, email, phone, date_of_birth, address, city, province, postal_code, sin, "
    "customer_since, account_status"
)
TRANSACTION_FIELDS = "customer_id, account_id, transaction_date, transaction_type, amount, merchant_category, description, channel"


def order_desc_sql(columns: str) -> str:
    """Build an ORDER BY list that sorts each column descending, with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


def order_asc_sql(columns: str) -> str:
    """Build an ORDER BY list that sorts each column ascending, with nulls first."""
    return ", ".join(f"{name} NULLS FIRST" for name in columns.split(", "))


def rounded_ratio_sql(
    numerator: str, denominator: str, result_type: str, places: int = 2
) -> str:
    """Build SQL that divides two integers, rounding half away from zero using integer arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scaled_ratio = f"sign({dividend}) * ((abs({dividend}) * {2 * 10**places} + {divisor}) // (2 * {divisor}))"
    return f"(({scaled_ratio})::DECIMAL(30, 0) * {10**-places})::{result_type}"


def matching_labels_sql(**conditions: str) -> str:
    """Build a SQL list expression containing the labels whose conditions are true."""
    cases = ", ".join(
        f"if({condition}, '{label}', NULL)" for label, condition in conditions.items()
    )
    return f"list_filter([{cases}], lambda label: label IS NOT NULL)"
