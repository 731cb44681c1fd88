"""Customer staging: one cleaned and quality-flagged row per customer, kept up to date from the change feed."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_date,
    lit,
    lower,
    struct,
    trim,
    upper,
    when,
)

from tellerline import schemas
from tellerline.functions.clock import EPOCH, timestamp_literal
from tellerline.functions.rules import first_matching_label
from tellerline.operators.reshaping import drop_null_rows
from tellerline.operators.skew import max_row_per_key

VALID = "VALID"
INVALID_EMAIL = "INVALID_EMAIL"
INVALID_DOB = "INVALID_DOB"
INVALID_START_DATE = "INVALID_START_DATE"
QUALITY_RULES = (INVALID_EMAIL, INVALID_DOB, INVALID_START_DATE)

# A merge validates new customers against a subset of the rules and updates only these columns for existing ones.
MERGE_QUALITY_RULES = (INVALID_EMAIL, INVALID_DOB)
MERGED_COLUMNS = ("first_name", "last_name", "email")
INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNTOUCHED = "UNTOUCHED"

ATTRIBUTE_COLUMNS = [
    name for name in schemas.CUSTOMER_RECORD.names if name != "customer_id"
]


def is_valid() -> Column:
    """Return a predicate for staged customers that passed the data quality rules."""
    return col("data_quality_flag") == VALID


def is_active() -> Column:
    """Return a predicate for customers whose account status is Active."""
    return col("account_status") == "Active"


def filter_inserted_rows(changes_df: DataFrame) -> DataFrame:
    """Return the after-images from a change feed. An update arrives as a DELETE and an INSERT."""
    return changes_df.filter(col("action") == "INSERT").drop("action")


def standardize_name(column: str) -> Column:
    """Trim and upper-case a name column."""
    return upper(trim(column))


def standardize_customers(customers_df: DataFrame, as_of: datetime) -> DataFrame:
    """Trim names and email, upper-case the names, lower-case the email and set `processed_at`."""
    return customers_df.withColumns(
        {
            "first_name": standardize_name("first_name"),
            "last_name": standardize_name("last_name"),
            "email": lower(trim("email")),
            "processed_at": timestamp_literal(as_of),
        }
    )


def flag_customer_quality(
    customers_df: DataFrame,
    as_of: datetime | None,
    rules: Sequence[str] = QUALITY_RULES,
) -> DataFrame:
    """Add `data_quality_flag`: the first of `rules` that the row violates, otherwise VALID. Nulls pass every rule.

    Without `as_of`, dates are compared with the current date when the query or streaming micro-batch runs.
    """
    today = lit(as_of.date()) if as_of else current_date()
    violations = {
        INVALID_EMAIL: ~col("email").like("%@%.%"),
        INVALID_DOB: col("date_of_birth") > today,
        INVALID_START_DATE: col("customer_since") > today,
    }
    return customers_df.withColumn(
        "data_quality_flag",
        first_matching_label({rule: violations[rule] for rule in rules}, VALID),
    )


def stage_records(
    records_df: DataFrame, as_of: datetime, rules: Sequence[str] = QUALITY_RULES
) -> DataFrame:
    """Standardize every record and add its data quality flag."""
    return flag_customer_quality(standardize_customers(records_df, as_of), as_of, rules)


def stage_customers(raw_customers_df: DataFrame, as_of: datetime) -> DataFrame:
    """Deduplicate to each customer's latest loaded record and stage it. Ties go to the highest attribute values."""
    latest_df = max_row_per_key(
        drop_null_rows(raw_customers_df, "customer_id"),
        ["customer_id"],
        ["loaded_at", *ATTRIBUTE_COLUMNS],
    )
    return stage_records(latest_df, as_of).select(*schemas.STAGED_CUSTOMERS.names)


def merge_customer_changes(
    staged_df: DataFrame,
    changes_df: DataFrame,
    as_of: datetime,
    merged_columns: Collection[str] = MERGED_COLUMNS,
    one_by_one: bool = False,
) -> DataFrame:
    """Upsert a batch of changes into the staged customers and add each row's `merge_action`. Rows are never deleted.

    An existing customer takes `merged_columns` from its latest change and keeps the rest, including its quality flag.
    A new customer is inserted from its latest change. With `one_by_one`, the result is equivalent to merging changes
    sequentially by load time: a new customer is inserted from its first change and updated by the later ones.
    """
    stored_columns = [
        name for name in schemas.STAGED_CUSTOMERS.names if name != "customer_id"
    ]
    updated_columns = [*merged_columns, "processed_at"]
    existing_df = staged_df.select("customer_id", struct(*stored_columns).alias("old"))

    # For each changed customer, build the row to insert if it is new and the update values that apply in either case.
    first_and_latest_df = _select_first_and_latest_changes(changes_df, one_by_one)
    inserts_df = stage_records(
        first_and_latest_df.select("customer_id", "first.*", "latest"),
        as_of,
        MERGE_QUALITY_RULES,
    )
    latest_df = inserts_df.select(
        "customer_id", struct(*stored_columns).alias("new"), "latest.*"
    )
    incoming_df = standardize_customers(latest_df, as_of).select(
        "customer_id", "new", struct(*updated_columns).alias("update")
    )

    old, update = col("old"), col("update")
    merge_exprs = {name: coalesce(old, "new")[name] for name in stored_columns}
    merge_exprs |= {
        name: when(update.isNull(), merge_exprs[name]).otherwise(update[name])
        for name in updated_columns
    }
    merge_exprs["merge_action"] = first_matching_label(
        {UNTOUCHED: update.isNull(), INSERTED: old.isNull()}, UPDATED
    )
    return (
        existing_df.join(incoming_df, "customer_id", "full")
        .withColumns(merge_exprs)
        .select("customer_id", *merge_exprs)
    )


def _select_first_and_latest_changes(
    changes_df: DataFrame, one_by_one: bool
) -> DataFrame:
    """Return each customer's `latest` record and the one to apply `first`. Ties go to the highest attribute values."""
    record = struct(*ATTRIBUTE_COLUMNS).alias("record")
    latest = F.max(struct("loaded_at", record))["record"]
    earliest = F.max(struct(timestamp_literal(EPOCH) - col("loaded_at"), record))[
        "record"
    ]
    by_customer = drop_null_rows(
        filter_inserted_rows(changes_df), "customer_id"
    ).groupBy("customer_id")
    return by_customer.agg(
        (earliest if one_by_one else latest).alias("first"), latest.alias("latest")
    )
