"""The customer dimension, a type 2 slowly changing dimension (SCD2).

A version is valid from its `effective_date` (inclusive) to its `expiration_date` (exclusive).
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc_nulls_first,
    explode,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from tellerline import schemas
from tellerline.functions import customers as classify
from tellerline.functions.clock import timestamp_literal, calendar_years_since
from tellerline.functions.masking import DATA_ANALYST, mask_email, mask_phone
from tellerline.functions.rules import first_matching_label, map_values
from tellerline.operators.conform import conform_to_schema
from tellerline.operators.credit import get_current_scores, get_score_history
from tellerline.operators.day_blocks import (
    blocks_containing_day,
    blocks_covering_period,
)
from tellerline.operators.numbering import add_row_numbers
from tellerline.operators.reshaping import drop_null_rows
from tellerline.operators.skew import (
    apply_with_skew_split,
    max_row_per_key,
    skew_aware_join,
)
from tellerline.operators.staging import (
    ATTRIBUTE_COLUMNS,
    filter_inserted_rows,
    is_valid,
    standardize_name,
)
from tellerline.sources.scratch import materialize

SCD_HIGH_DATE = date(2099, 12, 31)
UNKNOWN_KEY = -1
# A change in one of these columns creates a new version; changes in other columns are ignored until then.
TRACKED_COLUMNS = (
    "first_name",
    "last_name",
    "customer_segment",
    "account_status",
    "credit_score",
    "risk_category",
)
VERSION_COLUMNS = (
    "customer_key",
    "effective_date",
    "expiration_date",
    "is_current",
    "created_at",
    "updated_at",
)
DESCRIPTIVE_COLUMNS = [
    name for name in schemas.CUSTOMER_DIMENSION.names if name not in VERSION_COLUMNS
]

INSERTED = "INSERTED"
OVERWRITTEN = "OVERWRITTEN"
EXPIRED = "EXPIRED"
UNTOUCHED = "UNTOUCHED"
# Customers with at most this many versions use a plain join and date range filter for point-in-time lookups.
SHORT_HISTORY_MAX_VERSIONS = 32


def with_age_and_tenure(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Add age and tenure in calendar years, and an age-based `customer_segment` unless that column already exists."""
    age = calendar_years_since("date_of_birth", as_of)
    derived_columns = {
        "customer_age": age,
        "customer_tenure_years": calendar_years_since("customer_since", as_of),
    }
    if "customer_segment" not in staged.columns:
        derived_columns["customer_segment"] = classify.segment(age)
    return staged.withColumns(derived_columns)


def enrich_customers(
    staged: DataFrame, scores: DataFrame, as_of: datetime, role: str = DATA_ANALYST
) -> DataFrame:
    """Return the dimension attributes of every valid customer, with contact details masked for `role`."""
    scored = with_age_and_tenure(staged.filter(is_valid()), as_of).join(
        get_current_scores(scores), "customer_id", "left"
    )
    derived_columns = {
        "full_name": concat("first_name", lit(" "), "last_name"),
        "email_masked": mask_email(col("email"), role),
        "phone_masked": mask_phone(col("phone"), role),
        "age_group": classify.age_group(col("customer_age")),
        "region": classify.region(col("province")),
        "tenure_category": classify.tenure_category(col("customer_tenure_years")),
        "risk_tier": classify.credit_tier(col("credit_score")),
    }
    return scored.withColumns(derived_columns).select(*DESCRIPTIVE_COLUMNS)


def get_current_keys(versions: DataFrame) -> DataFrame:
    """Return each customer's surrogate key for new facts. If several versions are current, use the highest key."""
    return (
        versions.filter("is_current")
        .groupBy("customer_id")
        .agg(F.max("customer_key").alias("customer_key"))
    )


def merge_versions(
    versions: DataFrame, customers: DataFrame, as_of: datetime, max_key: int
) -> DataFrame:
    """Merge today's `customers` into the dimension and return all versions, each with its `merge_action`.

    A customer that is new, or differs from its current version in a tracked column, gets a version effective today
    with a surrogate key above `max_key`, and its other current versions expire. A second change on the same day
    overwrites that day's version and keeps its key. Customers missing from `customers` are left unchanged.
    """
    versions = versions.drop("merge_action")
    today = lit(as_of.date())
    now = timestamp_literal(as_of)
    incoming_versions = customers.withColumns(
        {
            "effective_date": today,
            "expiration_date": lit(SCD_HIGH_DATE),
            "is_current": lit(True),
            "created_at": now,
            "updated_at": now,
        }
    )
    current_versions = versions.filter("is_current").select(
        "customer_id",
        col("customer_key").alias("head_key"),
        (col("effective_date") == today).alias("began_today"),
        _tracked_state(TRACKED_COLUMNS).alias("head_state"),
    )
    latest_versions = max_row_per_key(
        current_versions, ["customer_id"], ["head_key", "began_today", "head_state"]
    )
    changed = (
        incoming_versions.join(latest_versions, "customer_id", "left")
        .filter(~_tracked_state(TRACKED_COLUMNS).eqNullSafe(col("head_state")))
        .withColumn("customer_key", when(col("began_today"), col("head_key")))
    )
    changed = materialize(
        conform_to_schema(changed, versions.schema), "changed-customers"
    )

    to_insert = changed.filter(isnull("customer_key")).drop("customer_key")
    inserted = add_row_numbers(
        to_insert, "customer_key", ["customer_id"], after=max_key
    )
    return _expire_or_overwrite_versions(versions, changed, as_of).unionByName(
        inserted.withColumn("merge_action", lit(INSERTED))
    )


def _expire_or_overwrite_versions(
    versions: DataFrame, changed: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the existing versions, overwritten or expired where their customer has a row in `changed`."""
    successor = col("successor")
    action = col("merge_action")
    action_conditions = {
        OVERWRITTEN: col("customer_key") == successor["customer_key"],
        EXPIRED: col("is_current") & successor.isNotNull(),
    }
    expiry_values = {
        "expiration_date": lit(as_of.date()),
        "is_current": lit(False),
        "updated_at": timestamp_literal(as_of),
    }
    updates = {
        name: map_values(
            action,
            {OVERWRITTEN: successor[name], EXPIRED: expiry_values.get(name, col(name))},
            col(name),
        )
        for name in versions.columns
        if name not in ("customer_key", "customer_id", "created_at")
    }
    joined = skew_aware_join(
        versions,
        changed.select("customer_id", struct("*").alias("successor")),
        ["customer_id"],
    )
    return (
        joined.withColumn(
            "merge_action", first_matching_label(action_conditions, UNTOUCHED)
        )
        .withColumns(updates)
        .drop("successor")
    )


def rebuild_history(
    raw_customers: DataFrame, changes: DataFrame, scores: DataFrame
) -> DataFrame:
    """Rebuild each customer's SCD2 history of name, status and bureau score from all loads, changes and past scores.

    Scores that predate a customer's first record are backfilled with that record's attributes. Events are first
    reduced to one per customer and day, so the number of calendar days bounds the size of each window partition.
    """
    records = drop_null_rows(
        raw_customers.unionByName(filter_inserted_rows(changes)), "customer_id"
    )
    daily_keys = ["customer_id", "effective_date"]
    daily_records = max_row_per_key(
        records.withColumn("effective_date", to_date("loaded_at")),
        daily_keys,
        ["loaded_at", *ATTRIBUTE_COLUMNS],
    )
    standardized_names = (
        standardize_name(name).alias(name) for name in ("first_name", "last_name")
    )
    profiles = daily_records.select(
        *daily_keys, struct(*standardized_names, "account_status").alias("profile")
    )
    events = profiles.join(
        get_score_history(scores).withColumnRenamed("score_date", "effective_date"),
        daily_keys,
        "full",
    )

    customer_window = Window.partitionBy("customer_id").orderBy("effective_date")
    unbounded_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    profile = coalesce(
        last("profile", ignorenulls=True).over(customer_window),
        first("profile", ignorenulls=True).over(unbounded_window),
    )
    filled = events.withColumns(
        {
            "profile": profile,
            "credit_score": last("credit_score", ignorenulls=True).over(
                customer_window
            ),
        }
    )
    states = drop_null_rows(filled, "profile").select(
        *daily_keys, "profile.*", "credit_score"
    )

    tracked_columns = ["first_name", "last_name", "account_status", "credit_score"]
    flagged = states.withColumn(
        "is_change",
        ~_tracked_state(tracked_columns).eqNullSafe(
            lag(_tracked_state(tracked_columns)).over(customer_window)
        ),
    )
    next_effective_date = lead("effective_date").over(customer_window)
    return flagged.filter("is_change").select(
        *daily_keys,
        coalesce(next_effective_date, lit(SCD_HIGH_DATE)).alias("expiration_date"),
        next_effective_date.isNull().alias("is_current"),
        *tracked_columns,
    )


def join_point_in_time_version(
    facts: DataFrame,
    versions: DataFrame,
    attributes: Sequence[str],
    skew_threshold: int = SHORT_HISTORY_MAX_VERSIONS,
) -> DataFrame:
    """Set each fact's `customer_key` to the version valid on its transaction date, and add that version's `attributes`.

    Overlapping versions are resolved by the latest effective date and then the highest key. The lookup runs on
    distinct (customer, date) pairs rather than on the facts, and does a bounded amount of work per pair.
    """
    period_keys = ["customer_id", "effective_date", "expiration_date"]
    expiration_window = Window.partitionBy("customer_id", "effective_date").orderBy(
        desc_nulls_first("expiration_date")
    )
    eligible_versions = (
        max_row_per_key(versions, period_keys, ["customer_key", *attributes])
        .withColumn(
            "can_win",
            col("customer_key") == F.max("customer_key").over(expiration_window),
        )
        .filter("can_win")
    )
    join_keys = ["customer_id", "transaction_date"]
    customer_days = facts.select(*join_keys).distinct()
    order_columns = ["effective_date", "customer_key", *attributes]
    day = col("transaction_date")
    start = col("effective_date")
    end = col("expiration_date")

    def find_valid_versions(periods: DataFrame, is_skewed: bool) -> DataFrame:
        if is_skewed:
            block_keys = ["customer_id", "block"]
            latest_per_block = max_row_per_key(
                periods.withColumn(
                    "block", explode(blocks_covering_period(start, end))
                ),
                block_keys,
                order_columns,
            )
            skewed_days = skew_aware_join(
                customer_days,
                periods.select("customer_id").distinct(),
                ["customer_id"],
                "left_semi",
            )
            matches = skew_aware_join(
                skewed_days.withColumn("block", explode(blocks_containing_day(day))),
                latest_per_block,
                block_keys,
                "inner",
            )
        else:
            matches = skew_aware_join(
                customer_days, periods, ["customer_id"], "inner"
            ).filter((start <= day) & (end.isNull() | (day < end)))
        return matches.select(*join_keys, *order_columns)

    candidates = apply_with_skew_split(
        eligible_versions, "customer_id", find_valid_versions, skew_threshold
    )
    version_lookup = max_row_per_key(candidates, join_keys, order_columns)

    resolved_key = coalesce("customer_key", lit(UNKNOWN_KEY))
    joined = skew_aware_join(
        facts.withColumnRenamed("customer_key", "current_key"),
        version_lookup,
        join_keys,
    )
    rekeyed = joined.withColumns(
        {
            "customer_key": resolved_key,
            "differs_from_current": resolved_key != col("current_key"),
        }
    )
    return rekeyed.drop("current_key", "effective_date")


def _tracked_state(tracked_columns: Sequence[str]) -> Column:
    """Build a struct for change detection, replacing nulls with an empty string (or 0 for `credit_score`)."""
    return struct(
        *(
            coalesce(name, lit(0 if name == "credit_score" else "")).alias(name)
            for name in tracked_columns
        )
    )
