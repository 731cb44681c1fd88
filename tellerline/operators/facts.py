"""Build transaction facts from raw rows: exactly one fact per accepted transaction, and a reject reason for other rows."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_date,
    trunc,
    when,
    xxhash64,
)

from tellerline import schemas
from tellerline.functions.clock import date_key, quarter_hour_of_day, timestamp_literal
from tellerline.functions.rules import first_matching_label
from tellerline.operators.conform import conform_to_schema
from tellerline.operators.customer_dimension import UNKNOWN_KEY, get_current_keys
from tellerline.operators.fixed_dimensions import (
    build_channel_dimension,
    build_merchant_dimension,
)
from tellerline.operators.fraud import is_suspicious
from tellerline.operators.probing import flag_bloom_candidates
from tellerline.operators.reshaping import drop_null_rows, union_by_name
from tellerline.operators.risk import LARGE_AMOUNT
from tellerline.operators.skew import (
    with_hash_join_hint,
    is_broadcastable,
    min_row_per_key,
    skew_aware_join,
    salted_join,
    materialize_with_size,
)
from tellerline.sources.scratch import materialize

# Required raw columns, mapped to the reject reason used when they are null.
NULL_REJECT_REASONS = {
    "transaction_id": "NULL_TRANSACTION_ID",
    "customer_id": "NULL_CUSTOMER_ID",
    "transaction_date": "NULL_DATE",
    "amount": "NULL_AMOUNT",
}
# Deduplication keeps the earliest loaded row per ID. Ties go to the lowest values, compared in schema order.
DETAIL_COLUMNS = [
    name for name in schemas.TRANSACTION_RECORD.names if name != "transaction_id"
]
DEDUP_ORDER_COLUMNS = ["loaded_at", *DETAIL_COLUMNS]

# Default values for the fact columns that a load does not populate.
FACT_DEFAULTS = {
    "account_key": UNKNOWN_KEY,
    "transaction_fee": 0,
    "transaction_count": 1,
    "is_international": False,
    "is_flagged_transaction": False,
    "location_city": "Calgary",
    "location_country": "Canada",
}
NOT_NULL_COLUMNS = (
    "transaction_id",
    "customer_key",
    "customer_id",
    "date_key",
    "transaction_amount",
)


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables for surrogate key lookups. Without `accounts`, every fact gets the unknown account key."""

    customers: DataFrame
    accounts: DataFrame | None
    merchants: DataFrame
    channels: DataFrame

    @classmethod
    def around(
        cls, customers: DataFrame, accounts: DataFrame | None = None
    ) -> "Dimensions":
        """Combine the given customer versions and accounts with the static merchant and channel dimensions."""
        spark = customers.sparkSession
        return cls(
            customers,
            accounts,
            build_merchant_dimension(spark),
            build_channel_dimension(spark),
        )


@dataclass(frozen=True)
class ScoringInputs:
    """Inputs for scoring facts during a load: the customer risk profile and the anomalies since `scored_from`."""

    risk_profile: DataFrame
    anomalies: DataFrame
    scored_from: datetime


def null_reject_reason() -> Column:
    """Return the reject reason for the first required column that is null, or null if all are present."""
    return first_matching_label(
        {reason: isnull(name) for name, reason in NULL_REJECT_REASONS.items()}
    )


def raw_row_hash(timestamp_column: str = "transaction_date") -> Column:
    """Hash a raw row to distinguish the one that became a fact from other rows with the same transaction ID."""
    column_names = (
        timestamp_column if name == "transaction_date" else name
        for name in DEDUP_ORDER_COLUMNS
    )
    return xxhash64(
        *(expr for name in column_names for expr in (isnull(name), col(name)))
    )


def get_accepted_transactions(
    raw: DataFrame, columns: Collection[str] = DEDUP_ORDER_COLUMNS
) -> DataFrame:
    """Drop rows with nulls in required columns, deduplicate by transaction ID, and return the ID and `columns`.

    Columns that follow the last requested one in `DEDUP_ORDER_COLUMNS` cannot affect the result, so they are
    neither read nor shuffled.
    """
    order_columns = DEDUP_ORDER_COLUMNS[
        : max(map(DEDUP_ORDER_COLUMNS.index, columns)) + 1
    ]
    return min_row_per_key(
        drop_null_rows(raw, *NULL_REJECT_REASONS), ["transaction_id"], order_columns
    ).select("transaction_id", *columns)


def split_accepted_and_rejected(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into accepted rows (as in `get_accepted_transactions`) and rejected rows with a `reject_reason`.

    A duplicate is a REPEAT if its details match the accepted row and a CONFLICT otherwise. ID hashes are counted first
    to find possible duplicates, and only those and the rows with nulls in required columns are materialized and
    compared. False positives are simply accepted. The remaining rows are neither shuffled nor materialized, so each
    use of the accepted DataFrame rescans `raw`.
    """
    columns = schemas.RAW_TRANSACTIONS.names
    null_reason = null_reject_reason()
    hashed = raw.select(*columns, xxhash64("transaction_id").alias("digest"))
    duplicate_hashes = hashed.groupBy("digest").count().filter(col("count") > 1)
    flagged = flag_bloom_candidates(hashed, duplicate_hashes, "digest", "may_repeat")
    is_reject_candidate = null_reason.isNotNull() | col("may_repeat")

    # Exact duplicates differ only in this ID. It is nondeterministic, so materialize it to keep it stable below.
    row_id = monotonically_increasing_id().alias("copy")
    candidates = materialize(
        flagged.filter(is_reject_candidate).select(*columns, row_id),
        "doubtful-deliveries",
    )
    first_valid_row = F.min(
        when(
            null_reason.isNull(),
            struct("loaded_at", struct(*DETAIL_COLUMNS).alias("details"), "copy"),
        )
    )
    first_row_per_id = candidates.groupBy("transaction_id").agg(
        first_valid_row.alias("winner"), count("*").alias("count")
    )
    reason = when(struct(*DETAIL_COLUMNS) == col("winner.details"), "REPEAT").otherwise(
        "CONFLICT"
    )
    reason = coalesce(
        null_reason, when(col("copy") != col("winner.copy"), reason)
    ).alias("reject_reason")
    joined = salted_join(candidates, first_row_per_id, ["transaction_id"], size="count")
    classified = materialize(joined.select(*columns, reason), "judged-rows")
    is_accepted = isnull("reject_reason")
    return union_by_name(
        flagged.filter(~is_reject_candidate), classified.filter(is_accepted)
    ).select(*columns), classified.filter(~is_accepted)


def derive_transaction_measures(transactions: DataFrame) -> DataFrame:
    """Derive the date and time keys and the signed measures. `transaction_date` is truncated to a date."""
    return _with_measure_columns(_with_date_columns(transactions))


def _with_date_columns(transactions: DataFrame) -> DataFrame:
    timestamp = col("transaction_date")
    date_columns = {
        "transaction_date": to_date(timestamp),
        "transaction_month": trunc(timestamp, "month"),
    }
    return transactions.withColumns(
        {"transaction_timestamp": timestamp, **date_columns}
    )


def _with_measure_columns(transactions: DataFrame) -> DataFrame:
    timestamp = col("transaction_timestamp")
    amount = col("amount")
    zero = lit(0).cast(schemas.MONEY)
    derived_columns = {
        "date_key": date_key("transaction_date"),
        "time_key": quarter_hour_of_day(timestamp),
        "transaction_amount": amount,
        "abs_transaction_amount": F.abs(amount),
        "credit_amount": greatest(amount, zero),
        "debit_amount": greatest(-amount, zero),
        "is_credit": amount > 0,
        "is_debit": amount < 0,
        "is_large_transaction": F.abs(amount) > LARGE_AMOUNT,
    }
    return transactions.withColumns(derived_columns).drop("amount")


def with_customer_key(
    df: DataFrame,
    versions: DataFrame,
    risk_profile: DataFrame | None = None,
    accounts: DataFrame | None = None,
    ids_from: DataFrame | None = None,
) -> DataFrame:
    """Add the surrogate key of the customer's current version (-1 if there is none), shuffling `df` at most once.

    Passing `risk_profile` also adds `risk_score` (0 without a profile), and passing `accounts` adds `account_key`.
    `ids_from` is an optional table that is cheaper to scan than `df` and has all its (customer, account) ID pairs.
    """
    customers = get_current_keys(versions)
    defaults = {"customer_key": UNKNOWN_KEY}
    if risk_profile is not None:
        risk_scores = risk_profile.select(
            "customer_id", col("composite_risk_score").alias("risk_score")
        )
        customers, defaults["risk_score"] = (
            customers.join(risk_scores, "customer_id", "full"),
            0,
        )
    lookups = {"customer_id": materialize_with_size(customers)}
    if accounts is not None:
        lookups["account_id"] = materialize_with_size(
            accounts.select("account_id", "account_key")
        )
        defaults["account_key"] = UNKNOWN_KEY

    def join_lookups(target: DataFrame) -> DataFrame:
        for join_key, lookup in lookups.items():
            target = skew_aware_join(target, with_hash_join_hint(*lookup), [join_key])
        return target.fillna(defaults)

    if sum(not is_broadcastable(size) for _, size in lookups.values()) < 2:
        return join_lookups(df)
    # Neither lookup can be broadcast, so join both to the narrow distinct ID pairs and shuffle the wide rows only once.
    id_pairs = (df if ids_from is None else ids_from).select(*lookups).distinct()
    return skew_aware_join(
        df, with_hash_join_hint(join_lookups(id_pairs)), list(lookups)
    )


def with_static_dimension_keys(df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add `merchant_key` and `channel_key` by broadcasting the small static dimensions. Unmatched rows get -1."""
    merchants = dimensions.merchants.select("merchant_category", "merchant_key")
    channels = dimensions.channels.select(
        col("channel_name").alias("channel"), "channel_key"
    )
    return (
        df.join(broadcast(merchants), "merchant_category", "left")
        .join(broadcast(channels), "channel", "left")
        .fillna(UNKNOWN_KEY, ["merchant_key", "channel_key"])
    )


def with_fraud_scores(accepted: DataFrame, scoring_inputs: ScoringInputs) -> DataFrame:
    """Add `fraud_score` (0 if none) and the fraud flag, matching on customer, timestamp and amount as well as the ID."""
    join_keys = ["transaction_id", "customer_id", "transaction_date", "amount"]
    aggregations = [
        F.max("composite_anomaly_score").alias("fraud_score"),
        bool_or(is_suspicious()).alias("is_flagged_transaction"),
    ]
    fraud_scores, size = materialize_with_size(
        scoring_inputs.anomalies.groupBy(*join_keys).agg(*aggregations)
    )
    if is_broadcastable(size):
        scored = accepted.join(broadcast(fraud_scores), join_keys, "left")
    else:
        # Rows before `scored_from` cannot have a fraud score, so exclude them from the shuffle.
        is_recent = col("transaction_date") >= timestamp_literal(
            scoring_inputs.scored_from
        )
        scored = union_by_name(
            accepted.filter(is_recent).join(fraud_scores, join_keys, "left"),
            accepted.filter(~is_recent),
        )
    return scored.fillna({"fraud_score": 0, "is_flagged_transaction": False})


def build_transaction_facts(
    accepted: DataFrame,
    dimensions: Dimensions,
    as_of: datetime,
    scoring_inputs: ScoringInputs | None = None,
    apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Build rows for the fact table, which assigns `transaction_key`. Without `scoring_inputs`, both scores are null.

    A dimension key is -1 where there is no exact match. Most derived columns are added only after the steps that may
    shuffle. The last such step is `apply_layout`, which can use the month, date and customer columns, and whose sort
    order is preserved.
    """
    scored = with_fraud_scores(accepted, scoring_inputs) if scoring_inputs else accepted
    risk_profile = scoring_inputs and scoring_inputs.risk_profile
    keyed = with_customer_key(
        scored,
        dimensions.customers,
        risk_profile,
        dimensions.accounts,
        ids_from=accepted,
    )
    # Do not add joins after this step: the optimizer removes a sort that is below a join in the plan.
    partitioned = apply_layout(
        with_static_dimension_keys(_with_date_columns(keyed), dimensions)
    )
    facts = _with_measure_columns(
        partitioned.withColumn("delivery_digest", raw_row_hash("transaction_timestamp"))
    )
    now = timestamp_literal(as_of)
    timestamped = facts.withColumns(
        {"merchant_name": col("description"), "created_at": now, "updated_at": now}
    )
    return conform_to_schema(
        timestamped, schemas.TRANSACTION_FACTS, FACT_DEFAULTS, NOT_NULL_COLUMNS
    )
