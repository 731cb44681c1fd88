"""Link analysis for fraud investigations: customers connected by shared identifiers or shared accounts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    regexp_replace,
    when,
)

from tellerline.functions.clock import timestamp_literal
from tellerline.operators.graph import connected_components, find_nearest_sources
from tellerline.operators.reshaping import drop_null_rows
from tellerline.operators.skew import skew_aware_join
from tellerline.operators.staging import INVALID_EMAIL
from tellerline.sources.scratch import materialize


def linked_customer_groups(staged_customers: DataFrame) -> DataFrame:
    """Group customers that are transitively linked by a shared social insurance number, phone or email.

    The group ID is the group's minimum customer ID. Placeholder numbers and invalid email addresses do not create links.
    """
    identifiers = {
        "sin": _normalize_digits("sin"),
        "phone": _normalize_digits("phone"),
        "email": when(col("data_quality_flag") != INVALID_EMAIL, col("email")),
    }
    match_keys = array(
        *(concat(lit(f"{id_type}:"), value) for id_type, value in identifiers.items())
    )
    memberships = drop_null_rows(
        staged_customers.select(
            col("customer_id").alias("node"), explode(match_keys).alias("group")
        ),
        "group",
    )
    components = materialize(
        connected_components(memberships).withColumnRenamed("node", "customer_id"),
        "linked",
    )

    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    return staged_customers.join(
        skew_aware_join(components, groups, ["component"], "inner"),
        "customer_id",
        "left",
    ).select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def shared_account_exposure(
    transactions: DataFrame, reviews: DataFrame, confirmed_since: datetime
) -> DataFrame:
    """Count the shared-account hops from each reachable customer to the nearest customer with recently confirmed fraud."""
    confirmed_frauds = reviews.filter(
        col("is_fraud") & (col("reviewed_at") >= timestamp_literal(confirmed_since))
    )
    memberships = drop_null_rows(transactions, "customer_id").withColumnsRenamed(
        {"customer_id": "node", "account_id": "group"}
    )
    fraud_sources = skew_aware_join(
        memberships, confirmed_frauds, ["transaction_id"], "left_semi"
    )
    distances = find_nearest_sources(
        drop_null_rows(memberships, "group").select("node", "group"), fraud_sources
    )
    return distances.withColumnsRenamed(
        {"node": "customer_id", "source": "nearest_source"}
    )


def _normalize_digits(column: str) -> Column:
    """Strip non-digit characters, returning null if the value has no nonzero digit."""
    return when(col(column).rlike("[1-9]"), regexp_replace(column, "[^0-9]", ""))
