"""Row-level security: region-based access to customers and transactions, with role-based masking."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    bit_xor,
    bool_and,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    max_by,
    size,
    struct,
    when,
    xxhash64,
)

from tellerline.functions.clock import timestamp_literal
from tellerline.functions.customers import PROVINCES, REGIONS, DEFAULT_REGION, region
from tellerline.functions.masking import DATA_ANALYST, ROLES, Policy
from tellerline.functions.rules import map_values
from tellerline.operators.governance import RAW_POLICIES
from tellerline.operators.skew import broadcast_if_small, skew_aware_join

SALES_REGIONS = (*REGIONS, DEFAULT_REGION)
# Placeholder region for customers without a valid province and transactions without a known customer.
UNASSIGNED_REGION = "Unplaced"


def get_current_grants(entitlements: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per `reader` and `region` granted at `as_of`, with the `role_name` and the region's `audience`.

    A reader's latest effective entitlement supersedes earlier ones. Entitlements with the same `valid_from` grant
    only the intersection of their regions, and no role if their roles conflict. Names must match exactly. Rows in
    `UNASSIGNED_REGION` could belong to any region, so they are visible only to readers with access to every region.
    An audience name consists of the region and a hash of its readers.
    """
    effective = entitlements.filter(
        (col("valid_from") <= timestamp_literal(as_of)) & (col("reader_name") != "")
    )
    role = coalesce("role_name", lit(""))
    region_access = {
        name: bool_and(array_contains("regions", name).eqNullSafe(True))
        for name in SALES_REGIONS
    }
    merged = effective.groupBy(col("reader_name").alias("reader"), "valid_from").agg(
        when(F.min(role) == F.max(role), F.min("role_name")).alias("role_name"),
        array_compact(
            array(
                *(when(is_allowed, name) for name, is_allowed in region_access.items())
            )
        ).alias("regions"),
    )
    latest = merged.groupBy("reader").agg(
        max_by(struct("role_name", "regions"), "valid_from").alias("latest")
    )
    regions = col("latest.regions")
    regions = when(
        size(regions) == len(SALES_REGIONS), array_append(regions, UNASSIGNED_REGION)
    ).otherwise(regions)
    grants = latest.select(
        "reader", "latest.role_name", explode(regions).alias("region")
    )
    audience = concat_ws("-", "region", F.hex(bit_xor(xxhash64("reader")))).alias(
        "audience"
    )
    return grants.join(broadcast(grants.groupBy("region").agg(audience)), "region")


def with_region(staged: DataFrame) -> DataFrame:
    """Add the `region` column that controls row-level access to each customer."""
    province = col("province")
    return staged.withColumn(
        "region",
        when(province.isin(*PROVINCES), region(province)).otherwise(UNASSIGNED_REGION),
    )


def get_entitled_customers(customers: DataFrame, grants: DataFrame) -> DataFrame:
    """Return one masked row per customer (from `with_region`) and entitled `reader`. Unknown roles get the strictest masks."""

    def mask_by_role(column: Column, policy: Policy) -> Column:
        return map_values(
            col("role_name"),
            {role: policy(column, role) for role in ROLES},
            policy(column, DATA_ANALYST),
        )

    masked_columns = {
        name: mask_by_role(col(name), policy) for name, policy in RAW_POLICIES.items()
    }
    entitled = skew_aware_join(
        customers, broadcast_if_small(grants.drop("audience")), ["region"], "inner"
    )
    return entitled.withColumns(masked_columns).drop("region", "role_name")


def get_entitled_transactions(
    transactions: DataFrame, customers: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return one row per transaction visible to at least one reader, with the `audience` of its customer's region."""
    customer_regions = broadcast_if_small(customers.select("customer_id", "region"))
    joined = skew_aware_join(transactions, customer_regions, ["customer_id"]).fillna(
        UNASSIGNED_REGION, "region"
    )
    return joined.join(
        broadcast(grants.select("region", "audience").distinct()), "region"
    ).drop("region")
