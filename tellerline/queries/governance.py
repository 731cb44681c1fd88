"""Data governance queries: PII masking, row-level security, access auditing and compliance reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tellerline.functions.masking import ROLES
from tellerline.functions.statistics import money_sum
from tellerline.operators import governance
from tellerline.operators.reshaping import union_by_name
from tellerline.operators.skew import broadcast_if_small, skew_aware_join
from tellerline.plans import publishing
from tellerline.queries.snapshot import SNAPSHOT_TIME, Snapshot
from tellerline.sources.scratch import materialize


def masked_customer_views(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish masked customer tables per role and return the PII columns of each role's raw customer table."""
    snapshot = Snapshot(spark, data_dir, as_of)
    publishing.publish_masked_customers(
        snapshot.warehouse, snapshot.customers, materialize(snapshot.staged, "staged")
    )
    role_dfs = (
        snapshot.warehouse.published(role, publishing.RAW_CUSTOMERS)
        .read()
        .withColumn("role_name", lit(role))
        for role in ROLES
    )
    return union_by_name(*role_dfs).select(
        "role_name", "customer_id", *governance.RAW_POLICIES
    )


def row_level_access(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Publish each reader's customers and transactions, and return the visible data per reader and customer.

    Readers and their regions come from the entitlements in effect at `as_of`. `has_profile` is false for transactions
    with a missing or unknown customer, which are visible only to readers entitled to every region.
    """
    snapshot = Snapshot(spark, data_dir, as_of)
    join_keys = ["reader", "customer_id"]
    publishing.publish_entitled_rows(
        snapshot.warehouse,
        snapshot.staged,
        snapshot.transactions,
        snapshot.entitlements,
        as_of,
    )
    published_dfs = {
        table: publishing.entitled_rows(snapshot.warehouse, table)
        for table in publishing.ENTITLED_TABLES
    }
    profiles_df = published_dfs["customers"].select(
        *join_keys,
        lit(True).alias("has_profile"),
        "province",
        "account_status",
        *governance.RAW_POLICIES
    )
    agg_exprs = [
        count("*").alias("transaction_count"),
        money_sum("amount").alias("net_amount"),
    ]
    totals_df = (
        published_dfs["transactions"].groupBy("audience", "customer_id").agg(*agg_exprs)
    )
    readers_df = broadcast_if_small(
        published_dfs["grants"].select("audience", "reader")
    )
    activity_df = skew_aware_join(totals_df, readers_df, ["audience"], "inner").drop(
        "audience"
    )
    return profiles_df.join(activity_df, join_keys, "full").fillna(
        {"has_profile": False, "transaction_count": 0, "net_amount": 0}
    )


def personal_data_access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count queries that reference masked PII columns, per user and day."""
    return governance.personal_data_access(Snapshot(spark, data_dir).query_history)


def compliance_report(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report monthly findings for 14 controls covering customers, transactions, ingestion and PII access."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return governance.compliance_report(
        snapshot.staged, snapshot.transactions, snapshot.query_history, as_of
    )
