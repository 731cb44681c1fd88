"""Queries on customer staging, the SCD Type 2 customer dimension and linked customer records."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, collect_list, sort_array, when

from tellerline import schemas
from tellerline.operators import networks
from tellerline.operators.customer_dimension import (
    INSERTED,
    UNKNOWN_KEY,
    enrich_customers,
    rebuild_history,
)
from tellerline.plans.marts import import_customer_versions, merge_customer_dimension
from tellerline.plans.repairs import REPAIRED, repair_customer_dimension
from tellerline.plans.staging import build_staging, merge_into_staging
from tellerline.queries.snapshot import SNAPSHOT_TIME, Snapshot

log = logging.getLogger(__name__)


def customer_staging(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the staging table: each customer's latest record, cleaned and quality-flagged."""
    snapshot = Snapshot(spark, data_dir, as_of)
    build_staging(snapshot.warehouse, snapshot.customers, as_of)
    return snapshot.warehouse.staged_customers.read().drop("merge_action")


def customer_change_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge all CDC records into the staging table as one batch, and return each row with its `merge_action`."""
    snapshot = Snapshot(spark, data_dir, as_of)
    build_staging(snapshot.warehouse, snapshot.customers, as_of)
    merge_into_staging(snapshot.warehouse, snapshot.customer_changes, as_of)
    return snapshot.warehouse.staged_customers.read().drop("processed_at")


def customer_enrichment(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return valid customers with masked contact details, age, segment, region, tenure and credit tier."""
    snapshot = Snapshot(spark, data_dir, as_of)
    return enrich_customers(snapshot.staged, snapshot.credit_scores, as_of)


def customer_dimension_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge the staged customers into the imported versions. `stored_key` is the pre-merge key, or -1 if new."""
    snapshot = Snapshot(spark, data_dir, as_of)
    import_customer_versions(snapshot.warehouse, snapshot.customer_versions)
    action_counts = merge_customer_dimension(
        snapshot.warehouse, snapshot.staged, snapshot.credit_scores, as_of
    )
    log.info("Customer versions by action: %s", dict(action_counts))
    stored_key = when(col("merge_action") == INSERTED, UNKNOWN_KEY).otherwise(
        col("customer_key")
    )
    output_columns = (
        name
        for name in schemas.CUSTOMER_VERSIONS.names
        if name not in ("customer_id", "updated_at")
    )
    versions = snapshot.warehouse.customer_dimension.read()
    return versions.select(
        "customer_id", stored_key.alias("stored_key"), *output_columns, "merge_action"
    )


def customer_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and write each customer's full version history from raw loads, CDC records and past bureau scores."""
    snapshot = Snapshot(spark, data_dir)
    history_table = snapshot.warehouse.customer_history
    history_table.replace(
        rebuild_history(
            snapshot.customers, snapshot.customer_changes, snapshot.credit_scores
        )
    )
    return history_table.read()


def dimension_history_repair(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Repair invalid histories in the imported versions, and return each remaining version with its replaced keys."""
    snapshot = Snapshot(spark, data_dir, as_of)
    import_customer_versions(snapshot.warehouse, snapshot.customer_versions)
    for check in repair_customer_dimension(snapshot.warehouse, as_of).collect():
        log.info("%s: %s", check.check_type, check.issue_description)
    by_replacement = snapshot.warehouse.replaced_versions.read().groupBy("replaced_by")
    replaced_keys = by_replacement.agg(sort_array(collect_list("customer_key"))).toDF(
        "customer_key", "replaced_keys"
    )
    versions = snapshot.warehouse.customer_dimension.read().join(
        replaced_keys, "customer_key", "left"
    )
    return versions.select(
        *schemas.CUSTOMER_VERSIONS.names,
        coalesce("replaced_keys", array()).alias("replaced_keys"),
        col("merge_action").eqNullSafe(REPAIRED).alias("repaired"),
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records linked directly or transitively by a shared insurance number, phone or email."""
    return networks.linked_customer_groups(Snapshot(spark, data_dir).staged)
