"""Repair stored marts: fix customer version histories and remap the customer keys of facts and summaries.

Each step commits independently and derives its remaining work from the stored tables, so an interrupted job can
safely be rerun.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, zeroifnull

from tellerline.operators.customer_dimension import (
    UNKNOWN_KEY,
    UNTOUCHED,
    get_current_keys,
)
from tellerline.operators.history_repair import repair_history
from tellerline.operators.quality import (
    check_duplicates,
    check_histories,
    check_version_integrity,
)
from tellerline.operators.reshaping import drop_null_rows, union_by_name
from tellerline.operators.skew import (
    with_hash_join_hint,
    is_broadcastable,
    skew_aware_join,
    materialize_with_size,
)
from tellerline.session import small_tasks
from tellerline.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from tellerline.sources.stored_table import StoredTable
from tellerline.sources.warehouse import Warehouse

REPAIRED = "REPAIRED"


class RekeyResult(NamedTuple):
    """Counts of facts that were assigned a customer key and of facts that still have the unknown key."""

    rekeyed: int
    still_unknown: int


def repair_customer_dimension(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Repair the stored dimension, then return the results of the history audit and the two dimension checks.

    Changed versions get the `merge_action` REPAIRED. Dropped versions are first saved to `replaced_versions` with
    their replacement key.
    """
    dimension = warehouse.customer_dimension
    replaced_versions = warehouse.replaced_versions
    with scratch_scope(warehouse.spark):
        versions, repair_count = materialize_with_count(
            repair_history(dimension.read(), as_of), "repair", flag="repaired"
        )
        if repair_count:
            replaced_versions.append(
                drop_null_rows(versions, "replaced_by").join(
                    replaced_versions.read(), "customer_key", "left_anti"
                )
            )
            merge_action = when(col("repaired"), REPAIRED).otherwise(UNTOUCHED)
            dimension.replace(
                versions.filter(isnull("replaced_by")).withColumn(
                    "merge_action", merge_action
                )
            )
    return union_by_name(
        *(
            check(dimension.read())
            for check in (check_histories, check_duplicates, check_version_integrity)
        )
    )


def remap_replaced_keys(warehouse: Warehouse) -> int:
    """Remap facts and summaries from dropped versions to their replacements. Returns the number of facts updated."""
    dropped = warehouse.replaced_versions.read().join(
        warehouse.customer_dimension.read(), "customer_key", "left_anti"
    )
    key_mapping = dropped.groupBy("customer_key").agg(
        F.max("replaced_by").alias("new_key")
    )
    return _rekey_marts(warehouse, key_mapping, ["customer_key"], lit(True))


def count_fact_keys(facts: DataFrame) -> DataFrame:
    """Count facts by customer id and key, and also by month for the unknown key. The result is materialized eagerly."""
    month = when(col("customer_key") == UNKNOWN_KEY, col("transaction_month")).alias(
        "transaction_month"
    )
    return materialize(
        facts.groupBy("customer_id", "customer_key", month).count(), "fact-keys"
    )


def rekey_late_customers(
    warehouse: Warehouse, fact_key_counts: DataFrame | None = None
) -> RekeyResult:
    """Replace the unknown key in facts and summaries with each late-arriving customer's current surrogate key.

    To avoid a scan, pass an up-to-date `count_fact_keys` result for the stored facts as `fact_key_counts`.
    """
    is_unknown = col("customer_key") == UNKNOWN_KEY
    current_keys = get_current_keys(warehouse.customer_dimension.read()).filter(
        ~is_unknown
    )
    key_mapping = current_keys.withColumnRenamed("customer_key", "new_key")
    with scratch_scope(warehouse.spark):
        if fact_key_counts is None:
            fact_key_counts = count_fact_keys(warehouse.facts.read().filter(is_unknown))
        unknown_counts = fact_key_counts.filter(is_unknown)
        rekeyed_count = _rekey_marts(
            warehouse, key_mapping, ["customer_id"], is_unknown, unknown_counts
        )
        return RekeyResult(rekeyed_count, _sum_counts(unknown_counts) - rekeyed_count)


def _sum_counts(counts: DataFrame) -> int:
    return counts.agg(zeroifnull(F.sum("count"))).first()[0]


def _rekey_marts(
    warehouse: Warehouse,
    key_mapping: DataFrame,
    on: Sequence[str],
    is_eligible: Column,
    eligible_fact_counts: DataFrame | None = None,
) -> int:
    with scratch_scope(warehouse.spark):
        _rekey_table(warehouse.daily_summaries, key_mapping, on, is_eligible)
        return _sum_counts(
            _rekey_table(
                warehouse.facts, key_mapping, on, is_eligible, eligible_fact_counts
            )
        )


def _rekey_table(
    table: StoredTable,
    key_mapping: DataFrame,
    on: Sequence[str],
    is_eligible: Column,
    eligible_counts: DataFrame | None = None,
) -> DataFrame:
    """Set `customer_key` to the matching `new_key` on eligible rows, rewriting only the affected partitions.

    `eligible_counts` is an optional precomputed `count` of eligible rows by partition and the join keys `on`.
    Returns the counts of the updated rows.
    """
    if eligible_counts is None:
        eligible_counts = (
            table.read().filter(is_eligible).groupBy(*on, *table.partition_by).count()
        )
    matched_counts, num_matches = materialize_with_count(
        skew_aware_join(eligible_counts, key_mapping, on, "inner"), "due-for-new-keys"
    )
    if not num_matches:
        return matched_counts
    partitions = table.partitions_of(matched_counts)
    new_keys, size = materialize_with_size(
        matched_counts.select(*on, "new_key").distinct()
    )
    resolved_key = coalesce(when(is_eligible, col("new_key")), "customer_key")
    rekeyed = skew_aware_join(
        table.read(partitions), with_hash_join_hint(new_keys, size), on
    ).withColumn("customer_key", resolved_key)
    if is_broadcastable(size):
        # A broadcast join keeps each file's rows together and customer_key is not a sort key, so no shuffle is needed.
        locally_sorted = rekeyed.sortWithinPartitions(
            *table.partition_by, *table.sort_by
        )
        with small_tasks(table.spark):
            table.replace_partitions(locally_sorted, partitions, arranged=True)
    else:
        table.replace_partitions(rekeyed, partitions)
    return matched_counts
