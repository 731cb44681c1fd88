"""Repair SCD Type 2 histories flagged by the audit so that each is contiguous and has exactly one current version."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lead,
    lit,
    nullif,
    struct,
    when,
)

from tellerline.functions.clock import timestamp_literal
from tellerline.operators.customer_dimension import SCD_HIGH_DATE
from tellerline.operators.quality import audit_history
from tellerline.operators.skew import skew_aware_join


def repair_history(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return all versions with corrections applied, a `repaired` flag and, for duplicates to delete, a `replaced_by` key.

    A flagged customer's versions are deduplicated per effective date, preferring a current version and then the highest
    key. Each version expires when the next begins, so gaps go to the earlier version and overlaps to the later one. The
    last version is current. Versions are aggregated to one row per customer and day before the window sorts them.
    """
    dedup_keys = ["customer_id", "effective_date"]
    customer_key = col("customer_key")
    flagged_df = skew_aware_join(
        versions, audit_history(versions), ["customer_id"], "left_semi"
    )
    survivor_key = F.max(struct(col("is_current").eqNullSafe(True), customer_key))[
        "customer_key"
    ]
    survivors_df = flagged_df.groupBy(*dedup_keys).agg(
        survivor_key.alias("survivor"), (count("*") > 1).alias("had_rivals")
    )
    next_start = lead("effective_date").over(
        Window.partitionBy("customer_id").orderBy("effective_date")
    )
    joined_df = skew_aware_join(
        versions, survivors_df.withColumn("next_start", next_start), dedup_keys
    )

    expiration_date = coalesce("next_start", lit(SCD_HIGH_DATE))
    is_last = isnull("next_start")
    is_consistent = expiration_date.eqNullSafe(
        col("expiration_date")
    ) & is_last.eqNullSafe(col("is_current"))
    needs_repair = customer_key.eqNullSafe(col("survivor")) & (
        col("had_rivals") | ~is_consistent
    )
    corrections = {
        "expiration_date": expiration_date,
        "is_current": is_last,
        "updated_at": timestamp_literal(as_of),
    }
    updated_columns = {
        name: when(needs_repair, value).otherwise(col(name))
        for name, value in corrections.items()
    }
    status_columns = {
        "repaired": needs_repair,
        "replaced_by": nullif("survivor", customer_key),
    }
    return joined_df.withColumns(updated_columns | status_columns).select(
        *versions.columns, *status_columns
    )
