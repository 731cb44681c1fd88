"""Streaming aggregations in which late-arriving rows update the day, window or hour they belong to.

No watermark is set, because late data must not be dropped. Hourly aggregates are still small enough for Spark's state
store. State that grows with transaction volume is kept in stored tables, which each micro-batch reads only in part.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, to_date, trunc
from pyspark.sql.streaming import StreamingQuery

from tellerline import schemas
from tellerline.functions.clock import hour_start
from tellerline.operators.alerts import BURST_IDENTITY, burst_window, transaction_bursts
from tellerline.operators.facts import (
    get_accepted_transactions,
    derive_transaction_measures,
)
from tellerline.operators.monitoring import hourly_customer_quality, hourly_query_health
from tellerline.operators.probing import filter_by_batch_keys
from tellerline.operators.reshaping import drop_null_rows
from tellerline.operators.skew import skew_aware_join
from tellerline.operators.staging import filter_inserted_rows
from tellerline.operators.summaries import daily_totals
from tellerline.session import temporary_settings
from tellerline.sources.scratch import materialize
from tellerline.sources.stored_table import Batch, StoredTable
from tellerline.sources.warehouse import Warehouse
from tellerline.streaming.runner import start_stream, upsert

# Rows are partially aggregated before the shuffle and a year has only 8,760 hours, so a few state partitions suffice.
HOURLY_STATE_PARTITIONS = 2


def stream_daily_totals(
    transactions: DataFrame, warehouse: Warehouse, trigger: str = "1 hour"
) -> StreamingQuery:
    """Maintain totals per customer and transaction date, counting only the first valid record of each transaction.

    Each micro-batch rewrites only the affected week partitions.
    """
    totals_table = warehouse.live_daily_totals
    processed_ids_table = warehouse.table(
        "progress/counted_transactions",
        schemas.columns(transaction_id=schemas.STRING),
        sort_by=["transaction_id"],
    )
    group_keys = ["customer_id", "summary_date", "week"]
    additive_cols = [
        "transaction_count",
        "total_credit_amount",
        "total_debit_amount",
        "net_transaction_amount",
    ]

    def update_totals(df: DataFrame, batch: Batch) -> None:
        if not processed_ids_table.is_empty():
            df = skew_aware_join(
                df,
                filter_by_batch_keys(processed_ids_table.read(), df, "transaction_id"),
                ["transaction_id"],
                "left_anti",
            )
        accepted_df = materialize(
            get_accepted_transactions(
                df, ["customer_id", "transaction_date", "amount"]
            ),
            "new-rows",
        )
        date_col = col("transaction_date")
        facts_df = derive_transaction_measures(accepted_df).withColumns(
            {"summary_date": date_col, "week": trunc(date_col, "week")}
        )
        affected_weeks = totals_table.partitions_of(facts_df)
        subtotals_df = totals_table.read(affected_weeks).unionByName(
            facts_df.groupBy(*group_keys).agg(*daily_totals())
        )
        updated_df = subtotals_df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in additive_cols),
            F.max("max_transaction_amount").alias("max_transaction_amount"),
        )
        # Commit the totals first, so a replay after a failure between the writes still sees its IDs as unprocessed.
        totals_table.replace_partitions(updated_df, affected_weeks, batch)
        processed_ids_table.append(accepted_df, batch)
        processed_ids_table.compact_recent()

    projected_df = transactions.drop("merchant_category", "description", "channel")
    return start_stream(projected_df, update_totals, warehouse, "daily_totals", trigger)


def stream_velocity_alerts(
    changes: DataFrame, warehouse: Warehouse, trigger: str = "1 minute"
) -> StreamingQuery:
    """Maintain `transaction_bursts` incrementally by recomputing the windows affected by each micro-batch."""
    schema = schemas.columns(
        *(schemas.RAW_TRANSACTIONS[name] for name in BURST_IDENTITY), day=schemas.DATE
    )
    history_table = warehouse.table(
        "progress/velocity_transactions", schema, partition_by=["day"]
    )
    window_keys = ["customer_id", "window_start"]

    def update_alerts(df: DataFrame, batch: Batch) -> None:
        history_table.append(df.withColumn("day", to_date("transaction_date")), batch)
        history_table.compact_recent()
        windows_df = df.select("customer_id", burst_window()).withColumn(
            "window_start", col("window.start")
        )
        spanned_hours = explode(
            array(hour_start("window.start"), hour_start("window.end"))
        )
        hours_df = windows_df.select("customer_id", spanned_hours.alias("hour"))

        affected_days = history_table.partitions_of(
            hours_df.withColumn("day", to_date("hour"))
        )
        history_df = history_table.read(affected_days).withColumn(
            "hour", hour_start("transaction_date")
        )
        bursts_df = transaction_bursts(
            skew_aware_join(
                history_df, hours_df.distinct(), hours_df.columns, "left_semi"
            )
        )
        # Keep only this batch's windows. Others can extend beyond the hours read, so their counts may be incomplete.
        changed_df = bursts_df.join(
            windows_df.select(*window_keys).distinct(), window_keys, "left_semi"
        )
        alerts_df = materialize(
            changed_df.withColumn("day", to_date("window_start")), "bursts"
        )
        upsert(warehouse.velocity_alerts, alerts_df, window_keys, batch)

    valid_df = drop_null_rows(filter_inserted_rows(changes), *BURST_IDENTITY).select(
        *BURST_IDENTITY
    )
    return start_stream(valid_df, update_alerts, warehouse, "velocity_alerts", trigger)


def stream_customer_quality(
    changes: DataFrame,
    warehouse: Warehouse,
    trigger: str = "5 minutes",
    as_of: datetime | None = None,
) -> StreamingQuery:
    """Maintain `hourly_customer_quality`. Dates are validated against `as_of`, or by default each batch's date."""
    hourly_df = hourly_customer_quality(changes, as_of)
    return _start_hourly_upsert_stream(
        hourly_df,
        ["hour_start"],
        warehouse.hourly_quality,
        warehouse,
        "customer_quality",
        trigger,
    )


def stream_query_health(
    query_log: DataFrame, warehouse: Warehouse, trigger: str = "5 minutes"
) -> StreamingQuery:
    """Maintain `hourly_query_health` incrementally from the query log."""
    hourly_df = hourly_query_health(query_log)
    keys = ["warehouse_name", "hour_start"]
    return _start_hourly_upsert_stream(
        hourly_df,
        keys,
        warehouse.hourly_query_health,
        warehouse,
        "query_health",
        trigger,
    )


def _start_hourly_upsert_stream(
    hourly_df: DataFrame,
    keys: list[str],
    table: StoredTable,
    warehouse: Warehouse,
    name: str,
    trigger: str,
) -> StreamingQuery:
    def upsert_batch(updates_df: DataFrame, batch: Batch) -> None:
        upsert(table, updates_df, keys, batch)

    output_df = hourly_df.withColumn("month", trunc("hour_start", "month"))
    # A query's settings are fixed at startup, and every micro-batch commits one state store per shuffle partition.
    with temporary_settings(
        hourly_df.sparkSession,
        {"spark.sql.shuffle.partitions": str(HOURLY_STATE_PARTITIONS)},
    ):
        return start_stream(
            output_df,
            upsert_batch,
            warehouse,
            name,
            trigger,
            output_mode="update",
            keep_partitions=True,
        )
