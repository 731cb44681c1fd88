"""Shared streaming utilities: sources, triggers, clocks and exactly-once micro-batch processing."""

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tellerline.sources.files import READ_ALL_FILES_OPTIONS, HadoopFolder
from tellerline.sources.scratch import scratch_scope
from tellerline.sources.stored_table import Batch, StoredTable
from tellerline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Pass this instead of an interval such as "5 minutes" to process all available data and then stop (availableNow).
UNTIL_DRAINED = "until drained"

# A clock returns the processing time of a micro-batch.
Clock = Callable[[DataFrame], datetime]
CLOCK_METADATA_KEY = "clock"

# Target rows per partition when rebalancing a large, skewed micro-batch.
ROWS_PER_BLOCK = 50_000


def wall_clock(rows: DataFrame) -> datetime:
    """Return the current local system time."""
    return datetime.now()


def latest_arrival_clock(not_after: Clock = wall_clock) -> Clock:
    """Create a clock that returns the batch's maximum `loaded_at`, so that replays reproduce historical results.

    The value is capped at `not_after`, because one row with a far-future timestamp would expire all other data.
    """

    def clock(rows: DataFrame) -> datetime:
        upper_bound = not_after(rows)
        max_loaded_at = rows.agg(F.max("loaded_at")).first()[0] or upper_bound
        if max_loaded_at > upper_bound:
            log.warning(
                "A row claims to have arrived at %s; the clock is held at %s",
                max_loaded_at,
                upper_bound,
            )
        return min(max_loaded_at, upper_bound)

    return clock


def fixed_clock(timestamp: datetime) -> Clock:
    """Create a clock that always returns `timestamp`."""
    return lambda rows: timestamp


def clamp_to_stored_clock(now: datetime, table: StoredTable) -> datetime:
    """Return the later of `now` and the clock value that a previous batch saved in the table's metadata."""
    return max(
        now,
        datetime.fromisoformat(table.notes().get(CLOCK_METADATA_KEY, now.isoformat())),
    )


def read_feed_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory of Parquet files as a stream. The jobs also accept any other streaming source."""
    return (
        spark.readStream.schema(schema).options(**READ_ALL_FILES_OPTIONS).parquet(path)
    )


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    warehouse: Warehouse,
    name: str,
    trigger: str,
    output_mode: str = "append",
    keep_partitions: bool = False,
) -> StreamingQuery:
    """Call `batch_handler` for each non-empty micro-batch, resuming from the warehouse checkpoint for `name`.

    After a failure, Spark replays the last micro-batch with the same `Batch`, so tables that committed it skip it.
    Skewed batches are repartitioned, which costs an extra pass. Set `keep_partitions` to disable this for stateful
    streams or when row order must be preserved.
    """
    checkpoint_path = warehouse.path(f"progress/streams/{name}")

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        # Batch IDs restart if the checkpoint is lost, but the query then gets a new ID as well.
        query_id = json.loads(
            HadoopFolder(warehouse.spark, checkpoint_path).read_text("metadata")
        )["id"]
        rows = (rows if keep_partitions else _rebalance_if_skewed(rows)).persist()
        try:
            # Use a full count, because stateful operators only commit partitions that are fully consumed.
            if rows.count():
                with scratch_scope(warehouse.spark):
                    batch_handler(rows, Batch(f"{name}-{query_id}", batch_id))
        finally:
            rows.unpersist()

    trigger_options = (
        {"availableNow": True}
        if trigger == UNTIL_DRAINED
        else {"processingTime": trigger}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.foreachBatch(process_batch).trigger(**trigger_options).start()


def _rebalance_if_skewed(rows: DataFrame) -> DataFrame:
    """Repartition evenly if the largest partition exceeds both `ROWS_PER_BLOCK` and twice the average rows per core."""
    partition_sizes = [
        size for _, size in rows.groupBy(spark_partition_id()).count().collect()
    ]
    rows_per_core = (
        sum(partition_sizes) / rows.sparkSession.sparkContext.defaultParallelism
    )
    if max(partition_sizes, default=0) <= max(ROWS_PER_BLOCK, 2 * rows_per_core):
        return rows
    # Hash partition on all columns, because round-robin partitioning would first sort each input partition.
    tagged_df = rows.withColumn("_origin", spark_partition_id())
    return tagged_df.repartition(
        sum(partition_sizes) // ROWS_PER_BLOCK + 1, *tagged_df.columns
    ).drop("_origin")


def upsert(
    table: StoredTable, rows: DataFrame, keys: Sequence[str], batch: Batch | None = None
) -> None:
    """Upsert `rows` on `keys`, which must determine each row's partition. Only affected partitions are rewritten."""
    affected_partitions = table.partitions_of(rows)
    if affected_partitions:
        unchanged_df = table.read(affected_partitions).join(
            rows, list(keys), "left_anti"
        )
        table.replace_partitions(
            unchanged_df.unionByName(rows), affected_partitions, batch
        )
