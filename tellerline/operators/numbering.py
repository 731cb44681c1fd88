"""Distributed row numbering for surrogate keys and ranks on tables too large for a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tellerline.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame, output_column: str, order: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as `output_column`, starting at `after + 1` and sorted by `order`.

    Rows are range-partitioned, sorted and materialized with their position in the partition. A row's number is that
    position plus the row counts of all preceding partitions. The result is deterministic if `order` has no ties.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = sorted_df.withColumns(
        {"_range": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df, "numbered")

    # One row per shuffle partition regardless of table size, so the global window and broadcast stay small.
    partition_sizes = indexed_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_position").alias("last_position")
    )
    cumulative_count = F.sum("size").over(Window.orderBy("_range"))
    offsets = partition_sizes.select(
        "_range", (after + cumulative_count - col("last_position")).alias("_shift")
    )
    joined_df = indexed_df.join(broadcast(offsets), "_range")
    return joined_df.select(
        *df.columns, (col("_position") + col("_shift")).alias(output_column)
    )
