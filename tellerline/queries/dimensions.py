"""Queries that write each static dimension and return it with a raw transaction count per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, zeroifnull

from tellerline.functions.clock import quarter_hour_of_day
from tellerline.operators import fixed_dimensions
from tellerline.queries.snapshot import Snapshot
from tellerline.sources.stored_table import StoredTable


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, including holidays and fiscal periods, and return it with transaction counts."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.warehouse.dates.replace(fixed_dimensions.build_date_dimension(spark))
    return _with_transaction_counts(
        snapshot.warehouse.dates,
        "date_actual",
        snapshot.transactions,
        to_date("transaction_date"),
    )


def time_of_day_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the time-of-day dimension (96 quarter-hour intervals) and return it with transaction counts."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.warehouse.times_of_day.replace(
        fixed_dimensions.build_time_of_day_dimension(spark)
    )
    return _with_transaction_counts(
        snapshot.warehouse.times_of_day,
        "time_key",
        snapshot.transactions,
        quarter_hour_of_day("transaction_date"),
    )


def merchant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merchant category dimension with stable surrogate keys and return it with transaction counts."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.warehouse.merchants.replace(
        fixed_dimensions.build_merchant_dimension(spark)
    )
    counts_df = _with_transaction_counts(
        snapshot.warehouse.merchants,
        "merchant_category",
        snapshot.transactions,
        col("merchant_category"),
    )
    return counts_df.drop("category_description", "typical_transaction_range")


def channel_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the channel dimension with stable surrogate keys and return it with transaction counts."""
    snapshot = Snapshot(spark, data_dir)
    snapshot.warehouse.channels.replace(fixed_dimensions.build_channel_dimension(spark))
    return _with_transaction_counts(
        snapshot.warehouse.channels,
        "channel_name",
        snapshot.transactions,
        col("channel"),
    )


def _with_transaction_counts(
    table: StoredTable, key: str, transactions: DataFrame, value: Column
) -> DataFrame:
    dimension_df = table.read()
    joined_df = dimension_df.join(
        transactions.groupBy(value.alias(key)).count(), key, "left"
    )
    return joined_df.select(
        *dimension_df.columns, zeroifnull("count").alias("transaction_count")
    )
