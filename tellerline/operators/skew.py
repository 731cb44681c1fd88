"""Utilities for skewed data, where a hot key such as a corporate customer accounts for a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tellerline.functions.rules import all_of
from tellerline.sources.scratch import materialize, materialize_with_count

# Maximum number of rows per key that a single task sorts or collects into an array.
HOT_KEY_THRESHOLD = 50_000
# Narrow tables with up to this many rows are broadcast. Larger ones use a shuffle join.
MAX_BROADCAST_ROWS = 500_000
# For size estimates, a row with more bytes of string data than this counts as multiple rows.
NARROW_ROW_BYTES = 64


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its size, expressed as an equivalent number of narrow rows."""
    string_bytes = sum(
        (
            zeroifnull(octet_length(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        ),
        lit(0),
    )
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, count("*").alias("rows"), F.sum(string_bytes).alias("bytes")
        ),
        "lookup",
    )
    return materialized_df, max(
        observation.get["rows"], (observation.get["bytes"] or 0) // NARROW_ROW_BYTES
    )


def is_broadcastable(row_count: int) -> bool:
    """Return whether a table of `row_count` narrow rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` is small. Without `row_count` (in narrow rows), calls `materialize_with_size`."""
    df, row_count = materialize_with_size(df) if row_count is None else (df, row_count)
    return broadcast(df) if is_broadcastable(row_count) else df


def with_hash_join_hint(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Hint a hash join for a table with one row per key, to avoid sorting the wide rows on the other side.

    Small tables go through `broadcast_if_small`. A table too large for both that and Spark's automatic broadcast gets a
    shuffle hash hint, provided its average size per shuffle partition is within the broadcast limit.
    """
    df, row_count = materialize_with_size(df) if row_count is None else (df, row_count)
    if is_broadcastable(row_count) or _is_auto_broadcast(df):
        return broadcast_if_small(df, row_count)
    rows_per_partition = row_count / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.hint("shuffle_hash") if is_broadcastable(rows_per_partition) else df


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join `df` to `lookup_df` on `keys` so that adaptive query execution (AQE) can split a hot key.

    Unless `lookup_df` is broadcast, Spark splits a skewed partition only if both sides come directly from a shuffle and
    nothing downstream relies on the join's partitioning. That rules out a plain join to an aggregate over the same key.
    Null-safe equality uses different shuffle keys, so it qualifies.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    size: str,
    busy_above: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Run `skew_aware_join` with hot keys salted. Column `size` of `lookup_df` holds each key's row count in `df`.

    AQE detects skew from compressed bytes, so it misses large numbers of identical rows. Here a hot key's rows are
    salted by source partition ID, and its lookup row is replicated for each salt. `lookup_df` is materialized eagerly.
    """
    lookup_df, hot_key_count = materialize_with_count(
        lookup_df.withColumn("_busy", col(size) > busy_above), "lookup", flag="_busy"
    )
    if not hot_key_count:
        return skew_aware_join(df, lookup_df.drop("_busy"), keys)
    num_salts = ceil(col(size) / busy_above)
    hot_keys_df = broadcast_if_small(
        lookup_df.filter("_busy").select(*keys, num_salts.alias("_salt")), hot_key_count
    )
    salted_df = skew_aware_join(df, hot_keys_df, keys).withColumn(
        "_salt", zeroifnull(spark_partition_id() % col("_salt"))
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return skew_aware_join(salted_df, replicated_df, [*keys, "_salt"]).drop(
        "_busy", "_salt"
    )


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `order` columns of each key's minimum row. Nulls sort first and strings by code point.

    This is an aggregation, so each task shuffles at most one row per key.
    """
    return _select_row_per_key(df, keys, F.min(struct(*order)))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the `keys` and `order` columns of each key's maximum row, ordered as in `min_row_per_key`."""
    return _select_row_per_key(df, keys, F.max(struct(*order)))


def apply_with_skew_split(
    df: DataFrame,
    key: str,
    transform_fn: Callable[[DataFrame, bool], DataFrame],
    busy_above: int = HOT_KEY_THRESHOLD,
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform_fn(df, is_hot)` separately to regular keys and hot keys, and union the results.

    A regular key has at most `busy_above` rows, so `transform_fn` may process them in a single task. For hot keys it
    must distribute each key across many tasks. That takes several passes, so their rows are first materialized to
    scratch storage. Rows per key are counted eagerly unless `key_counts_df` already provides each key's `count`. The
    second call is skipped if there are no hot keys.
    """
    key_counts_df = df.groupBy(key).count() if key_counts_df is None else key_counts_df
    hot_keys_df, hot_key_count = materialize_with_count(
        key_counts_df.filter(col("count") > busy_above).select(key), "busy-keys"
    )
    if not hot_key_count:
        return transform_fn(df, False)
    hot_keys_df = broadcast_if_small(hot_keys_df, hot_key_count)
    regular_df, hot_df = (
        skew_aware_join(df, hot_keys_df, [key], how)
        for how in ("left_anti", "left_semi")
    )
    return transform_fn(regular_df, False).unionByName(
        transform_fn(materialize(hot_df, "busy-rows"), True)
    )


def _is_auto_broadcast(df: DataFrame) -> bool:
    threshold_bytes = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold_bytes
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
