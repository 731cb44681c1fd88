"""Behavioral customer segmentation with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    log1p,
    row_number,
    sqrt,
    stddev_pop,
    struct,
)

from tellerline.operators.risk import USAGE_COLUMNS
from tellerline.sources.scratch import materialize, materialize_with_count
from tellerline.sources.warehouse import Warehouse

MIN_TRANSACTIONS = 5
# k-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3)
MIN_TASKS, CUSTOMERS_PER_TASK = 8, 250_000
# Floating-point means vary slightly with the order in which partitions finish. Rounding keeps them deterministic.
ROUNDING_DECIMALS = 9


def behavior_features() -> dict[str, Column]:
    """Return activity, average amount, channel mix and after-hours features over `transaction_behavior`."""
    transaction_count = col("total_transactions")
    return {
        "activity": log(transaction_count),
        "typical_size": log1p(
            (col("total_credits") + col("total_debits")).cast("double")
            / transaction_count
        ),
        **{
            f"{name}_share": col(name) / transaction_count
            for name in (*USAGE_COLUMNS, "after_hours_transactions")
        },
    }


def segment_customers(
    warehouse: Warehouse, behavior_df: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return each customer's `segment` (numbered largest first) and `distance` to its centroid. Saves the centroids."""
    features = behavior_features()
    features_df = behavior_df.filter(
        col("total_transactions") >= MIN_TRANSACTIONS
    ).withColumns(features)
    customers_df, row_count = materialize_with_count(
        features_df.select("customer_id", "total_transactions", *features), "behavior"
    )
    scaled_df = _standardize_features(customers_df, list(features))
    clustered_df = (
        _assign_clusters(scaled_df, list(features), num_segments, row_count)
        if row_count
        else scaled_df.withColumn("cluster", lit(0))
    )

    size_window = Window.orderBy(count("*").desc(), F.min("customer_id"))
    warehouse.segment_centres.replace(
        clustered_df.groupBy("cluster").agg(
            row_number().over(size_window).alias("segment"),
            count("*").alias("customer_count"),
            *(
                F.round(avg(name), ROUNDING_DECIMALS).alias(f"mean_{name}")
                for name in features
            ),
        )
    )
    distance = sqrt(sum((col(name) - col(f"mean_{name}")) ** 2 for name in features))
    with_centroids_df = clustered_df.join(
        broadcast(warehouse.segment_centres.read()), "cluster"
    )
    return with_centroids_df.select(
        "customer_id", "total_transactions", "segment", distance.alias("distance")
    )


def _standardize_features(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """Scale each feature to mean 0 and population standard deviation 1. Constant features become 0."""
    stat_aggs = (
        struct(
            F.round(avg(name), ROUNDING_DECIMALS),
            F.round(stddev_pop(name), ROUNDING_DECIMALS),
        )
        for name in feature_cols
    )
    feature_stats = zip(feature_cols, df.agg(*stat_aggs).first())
    return df.withColumns(
        {
            name: (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, (mean, stddev) in feature_stats
        }
    )


def _assign_clusters(
    df: DataFrame, feature_cols: list[str], num_clusters: int, row_count: int
) -> DataFrame:
    """Add a `cluster` column. Seeded initialization samples by position, so rows are first sorted deterministically."""
    num_partitions = MIN_TASKS + row_count // CUSTOMERS_PER_TASK
    sorted_df = df.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    vectors_df = sorted_df.withColumn(
        "features", array_to_vector(array(*feature_cols))
    ).persist()
    try:
        estimators = (
            KMeans(
                k=num_clusters,
                seed=seed,
                maxIter=100,
                tol=1e-2,
                predictionCol="cluster",
            )
            for seed in SEEDS
        )
        models = [estimator.fit(vectors_df) for estimator in estimators]
        best_model = min(
            models,
            key=lambda model: round(
                model.summary.trainingCost / row_count, ROUNDING_DECIMALS
            ),
        )
        return materialize(
            best_model.transform(vectors_df).drop("features"), "clusters"
        )
    finally:
        vectors_df.unpersist()
