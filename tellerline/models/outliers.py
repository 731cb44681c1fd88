"""Unsupervised anomaly ranking of transactions, without labels or fixed thresholds.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012): the model builds a histogram for each
feature, and a transaction's score is the sum of the negative log frequencies of its bins.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    floor,
    hour,
    length,
    lit,
    log,
    struct,
    zeroifnull,
)

from tellerline.functions.clock import timestamp_literal
from tellerline.models.context import with_customer_context
from tellerline.operators.fixed_dimensions import MERCHANTS
from tellerline.operators.numbering import add_row_numbers
from tellerline.sources.scratch import materialize, materialize_with_count


def outlier_features() -> dict[str, tuple[Column, Column]]:
    """Return each feature's peer group and binned value. Both are small integers, which bounds the histogram size.

    Bursts are compared among customers with a similar daily rate, since high hourly volume is normal for a business.
    """
    global_group = lit(0)
    rate_bucket = floor(log(4.0, 1 + col("daily_pace")))
    categories = lit([merchant.merchant_category for merchant in MERCHANTS])
    return {
        "size": (col("is_credit"), floor(col("size_surprise") * 2)),
        "hour": (global_group, hour("transaction_timestamp")),
        "category": (
            global_group,
            zeroifnull(array_position(categories, col("merchant_category"))),
        ),
        "burst": (rate_bucket, length(F.bin("last_hour"))),
    }


def rank_outliers(
    facts_df: DataFrame, since: datetime, as_of: datetime, outlier_percent: int = 1
) -> DataFrame:
    """Return the facts from `since` to `as_of` with an `anomaly_score`.

    `is_outlier` flags the top `outlier_percent` percent of scores, with ties broken by transaction id.
    """
    input_cols = (
        "transaction_timestamp",
        "transaction_date",
        "is_credit",
        "merchant_category",
    )
    output_cols = ("transaction_id", "customer_id", "transaction_amount")
    history_df = materialize(
        facts_df.filter(
            col("transaction_timestamp") <= timestamp_literal(as_of)
        ).select(*output_cols, *input_cols),
        "facts",
    )
    bins = {
        name: struct(
            peer_group.cast("int").alias("peers"), value.cast("int").alias("value")
        )
        for name, (peer_group, value) in outlier_features().items()
    }
    is_recent = col("transaction_timestamp") >= timestamp_literal(since)
    binned_df = (
        with_customer_context(history_df, is_recent, since)
        .withColumns(bins)
        .select(*output_cols, *bins)
    )
    binned_df, row_count = materialize_with_count(binned_df, "traits")

    peer_group_total = F.sum("count").over(Window.partitionBy("trait", "cell.peers"))
    histograms_df = (
        binned_df.unpivot([], list(bins), "trait", "cell")
        .groupBy("trait", "cell")
        .count()
    )
    neg_log_frequency = log(peer_group_total / col("count")).alias("rarity")
    bin_scores_df = materialize(
        histograms_df.select("trait", "cell", neg_log_frequency), "histograms"
    )
    scored_df = binned_df
    for name in bins:
        lookup_df = (
            bin_scores_df.filter(col("trait") == name)
            .drop("trait")
            .toDF(name, f"{name}_rarity")
        )
        scored_df = scored_df.join(broadcast(lookup_df), name)
    scored_df = scored_df.select(
        *output_cols, sum(col(f"{name}_rarity") for name in bins).alias("anomaly_score")
    )

    ranked_df = add_row_numbers(
        scored_df, "rank", [desc("anomaly_score"), "transaction_id"]
    )
    return ranked_df.withColumn(
        "is_outlier", col("rank") <= math.ceil(row_count * outlier_percent / 100)
    ).drop("rank")
