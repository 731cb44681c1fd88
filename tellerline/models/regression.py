"""Linear and logistic models that are fitted with MLlib and applied as plain column expressions."""

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    lit,
    try_divide,
    zeroifnull,
)

from tellerline.sources.stored_table import StoredTable

log = logging.getLogger(__name__)

INTERCEPT = "(intercept)"
# Floating-point sums across partitions vary slightly between runs. Rounding keeps the weights deterministic.
WEIGHT_DECIMALS = 6
# Predictions that are equal when rounded to this many decimals count as ties during evaluation.
PREDICTION_DECIMALS = 4


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column, plus an intercept."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        feature_cols: list[str],
        label_col: str,
        penalty: float,
        prior: float,
    ) -> "LinearModel":
        """Fit a ridge regression, logistic if `label_col` is boolean. With no training rows, it predicts `prior`."""
        is_logistic = dict(train_df.dtypes)[label_col] == "boolean"
        vectors_df = train_df.select(
            array_to_vector(array(*feature_cols)).alias("features"),
            col(label_col).cast("double").alias("label"),
        ).persist()
        try:
            row_count, label_mean, label_varies = vectors_df.agg(
                count("*"), avg("label"), F.min("label") < F.max("label")
            ).first()
            if not label_varies:
                smoothed_mean = (row_count * (label_mean or 0) + prior) / (
                    row_count + 1
                )
                return cls(
                    {
                        INTERCEPT: (
                            math.log(smoothed_mean / (1 - smoothed_mean))
                            if is_logistic
                            else smoothed_mean
                        )
                    }
                )
            family = "binomial" if is_logistic else "gaussian"
            model = GeneralizedLinearRegression(
                family=family, regParam=penalty / row_count
            ).fit(vectors_df)
        finally:
            vectors_df.unpersist()
        weights = {
            INTERCEPT: model.intercept,
            **dict(zip(feature_cols, model.coefficients)),
        }
        return cls(
            {
                name: round(float(weight), WEIGHT_DECIMALS)
                for name, weight in weights.items()
            }
        )

    @classmethod
    def load(cls, table: StoredTable) -> "LinearModel":
        """Load the model most recently saved to `table`."""
        return cls(dict(table.read().collect()))

    def save(self, table: StoredTable) -> None:
        """Save the model as one row per weight, which also makes it easy to audit."""
        weights_table = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        table.replace(table.spark.createDataFrame(weights_table).coalesce(1))

    def estimate(self) -> Column:
        """Return the weighted sum of the feature columns plus the intercept."""
        terms = (
            col(name) * weight
            for name, weight in sorted(self.weights.items())
            if name != INTERCEPT
        )
        return sum(terms, lit(self.weights[INTERCEPT]))

    def probability(self) -> Column:
        """Return the predicted probability for a logistic model."""
        return 1 / (1 + exp(-self.estimate()))


def evaluate_predictions(
    predictions_df: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Return one row of metrics: example count, positive rate, mean prediction and ROC AUC.

    AUC is the probability that a positive example outranks a negative one, computed from a histogram of predictions.
    """
    histogram_df = predictions_df.groupBy(
        F.round(probability_col, PREDICTION_DECIMALS).alias("forecast")
    ).agg(
        count_if(label_col).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
    )
    positives = col("positives")
    negatives = col("negatives")
    negatives_below = F.sum(negatives).over(Window.orderBy("forecast")) - negatives / 2
    total = F.sum(positives + negatives)
    return histogram_df.withColumn("outranked", negatives_below).agg(
        zeroifnull(total).alias("cases"),
        try_divide(F.sum(positives), total).alias("positive_share"),
        try_divide(F.sum(col("forecast") * (positives + negatives)), total).alias(
            "mean_forecast"
        ),
        try_divide(
            F.sum(positives * col("outranked")),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("area_under_roc"),
    )


def report_model_metrics(
    table: StoredTable, predictions_df: DataFrame, probability_col: str, label_col: str
) -> None:
    """Save and log the `evaluate_predictions` metrics for a holdout set."""
    table.replace(evaluate_predictions(predictions_df, probability_col, label_col))
    log.info(
        "Quality of %s on held-out cases: %s",
        probability_col,
        table.read().first().asDict(),
    )
