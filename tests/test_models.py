"""Tests for the ML jobs: holdout accuracy, data leakage, deterministic scoring and edge cases."""

import math
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tellerline.models.credit import (
    MISSED_PAYMENT_MODEL,
    estimate_credit_scores,
    forecast_missed_payments,
)
from tellerline.models.fraud import MODEL_NAME, train_and_score
from tellerline.models.outliers import rank_outliers
from tellerline.models.regression import LinearModel, evaluate_predictions
from tellerline.operators.facts import derive_transaction_measures
from tellerline.operators.risk import transaction_behavior
from tellerline.queries import models
from tellerline.queries.customers_sql import CUSTOMER_ENRICHMENT
from tellerline.queries.facts_sql import FACTS
from tellerline.queries.snapshot import Snapshot
from tests.builders import (
    NOW,
    at,
    day,
    get_single_row,
    table,
    make_transaction,
    transactions,
    values,
)


def to_sorted_pandas(df):
    """Convert to a pandas DataFrame sorted by the first column."""
    return df.toArrow().to_pandas().sort_values(df.columns[0], ignore_index=True)


def area_under_roc(scores, labels):
    positives = np.asarray(scores[labels])[:, None]
    negatives = np.asarray(scores[~labels])
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def build_facts_since_sql(start_date):
    return f"""
    SELECT transaction_id, customer_id, transaction_amount FROM ({FACTS})
    WHERE transaction_timestamp BETWEEN TIMESTAMP '{start_date}' AND TIMESTAMP '{NOW}'
    """


@pytest.fixture
def snapshot(spark, realistic_bank):
    return Snapshot(spark, realistic_bank)


def test_linear_model_recovers_weights_and_round_trips_through_save(spark, warehouse):
    train_df = table(
        spark,
        "x double, constant double, y double",
        [(float(x), 1.0, 3.0 * x - 2) for x in range(50)],
    )
    model = LinearModel.fit(train_df, ["x", "constant"], "y", penalty=0.0, prior=0.0)
    assert model.weights == pytest.approx(
        {"(intercept)": -2, "x": 3, "constant": 0}, abs=1e-4
    )
    model.save(warehouse.model("line"))
    assert LinearModel.load(warehouse.model("line")) == model


def test_single_class_labels_give_smoothed_constant_probability(spark):
    train_df = table(spark, "x double, y boolean", [(1.0, False)] * 3)
    model = LinearModel.fit(train_df, ["x"], "y", penalty=1.0, prior=0.2)
    assert train_df.select(model.probability()).first()[0] == pytest.approx(0.05)


def test_roc_auc_counts_ties_as_half(spark):
    predictions_df = table(
        spark,
        "p double, y boolean",
        [(0.1, False), (0.5, False), (0.5, True), (0.9, True)],
    )
    assert list(
        get_single_row(evaluate_predictions(predictions_df, "p", "y")).values()
    ) == pytest.approx([4, 0.5, 0.5, 0.875])


def test_fraud_model_is_accurate_on_holdout_without_label_leakage(
    spark, snapshot, warehouse
):
    scored_pdf = to_sorted_pandas(models.fraud_model(spark, snapshot.folder))
    holdout_pdf = scored_pdf.merge(
        to_sorted_pandas(snapshot.fraud_reviews.where("reviewed_at >= '2025-06-01'"))
    )
    auc = area_under_roc(holdout_pdf.fraud_probability, holdout_pdf.is_fraud)
    assert auc >= 0.88

    flipped_labels_df = snapshot.fraud_reviews.withColumn(
        "is_fraud", expr("is_fraud != (reviewed_at >= '2025-06-01')")
    )
    facts_df = snapshot.facts("merchant_category", "channel").repartition(5)
    rescored_df = train_and_score(
        warehouse, facts_df, flipped_labels_df, at("06-01"), NOW
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(rescored_df), scored_pdf, check_exact=True
    )
    assert get_single_row(warehouse.model_quality(MODEL_NAME).read())[
        "area_under_roc"
    ] == pytest.approx(1 - auc, abs=1e-3)


def test_outlier_scores_detect_fraud_without_labels(spark, snapshot):
    scored_pdf = to_sorted_pandas(
        models.unlabelled_anomaly_model(spark, snapshot.folder)
    )
    labeled_pdf = scored_pdf.merge(to_sorted_pandas(snapshot.fraud_reviews))
    assert area_under_roc(labeled_pdf.anomaly_score, labeled_pdf.is_fraud) >= 0.88

    ranked_pdf = scored_pdf.sort_values(
        ["anomaly_score", "transaction_id"], ascending=[False, True]
    )
    outlier_count = math.ceil(len(ranked_pdf) / 100)
    assert list(ranked_pdf.is_outlier) == [True] * outlier_count + [False] * (
        len(ranked_pdf) - outlier_count
    )
    rescored_df = rank_outliers(
        snapshot.facts("merchant_category").repartition(5), at("04-01"), NOW
    )
    pd.testing.assert_frame_equal(
        to_sorted_pandas(rescored_df), scored_pdf, check_exact=True
    )


def test_injected_anomaly_is_flagged_as_outlier(spark):
    rng = random.Random(1)
    rows = [
        make_transaction(
            f"T{n}",
            at("04-01 12:00") + timedelta(days=n),
            -rng.randrange(20, 40),
            customer_id=f"C{n % 3}",
        )
        for n in range(80)
    ]
    rows.append(
        make_transaction("odd", at("06-25 03:00"), -9000, merchant_category=None)
    )
    ranked_df = rank_outliers(
        derive_transaction_measures(transactions(spark, rows)), at("04-01"), NOW
    )
    assert values(ranked_df.where("is_outlier"), "transaction_id") == ["odd"]


def test_missed_payment_forecast_uses_only_data_before_cutoff(
    spark, snapshot, warehouse
):
    forecast_pdf = to_sorted_pandas(models.missed_payment_model(spark, snapshot.folder))
    assert (
        area_under_roc(forecast_pdf.miss_probability, forecast_pdf.missed_payment)
        >= 0.75
    )
    assert forecast_pdf.miss_probability.mean() == pytest.approx(
        forecast_pdf.missed_payment.mean(), abs=0.04
    )

    history_only_forecast_df = forecast_missed_payments(
        warehouse,
        snapshot.staged,
        snapshot.credit_scores.where("year(score_date) < 2025"),
        snapshot.credit_events.where("year(event_date) < 2025"),
        snapshot.transactions.where("year(transaction_date) < 2025").repartition(5),
        day("01-01"),
    )
    assert list(to_sorted_pandas(history_only_forecast_df).miss_probability) == list(
        forecast_pdf.miss_probability
    )
    assert get_single_row(warehouse.model_quality(MISSED_PAYMENT_MODEL).read())[
        "cases"
    ] == len(forecast_pdf)


def test_credit_estimates_are_accurate_and_exclude_customers_own_score(spark, snapshot):
    estimates_pdf = to_sorted_pandas(
        models.credit_score_estimate(spark, snapshot.folder)
    )
    labeled_pdf = estimates_pdf.dropna()
    assert (
        np.sqrt(((labeled_pdf.estimated_score - labeled_pdf.bureau_score) ** 2).mean())
        <= 0.65 * labeled_pdf.bureau_score.std()
    )

    held_out_row = labeled_pdf.iloc[0]
    other_scores_df = snapshot.credit_scores.where(
        col("customer_id") != held_out_row.customer_id
    )
    rescored_pdf = to_sorted_pandas(
        estimate_credit_scores(
            snapshot.staged,
            other_scores_df,
            snapshot.credit_events,
            snapshot.transactions,
            NOW,
        )
    )
    assert (
        rescored_pdf.estimated_score[held_out_row.name] == held_out_row.estimated_score
    )
    assert math.isnan(rescored_pdf.bureau_score[held_out_row.name])
