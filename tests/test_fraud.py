"""Test the fraud rules against hand-computed results, including the skew-handling paths for high-volume customers."""

from decimal import Decimal

import pytest

from tellerline.operators import fraud
from tellerline.operators.baselines import compute_spending_baselines
from tellerline.operators.trimming import trimmed_baselines
from tests.builders import (
    NOW,
    at,
    get_single_row,
    make_transaction,
    transactions,
    values,
)


def make_baseline_transactions(amount=10, count=20):
    """Return `count` transactions of the same amount, one per day at noon starting on May 1."""
    return [
        make_transaction(f"H{n}", at(f"05-{n + 1:02d} 12:00"), amount)
        for n in range(count)
    ]


def score_transactions(spark, rows, *columns):
    anomalies_df = fraud.detect_transaction_anomalies(transactions(spark, rows), NOW)
    return {
        transaction_id: tuple(fields)
        for transaction_id, *fields in values(anomalies_df, "transaction_id", *columns)
    }


def test_baseline_requires_five_transactions_and_breaks_ties_by_earliest_hour(spark):
    hours_and_amounts = [(9, 10), (9, 20), (7, 30), (7, None), (23, -40)]
    rows = [
        make_transaction(when=at(f"04-01 {hour:02d}:00"), amount=amount)
        for hour, amount in hours_and_amounts
    ]
    rows += [make_transaction(customer_id="four")] * 4 + [
        make_transaction(customer_id="four", when=at("03-31 23:59"))
    ]
    baseline = get_single_row(
        compute_spending_baselines(transactions(spark, rows), NOW)
    )
    expected = {
        "baseline_transaction_count": 5,
        "avg_amount": 5.0,
        "pct_95_amount": 28.5,
        "typical_hour": 7,
    }
    assert baseline == baseline | expected | {
        "avg_credit_amount": 20.0,
        "avg_debit_amount": 40.0,
    }


def test_velocity_window_includes_bounds_and_ties_but_not_rows_before_last_week(spark):
    timestamps = [
        "06-22 23:30",
        "06-23 00:00",
        "06-23 01:00",
        "06-23 01:00",
        "06-23 01:00:00.000001",
    ]
    transactions_df = transactions(
        spark,
        [make_transaction(when=at(timestamp), amount=None) for timestamp in timestamps],
    )
    columns = (
        "transaction_date",
        "transactions_last_hour",
        "transactions_last_24h",
        "amount_last_24h",
    )
    measures = [
        row[1:]
        for row in values(
            fraud.compute_velocity_features(transactions_df, NOW), *columns
        )
    ]
    assert measures == [(1, 1, None), (3, 3, None), (3, 3, None), (3, 4, None)]


def test_time_scores_do_not_wrap_around_midnight(spark):
    dates_by_hour = {
        1: "06-23",
        2: "06-24",
        5: "06-25",
        6: "06-26",
        18: "06-26",
        19: "06-27",
    }
    rows = make_baseline_transactions() + [
        make_transaction(str(hour), at(f"{date_str} {hour:02d}:00"), 10)
        for hour, date_str in dates_by_hour.items()
    ]
    actual = score_transactions(
        spark, rows, "composite_anomaly_score", "fraud_risk_level"
    )
    assert actual == {
        "1": (2, "LOW_RISK"),
        "2": (3, "MEDIUM_RISK"),
        "5": (3, "MEDIUM_RISK"),
        "19": (2, "LOW_RISK"),
    }


def test_negative_mean_flags_every_weekend_transaction(spark):
    dates_by_day_name = {"Fri": "06-27", "Sat": "06-28", "Sun": "06-29", "Mon": "06-30"}
    rows = make_baseline_transactions(-10) + [
        make_transaction(day_name, at(f"{date_str} 12:00"), -10)
        for day_name, date_str in dates_by_day_name.items()
    ]
    flags = score_transactions(spark, rows, "weekend_anomaly_flag", "amount_z_score")
    assert flags == {"Fri": (0, 0.0), "Sat": (1, 0.0), "Sun": (1, 0.0), "Mon": (0, 0.0)}


@pytest.mark.parametrize(
    "other_amount, points, flags", [(109, 3, ["AMOUNT_OUTLIER"]), (110, 2, [])]
)
def test_rules_use_unrounded_z_score(spark, other_amount, points, flags):
    """The z-score is 3.003 in the first case and exactly 3 in the second."""
    rows = make_baseline_transactions(100, count=9) + [
        make_transaction("H", at("05-20 12:00"), other_amount),
        make_transaction("T", NOW, 200),
    ]
    actual = score_transactions(
        spark, rows, "amount_z_score", "composite_anomaly_score", "alert_flags"
    )
    assert actual == {"T": (3.0, points, flags)}


def test_last_hour_anomalies_use_full_24h_velocity_lookback(spark):
    rows = [make_transaction("before", at("06-29 14:00"), 10)] * 19 + [
        make_transaction("now", at("06-30 14:00"), 10)
    ]
    anomalies_df = fraud.detect_last_hour_anomalies(transactions(spark, rows), NOW)
    assert values(anomalies_df, "transaction_id", "composite_anomaly_score") == [
        ("now", 2)
    ]


@pytest.mark.parametrize("busy_above", [1, 100])
def test_trimming_iterates_until_masked_outliers_are_removed(spark, busy_above):
    rows = make_baseline_transactions(0.1) + [
        make_transaction(amount=amount) for amount in (50, 5000, 500_000, None)
    ]
    baseline = get_single_row(
        trimmed_baselines(transactions(spark, rows), NOW, busy_above=busy_above)
    )
    assert list(baseline.values())[1:6] == [3, 20, 3, 0.1, 0.0]


@pytest.mark.parametrize("busy_above", [0, 1000])
def test_trimming_keeps_amounts_at_threshold_and_removes_amounts_beyond_it(
    spark, busy_above
):
    def make_history(customer_id, centre, lower_offset, upper_offset):
        amounts = [centre] * 17 + [centre - lower_offset, centre + upper_offset]
        return [
            make_transaction(customer_id=customer_id, amount=Decimal(cents) / 100)
            for cents in amounts
        ]

    cases = [(1000, offset) for offset in range(100, 130)] + [
        (999_999_999_999_000, 107),
        (0, 999_999_999_999_998),
    ]
    rows = [
        row
        for centre, offset in cases
        for row in make_history(f"tie {centre} {offset}", centre, offset, offset)
    ]
    rows += [
        row
        for centre, offset in cases
        for row in make_history(f"out {centre} {offset}", centre, offset, offset + 1)
    ]
    trimmed_df = trimmed_baselines(
        transactions(spark, rows), NOW, busy_above=busy_above
    )
    actual = [
        (customer_id[:3], *counts)
        for customer_id, *counts in values(
            trimmed_df, "customer_id", "rounds", "removed_count"
        )
    ]
    assert actual == [("out", 2, 2)] * len(cases) + [("tie", 0, 0)] * len(cases)
