"""Tests for customer risk profiles and live risk scores, using hand-computed cases."""

from datetime import date, datetime

from tellerline.operators import risk
from tellerline.operators.live_risk import LiveRiskRules, customer_risk_live
from tests.builders import (
    NOW,
    at,
    customer,
    day,
    get_single_row,
    score,
    scores,
    staged,
    make_transaction,
    transactions,
    values,
)

RISK_TIER_COLUMNS = (
    "credit_risk_tier",
    "tenure_risk_tier",
    "behavior_risk_tier",
    "activity_risk_tier",
    "channel_risk_tier",
)


def test_lowest_and_highest_risk_profiles(spark):
    customer_rows = [
        customer("best"),
        customer("worst", customer_since=None),
        customer("left out", account_status="active"),
    ]
    transaction_rows = [
        make_transaction(customer_id="best", channel=channel)
        for channel in ("ATM", "Online", "Mobile", "ATM") * 5
    ]
    score_rows = [
        score("best", 800),
        *(score("best", 400, date(2024, month, 1)) for month in range(1, 13)),
    ]
    profile_df = risk.customer_risk_profile(
        staged(spark, customer_rows),
        scores(spark, score_rows),
        transactions(spark, transaction_rows),
        NOW,
    )
    assert values(
        profile_df,
        "customer_id",
        *RISK_TIER_COLUMNS,
        "composite_risk_score",
        "final_risk_category",
        "risk_factors",
    ) == [
        ("best", 1, 1, 1, 1, 1, 5, "LOW", []),
        ("worst", 7, 5, 5, 5, 5, 27, "VERY_HIGH", list(risk.RISK_FACTORS)),
    ]


def test_volatility_at_threshold_gets_lower_risk_tier(spark):
    amounts_by_customer = {
        "exact": (0.1, 100.1, 200.1),
        "just above": (0.1, 100.1, 200.11),
        "single": (5,),
    }
    transaction_rows = [
        make_transaction(amount=amount, customer_id=customer_id, channel="Phone")
        for customer_id, amounts in amounts_by_customer.items()
        for amount in amounts
    ]
    customers_df = staged(spark, map(customer, amounts_by_customer))
    profile_df = risk.customer_risk_profile(
        customers_df, scores(spark), transactions(spark, transaction_rows), NOW
    )
    tiers = values(profile_df, "customer_id", "behavior_risk_tier", "channel_risk_tier")
    assert tiers == [("exact", 1, 3), ("just above", 2, 3), ("single", 5, 3)]


def test_behavior_windows_are_inclusive_and_after_hours_spans_midnight(spark):
    in_window = [
        datetime(2024, 6, 30),
        at("05-30 22:00"),
        at("05-31 05:59"),
        at("06-01 06:00"),
        at("06-01 21:59"),
        NOW,
    ]
    out_of_window = [
        datetime(2024, 6, 29, 23, 59, 59, 999_999),
        at("06-30 15:00:00.000001"),
    ]
    transactions_df = transactions(
        spark,
        [make_transaction(when=timestamp) for timestamp in in_window + out_of_window],
    )
    behavior = get_single_row(risk.transaction_behavior(transactions_df, NOW))
    counts = [
        behavior[column]
        for column in (
            "total_transactions",
            "recent_transactions",
            "after_hours_transactions",
        )
    ]
    assert counts == [6, 4, 3]


def test_live_risk_score(spark):
    customers_df = staged(
        spark, [customer("frantic"), customer("idle", email="flagged but still scored")]
    )
    transactions_df = transactions(
        spark,
        [
            make_transaction(amount=6000 * (-1) ** n, customer_id="frantic")
            for n in range(21)
        ],
    )
    scores_df = scores(spark, [score("frantic", 750)])
    live_risk_df = customer_risk_live(customers_df, scores_df, transactions_df, NOW)
    assert values(
        live_risk_df,
        "customer_id",
        "risk_score",
        "risk_category",
        "suspicious_activity_count",
        "risk_factors",
    ) == [
        (
            "frantic",
            60,
            "HIGH",
            21,
            [
                "LOW_CREDIT_SCORE",
                "LARGE_TRANSACTIONS",
                "HIGH_VOLATILITY",
                "HIGH_FREQUENCY",
            ],
        ),
        ("idle", 0, "LOW", None, []),
    ]
    idle_penalty_df = customer_risk_live(
        customers_df, scores_df, transactions_df, NOW, LiveRiskRules(idle_points=15)
    )
    assert values(idle_penalty_df, "risk_score") == [15, 60]


def test_high_frequency_is_flagged_at_lower_threshold_than_it_is_scored(spark):
    counts = (15, 16, 20, 21)
    transactions_df = transactions(
        spark,
        [
            make_transaction(customer_id=str(count))
            for count in counts
            for _ in range(count)
        ],
    )
    live_risk_df = customer_risk_live(
        staged(spark, [customer(str(count)) for count in counts]),
        scores(spark),
        transactions_df,
        NOW,
    )
    assert values(live_risk_df, "customer_id", "risk_score", "risk_factors") == [
        ("15", 0, []),
        ("16", 0, ["HIGH_FREQUENCY"]),
        ("20", 0, ["HIGH_FREQUENCY"]),
        ("21", 10, ["HIGH_FREQUENCY"]),
    ]


def test_monthly_profiles_use_data_as_of_month_start(spark):
    customers_df = staged(spark, [customer(customer_since=day("02-01"))])
    scores_df = scores(
        spark, [score("C1", 800, day("03-01")), score("C1", 500, day("03-02"))]
    )
    transactions_df = transactions(
        spark,
        [
            make_transaction(when=at("01-30")),
            make_transaction(when=at("03-01 00:00:00.000001")),
        ],
    )
    profiles_df = risk.monthly_risk_profiles(
        customers_df, scores_df, transactions_df, day("01-01"), day("04-01")
    )
    assert values(
        profiles_df,
        "score_month",
        "credit_score",
        "recent_transactions",
        "transaction_volatility",
    ) == [
        (day("02-01"), None, 1, None),
        (day("03-01"), 800, 1, None),
        (day("04-01"), 500, 0, 0.0),
    ]
    transitions = values(
        risk.risk_migration(profiles_df), "score_month", "from_category", "to_category"
    )
    assert [transition[1:] for transition in transitions] == [
        ("NONE", "VERY_HIGH"),
        ("VERY_HIGH", "HIGH"),
        ("HIGH", "HIGH"),
    ]
