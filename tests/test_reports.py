"""Tests for the built-in reports, using a synthetic dataset small enough to verify every result by hand.

Ada has a credit score of 800, ten years of tenure and 21 single-channel transactions within a week (risk tiers 1, 1, 2, 1, 3).
Bo has a credit score of 600, one year of tenure and one transaction a month ago (risk tiers 5, 4, 5, 5, 3). Cy's email is invalid.
"""

from datetime import date
from decimal import Decimal

import pytest

from tellerline.queries.catalog import QUERIES
from tests.awkward_bank import write_tables
from tests.builders import (
    NOW,
    at,
    customer,
    day,
    money,
    get_single_row,
    score,
    make_transaction,
    values,
)


def make_query_record(
    query_id,
    start_time,
    execution_time_ms,
    query_text="select 1",
    warehouse_name="LOAD",
):
    timing = {"start_time": at(start_time), "execution_time": execution_time_ms}
    return {
        "query_id": query_id,
        "query_text": query_text,
        "warehouse_name": warehouse_name,
        **timing,
    }


TABLES = {
    "customer_profiles": [
        customer("CUSTOMER1"),
        customer("C2", first_name="Bo", province="BC", customer_since=date(2024, 1, 1)),
        customer("C3", first_name="Cy", email="broken", phone=" ", sin=None),
    ],
    "credit_scores": [
        score("CUSTOMER1", 800, risk_category="VERY_LOW"),
        score("C2", 600, risk_category="MEDIUM_HIGH"),
        score("C2", 400, day("01-01"), bureau_name="Other", score_type="Historical"),
    ],
    "customer_versions": [
        {"customer_key": 1, "customer_id": "C2", "province": "BC", "is_current": True}
    ],
    "bank_transactions": [
        *(
            make_transaction(
                f"T{n}", at(f"06-{23 + n // 4} {10 + 2 * (n % 4)}:00"), 10, "CUSTOMER1"
            )
            for n in range(20)
        ),
        make_transaction(
            "night", at("06-30 03:00"), -1000, "CUSTOMER1", merchant_category="Crypto"
        ),
        make_transaction(
            "spring",
            at("05-30 18:00"),
            -40,
            "C2",
            channel="Branch",
            merchant_category="Gas",
        ),
    ],
    "fraud_reviews": [
        {"transaction_id": transaction_id, "is_fraud": is_fraud, "reviewed_at": NOW}
        for transaction_id, is_fraud in {
            "night": True,
            "T1": True,
            "T2": False,
            "spring": True,
        }.items()
    ],
    "query_history": [
        make_query_record(
            "q1", "06-30 12:59:30", 90_000, "CALL PROCESS_CUSTOMER_DATA()"
        ),
        make_query_record("q2", "06-30 13:00:30", 60_000),
        make_query_record("q3", "06-23 15:00", 0),
        make_query_record("q4", "06-23 14:59", None),
        make_query_record("q5", "06-30 14:00", 999_999, warehouse_name=None),
    ],
    "warehouse_metering": [
        {
            "warehouse_name": "LOAD",
            "credits_used": Decimal("7.5"),
            "start_time": at("06-30 14:00"),
        }
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("small"), TABLES)
    return lambda name, **kwargs: QUERIES[name](spark, data_dir, **kwargs)


def test_customer_insights(report):
    columns = (
        "customer_name",
        "composite_risk_score",
        "risk_level",
        "usage_category",
        "credit_rating",
        "last_activity",
    )
    assert values(
        report("customer_insights"),
        *columns,
        "transactions_per_year",
        "average_transaction",
    ) == [
        (
            "ADA QUILL",
            8,
            "🟢 Low Risk",
            "Regular User",
            "⭐ Excellent (800+)",
            "🟢 This Week",
            money(2.1),
            money(-38.1),
        ),
        (
            "BO QUILL",
            22,
            "🟠 High Risk",
            "Minimal User",
            "🔴 Poor (600-649)",
            "🟠 Last 3 Months",
            1,
            -40,
        ),
    ]


def test_fraud_dashboard(report):
    columns = (
        "customer_id_masked",
        "anomaly_score",
        "fraud_risk",
        "primary_alert_reason",
        "alert_hour",
    )
    assert values(report("fraud_dashboard"), *columns) == [
        ("CUSTOMER***", 7, "🔴 High Risk", "💰 Unusual Amount", 15)
    ]


def test_summary_report(report):
    assert dict(report("summary_report").collect()) == {
        "Total Customers Processed": 2,
        "Total Transactions Analyzed": 22,
        "High Risk Customers Identified": 1,
        "Anomalous Transactions Detected": 1,
    }


def test_operational_dashboard(report):
    assert values(
        report("operational_dashboard"), "metric_name", "metric_value", "total_records"
    ) == [
        ("Average ETL Runtime (min)", money(1.5), 1),
        ("Average Query Time (sec)", 75, 2),
        ("Customer Data Quality %", money(66.67), 3),
        ("Daily Credits Used", money(7.5), 1),
        ("Fraud Alerts (24h)", 1, 1),
        ("High Risk Customers", 1, 2),
    ]


def test_performance_metrics(report):
    assert values(report("performance_metrics"), "slowness_rank", "query_id") == [
        (1, "q1"),
        (2, "q2"),
        (3, "q3"),
    ]


def test_warehouse_utilization(report):
    hourly_df = report("warehouse_utilization").drop("warehouse_name")
    assert values(hourly_df, *hourly_df.columns) == [
        (at("06-30 12:00"), 1, 1, 30, 30, 30, 100, None),
        (at("06-30 13:00"), 2, 2, 120, 90, 390, pytest.approx(100 * 90 / 390), None),
        (at("06-30 14:00"), 0, 0, 0, 0, 0, None, money(7.5)),
    ]


def test_credit_quota_is_configurable(report):
    for quota, expected_action in {
        11: "NONE",
        10: "NOTIFY",
        8: "SUSPEND",
        7: "SUSPEND_IMMEDIATE",
    }.items():
        daily_actions = values(
            report("credit_quota_usage", quota=quota), "usage_date", "quota_action"
        )
        assert daily_actions[-1] == (NOW.date(), expected_action)


def test_credit_insights(report):
    overall_stats = [3, 2, ["Equifax", "Other"], day("01-01"), NOW.date()]
    current_score_stats = [
        700,
        700,
        pytest.approx(100 * 2**0.5),
        600,
        800,
        ["MEDIUM_HIGH", "VERY_LOW"],
        [1, 1],
    ]
    assert (
        list(get_single_row(report("credit_insights")).values())
        == overall_stats + current_score_stats
    )


def test_data_quality_report(report):
    flag_counts = sorted(report("data_quality_report").collect())
    assert flag_counts == [
        ("INVALID_EMAIL", 1, money(33.33)),
        ("VALID", 2, money(66.67)),
    ]


def test_column_completeness(report):
    completeness_df = (
        report("column_completeness")
        .filter("column_name IN ('email', 'phone', 'sin')")
        .drop("table_name")
    )
    assert values(completeness_df, *completeness_df.columns) == [
        ("email", 3, 0, 0, 2, 100),
        ("phone", 3, 0, 1, 2, money(66.67)),
        ("sin", 3, 1, 0, 1, money(66.67)),
    ]


def test_fiscal_star_rollup(report):
    rollup_df = report("fiscal_star_rollup").filter("depth IN (0, 5)")
    assert values(rollup_df, *rollup_df.columns) == [
        (0, None, None, None, None, None, 22, 200, 1040, 2, 2),
        (5, 2026, 1, "Unknown", "Financial", "Physical", 1, 0, 1000, 1, 1),
        (5, 2026, 1, "Unknown", "Retail", "Physical", 20, 200, 0, 0, 1),
        (5, 2026, 1, "Western", "Automotive", "Physical", 1, 0, 40, 1, 1),
    ]


def test_high_risk_merchant_exposure(report):
    assert list(get_single_row(report("high_risk_merchant_exposure")).values()) == [
        "CUSTOMER1",
        "LOW",
        1,
        1000,
        1,
        1000,
        1,
    ]


def test_fraud_rule_backtest(report):
    backtest_df = report("fraud_rule_backtest").filter("threshold IN (7, 8)")
    assert values(backtest_df, *backtest_df.columns) == [
        (7, 1, 0, 1, 1, 1, 0.5),
        (8, 0, 0, 2, 1, None, 0),
    ]
