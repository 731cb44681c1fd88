"""Data quality checks must fail on invalid data, and health statuses must change exactly at their thresholds."""

from decimal import Decimal

import pytest

from tellerline import schemas
from tellerline.operators import monitoring
from tests.builders import (
    NOW,
    at,
    customer,
    day,
    money,
    get_single_row,
    staged,
    table,
    transactions,
    values,
    version,
)


def make_fact(customer_key=1, amount=5, **overrides):
    credit_debit_amounts = {"credit_amount": money(amount), "debit_amount": money(0)}
    return {
        "customer_key": customer_key,
        "transaction_amount": money(amount),
        **credit_debit_amounts,
    } | overrides


def make_query_record(execution_time_ms, start_time=NOW, user="ANA", warehouse="LOAD"):
    return {
        "execution_time": execution_time_ms,
        "start_time": start_time,
        "user_name": user,
        "warehouse_name": warehouse,
    }


@pytest.mark.parametrize(
    "invalid, last_load, queries, verdicts",
    [
        (
            1,
            "06-30 13:00",
            [make_query_record(30_000, at("06-30 14:00"))],
            ("HEALTHY", "HEALTHY", "HEALTHY", "HEALTHY"),
        ),
        (
            1,
            "06-30 13:00",
            [make_query_record(30_000), make_query_record(30_001)],
            ("HEALTHY", "HEALTHY", "SLOW", "WARNING"),
        ),
        (
            1,
            "06-30 13:00",
            [make_query_record(1, warehouse=None)],
            ("HEALTHY", "HEALTHY", "SLOW", "WARNING"),
        ),
        (
            2,
            "06-30 13:00",
            [make_query_record(1)],
            ("HEALTHY", "DEGRADED", "HEALTHY", "DEGRADED"),
        ),
        (1, "06-30 12:59:59", [], ("STALE", "HEALTHY", "SLOW", "DEGRADED")),
    ],
)
def test_platform_health(spark, invalid, last_load, queries, verdicts):
    customers_df = staged(
        spark,
        [customer(str(n), email="broken" if n < invalid else None) for n in range(20)],
    )
    loads_df = table(spark, "loaded_at timestamp_ntz", [(at(last_load),)])
    health_df = monitoring.platform_health(
        customers_df, loads_df, table(spark, schemas.QUERY_HISTORY, queries), NOW
    )
    assert tuple(get_single_row(health_df).values())[:4] == verdicts


def test_all_metered_credits_are_attributed(spark):
    metering_rows = [("LOAD", Decimal(4), at("06-30 10:00"))] * 2 + [
        ("LOAD", Decimal(5), at("06-30 11:00"))
    ]
    same_hour_queries = [
        make_query_record(300, at("06-30 10:00")),
        make_query_record(100, at("06-30 10:59"), user=None),
    ]
    query_history_df = table(
        spark,
        schemas.QUERY_HISTORY,
        [
            *same_hour_queries,
            make_query_record(0, at("06-30 11:00")),
            make_query_record(9, at("06-30 12:00")),
        ],
    )
    costs_df = monitoring.cost_by_user(
        query_history_df, table(spark, schemas.WAREHOUSE_METERING, metering_rows)
    )
    assert values(costs_df, *costs_df.columns) == [
        ("LOAD", "ANA", 1, 300, 6.0),
        ("LOAD", "UNATTRIBUTED", 1, 100, 7.0),
    ]


def test_quota_is_shared_across_warehouses_and_resets_monthly(spark):
    daily_credits = [
        ("A", 74, "05-28"),
        ("B", 1, "05-29"),
        ("A", 15, "05-30"),
        ("B", 10, "05-31"),
        ("A", 1, "06-01"),
    ]
    metering_df = table(
        spark,
        schemas.WAREHOUSE_METERING,
        [
            (name, Decimal(credits_used), at(date_str))
            for name, credits_used, date_str in daily_credits
        ],
    )
    usage_df = monitoring.credit_quota_usage(
        table(spark, schemas.QUERY_HISTORY, []), metering_df
    )
    actions = [action for _, action in values(usage_df, "usage_date", "quota_action")]
    assert actions == ["NONE", "NOTIFY", "SUSPEND", "SUSPEND_IMMEDIATE", "NONE"]
