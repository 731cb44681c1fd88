"""Test static dimensions, fact loads, summaries and the jobs that orchestrate them against hand-computed results."""

from dataclasses import replace
from datetime import date

import pytest

from tellerline import schemas
from tellerline.functions.clock import start_of_day
from tellerline.operators.facts import (
    Dimensions,
    get_accepted_transactions,
    build_transaction_facts,
    derive_transaction_measures,
)
from tellerline.operators.fixed_dimensions import (
    build_date_dimension,
    build_time_of_day_dimension,
)
from tellerline.plans import marts
from tellerline.plans.daily import run_daily_etl, run_nightly_chain
from tellerline.plans.storage import append_raw_transactions
from tellerline.sources.warehouse import Warehouse
from tests.builders import (
    NOW,
    at,
    customer,
    day,
    money,
    score,
    scores,
    staged,
    table,
    make_transaction,
    transactions,
    values,
    version,
    make_customer_versions_df,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def dimensions(spark):
    accounts_df = table(spark, schemas.ACCOUNTS, [("A1", 11, "C1")])
    return Dimensions.around(
        make_customer_versions_df(
            spark, [version(1), version(2), version(3, is_current=False)]
        ),
        accounts_df,
    )


@pytest.fixture
def sources(spark):
    rows = [make_transaction(f"T{n}", at(f"06-28 12:0{n}")) for n in range(5)]
    rows += [make_transaction("night", at("06-29 03:00"))] * 2 + [
        make_transaction("other", at("06-29 12:00"), customer_id="C2")
    ]
    return marts.MartSources(
        transactions(spark, rows), staged(spark, [customer()]), scores(spark, [score()])
    )


def facts_of(spark, rows, dimensions):
    return build_transaction_facts(
        get_accepted_transactions(transactions(spark, rows)), dimensions, NOW
    )


def test_date_dimension_attributes(spark):
    rows_by_date = {
        row.date_actual: row for row in build_date_dimension(spark).collect()
    }
    assert len(rows_by_date) == 4018
    new_year = rows_by_date[date(2023, 1, 1)]
    assert (new_year.day_of_week, new_year.day_of_week_name, new_year.week_of_year) == (
        0,
        "Sun",
        52,
    )
    assert (new_year.week_start_date, new_year.holiday_name) == (
        date(2022, 12, 26),
        "New Year's Day",
    )
    assert rows_by_date[date(2020, 2, 10)].last_day_of_month == date(2020, 2, 29)
    assert [
        tuple(rows_by_date[day(date_str)])[-3:] for date_str in ("03-31", "04-01")
    ] == [(2025, 4, 12), (2026, 1, 1)]
    assert [
        rows_by_date[day(date_str)].is_business_day
        for date_str in ("06-29", "06-30", "07-01")
    ] == [False, True, False]


def test_time_of_day_dimension_has_15_minute_slots(spark):
    slots = [tuple(row) for row in build_time_of_day_dimension(spark).collect()]
    assert [slots[key] for key in (0, 48, 71, 72)] == [
        (0, 0, 12, 0, "AM", "Night", "After Hours"),
        (48, 12, 12, 0, "PM", "Afternoon", "Business Hours"),
        (71, 17, 5, 45, "PM", "Afternoon", "Business Hours"),
        (72, 18, 6, 0, "PM", "Evening", "After Hours"),
    ]


def test_measures_at_zero_and_large_transaction_threshold(spark):
    transactions_df = transactions(
        spark, [make_transaction(amount=amount) for amount in (-10000.01, 0, 10000)]
    )
    columns = (
        "transaction_amount",
        "credit_amount",
        "debit_amount",
        "is_credit",
        "is_debit",
        "is_large_transaction",
    )
    assert values(derive_transaction_measures(transactions_df), *columns) == [
        (money(-10000.01), 0, money(10000.01), False, True, True),
        (0, 0, 0, False, False, False),
        (10000, 10000, 0, True, False, False),
    ]


def test_dimension_lookups_match_exactly_or_default_to_unknown_key(spark, dimensions):
    unmatched_fields = {
        "customer_id": "c1",
        "account_id": None,
        "merchant_category": "grocery",
        "channel": "ATM ",
    }
    rows = [
        make_transaction("known", at("06-30 14:59"), channel="Branch"),
        make_transaction("strange", at("01-02"), **unmatched_fields),
    ]
    key_columns = (
        "customer_key",
        "account_key",
        "date_key",
        "time_key",
        "merchant_key",
        "channel_key",
    )
    facts_df = facts_of(spark, rows, dimensions)
    assert values(facts_df, *key_columns) == [
        (-1, -1, 20250102, 0, -1, -1),
        (2, 11, 20250630, 59, 1, 4),
    ]


def test_each_raw_row_is_loaded_or_rejected_exactly_once(spark, warehouse, dimensions):
    base_row = make_transaction("T1", amount=5, loaded_at=at("06-30 10:00"))
    rows = [base_row] * 3 + [
        base_row | {"loaded_at": NOW},
        base_row | {"amount": money(6)},
        base_row | {"amount": None, "loaded_at": at("06-01")},
        make_transaction(None, customer_id=None),
        make_transaction("T2", customer_id=None, when=None),
        make_transaction("T3", when=None, amount=None),
    ]
    inserted_counts = [
        marts.load_transaction_facts(
            warehouse, transactions(spark, rows), dimensions, NOW
        )
        for _ in range(2)
    ]
    assert inserted_counts == [1, 0]
    assert values(
        warehouse.facts.read(), "transaction_id", "transaction_amount", "risk_score"
    ) == [("T1", 5, None)]
    expected_reasons = [
        "CONFLICT",
        "NULL_AMOUNT",
        "NULL_CUSTOMER_ID",
        "NULL_DATE",
        "NULL_TRANSACTION_ID",
        *["REPEAT"] * 3,
    ]
    assert (
        values(warehouse.rejected_transactions.read(), "reject_reason")
        == expected_reasons
    )


def test_rerun_loads_late_rows_and_skips_ids_loaded_under_another_date(
    spark, warehouse, dimensions
):
    rows = [
        make_transaction("T1", at("05-31 23:59:59.999999")),
        make_transaction("T2", at("06-01")),
    ]
    assert (
        marts.load_transaction_facts(
            warehouse, transactions(spark, rows), dimensions, NOW, end=day("05-31")
        )
        == 1
    )
    rows += [
        make_transaction("T1", at("06-02"), loaded_at=at("01-01")),
        make_transaction("T0", at("05-15")),
    ]
    assert (
        marts.load_transaction_facts(
            warehouse, transactions(spark, rows), dimensions, NOW, day("05-01")
        )
        == 2
    )
    first_fact, *later_facts = values(
        warehouse.facts.read(), "transaction_key", "transaction_id", "date_key"
    )
    assert first_fact[1:] == ("T1", 20250531) and {row[1] for row in later_facts} == {
        "T0",
        "T2",
    }


def test_facts_and_rejects_account_for_every_row_across_date_range_loads(
    spark, warehouse, dimensions
):
    base_row = make_transaction("T1", at("05-10"), loaded_at=at("05-11"))
    batches = [
        (
            [
                base_row,
                base_row,
                make_transaction("undated", None, loaded_at=at("05-20")),
            ],
            "05-01",
            "05-31",
        ),
        (
            [
                base_row | {"customer_id": "C2", "account_id": "A2"},
                make_transaction("T2", at("06-01")),
            ],
            "05-01",
            "06-15",
        ),
        ([make_transaction("T1", None)], "06-16", "06-30"),
    ]
    for rows, start, end in batches:
        append_raw_transactions(warehouse, transactions(spark, rows))
        raw_df = warehouse.raw_transactions.read()
        marts.load_transaction_facts(
            warehouse, raw_df, dimensions, NOW, day(start), day(end)
        )
    assert warehouse.raw_transactions.partitions() == {None, "2025-05-01", "2025-06-01"}
    assert values(warehouse.facts.read(), "transaction_id", "customer_id") == [
        ("T1", "C1"),
        ("T2", "C1"),
    ]
    reasons = values(warehouse.rejected_transactions.read(), "reject_reason")
    assert reasons == ["ALREADY_LOADED", "NULL_DATE", "NULL_DATE", "REPEAT"]


def test_load_interrupted_before_indexing_ids_does_not_cause_duplicates(
    spark, warehouse, dimensions
):
    warehouse.facts.append(facts_of(spark, [make_transaction("T1")], dimensions))
    transactions_df = transactions(
        spark, [make_transaction("T1"), make_transaction("T2")]
    )
    assert (
        marts.load_transaction_facts(warehouse, transactions_df, dimensions, NOW) == 1
    )
    assert values(warehouse.fact_ids.read(), "transaction_id") == ["T1", "T2"]
    assert warehouse.rejected_transactions.is_empty()


def test_validation_covers_all_facts_but_scans_only_changed_months(
    spark, warehouse, dimensions
):
    def count_violations():
        counts = dict(
            values(marts.validate_stored_marts(warehouse), "check_type", "record_count")
        )
        return counts["Amount Validation"], counts["Orphan Records"]

    rows = [make_transaction("T1", at("05-01"), 1_000_000.01), make_transaction("T2")]
    warehouse.facts.append(facts_of(spark, rows, dimensions))
    assert count_violations() == (1, 2)
    may_files = warehouse.fact_subtotals.read([day("05-01")]).inputFiles()
    warehouse.facts.append(
        facts_of(spark, [make_transaction("T3", amount=-2_000_000)], dimensions)
    )
    marts.import_customer_versions(warehouse, dimensions.customers)
    assert count_violations() == (2, 0)
    assert warehouse.fact_subtotals.read([day("05-01")]).inputFiles() == may_files


def test_bootstrap_matches_incremental_loads_and_is_idempotent(
    spark, warehouse, sources, tmp_path
):
    first_counts, rerun_counts = (
        values(
            marts.bootstrap_marts(warehouse, sources, NOW), "table_name", "record_count"
        )
        for _ in "12"
    )
    expected_counts = [
        ("Customer Dimension", 1),
        ("Daily Summaries", 3),
        ("Date Dimension", 4018),
        ("Transaction Facts", 7),
    ]
    assert first_counts == rerun_counts == expected_counts

    incremental_warehouse = Warehouse(spark, str(tmp_path / "stepwise"))
    for date_str in ("06-28", "06-29"):
        assert (
            values(
                run_daily_etl(incremental_warehouse, sources, day(date_str), NOW),
                "status",
            )
            == ["SUCCESS"] * 5
        )
    assert_same_rows(
        incremental_warehouse.facts.read().drop("transaction_key"),
        warehouse.facts.read().drop("transaction_key"),
    )
    assert_same_rows(
        incremental_warehouse.daily_summaries.read(), warehouse.daily_summaries.read()
    )
    assert values(incremental_warehouse.reconciliations.read(), "variance_count") == [
        0,
        0,
        1,
        1,
    ]


def test_backfill_reprocesses_only_past_days_with_late_arrivals(
    spark, warehouse, sources
):
    initial_rows = [
        make_transaction(date_str, at(f"{date_str} 12:00"), loaded_at=at("06-28 13:00"))
        for date_str in ("05-05", "06-28")
    ]
    marts.bootstrap_marts(
        warehouse,
        replace(sources, transactions=transactions(spark, initial_rows)),
        at("06-29 02:00"),
    )
    new_rows = [
        make_transaction("late", at("05-05")),
        make_transaction("today", NOW),
        initial_rows[1] | {"loaded_at": NOW},
    ]
    updated_sources = replace(
        sources, transactions=transactions(spark, initial_rows + new_rows)
    )
    assert [
        marts.backfill_late_arrivals(warehouse, updated_sources, at("06-29 02:00"), NOW)
        for _ in range(2)
    ] == [[day("05-05")]] * 2
    summaries = values(
        warehouse.daily_summaries.read(),
        "summary_date",
        "transaction_count",
        "created_at",
    )
    assert summaries == [(day("05-05"), 2, NOW), (day("06-28"), 1, at("06-29 02:00"))]


def test_backfill_handles_pre_gregorian_dates(spark, warehouse, sources):
    dates = [date(25, 6, 29), date(1582, 10, 10)]
    pre_gregorian_sources = replace(
        sources,
        transactions=transactions(
            spark, [make_transaction(str(d), start_of_day(d)) for d in dates]
        ),
    )
    assert (
        marts.backfill_late_arrivals(warehouse, pre_gregorian_sources, NOW, NOW)
        == dates
    )
    assert values(warehouse.daily_summaries.read(), "summary_date") == dates


def test_daily_etl_reports_failed_step_and_continues(warehouse, sources):
    invalid_sources = replace(
        sources, staged_customers=sources.staged_customers.drop("province")
    )
    report = {
        row.step_name: row
        for row in run_daily_etl(
            warehouse, invalid_sources, day("06-29"), NOW
        ).collect()
    }
    assert [row.status for row in report.values()] == [
        "SUCCESS",
        "FAILED",
        "SUCCESS",
        "SUCCESS",
        "SUCCESS",
    ]
    assert "province" in report["Customer Dimension"].error_message
    assert [row.records_processed for row in report.values()] == [0, 0, 2, 2, 0]


def test_nightly_chain_resumes_from_interrupted_task(warehouse, sources):
    def interrupt_after_facts(task):
        if task == "facts":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_nightly_chain(warehouse, sources, NOW, on_written=interrupt_after_facts)
    assert warehouse.facts.read().count() == 2 and warehouse.daily_summaries.is_empty()

    assert run_nightly_chain(warehouse, sources, NOW) == ["facts", "summaries"]
    assert run_nightly_chain(warehouse, sources, NOW) == []
    assert (
        warehouse.customer_dimension.read().count()
        == warehouse.rejected_transactions.read().count()
        == 1
    )
    columns = (
        "customer_id",
        "customer_key",
        "transaction_count",
        "flagged_transactions",
    )
    assert values(warehouse.daily_summaries.read(), *columns) == [
        ("C1", 1, 1, 1),
        ("C2", -1, 1, 0),
    ]
