"""Tests for transaction clustering and archiving."""

from datetime import date
from tellerline.plans.storage import (
    archive_transactions,
    cluster_transactions,
    read_clustered_range,
    recluster_incrementally,
)
from tellerline.sources.stored_table import Batch
from tests.builders import NOW, at, day, table, make_transaction, transactions, values

ATTRIBUTES_SCHEMA = "customer_id string, location_city string, risk_score int"


def test_single_day_read_prunes_to_its_month_partition(spark, warehouse):
    rows = [
        make_transaction(timestamp_str, at(timestamp_str))
        for timestamp_str in ("04-30 23:59", "05-01", "05-02", "06-01")
    ]
    assert (
        cluster_transactions(
            warehouse, transactions(spark, [*rows, make_transaction(when=None)]), NOW
        )
        == 5
    )
    single_day_df = read_clustered_range(warehouse, day("05-01"), day("05-01"))
    assert values(single_day_df, "transaction_id") == ["05-01"]
    assert all(
        "transaction_month=2025-05-01" in path for path in single_day_df.inputFiles()
    )
    assert read_clustered_range(warehouse, day("04-30"), day("06-01")).count() == 4


def test_reclustering_sorts_only_affected_partitions_and_is_idempotent(
    spark, warehouse
):
    clustered_table = warehouse.clustered_transactions
    initial_rows = [
        make_transaction("T1", at("05-01")),
        make_transaction("T2", at("06-02")),
        make_transaction("T3", None),
    ]
    cluster_transactions(warehouse, transactions(spark, initial_rows), NOW)
    may_files = clustered_table.read([day("05-01")]).inputFiles()

    late_rows = [
        make_transaction("T4", at("06-02 09:00"), customer_id="A"),
        make_transaction("T5", at("06-01")),
    ]
    late_rows.append(make_transaction("T6", None))
    assert [
        recluster_incrementally(
            warehouse, transactions(spark, late_rows), Batch("late", 0), NOW
        )
        for _ in range(2)
    ] == [5, 0]
    assert values(clustered_table.read(), "transaction_id") == [
        "T1",
        "T2",
        "T3",
        "T4",
        "T5",
        "T6",
    ]
    assert clustered_table.read([day("05-01")]).inputFiles() == may_files
    assert [
        row.transaction_id for row in clustered_table.read([day("06-01")]).collect()
    ] == ["T5", "T4", "T2"]


def test_overlapping_archive_runs_preserve_source_duplicates_and_append_only_new_rows(
    spark, warehouse
):
    customers_df = table(spark, ATTRIBUTES_SCHEMA, [("C1", "Lakeside", 12)])
    rows = [make_transaction(None, at("01-15"), loaded_at=at("01-15"))] * 2
    rows.append(make_transaction("T2", at("02-01"), customer_id=None))

    def run_archive(start_date, end_date):
        return archive_transactions(
            warehouse,
            transactions(spark, rows),
            customers_df,
            day(start_date),
            day(end_date),
            NOW,
        )

    assert [
        run_archive("01-01", "01-31"),
        run_archive("01-10", "02-01"),
        run_archive("01-01", "02-28"),
    ] == [2, 1, 0]
    rows.append(rows[0] | {"loaded_at": NOW})
    assert run_archive("01-15", "01-15") == 1
    archived_rows = values(
        warehouse.archive.read(), "archive_month", "location_city", "risk_score"
    )
    assert archived_rows == [(1, "Lakeside", 12)] * 3 + [(2, None, 0)]
