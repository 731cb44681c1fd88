"""Streaming tests. Each job restarts from its checkpoint between micro-batches and replays its last one to check idempotency."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tellerline import schemas
from tellerline.sources.stored_table import StoredTable
from tellerline.streaming import aggregates
from tellerline.streaming.runner import (
    UNTIL_DRAINED,
    latest_arrival_clock,
    start_stream,
    fixed_clock,
    read_feed_stream,
)
from tests.builders import (
    NOW,
    at,
    customer,
    customers,
    day,
    score,
    table,
    make_transaction,
    transactions,
    values,
    version,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a factory for functions that write one batch to a stream's source and wait until it is processed."""

    def make_batch_sender(schema, job, **options):
        source_dir = str(tmp_path / "feed")

        def run_until_drained():
            query = job(
                read_feed_stream(spark, source_dir, schema),
                warehouse=warehouse,
                trigger=UNTIL_DRAINED,
                **options,
            )
            query.awaitTermination()
            return query.lastProgress["numInputRows"]

        def send_batch(rows, replay=False):
            if rows:
                table(spark, schema, rows).coalesce(1).write.mode("append").parquet(
                    source_dir
                )
            run_until_drained()
            if replay:
                delete_last_checkpoint_commit(warehouse)
                assert run_until_drained() > 0

        return send_batch

    return make_batch_sender


def delete_last_checkpoint_commit(warehouse):
    """Delete the latest checkpoint commit to simulate a crash after the batch's output was written."""
    (commits_dir,) = Path(warehouse.root).glob("progress/streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


def read_alert_risk_factors(warehouse):
    return values(warehouse.fraud_alerts.read(), "alert_details.risk_factors")


def test_running_stream_skips_empty_batches(spark, warehouse, tmp_path):
    source_dir = str(tmp_path / "feed")
    batch_sizes = []
    spark.range(0).write.parquet(source_dir)
    stream_df = read_feed_stream(spark, source_dir, spark.range(0).schema)
    query = start_stream(
        stream_df,
        lambda batch_df, batch: batch_sizes.append(batch_df.count()),
        warehouse,
        "sizes",
        "0 seconds",
    )
    try:
        query.processAllAvailable()
        spark.range(3, numPartitions=1).write.mode("append").parquet(source_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [3]


def test_arrival_clock_logs_when_capped(spark, caplog):
    clock = latest_arrival_clock(not_after=fixed_clock(NOW))
    assert (
        clock(transactions(spark, [make_transaction(loaded_at=at("06-01"))]))
        == at("06-01")
        and not caplog.text
    )
    assert (
        clock(transactions(spark, [make_transaction(loaded_at=at("12-31"))])) == NOW
        and "is held at" in caplog.text
    )


def test_daily_totals_include_late_rows_and_recover_from_crash_between_writes(
    warehouse, feed, monkeypatch
):
    def fail_append(*args):
        raise OSError("lost before the ids were stored")

    send_batch = feed(schemas.RAW_TRANSACTIONS, aggregates.stream_daily_totals)
    send_batch(
        [
            make_transaction("T1", at("05-01"), 5),
            make_transaction("T2", at("06-01"), -7),
        ]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(StoredTable, "append", fail_append)
        send_batch(
            [
                make_transaction("T1", at("06-01"), 99),
                make_transaction("T3", at("05-01"), -6),
            ]
        )
    send_batch([])
    send_batch([make_transaction("T3", at("05-01"), -6)], replay=True)
    totals_df = warehouse.live_daily_totals.read().drop("customer_id", "week")
    assert values(totals_df, *totals_df.columns) == [
        (day("05-01"), 2, 5, 6, -1, 6),
        (day("06-01"), 1, 0, 7, -7, 7),
    ]


def test_velocity_windows_span_batches_and_midnight(warehouse, feed):
    send_batch = feed(schemas.TRANSACTION_CHANGES, aggregates.stream_velocity_alerts)
    initial_rows = [
        make_transaction("T2", at("06-30 00:10")),
        make_transaction("T3", at("06-30 00:15")),
    ]
    send_batch(initial_rows * 2)
    assert warehouse.velocity_alerts.is_empty()
    for rows in ([make_transaction("T1", at("06-29 23:45"))], initial_rows):
        send_batch(rows, replay=True)
        alerts = values(
            warehouse.velocity_alerts.read(),
            "window_start",
            "transaction_count",
            "velocity_score",
        )
        assert alerts == [(at("06-29 23:30"), 3, 2), (at("06-29 23:45"), 3, 2)]


def test_late_customer_records_update_their_hourly_window(warehouse, feed):
    send_batch = feed(schemas.CUSTOMER_CHANGES, aggregates.stream_customer_quality)
    send_batch(
        [customer(email="broken", loaded_at=at("05-31 23:59")), customer(loaded_at=NOW)]
    )
    assert values(warehouse.hourly_quality.read(), "quality_status") == [
        "DEGRADED",
        "HEALTHY",
    ]
    send_batch([customer(loaded_at=at("05-31 23:00"))] * 19, replay=True)
    columns = ("hour_start", "record_count", "invalid_email_count", "quality_status")
    hourly_rows = values(warehouse.hourly_quality.read(), *columns)
    assert hourly_rows == [
        (at("05-31 23:00"), 20, 1, "HEALTHY"),
        (NOW, 1, 0, "HEALTHY"),
    ]


def test_late_query_records_update_their_hourly_window(warehouse, feed):
    def make_query_record(execution_time_ms, start_time):
        return {
            "warehouse_name": "LOAD",
            "execution_time": execution_time_ms,
            "start_time": at(start_time),
        }

    send_batch = feed(schemas.QUERY_HISTORY, aggregates.stream_query_health)
    send_batch(
        [
            make_query_record(50_000, "06-30 09:10"),
            make_query_record(None, "06-30 10:00"),
        ]
    )
    send_batch([make_query_record(10_000, "06-30 09:59")], replay=True)
    hourly_df = warehouse.hourly_query_health.read().drop("warehouse_name", "month")
    expected = [
        (at("06-30 09:00"), 2, 30.0, 50.0, "HEALTHY"),
        (at("06-30 10:00"), 1, None, None, "SLOW"),
    ]
    assert values(hourly_df, *hourly_df.columns) == expected


def test_large_single_file_batch_is_repartitioned(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    source_df = spark.range(180_000, numPartitions=1)
    source_dir = str(tmp_path / "delivery")
    partition_stats = []
    source_df.write.parquet(source_dir)

    def collect_partition_stats(batch_df, batch):
        partition_stats.extend(
            batch_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("id"))
            .collect()
        )

    stream_df = read_feed_stream(spark, source_dir, source_df.schema)
    start_stream(
        stream_df, collect_partition_stats, warehouse, "shared", UNTIL_DRAINED
    ).awaitTermination()
    _, row_counts, id_sums = zip(*partition_stats)
    assert max(row_counts) <= 50_000 and (sum(row_counts), sum(id_sums)) == (
        180_000,
        sum(range(180_000)),
    )
