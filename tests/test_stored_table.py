from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, raise_error, when

from tellerline import schemas
from tellerline.session import temporary_settings
from tellerline.sources import stored_table
from tellerline.sources.files import HadoopFolder
from tellerline.sources.scratch import (
    materialize,
    materialize_with_count,
    scratch_path,
    scratch_scope,
)
from tellerline.sources.stored_table import Batch
from tests.builders import day, table, values

SCHEMA = schemas.columns(id=schemas.LONG, day=schemas.DATE, note=schemas.STRING)


@pytest.fixture
def days(warehouse):
    return warehouse.table(
        "days", SCHEMA, partition_by=["day"], sort_by=["id"], key="id"
    )


def test_unwritten_table_reads_as_empty_only_with_declared_schema(warehouse, days):
    assert days.is_empty() and days.read().count() == 0 and days.read().schema == SCHEMA
    with pytest.raises(FileNotFoundError):
        warehouse.table("undeclared").read()


def test_failed_write_leaves_table_unchanged(spark, days):
    days.append(table(spark, SCHEMA, [(1, day("06-01"))]))
    with pytest.raises(PySparkException, match="lost"):
        days.replace(days.read().withColumn("note", raise_error("lost").cast("string")))
    assert values(days.read(), "id") == [1]


def test_self_overwrite_preserves_files_for_existing_readers(spark, days):
    days.append(table(spark, SCHEMA, [(1, day("06-01"))]))
    previous_df = days.read()
    assert days.replace(previous_df.withColumn("id", col("id") + 1)) == 1
    assert (values(previous_df, "id"), values(days.read(), "id")) == ([1], [2])
    old_data_dir, old_manifest = days.unused_paths()
    assert all(
        old_data_dir in path for path in previous_df.inputFiles()
    ) and old_manifest.endswith("1.json")


def test_batch_append_is_idempotent_per_source(spark, days):
    df = table(spark, SCHEMA, [(1, day("06-01"))])
    batches = [
        Batch("feed", 0),
        Batch("feed", 0),
        Batch("other", 0),
        Batch("feed", 1),
        Batch("feed", 0),
    ]
    assert [days.append(df, batch) for batch in batches] == [1, 0, 1, 1, 0]
    assert days.read().count() == 3


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(spark, days):
    min_date = date(1, 1, 1)
    days.append(
        table(
            spark,
            SCHEMA,
            [(1, day("06-01")), (2, day("06-02")), (9, None), (4, min_date)],
        )
    )
    untouched_files = days.read([min_date]).inputFiles()
    days.replace_partitions(
        table(spark, SCHEMA, [(5, day("06-01"))]), [day("06-01"), day("06-02"), None]
    )
    assert values(days.read(), "id", "day") == [(4, min_date), (5, day("06-01"))]
    assert days.read([min_date]).inputFiles() == untouched_files
    assert days.partitions() == {"0001-01-01", "2025-06-01"}
    assert days.highest_key() == 9


def test_compaction_merges_appends_and_retains_committed_batch_ids(spark, days):
    for batch_id in range(3):
        days.append(
            table(spark, SCHEMA, [(9 - batch_id, day("06-01"))]),
            Batch("feed", batch_id),
        )
    assert days.compact([day("06-01")]) == 3
    assert len(days.read().inputFiles()) == 1 and [
        row.id for row in days.read().collect()
    ] == [7, 8, 9]
    assert days.append(days.read(), Batch("feed", 2)) == 0


def test_compact_recent_merges_small_batches_without_rewriting_large_files(
    spark, days, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_WRITES", 4)
    days.append(
        spark.range(20_000).withColumns(
            {"day": lit(day("06-01")), "note": md5(F.hex("id"))}
        )
    )
    large_files = set(days.read().inputFiles())
    for batch_id in range(12):
        days.append(
            table(spark, SCHEMA, [(-1 - batch_id, day("06-01"))]),
            Batch("feed", batch_id),
        )
        days.compact_recent()
        assert len(set(days.read().inputFiles()) - large_files) <= 3
    assert large_files < set(days.read().inputFiles()) and values(
        days.read(), "id"
    ) == list(range(-12, 20_000))


def test_unsorted_table_writes_one_file_per_small_partition(spark, warehouse):
    unsorted_table = warehouse.table("unsorted", partition_by=["digit"])
    unsorted_table.append(
        spark.range(300, numPartitions=8).withColumn("digit", col("id") % 3)
    )
    assert len(unsorted_table.read().inputFiles()) == 3


def test_null_keys_get_surrogate_keys_above_high_water_mark(spark, days):
    days.append(table(spark, SCHEMA, [(41, None)]))
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        days.replace(
            table(spark, SCHEMA, [(None, day(f"06-0{n % 5 + 1}")) for n in range(100)])
        )
    keys = values(days.read(), "id")
    assert len(set(keys)) == 100 and min(keys) == 42 and max(keys) == days.highest_key()


def test_files_are_sorted_and_skewed_key_is_split_across_files(spark, days):
    skewed_df = spark.range(4000, numPartitions=8).select(
        when(col("id") % 2 == 0, 7).otherwise(4000 - col("id")).alias("id"),
        lit(day("06-01")).alias("day"),
        lit("").alias("note"),
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        days.append(skewed_df)
    ids_per_file = [
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in Path(days.path).rglob("*.parquet")
    ]
    assert all(ids == sorted(ids) for ids in ids_per_file)
    assert sum(map(len, ids_per_file)) == 4000 and max(map(len, ids_per_file)) <= 1000


def test_marker_file_cannot_be_published_twice(spark, tmp_path):
    marker_dir = HadoopFolder(spark, str(tmp_path / "markers"))
    marker_dir.publish_text("done", "é")
    with pytest.raises(FileExistsError):
        marker_dir.publish_text("done", "again")
    assert marker_dir.read_text("done") == "é"


def test_scratch_paths_are_under_session_checkpoint_dir(spark):
    materialized_df, count = materialize_with_count(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert count == 3 and values(materialized_df, "id") == [0, 1, 2]
    assert scratch_path(spark, "x").startswith(checkpoint_dir) and scratch_path(
        spark, "x"
    ) != scratch_path(spark, "x")


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    outside_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark):
        inside_df = materialize(outside_df, "inside")
    assert [
        Path(urlparse(df.inputFiles()[0]).path).exists()
        for df in (outside_df, inside_df)
    ] == [True, False]


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "anything")
