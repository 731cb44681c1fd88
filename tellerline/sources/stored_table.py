"""A Parquet table with atomic commits, so a failed job cannot leave a partial write visible.

With plain Parquet, an overwrite deletes the old rows before the new ones are committed, and a retried append creates
duplicates. Here each write goes to its own directory and is then committed by a small versioned manifest that lists
the active directories:

    <table>/write=w3f2a.../transaction_month=2025-06-01/part-00000.parquet
    <table>/_current/0000000/007.json

Files are never deleted, so running queries keep a consistent snapshot. Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from tellerline.sources.files import HadoopFolder

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
HIGHEST_KEY = "highest_key"
# Compaction threshold: the maximum number of active writes in a table that is appended to incrementally.
MAX_WRITES = 16


class Batch(NamedTuple):
    """A source and its increasing batch number. Makes writes idempotent: a table commits each batch only once."""

    source: str
    number: int


@dataclass(frozen=True)
class _Manifest:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number


@dataclass(frozen=True)
class StoredTable:
    """A table's location and physical layout. Every write method returns the number of rows written.

    `partition_by` lists the partition columns, which must hold dates, integers or simple strings. `sort_by` orders
    rows across and within files to enable data skipping. `key` names a surrogate key column whose nulls are filled
    with unique values above the highest key ever written. A table with a declared `schema` reads as empty until its
    first write. Pass `arranged=True` to skip the shuffle when writing data that already has this layout.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    key: str | None = None

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the given values of the first partition column."""
        manifest = self._listing()
        schema = (
            StructType.fromJson(manifest.schema) if manifest.schema else self.schema
        )
        if schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        folders = (
            manifest.folders
            if partitions is None
            else self._folders_of(partitions, manifest)
        )
        return self._read_folders(folders, schema)

    def read_latest(self) -> DataFrame:
        """Read the active rows of the latest write that has any, without opening files from earlier writes."""
        manifest = self._listing()
        latest_folders = [
            name
            for name in manifest.folders
            if name.split("/")[0] == manifest.folders[-1].split("/")[0]
        ]
        return (
            self._read_folders(latest_folders, StructType.fromJson(manifest.schema))
            if latest_folders
            else self.read()
        )

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        notes: Mapping | None = None,
        arranged: bool = False,
    ) -> int:
        """Append `df`. `notes` holds small JSON metadata values that are committed atomically with the data."""
        manifest = self._listing()
        return self._write(df, manifest, manifest.folders, batch, notes, arranged)

    def replace(
        self, df: DataFrame, batch: Batch | None = None, notes: Mapping | None = None
    ) -> int:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        return self._write(df, self._listing(), [], batch, notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection,
        batch: Batch | None = None,
        notes: Mapping | None = None,
        arranged: bool = False,
    ) -> int:
        """Atomically drop `partitions` (values of the first partition column) and append `df`."""
        manifest = self._listing()
        dropped_folders = set(self._folders_of(partitions, manifest))
        kept_folders = [
            name for name in manifest.folders if name not in dropped_folders
        ]
        return self._write(df, manifest, kept_folders, batch, notes, arranged)

    def laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition and sort `df` as a write would. Only the partition and sort columns are required."""
        if not self.sort_by:
            # Rebalance so that tasks do not each write a file to every partition. Large partitions are still split.
            return df.hint("rebalance", *self.partition_by) if self.partition_by else df
        sort_cols = [*self.partition_by, *self.sort_by]
        # Break ties on the source partition ID, so a heavily skewed key is still split across several ranges.
        repartitioned_df = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(*sort_cols, "_origin")
        return repartitioned_df.drop("_origin").sortWithinPartitions(*sort_cols)

    def compact(self, partitions: Collection | None = None) -> int:
        """Rewrite the given partitions, or the whole table, to restore the layout after many small appends."""
        df = self.read(partitions)
        return (
            self.replace(df)
            if partitions is None
            else self.replace_partitions(df, partitions)
        )

    def compact_recent(self) -> int:
        """Above `MAX_WRITES`, compact the latest writes, stopping at one much larger than their combined size.

        Each row is rewritten only a logarithmic number of times, and small batches never rewrite a large table.
        """
        manifest = self._listing()
        table_dir = self._folder()
        write_dirs = list(
            dict.fromkeys(name.split("/")[0] for name in manifest.folders)
        )
        if len(write_dirs) <= MAX_WRITES:
            return 0
        total_bytes = 0
        while (
            len(write_dirs) >= MAX_WRITES
            or write_dirs
            and table_dir.size(write_dirs[-1]) <= 2 * total_bytes
        ):
            total_bytes += table_dir.size(write_dirs.pop())
        kept_folders = [
            name for name in manifest.folders if name.split("/")[0] in write_dirs
        ]
        recent_df = self._read_folders(
            manifest.folders[len(kept_folders) :], StructType.fromJson(manifest.schema)
        )
        return self._write(recent_df, manifest, kept_folders, None)

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._listing().number

    def partition_versions(self) -> dict[str, str]:
        """Map each value of the first partition column to a version token that changes whenever its rows do."""
        return {
            folder.split("/")[1].partition("=")[2]: folder.split("/")[0]
            for folder in self._listing().folders
        }

    def partitions(self) -> set[str | None]:
        """Return the values of the first partition column as strings, without scanning the data."""
        return {
            None if value == NULL_PARTITION else value
            for value in self.partition_versions()
        }

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Collect the distinct values of the first partition column in `df` (at most one per calendar day)."""
        partitions_df = df.select(col(self.partition_by[0]).cast("string")).distinct()
        return [value for (value,) in partitions_df.collect()]

    def is_empty(self) -> bool:
        """Return whether the table is empty, without scanning the data."""
        return not self._listing().folders

    def notes(self) -> dict[str, Any]:
        """Return the latest value of each metadata entry."""
        return self._listing().notes

    def highest_key(self) -> int:
        """Return the highest surrogate key ever written, or 0 if there is none."""
        return self.notes().get(HIGHEST_KEY, 0)

    def unused_paths(self) -> list[str]:
        """List superseded or uncommitted writes and old manifests. Delete them only while the table is idle."""
        table_dir = self._folder()
        active_dirs = {name.split("/")[0] for name in self._listing().folders}
        unused_dirs = [
            name for name in table_dir.find("write=*") if name not in active_dirs
        ]
        return [
            f"{self.path}/{name}"
            for name in unused_dirs + table_dir.find("_current/*/*.json")[:-1]
        ]

    def _read_folders(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            null_cols = (
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            )
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            *schema.names
        )

    def _write(
        self,
        df: DataFrame,
        manifest: _Manifest,
        kept: list[str],
        batch: Batch | None,
        notes: Mapping | None = None,
        arranged: bool = False,
    ) -> int:
        if manifest.has(batch):
            return 0
        if self.schema is not None:
            df = df.select(*self.schema.names).to(self.schema)
        if not arranged:
            df = self.laid_out(df)
        if self.key:
            # Keys are generated in the write task. A retry replaces the task's entire output, so they stay unique.
            new_key = monotonically_increasing_id() + (
                manifest.notes.get(HIGHEST_KEY, 0) + 1
            )
            df = df.withColumn(self.key, coalesce(self.key, new_key))
        write_dir = f"write=w{uuid4().hex}"
        observation = Observation()
        observed_df = df.observe(
            observation,
            count("*").alias("rows"),
            F.max(self.key or lit(0)).alias(HIGHEST_KEY),
        )
        observed_df.write.partitionBy(*self.partition_by).parquet(
            f"{self.path}/{write_dir}", compression="zstd"
        )

        row_count = observation.get["rows"]
        new_folders = (
            self._folder().find(write_dir + "/*=*" * len(self.partition_by))
            if row_count
            else []
        )
        batches = manifest.batches | ({batch.source: batch.number} if batch else {})
        notes = manifest.notes | dict(notes or {})
        if self.key and row_count:
            notes[HIGHEST_KEY] = max(
                notes.get(HIGHEST_KEY, 0), observation.get[HIGHEST_KEY]
            )
        new_manifest = _Manifest(
            manifest.number + 1,
            df.schema.jsonValue(),
            kept + new_folders,
            batches,
            notes,
        )
        bucket, offset = divmod(new_manifest.number, 1000)
        self._folder().publish_text(
            f"_current/{bucket:07d}/{offset:03d}.json", json.dumps(asdict(new_manifest))
        )
        return row_count

    def _folders_of(self, partitions: Collection, manifest: _Manifest) -> list[str]:
        dir_names = {
            f"{self.partition_by[0]}={NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [
            folder for folder in manifest.folders if folder.split("/")[1] in dir_names
        ]

    def _listing(self) -> _Manifest:
        table_dir = self._folder()
        for bucket_dir in reversed(table_dir.find("_current/*")):
            if manifest_paths := table_dir.find(f"{bucket_dir}/*.json"):
                return _Manifest(**json.loads(table_dir.read_text(manifest_paths[-1])))
        return _Manifest()

    def _folder(self) -> HadoopFolder:
        return HadoopFolder(self.spark, self.path)
