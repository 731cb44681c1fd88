"""Scratch storage in the cluster's shared checkpoint directory, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to a new scratch directory and read it back.

    This avoids recomputation and truncates the lineage. It also gives the optimizer accurate size statistics, so a
    small result is broadcast without first shuffling the other side of the join.
    """
    return materialize_result(df.sparkSession, lambda: df, prefix, partition_by)


def materialize_result(
    spark: SparkSession,
    steps: Callable[[], DataFrame],
    prefix: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Materialize the result of `steps` with the given Parquet `options`, then delete its intermediate results."""
    path = scratch_path(spark, prefix)
    with scratch_scope(spark):
        df = steps()
        df.write.mode("errorifexists").options(**options).partitionBy(
            *partition_by
        ).parquet(path)
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        scoped_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(
    df: DataFrame, prefix: str, flag: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize `df` and count its rows during the write. If `flag` is given, count only rows where it is true."""
    observation = Observation()
    count_expr = count_if(flag) if flag else count("*")
    materialized_df = materialize(
        df.observe(observation, count_expr.alias("rows")), prefix
    )
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `materialize` created inside this context."""
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, scoped_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tellerline-"))
    return sc.getCheckpointDir()
