"""SparkSession setup and performance tuning."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# These settings do not affect results, so every job can also run in an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Per-task targets for `small_tasks`: compressed bytes of file or shuffle input, and shuffled rows.
SMALL_TASK_BYTES = 16 << 20
SMALL_TASK_ROWS = 1_000_000

_settings_lock = RLock()


def build_session(
    name: str = "tellerline",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the value passed to spark-submit is used."""
    builder = SparkSession.builder.appName(name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, holding a lock so that no thread restores another thread's override."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)


@contextmanager
def small_tasks(spark: SparkSession, shuffled_rows: int = 0) -> Iterator[None]:
    """Limit partition size within the block so that larger inputs produce more tasks rather than larger ones.

    Use this for tasks that buffer all their rows: a sort or hash table needs many times the compressed input size.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    partitions_key = "spark.sql.shuffle.partitions"
    with _settings_lock:
        settings = {
            name: str(min(parse_bytes(spark.conf.get(name)), SMALL_TASK_BYTES))
            for name in size_keys
        }
        settings[partitions_key] = str(
            max(
                int(spark.conf.get(partitions_key)),
                shuffled_rows // SMALL_TASK_ROWS + 1,
            )
        )
        with temporary_settings(spark, settings):
            yield
