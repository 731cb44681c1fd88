"""Shared operator utilities: a normalised view of the input documents and checkpointing of intermediate results."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, xxhash64, zeroifnull

from tellerline.session import temporary_settings
from tellerline.sources.scratch import materialize_result

# Composite key that identifies documents even with null or duplicate ids. Rows with the same id and text share a key.
KEY_COLUMNS = ["doc_key", "text_key"]
KEY_SCHEMA = "doc_key long, text_key long"
SPANS_TYPE = "array<struct<start: int, end: int>>"

# Some intermediate rows are blocks of several megabytes, so the writer has to check sizes after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Corpus:
    """Documents with an integer `doc_id` and a `text`. Other columns pass through under internal aliases."""

    def __init__(self, docs: DataFrame):
        self._names = docs.columns
        self._working_names = [
            name.lower() if name.lower() in ("doc_id", "text") else f"_carried_{index}"
            for index, name in enumerate(self._names)
        ]
        key_exprs = [
            zeroifnull(col("doc_id").cast("long")),
            xxhash64("text", isnull("doc_id"), isnull("text")),
        ]
        self.rows = docs.toDF(*self._working_names).withColumns(
            dict(zip(KEY_COLUMNS, key_exprs))
        )
        self.texts = self.rows.select(*KEY_COLUMNS, col("doc_id").cast("long"), "text")

    def result(self, df: DataFrame, /, **outputs: Column) -> DataFrame:
        """Select the original columns from `df`, then the `outputs`. An output replaces a column of the same name."""
        input_columns = [
            (
                outputs[name.lower()].alias(name.lower())
                if name.lower() in outputs
                else col(working_name).alias(name)
            )
            for name, working_name in zip(self._names, self._working_names)
        ]
        input_names = {name.lower() for name in self._names}
        return df.select(
            *input_columns,
            *(
                value.alias(name)
                for name, value in outputs.items()
                if name not in input_names
            ),
        )


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` with nulls replaced by empty strings, and any `extra_columns`."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def write_checkpoint(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared checkpoint directory, where it survives executor loss, and read it back."""
    return checkpoint_and_cleanup(df.sparkSession, lambda: df, label)


def checkpoint_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Checkpoint the result of `build_df`, then clean up the intermediate tables and shuffle files that produced it."""
    with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_result(spark, build_df, label, **_PARQUET_OPTIONS)
