"""Schema enforcement for rows about to be inserted into a table, since Parquet enforces no constraints itself."""

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructField, StructType


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Any] | None = None,
    required: Collection[str] = (),
) -> DataFrame:
    """Select and cast the columns of `df` to match `schema` exactly.

    Missing columns are filled with their default, or null. A null in a `required` column fails the job.
    """
    input_cols = set(df.columns)

    def conform_column(field: StructField) -> Column:
        value = (
            col(field.name)
            if field.name in input_cols
            else lit((defaults or {}).get(field.name))
        )
        if field.name in required:
            value = coalesce(value, raise_error(f"{field.name} must not be null"))
        return value.cast(field.dataType).alias(field.name)

    return df.select(*map(conform_column, schema))
