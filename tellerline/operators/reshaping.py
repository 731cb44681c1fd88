"""DataFrame reshaping helpers shared by several operators."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, first, inline, struct

from tellerline.functions.rules import all_of


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this filter is pushed down to the scan."""
    return df.filter(all_of(col(name).isNotNull() for name in columns))


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumns`, the optimizer inlines a column's full expression into every downstream filter that uses it, which
    can make the generated code too large for the JVM to compile. Wrapping the expressions in a generator prevents this.
    """
    return df.select(
        "*",
        inline(array(struct(*(expr.alias(name) for name, expr in columns.items())))),
    )


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def combine_single_row_results(*totals: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    unioned_df = union_by_name(*totals)
    return unioned_df.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned_df.columns)
    )
