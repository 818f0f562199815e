"""Union DataFrames and format them for display."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, length, lit, posexplode
from pyspark.sql.types import DateType, NumericType, StructField

from stocktide.functions.cells import quoted
from stocktide.functions.display import blank_if_null, format_date, format_number

COLUMN_PADDING = 2


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def format_values(df: DataFrame) -> DataFrame:
    """Format all columns as display strings: dates as ``yyyy-MM-dd``, numbers as ``#,##0`` and nulls as blanks."""

    def format_column(field: StructField) -> Column:
        name = quoted(field.name)
        if isinstance(field.dataType, DateType):
            return format_date(name)
        if isinstance(field.dataType, NumericType):
            return format_number(name)
        return blank_if_null(col(name).cast("string"))

    return df.withColumns({field.name: format_column(field) for field in df.schema})


def column_widths(df: DataFrame) -> DataFrame:
    """Compute each column's maximum string length and a width that fits its values and header, in one pass.

    Nulls and numeric zeros are ignored because a spreadsheet can display them at any width.
    """

    def build_max_length_sql(field: StructField) -> str:
        quoted_name = quoted(field.name)
        value_sql = (
            f"nullif({quoted_name}, 0)"
            if isinstance(field.dataType, NumericType)
            else quoted_name
        )
        return f"coalesce(max(length(CAST({value_sql} AS STRING))), 0)"

    name = lit(df.columns)[col("pos")]
    return (
        df.agg(
            expr(f"array({', '.join(map(build_max_length_sql, df.schema))})").alias(
                "lengths"
            )
        )
        .select(posexplode("lengths"))
        .select(
            name.alias("column_name"),
            (col("pos") + 1).alias("column_no"),
            col("col").alias("longest_value"),
            (greatest("col", length(name)) + COLUMN_PADDING).alias("width"),
        )
    )
