"""Aggregates with spreadsheet semantics. All support map-side combining and are independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there is nothing to sum."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def first_non_null(column: str, order: str) -> Column:
    """Return the first non-null value by ascending ``order``."""
    return min_by(column, when(col(column).isNotNull(), col(order)))


def most_frequent(column: str, count_column: str) -> Column:
    """Return the non-null mode from pre-aggregated value counts, breaking ties by the lowest value."""
    value = col(column)
    row_count = col(count_column)
    sort_key = struct((-row_count).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull() & (row_count > 0), sort_key))["value"]
