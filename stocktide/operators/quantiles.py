"""Exact quantiles computed from histograms, sorting each group's distinct values instead of its rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

_CUMULATIVE_COUNT = "_rows_up_to"
_GROUP_SIZE = "_group_rows"


def rank_histogram(
    histogram: DataFrame, keys: Sequence[str], value_column: str, count_column: str
) -> DataFrame:
    """Add the cumulative counts and group sizes that :func:`quantile` needs to per-group value counts."""
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            _CUMULATIVE_COUNT: F.sum(count_column).over(window.orderBy(value_column)),
            _GROUP_SIZE: F.sum(count_column).over(window),
        }
    )


def quantile(value_column: str, percent: int) -> Column:
    """Aggregate a ranked histogram to the smallest value whose cumulative percentage is at least ``percent``."""
    return F.min(
        when(
            col(_CUMULATIVE_COUNT) * 100 >= col(_GROUP_SIZE) * percent,
            col(value_column),
        )
    )


def with_median(
    histogram: DataFrame,
    name: str,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
) -> DataFrame:
    """Add each group's median to its rows, averaging the two middle values when the count is even."""
    window = Window.partitionBy(*keys)
    lower = quantile(value_column, 50).over(window).cast("double")
    upper = F.min(
        when(col(_CUMULATIVE_COUNT) * 2 > col(_GROUP_SIZE), col(value_column))
    ).over(window)
    return (
        rank_histogram(histogram, keys, value_column, count_column)
        .withColumn(name, (lower + upper) / 2)
        .drop(_CUMULATIVE_COUNT, _GROUP_SIZE)
    )
