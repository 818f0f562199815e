"""Detect order lines duplicated across estimates, which double-count demand.

Lines match on contractor, station, part and quantity. Any number of lines can share that key, so a
pairwise self-join is avoided: the match count is the difference of two running counts, and the most
recent match is a running maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, unix_date, when, zeroifnull

from stocktide.functions.order_lines import STATUSES, OrderStatuses
from stocktide.operators.ordering import (
    BLOCK,
    RunningAggregate,
    WindowFrame,
    in_blocks,
    with_running_aggregates,
)
from stocktide.operators.skew import join_dimension

_DUPLICATE_KEYS = ("contractor", "station_name", "part_no", "quantity")
_SORT_COLUMNS = ("order_date", "line_id")


def find_duplicate_orders(
    orders: DataFrame, within_days: int = 7, statuses: OrderStatuses = STATUSES
) -> DataFrame:
    """Return firm lines placed at most ``within_days`` days after a matching line from another estimate."""
    lines = (
        orders.filter(statuses.is_firm())
        .select(*_DUPLICATE_KEYS, "estimate_no", *_SORT_COLUMNS)
        .dropna()
    )
    repeated_keys = lines.groupBy(*_DUPLICATE_KEYS).count().filter("count > 1")
    blocks = in_blocks(
        join_dimension(lines, repeated_keys, _DUPLICATE_KEYS, "line_id", "left_semi"),
        [*_DUPLICATE_KEYS, *_SORT_COLUMNS],
    )

    with_counts = _count_recent(blocks, blocks, "alike", _DUPLICATE_KEYS, within_days)
    with_counts = _count_recent(
        with_counts, blocks, "own", [*_DUPLICATE_KEYS, "estimate_no"], within_days
    )
    matches = with_counts.selectExpr(
        "line_id", "part_no", "quantity", "alike - own AS matches"
    ).filter("matches > 0")
    return matches.join(_find_previous_from_other_estimate(blocks), "line_id")


def _count_recent(
    df: DataFrame,
    blocks: DataFrame,
    output_col: str,
    keys: Sequence[str],
    within_days: int,
) -> DataFrame:
    """Add to ``df`` the count of earlier lines in ``blocks`` with the same keys, looking back ``within_days`` days."""
    group_cols = [*keys, "order_date", BLOCK]
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date("order_date"))
        .rangeBetween(-within_days, -1)
    )
    prior_blocks_window = (
        Window.partitionBy(*keys, "order_date")
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_count = sum(
        zeroifnull(F.sum("count").over(window))
        for window in (prior_days_window, prior_blocks_window)
    )
    group_offsets = (
        blocks.groupBy(*group_cols)
        .count()
        .select(*group_cols, prior_count.alias(output_col))
    )
    index_in_group = (
        row_number().over(Window.partitionBy(*group_cols).orderBy("line_id")) - 1
    )
    return df.join(group_offsets, group_cols).withColumn(
        output_col, col(output_col) + index_in_group
    )


def _find_previous_from_other_estimate(blocks: DataFrame) -> DataFrame:
    """Find each line's latest prior match: the line just before its run of consecutive same-estimate lines."""
    previous = RunningAggregate(
        F.max, struct(*_SORT_COLUMNS, "estimate_no"), WindowFrame.BEFORE
    )
    previous_at_run_start = when(
        col("previous.estimate_no") != col("estimate_no"), col("previous")
    )
    lines = with_running_aggregates(
        blocks, _DUPLICATE_KEYS, _SORT_COLUMNS, previous=previous
    )
    return with_running_aggregates(
        lines,
        _DUPLICATE_KEYS,
        _SORT_COLUMNS,
        other=RunningAggregate(F.max, previous_at_run_start),
    ).selectExpr(
        "line_id",
        "other.line_id AS earlier_line_id",
        "datediff(order_date, other.order_date) AS days_apart",
    )
