"""Row numbers and running totals over groups of any size.

A standard window processes each group in a single task. Here rows are split into *blocks*: contiguous
ranges of the sort order whose size is bounded regardless of group size. A window runs within each
block, and one summary row per group and block propagates totals across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import Enum
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    from_json,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    spark_partition_id,
    when,
)

from stocktide.operators.skew import repartition_small_scan
from stocktide.session import materialize, shuffle_partitions
from stocktide.sources.tables import create_literal_df

BLOCK = "_block"
BLOCK_BITS = 15
_PLACE = "_place"
# ``monotonically_increasing_id`` stores the row index within the partition in the low 33 bits.
_PLACE_MASK = (1 << 33) - 1


class WindowFrame(Enum):
    """The rows in a group that a running aggregate covers, relative to the current row."""

    BEFORE = "the earlier rows"
    THROUGH = "the earlier rows and itself"
    AFTER = "the later rows"
    ONWARD = "itself and the later rows"


class RunningAggregate(NamedTuple):
    """A running ``F.sum``, ``F.min`` or ``F.max`` of a value."""

    aggregate: Callable[[Column], Column]
    value: Column
    span: WindowFrame = WindowFrame.THROUGH


_COMBINE = {F.sum: lambda a, b: coalesce(a + b, a, b), F.min: least, F.max: greatest}


def in_blocks(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Add a ``BLOCK`` ID that is non-decreasing along ``order``, with at most 32,768 rows per block.

    Range boundaries are sampled, so the result is materialized to give every consumer and every
    retried task the same boundaries.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.withColumn(BLOCK, shiftright(monotonically_increasing_id(), BLOCK_BITS))
    )


def with_running_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **values: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``keys`` to rows that :func:`in_blocks` has split by keys and order.

    Keys must be non-null, and ``order`` must be unique within each group.
    """
    summaries = blocks.groupBy(*keys, BLOCK).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in values.items())
    )
    carry_columns, output_columns = [], {}
    for name, spec in values.items():
        descending = spec.span in (WindowFrame.AFTER, WindowFrame.ONWARD)
        with_self = spec.span in (WindowFrame.THROUGH, WindowFrame.ONWARD)
        across_blocks = spec.aggregate(col(name)).over(
            _cumulative_window(keys, [BLOCK], descending, with_self=False)
        )
        within_block = spec.aggregate(spec.value).over(
            _cumulative_window([*keys, BLOCK], order, descending, with_self)
        )
        carry_columns.append(across_blocks.alias(f"_carried_{name}"))
        output_columns[name] = _COMBINE[spec.aggregate](
            col(f"_carried_{name}"), within_block
        )
    # Force a sort-merge join: the window needs the same shuffle, and broadcasting the rows would
    # concentrate a hot group in one task.
    return (
        blocks.join(
            summaries.select(*keys, BLOCK, *carry_columns).hint("merge"), [*keys, BLOCK]
        )
        .withColumns(output_columns)
        .drop(*(f"_carried_{name}" for name in values))
    )


def _cumulative_window(
    keys: Sequence[str], order: Sequence[str], descending: bool, with_self: bool
) -> WindowSpec:
    # Reverse the sort to aggregate following rows, because an unbounded-following frame takes quadratic time.
    direction = desc if descending else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, 0 if with_self else -1)


def with_block_offsets(
    blocks: DataFrame, **amounts: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Add each amount's sum over preceding blocks as an offset for global running totals, and return the grand totals.

    Amounts must be non-null integers. One row per block is collected to the driver and joined back.
    """
    block_sums = blocks.groupBy(BLOCK).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets, totals = [], dict.fromkeys(amounts, 0)
    for block in sorted(block_sums.collect()):
        offsets.append((block[BLOCK], *totals.values()))
        totals = {
            name: subtotal + int(block[name]) for name, subtotal in totals.items()
        }
    return (
        blocks.join(
            create_literal_df(blocks.sparkSession, offsets, block_sums.schema), BLOCK
        ),
        totals,
    )


def number_rows(df: DataFrame, name: str, order: Sequence[str]) -> DataFrame:
    """Number all rows 1..N by ``order``, with one shuffle and no single-task sort.

    No window is needed, so each partition is treated as one block.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = materialize(
        ordered.withColumns(
            {BLOCK: spark_partition_id(), _PLACE: _row_index_in_partition()}
        )
    )
    with_offsets, _ = with_block_offsets(blocks, **{name: lit(1)})
    return with_offsets.withColumn(name, col(name) + col(_PLACE) + 1).drop(
        BLOCK, _PLACE
    )


def number_valid_rows(
    rows: DataFrame,
    name: str,
    order: str,
    validate: Callable[[DataFrame], DataFrame],
    is_valid: Column,
    prevalidate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply the row-wise ``validate`` transform and number valid rows 1..N by ``order``; invalid rows get null.

    ``order`` must be a unique integer column. Its range boundaries are computed once, and a first pass counts
    the valid rows per range. This keeps numbering deterministic across task retries without materializing.
    ``prevalidate`` can replace ``validate`` in that pass and must accept exactly the same rows.
    """
    boundaries = compute_range_boundaries(rows, order)
    partition_id = range_partition_id(col(order), boundaries)
    valid_counts = dict(
        (prevalidate or validate)(repartition_small_scan(rows, order))
        .groupBy(partition_id)
        .agg(count_if(is_valid))
        .collect()
    )
    offsets = _long_array_literal(
        list(
            accumulate(
                (valid_counts.get(index, 0) for index in range(len(boundaries))),
                initial=1,
            )
        )
    )
    ordered = validate(
        rows.repartitionById(len(boundaries) + 1, partition_id)
    ).sortWithinPartitions(~is_valid, order)
    numbered = ordered.withColumn(
        name, offsets[spark_partition_id()] + _row_index_in_partition()
    )
    return numbered.withColumn(name, when(is_valid, col(name)))


def compute_range_boundaries(rows: DataFrame, column: str) -> list[int]:
    """Return ascending boundaries that split an integer column into about one balanced range per shuffle partition."""
    num_ranges = max(shuffle_partitions(rows.sparkSession), 2)
    percentiles = [index / num_ranges for index in range(1, num_ranges)]
    return sorted(
        set(
            rows.agg(percentile_approx(column, percentiles, 20 * num_ranges)).first()[0]
            or ()
        )
    )


def range_partition_id(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending ``boundaries`` that are less than or equal to ``value``, using binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(_long_array_literal(boundaries), index + step - 1) <= value,
            index + step,
        ).otherwise(index)

    return F.aggregate(
        lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)]),
        lit(0),
        advance,
    )


def _long_array_literal(numbers: Sequence[int]) -> Column:
    return from_json(lit(str(list(numbers))), "array<bigint>")


def _row_index_in_partition() -> Column:
    return monotonically_increasing_id().bitwiseAND(_PLACE_MASK)
