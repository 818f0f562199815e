"""First-come, first-served allocation of stock to order lines.

Each part's lines are queued by ship day, then ``line_id``. Lines can be heavily skewed by part, so
queues are processed in blocks, with running totals from :mod:`stocktide.operators.ordering`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    element_at,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from stocktide.functions.aggregates import total
from stocktide.functions.order_lines import ship_day, ships_in
from stocktide.operators.ordering import (
    BLOCK,
    RunningAggregate,
    WindowFrame,
    in_blocks,
    with_running_aggregates,
)
from stocktide.operators.reshape import union_by_name
from stocktide.plans.stock.projection import StockPlan, part_day_window
from stocktide.session import release_materialized, materialize

_QUEUE_ORDER = ("ship_day", "line_id")
# Key of a segment: the portion of one part's queue that falls within one block.
_STRETCH = ["part_no", BLOCK]
# Sentinel for unlimited supply, so that demand beyond the real supply is pegged without a special case.
_ENDLESS = 1 << 62


def _select_firm_demand(plan: StockPlan, *extra_columns: str) -> DataFrame:
    """Select firm order lines with a positive quantity that ship within the horizon."""
    lines = plan.orders.filter(
        plan.statuses.is_firm() & ships_in(plan.horizon) & (col("quantity") > 0)
    )
    demand = lines.select(
        "line_id", "part_no", ship_day().alias("ship_day"), "quantity", *extra_columns
    )
    return plan.merge_lines(demand, "line_id")


def _build_demand_queue(plan: StockPlan, *extra_columns: str) -> DataFrame:
    """Return firm lines with cumulative demand (``demanded``) and their part's cumulative ``supply`` by day.

    ``supply`` has at most one entry per horizon day. It is joined once per part and block.
    """
    supply = (
        plan.ledger(plan.opening(), plan.arrivals().filter("units > 0"))
        .withColumn("supplied", F.sum("units").over(part_day_window()))
        .groupBy("part_no")
        .agg(sort_array(collect_list(struct("day", "supplied"))).alias("supply"))
    )
    blocks = in_blocks(
        _select_firm_demand(plan, *extra_columns), ["part_no", *_QUEUE_ORDER]
    )
    queue = with_running_aggregates(
        blocks,
        ["part_no"],
        _QUEUE_ORDER,
        demanded=RunningAggregate(F.sum, col("quantity")),
    )
    return queue.join(
        blocks.select("part_no", BLOCK).distinct().join(supply, "part_no"),
        ["part_no", BLOCK],
    )


def order_cover_dates(plan: StockPlan, *extra_columns: str) -> DataFrame:
    """Return the first day on which supply covers each line's cumulative demand, and the delay in days.

    ``extra_columns`` lists additional order columns to include in the result.
    """
    covering_supply = F.filter(
        "supply", lambda step: step["supplied"] >= col("demanded")
    )
    delay_days = datediff("cover_day", "ship_day")
    return (
        _build_demand_queue(plan, *extra_columns)
        .select(
            "line_id",
            "part_no",
            "ship_day",
            "quantity",
            *extra_columns,
            get(covering_supply, 0)["day"].alias("cover_day"),
        )
        .withColumn("days_late", when(delay_days < 0, 0).otherwise(delay_days))
    )


def estimate_ready_dates(plan: StockPlan) -> DataFrame:
    """Return the date each estimate can ship in full for site construction, and its bottleneck part.

    ``order_lines`` counts lines in the demand queue. ``unplanned_lines`` counts unshipped lines outside it:
    their part is out of scope, or they are overdue, undated or due after the horizon. ``ready_day`` is
    null if any line is unplanned or never covered; ``last_part`` is the planned part that is covered last.
    """
    cover_dates = order_cover_dates(plan, "estimate_no", "actual_ship_date").withColumn(
        "is_planned", lit(True)
    )
    open_lines = plan.orders.filter(
        plan.statuses.is_firm() & (col("quantity") > 0) & isnull("actual_ship_date")
    )
    is_planned = col("is_planned")
    is_uncovered = isnull("cover_day")
    unplanned_count = count_if(~is_planned) - count_if(
        is_planned & isnull("actual_ship_date")
    )
    bottleneck = F.max(
        when(is_planned, struct(is_uncovered.alias("never"), "cover_day", "part_no"))
    )
    return (
        union_by_name(
            [cover_dates, open_lines.selectExpr("estimate_no", "false AS is_planned")]
        )
        .filter("estimate_no IS NOT NULL")
        .groupBy("estimate_no")
        .agg(
            count_if(is_planned).alias("order_lines"),
            count_if(is_planned & is_uncovered).alias("uncovered_lines"),
            unplanned_count.alias("unplanned_lines"),
            F.max("ship_day").alias("due_day"),
            when(unplanned_count == 0, bottleneck["cover_day"]).alias("ready_day"),
            bottleneck["part_no"].alias("last_part"),
        )
    )


def supply_pegging(plan: StockPlan) -> DataFrame:
    """Peg each order line to the opening stock or shipments that supply it, in FIFO order.

    Each line and each supply covers a range of cumulative units. At every range endpoint, the line
    and the supply containing that unit overlap. A single sweep over the endpoints finds all overlapping
    pairs, so the work scales with the sum of the two input sizes rather than their product.
    """
    ranges = _build_unit_ranges(plan)
    endpoints = in_blocks(ranges, ["part_no", "last_unit", "is_line"])
    is_line = col("is_line")
    line = struct("last_unit", "units_before", "line_id")
    supply = struct("last_unit", "units_before", "supply_kind", "shipment_key", "day")
    matches = with_running_aggregates(
        endpoints,
        ["part_no"],
        ["last_unit", "is_line"],
        line=RunningAggregate(F.min, when(is_line, line), WindowFrame.ONWARD),
        supply=RunningAggregate(F.min, when(~is_line, supply), WindowFrame.ONWARD),
    )
    overlap_units = col("last_unit") - greatest(
        "line.units_before", "supply.units_before"
    )
    return matches.filter(isnotnull("line") & (overlap_units > 0)).select(
        "line.line_id",
        "supply.supply_kind",
        "supply.shipment_key",
        "part_no",
        col("supply.day").alias("supply_day"),
        overlap_units.alias("units"),
    )


def _build_unit_ranges(plan: StockPlan) -> DataFrame:
    """Compute cumulative unit ranges per part, separately for order lines and supplies."""
    parts = (
        plan.part_map()
        .groupBy(col("merged_no").alias("part_no"))
        .agg(total("month_end_stock").alias("units"))
    )
    stock = parts.filter("units > 0").withColumn("day", lit(plan.horizon.start))
    inbound = plan.shipments.filter(plan.horizon.holds("eta") & (col("qty") > 0))
    shipments = plan.merge_lines(
        inbound.selectExpr("part_no", "shipment_key", "eta AS day", "qty AS units"),
        "shipment_key",
    )
    entries = _select_firm_demand(plan).selectExpr(
        "part_no", "true AS is_line", "line_id", "ship_day AS day", "quantity AS units"
    )
    supplies = {
        "stock": stock,
        "shipment": shipments,
        "none": parts.withColumn("units", lit(_ENDLESS)),
    }
    for priority, (kind, supply) in enumerate(supplies.items()):
        labelled = supply.withColumns(
            {"is_line": lit(False), "turn": lit(priority), "supply_kind": lit(kind)}
        )
        entries = entries.unionByName(labelled, allowMissingColumns=True)

    group_keys = ["part_no", "is_line"]
    sort_keys = ["turn", "day", "line_id", "shipment_key"]
    cumulative = with_running_aggregates(
        in_blocks(entries, [*group_keys, *sort_keys]),
        group_keys,
        sort_keys,
        last_unit=RunningAggregate(F.sum, col("units")),
    )
    return cumulative.withColumn("units_before", col("last_unit") - col("units")).drop(
        "turn", "units"
    )


def whole_line_allocation(plan: StockPlan) -> DataFrame:
    """Allocate stock to lines in queue order, skipping any line that cannot be filled completely.

    The stock remaining after a line is its ``position`` (the balance if every line were filled) plus the
    cumulative skipped units. That total is the only state a queue segment needs from earlier
    segments, so even a single part's queue can be processed in parallel.
    """
    available_supply = F.filter("supply", lambda step: step["day"] <= col("ship_day"))
    supplied = element_at(available_supply, -1)["supplied"]
    queue = materialize(
        _build_demand_queue(plan)
        .withColumn("position", supplied - col("demanded"))
        .drop("supply")
    )
    lines = queue.join(_compute_skipped_offsets(queue), _STRETCH, "left").fillna(
        {"passed_before": 0}
    )
    return _walk_stretches(lines).selectExpr(
        "line_id",
        "part_no",
        "ship_day",
        "quantity",
        "served",
        "position + passed AS stock_after",
    )


def _compute_skipped_offsets(queue: DataFrame) -> DataFrame:
    """Compute each segment's offset (the units skipped before it) for parts that span multiple blocks.

    One scan of the segment summaries propagates the offset through segments that fill all lines or none.
    The few partially filled segments are allocated in parallel from an estimated offset and recomputed if
    it changes. Each iteration finalizes at least one more of them per part, and in practice many more,
    because allocations from different offsets converge whenever stock runs out.
    """
    summaries = queue.groupBy(_STRETCH).agg(
        F.sum("quantity").alias("units"),
        F.min("quantity").alias("smallest"),
        F.max(-col("position")).alias("shortfall"),
        F.min(expr("demanded - quantity")).alias("demanded_before"),
        F.max(expr("position + demanded - quantity")).alias("leeway"),
        *(lit(None).cast("long").alias(name) for name in ("walked_from", "walked_to")),
    )
    spans_blocks = count("*").over(Window.partitionBy("part_no")) > 1
    segments = offsets = (
        summaries.withColumn("spans_blocks", spans_blocks)
        .filter("spans_blocks")
        .drop("spans_blocks")
    )
    schema = f"{segments.schema.toNullable().toDDL()}, passed_before bigint, is_outdated boolean"
    while True:
        sorted_segments = segments.repartition("part_no").sortWithinPartitions(_STRETCH)
        previous_offsets = offsets
        offsets = materialize(
            sorted_segments.mapInArrow(_propagate_skipped_units, schema)
        )
        release_materialized(previous_offsets)
        outdated = offsets.filter("is_outdated").select(*_STRETCH, "passed_before")
        if outdated.isEmpty():
            return offsets.select(outdated.columns)
        recomputed = (
            _walk_stretches(queue.join(outdated, _STRETCH))
            .groupBy(_STRETCH)
            .agg(F.max("passed").alias("passed"))
        )
        updates = {
            "walked_from": expr("IF(is_outdated, passed_before, walked_from)"),
            "walked_to": coalesce("passed", "walked_to"),
        }
        segments = (
            offsets.join(recomputed, _STRETCH, "left")
            .withColumns(updates)
            .select(summaries.columns)
        )


def _propagate_skipped_units(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Propagate cumulative skipped units through sorted segment summaries and flag segments to recompute."""
    current_part, skipped_units = None, 0
    for batch in batches:
        offsets = np.empty(len(batch), np.int64)
        is_outdated = np.zeros(len(batch), bool)
        for index, segment in enumerate(batch.to_pylist()):
            if segment["part_no"] != current_part:
                current_part = segment["part_no"]
                skipped_units = 0
            offsets[index] = skipped_units
            if segment["demanded_before"] - skipped_units > segment["leeway"]:
                skipped_units += segment["units"]
            elif skipped_units < segment["shortfall"]:
                is_outdated[index] = segment["walked_from"] != skipped_units
                # Until the segment is allocated, assume it skips just enough lines of its smallest quantity.
                estimate = (
                    segment["shortfall"]
                    + (skipped_units - segment["shortfall"]) % segment["smallest"]
                )
                skipped_units = (
                    estimate if segment["walked_to"] is None else segment["walked_to"]
                )
        yield batch.append_column("passed_before", pa.array(offsets)).append_column(
            "is_outdated", pa.array(is_outdated)
        )


def _walk_stretches(lines: DataFrame) -> DataFrame:
    segment_window = Window.partitionBy(_STRETCH).orderBy(*_QUEUE_ORDER)
    flagged = lines.withColumn("opens_stretch", row_number().over(segment_window) == 1)
    schema = f"{flagged.schema.toDDL()}, passed bigint, served boolean"
    return flagged.sortWithinPartitions(*_STRETCH, *_QUEUE_ORDER).mapInArrow(
        _allocate_lines, schema
    )


def _allocate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fill or skip sorted lines sequentially, keeping only one batch and a running total in memory."""
    skipped_units = 0
    for batch in batches:
        cumulative_skipped = np.empty(len(batch), np.int64)
        served = np.ones(len(batch), bool)
        columns = (
            batch[name].to_pylist()
            for name in ("opens_stretch", "passed_before", "position", "quantity")
        )
        for index, (is_segment_start, offset, position, quantity) in enumerate(
            zip(*columns, strict=True)
        ):
            if is_segment_start:
                skipped_units = offset
            if position + skipped_units < 0:
                skipped_units += quantity
                served[index] = False
            cumulative_skipped[index] = skipped_units
        yield batch.append_column("passed", pa.array(cumulative_skipped)).append_column(
            "served", pa.array(served)
        )
