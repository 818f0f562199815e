"""Inbound and outbound stock movements: daily totals, watch list pivots, rollups and reconciliation."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    isnull,
    lit,
    map_from_entries,
    negative,
    sequence,
    struct,
    trunc,
    when,
)

from stocktide.functions.aggregates import total
from stocktide.functions.order_lines import ship_day
from stocktide.operators.skew import join_dimension
from stocktide.plans.stock.parts import filter_known_parts
from stocktide.plans.stock.projection import StockPlan
from stocktide.sources.tables import create_literal_df

OTHER_PARTS = "other_parts"


def _movements_in_horizon(plan: StockPlan) -> DataFrame:
    """Union arrivals and firm order lines within the horizon, with a ``direction`` and the source quantities."""
    outbound = plan.departures().withColumns(
        {"direction": lit("out"), "units": negative("units")}
    )
    return plan.arrivals().withColumn("direction", lit("in")).unionByName(outbound)


def _all_movements(plan: StockPlan) -> DataFrame:
    """Union all shipments and order lines, regardless of date or status."""
    inbound = plan.shipments.selectExpr(
        "xxhash64(shipment_key) AS id",
        "'in' AS direction",
        "part_no",
        "eta AS day",
        "qty AS units",
        "true AS firm",
    )
    outbound = plan.orders.select(
        col("line_id").alias("id"),
        lit("out").alias("direction"),
        "part_no",
        ship_day().alias("day"),
        col("quantity").alias("units"),
        plan.statuses.is_firm().alias("firm"),
        "contractor",
    )
    return inbound.unionByName(outbound, allowMissingColumns=True)


def daily_movements(plan: StockPlan) -> DataFrame:
    """Sum inbound and outbound units by master part and day, without applying exclusions or aliases."""
    is_outbound = col("direction") == "out"
    units_in = total("units", ~is_outbound)
    units_out = total("units", is_outbound)
    daily = (
        _movements_in_horizon(plan)
        .groupBy("part_no", "day")
        .agg(
            units_in.alias("units_in"),
            units_out.alias("units_out"),
            (units_in - units_out).alias("net_units"),
            count_if(is_outbound).alias("order_lines"),
        )
    )
    return filter_known_parts(daily, plan.products)


def densify_movements(plan: StockPlan) -> DataFrame:
    """Expand :func:`daily_movements` to every master part and horizon day, filling gaps with zeros.

    Movements are first collected into one map per part, so the dense grid is built last and never shuffled.
    """
    by_day = map_from_entries(
        collect_list(struct("day", struct("units_in", "units_out")))
    )
    movements_by_part = (
        daily_movements(plan).groupBy("part_no").agg(by_day.alias("by_day"))
    )
    parts = plan.products.select("part_no").join(movements_by_part, "part_no", "left")
    grid = parts.withColumn(
        "day", explode(sequence(lit(plan.horizon.start), lit(plan.horizon.end)))
    )
    unit_exprs = (
        f"zeroifnull(by_day[day].{name}) AS {name}"
        for name in ("units_in", "units_out")
    )
    return grid.selectExpr("part_no", "day", *unit_exprs)


def pivot_movements(plan: StockPlan, watch_list: Sequence[str]) -> DataFrame:
    """Pivot movements to one row per direction and day, with a column per watched part and one for the rest."""
    column_by_part = {part: re.sub(r"\W+", "_", part).lower() for part in watch_list}
    column_names = [*column_by_part.values(), OTHER_PARTS]
    if len({"direction", "day", *column_names}) < len(column_names) + 2:
        raise ValueError(f"the watch list gives clashing column names: {column_names}")

    daily = (
        _movements_in_horizon(plan)
        .groupBy("direction", "day", "part_no")
        .agg(F.sum("units").alias("units"))
    )
    calendar = create_literal_df(
        daily.sparkSession,
        [
            (direction, day)
            for direction in ("in", "out")
            for day in plan.horizon.days()
        ],
        "direction string, day date",
    )
    part = col("part_no")
    return (
        filter_known_parts(daily, plan.products)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy("direction", "day")
        .agg(
            *(
                total("units", part == watched_part).alias(name)
                for watched_part, name in column_by_part.items()
            ),
            total("units", ~part.isin(*column_by_part)).alias(OTHER_PARTS),
        )
    )


def reconcile_movements(plan: StockPlan) -> DataFrame:
    """Summarize all movements by direction and outcome: ``counted`` in the projection, or the first drop reason."""
    day = col("day")
    drop_reason = (
        when(~col("firm"), "not_firm")
        .when(day.isNull(), "undated")
        .when(day < plan.horizon.start, "before_horizon")
        .when(day > plan.horizon.end, "after_horizon")
    )
    part_outcome = (
        when(isnull("known"), "unknown_part")
        .when(col("excluded"), "excluded")
        .otherwise("counted")
    )
    return (
        _all_movements(plan)
        .groupBy("direction", drop_reason.alias("mistimed"), "part_no")
        .agg(count("*").alias("row_count"), F.sum("units").alias("units"))
        .join(plan.products.selectExpr("part_no", "true AS known"), "part_no", "left")
        .join(
            plan.exclusions.selectExpr("part_no", "true AS excluded").distinct(),
            "part_no",
            "left",
        )
        .groupBy("direction", coalesce("mistimed", part_outcome).alias("outcome"))
        .agg(
            F.sum("row_count").alias("row_count"),
            total("units").alias("units"),
            count("part_no").alias("part_count"),
        )
    )


def supply_demand_rollup(plan: StockPlan) -> DataFrame:
    """Roll up supply and firm demand across all dates by category, merged part and month, with subtotals."""
    is_outbound = col("direction") == "out"
    categories = plan.products.selectExpr("part_no AS merged_no", "category")
    parts = join_dimension(
        plan.part_map().select("part_no", "merged_no"),
        categories,
        "merged_no",
        "part_no",
    )
    monthly = (
        join_dimension(
            _all_movements(plan).filter("firm AND day IS NOT NULL"),
            parts,
            "part_no",
            "id",
            "inner",
        )
        .withColumns(
            {"part_no": col("merged_no"), "month_start": trunc("day", "month")}
        )
        .groupBy("category", "part_no", "month_start", "contractor")
        .agg(
            total("units", ~is_outbound).alias("units_in"),
            total("units", is_outbound).alias("units_out"),
        )
    )
    level = lit(["month", "part", "category", "total"])[bit_count(grouping_id())]
    return (
        monthly.rollup("category", "part_no", "month_start")
        .agg(
            level.alias("rollup_level"),
            F.sum("units_in").alias("units_in"),
            F.sum("units_out").alias("units_out"),
            count_distinct("contractor").alias("contractors"),
        )
        .select(
            "rollup_level",
            "category",
            "part_no",
            "month_start",
            "units_in",
            "units_out",
            "contractors",
        )
    )
