"""Inventory policy: stock valuation, ABC classification and safety stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from stocktide.functions.aggregates import total
from stocktide.functions.order_lines import ship_day, ships_in
from stocktide.horizon import Period, closed_months
from stocktide.operators.ordering import BLOCK, in_blocks, with_block_offsets
from stocktide.plans.stock.parts import join_master_attributes
from stocktide.plans.stock.projection import StockPlan

# Multiplying units by prices can overflow a 64-bit integer.
_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def _filter_demand_in_period(plan: StockPlan, period: Period) -> DataFrame:
    return plan.orders.filter(
        plan.statuses.is_firm() & ships_in(period) & (col("quantity") > 0)
    )


def month_end_stock_value(plan: StockPlan) -> DataFrame:
    """Value projected stock at list price by month end and category, reporting shortages separately."""
    month_ends = lit(plan.horizon.month_ends()).cast("array<date>")
    step_month_ends = F.filter(
        month_ends, lambda day: day.between(col("day"), col("last_day"))
    )
    balances = plan.steps().select(
        "part_no", "balance", explode(step_month_ends).alias("month_end")
    )
    balance = col("balance")
    return (
        join_master_attributes(balances, plan.products, "category", "unit_price")
        .groupBy("month_end", "category")
        .agg(
            count("*").alias("part_count"),
            total(balance, balance > 0).alias("units_on_hand"),
            total(-balance, balance < 0).alias("units_short"),
            total(
                balance.cast(_EXACT_DECIMAL_TYPE) * col("unit_price"), balance > 0
            ).alias("stock_value"),
            count_if((balance > 0) & isnull("unit_price")).alias("unpriced_parts"),
        )
    )


def abc_classes(
    plan: StockPlan, a_share: float = 0.8, b_share: float = 0.95
) -> DataFrame:
    """Rank merged parts by the past year's demand value and assign ABC classes.

    A part's class depends on the cumulative value share of the parts ranked above it.
    """
    demand = (
        _filter_demand_in_period(plan, closed_months(plan.as_of, 12))
        .groupBy("part_no")
        .agg(F.sum("quantity").alias("units"))
    )
    price = col("unit_price")
    usage = (
        plan.part_map()
        .join(demand, "part_no", "left")
        .groupBy(col("merged_no").alias("part_no"))
        .agg(
            total(col("units").cast(_EXACT_DECIMAL_TYPE) * price, price > 0).alias(
                "usage_value"
            )
        )
    )
    value = col("usage_value")
    sort_cols = [desc("usage_value"), "part_no"]
    blocks, totals = with_block_offsets(
        in_blocks(usage, sort_cols), parts=lit(1), value=value
    )
    block_window = Window.partitionBy(BLOCK).orderBy(*sort_cols)
    value_before = col("value") + F.sum(value).over(block_window) - value
    share = col("share_before")
    return blocks.select(
        "part_no",
        "usage_value",
        (col("parts") + row_number().over(block_window)).alias("value_rank"),
        try_divide(value_before.cast("double"), lit(float(totals["value"]))).alias(
            "share_before"
        ),
    ).withColumn(
        "abc_class",
        when(share < a_share, "A").when(share < b_share, "B").otherwise("C"),
    )


def safety_stock_levels(plan: StockPlan, service_factor: float = 1.65) -> DataFrame:
    """Compute each master part's safety stock and reorder point from the past year's daily demand.

    Dividing by the year's day count treats days without demand as zero, which avoids a calendar join.
    """
    year = closed_months(plan.as_of, 12)
    units = col("units")
    sum_of_squares = col("squares")
    moments = (
        _filter_demand_in_period(plan, year)
        .groupBy("part_no", ship_day())
        .agg(F.sum("quantity").cast(_EXACT_DECIMAL_TYPE).alias("units"))
        .groupBy("part_no")
        .agg(F.sum(units).alias("units"), F.sum(units * units).alias("squares"))
    )
    mean = zeroifnull(units.cast("double") / year.day_count)
    stddev = zeroifnull(
        sqrt(sum_of_squares * year.day_count - units * units) / year.day_count
    )
    lead_days = when(col("lead_days") >= 0, col("lead_days"))
    safety_stock = service_factor * stddev * sqrt(lead_days)
    return plan.products.join(moments, "part_no", "left").select(
        "part_no",
        mean.alias("daily_mean"),
        stddev.alias("daily_deviation"),
        safety_stock.alias("safety_stock"),
        (mean * lead_days + safety_stock).alias("reorder_point"),
    )
