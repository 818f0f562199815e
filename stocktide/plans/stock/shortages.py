"""Shortage detection and mitigation, derived from the projected balance steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    expr,
    greatest,
    least,
    lit,
    min_by,
    negative,
    struct,
    when,
)

from stocktide.functions.order_lines import ship_day
from stocktide.horizon import add_months
from stocktide.plans.stock.parts import join_master_attributes
from stocktide.plans.stock.projection import (
    StockPlan,
    part_day_window,
    expand_steps_to_days,
    running_balance,
    step_duration_days,
)

# Lead times over ten years are treated as data entry errors.
MAX_LEAD_DAYS = 3650


def _min_balance_and_day() -> Column:
    """Return an aggregate of the minimum balance and the earliest day it occurs."""
    return F.min(struct("balance", "day"))


def summarize_shortages(steps: DataFrame) -> DataFrame:
    """Return the first shortage day, total days short and minimum balance for each part with a shortage."""
    return (
        steps.filter("balance < 0")
        .groupBy("part_no")
        .agg(
            F.min("day").alias("first_short_day"),
            F.sum(step_duration_days()).cast("int").alias("short_days"),
            F.min("balance").alias("lowest_balance"),
        )
    )


def shortage_episodes(plan: StockPlan) -> DataFrame:
    """Return each contiguous shortage period, its minimum balance and whether it ends within the horizon."""
    return (
        plan.steps()
        .withColumn("recoveries", count_if(col("balance") >= 0).over(part_day_window()))
        .filter("balance < 0")
        .groupBy("part_no", "recoveries")
        .agg(
            F.min("day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            _min_balance_and_day().alias("lowest"),
        )
        .select(
            "part_no",
            "first_day",
            "last_day",
            (datediff("last_day", "first_day") + 1).alias("short_days"),
            col("lowest.balance").alias("lowest_balance"),
            col("lowest.day").alias("lowest_day"),
            (col("last_day") < plan.horizon.end).alias("recovers"),
        )
    )


def available_to_promise(plan: StockPlan) -> DataFrame:
    """Compute the daily quantity that can be promised without leaving a firm order short.

    This is the minimum balance from that day onward, floored at zero.
    """
    lookahead_window = Window.partitionBy("part_no").orderBy(desc("day"))
    return expand_steps_to_days(
        plan.steps().withColumn("lowest", _min_balance_and_day().over(lookahead_window))
    ).select(
        "part_no",
        "day",
        "balance",
        greatest("lowest.balance", lit(0)).alias("available"),
        greatest("lowest.day", "day").alias("limiting_day"),
    )


def replenishment_plan(plan: StockPlan) -> DataFrame:
    """Plan the minimum purchases that cover all shortages: one per new low balance, offset by lead time."""
    preceding_window = part_day_window().rowsBetween(Window.unboundedPreceding, -1)
    prior_min_balance = least(F.min("balance").over(preceding_window), lit(0))
    requirements = (
        plan.steps()
        .withColumn("units", prior_min_balance - col("balance"))
        .filter("units > 0")
    )
    release_day = when(
        col("lead_days").between(0, MAX_LEAD_DAYS), date_sub("day", "lead_days")
    )
    return join_master_attributes(requirements, plan.products, "lead_days").select(
        "part_no",
        col("day").alias("need_day"),
        "units",
        release_day.alias("release_day"),
        (release_day < plan.as_of).alias("is_overdue"),
    )


def quotation_exposure(plan: StockPlan) -> DataFrame:
    """For parts with open order lines, compare the firm balance with the balance if all became firm."""
    open_lines = plan.departures(plan.statuses.is_open()).select(
        "part_no",
        "day",
        negative("units").alias("open_units"),
        lit(1).alias("open_lines"),
    )
    balance_with_open = F.sum(col("units") - col("open_units")).over(part_day_window())
    return (
        running_balance(plan.ledger(*plan.movements(), open_lines), plan.horizon)
        .withColumn("with_open", balance_with_open)
        .groupBy("part_no")
        .agg(
            F.sum("open_lines").alias("open_lines"),
            F.sum("open_units").alias("open_units"),
            F.min("balance").alias("lowest_firm"),
            F.min("with_open").alias("lowest_with_open"),
            F.min(when(col("with_open") < 0, col("day"))).alias("first_short_day"),
        )
        .filter("open_lines > 0")
        .withColumn("newly_short", expr("lowest_firm >= 0 AND lowest_with_open < 0"))
    )


def expedite_candidates(plan: StockPlan) -> DataFrame:
    """Find the next shipment after each part's first shortage and how many days earlier it must arrive."""
    first_shortages = (
        plan.steps()
        .filter("balance < 0")
        .groupBy("part_no")
        .agg(
            F.min("day").alias("short_day"),
            (-min_by("balance", "day")).alias("shortfall"),
        )
    )
    earliest_shipment = F.min("shipment").alias("shipment")
    inbound = plan.shipments.filter(
        (col("qty") > 0) & (col("eta") > plan.horizon.start)
    ).select(
        "part_no",
        # Bucket all ETAs beyond the horizon into one day, since only the earliest can be the next shipment.
        least("eta", date_add(lit(plan.horizon.end), 1)).alias("day"),
        struct("eta", "shipment_key", "qty").alias("shipment"),
    )
    merged = plan.merge_parts(inbound.groupBy("part_no", "day").agg(earliest_shipment))
    return (
        first_shortages.join(
            merged.groupBy("part_no", "day").agg(earliest_shipment), "part_no", "left"
        )
        .groupBy("part_no", "short_day", "shortfall")
        .agg(F.min(when(col("day") > col("short_day"), col("shipment"))).alias("next"))
        .select(
            "part_no",
            "short_day",
            "shortfall",
            "next.shipment_key",
            "next.eta",
            "next.qty",
        )
        .withColumn("pull_in_days", datediff("eta", "short_day"))
    )


def stock_cover(plan: StockPlan, idle_months: int = 6) -> DataFrame:
    """Compute days of cover for on-hand stock, assuming no further receipts, and flag idle stock.

    Stock is idle if no firm order line has shipped in the last ``idle_months`` or is scheduled to ship.
    """
    today = lit(plan.as_of)
    is_past = col("day") <= today
    demand = (
        plan.departures()
        .filter(~is_past)
        .select("part_no", "day", negative("units").alias("coming_demand"))
    )
    recent_lines = plan.orders.filter(
        plan.statuses.is_firm() & (ship_day() >= add_months(plan.as_of, -idle_months))
    ).select("part_no", today.alias("day"), lit(1).alias("recent_lines"))
    movements_to_date = (
        df.filter(is_past).withColumn("day", today) for df in plan.movements()
    )
    remaining_stock = F.sum(col("units") - col("coming_demand")).over(part_day_window())
    return (
        plan.ledger(*movements_to_date, demand, recent_lines)
        .withColumn("left", remaining_stock)
        .groupBy("part_no")
        .agg(
            F.sum("units").alias("on_hand"),
            F.sum("coming_demand").alias("coming_demand"),
            F.min(when(col("left") < 0, datediff("day", today))).alias("cover_days"),
            ((F.sum("units") > 0) & (F.sum("recent_lines") == 0)).alias("is_idle"),
        )
    )
