"""Inbound factory shipments: goods in transit, deferrable shipments and on-time performance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    substring_index,
    trunc,
    when,
)

from stocktide.functions.aggregates import total
from stocktide.functions.cells import clean_text
from stocktide.functions.text import ascii_lower
from stocktide.horizon import Period
from stocktide.operators.quantiles import quantile, rank_histogram
from stocktide.operators.skew import join_dimension
from stocktide.plans.stock.projection import StockPlan, expand_steps_to_days
from stocktide.session import materialize

# Statuses that mean a shipment has not arrived, even if its ETA has passed.
NOT_ARRIVED = ("cancel", "hold", "in transit", "open")


def factory() -> Column:
    """Extract the factory code from the purchase order number's prefix."""
    return substring_index("po_no", "-", 1)


def with_slip_days(shipments: DataFrame) -> DataFrame:
    """Add ``slip``, the days from the original ETA to the current ETA, and normalize ``ship_method``."""
    return shipments.withColumns(
        {
            "slip": datediff("eta", "original_eta"),
            "ship_method": ascii_lower(clean_text("ship_method")),
        }
    )


def goods_in_transit(shipments: DataFrame, horizon: Period) -> DataFrame:
    """Aggregate shipments that have departed but not yet arrived, by part and day.

    Shipments with the same date range are pre-aggregated, so the horizon bounds the rows per part.
    Repartitioning by part before exploding to days avoids shuffling the daily rows.
    """
    etd, eta = col("etd"), col("eta")
    transit_intervals = (
        shipments.filter(
            isnotnull("part_no")
            & (etd < eta)
            & (etd <= horizon.end)
            & (eta > horizon.start)
        )
        .groupBy(
            "part_no",
            greatest(etd, lit(horizon.start)).alias("day"),
            least(date_sub(eta, 1), lit(horizon.end)).alias("last_day"),
        )
        .agg(
            count("*").alias("shipments"),
            total("qty").alias("units"),
            F.min(eta).alias("next_eta"),
        )
    )
    return (
        expand_steps_to_days(transit_intervals.repartition("part_no"))
        .groupBy("part_no", "day")
        .agg(
            F.sum("shipments").alias("shipments"),
            F.sum("units").alias("units"),
            F.min("next_eta").alias("next_eta"),
        )
    )


def deferrable_shipments(plan: StockPlan) -> DataFrame:
    """Return upcoming shipments that could be delayed without a shortage, evaluating each independently.

    ``needed_on`` is the first day whose balance would be negative without the shipment. It is null
    if the horizon has no such day, meaning the shipment is surplus.
    """
    # Each collected list has at most one element per horizon day.
    balances = (
        plan.steps()
        .groupBy("part_no")
        .agg(collect_list(struct("day", "balance")).alias("steps"))
    )
    upcoming = plan.shipments.filter(
        (col("qty") > 0) & (col("eta") > plan.as_of) & plan.horizon.holds("eta")
    )
    shipments = plan.merge_lines(
        upcoming.select("shipment_key", "part_no", "eta", "qty"), "shipment_key"
    )
    dependent_steps = F.filter(
        "steps",
        lambda step: (step["day"] >= col("eta")) & (step["balance"] < col("qty")),
    )
    return (
        join_dimension(shipments, materialize(balances), "part_no", "shipment_key")
        .select(
            "shipment_key",
            "part_no",
            "eta",
            "qty",
            array_min(dependent_steps["day"]).alias("needed_on"),
        )
        .withColumn("slack_days", datediff("needed_on", "eta"))
        .filter("NOT slack_days <=> 0")
    )


def factory_scorecard(shipments: DataFrame, as_of: date) -> DataFrame:
    """Compute volume, on-time rate and mean production and transit days by factory and arrival quarter.

    Only arrived shipments are included: the ETA is on or before ``as_of`` and the normalized status is not
    in ``NOT_ARRIVED``. Durations with missing or reversed dates are excluded from the means.
    """

    def mean_days(start_col: str, end_col: str) -> Column:
        return avg(when(col(start_col) <= col(end_col), datediff(end_col, start_col)))

    return (
        shipments.filter(col("eta") <= as_of)
        .filter(
            ~coalesce(ascii_lower(clean_text("status")), lit("")).isin(*NOT_ARRIVED)
        )
        .groupBy(
            factory().alias("factory"), trunc("eta", "quarter").alias("quarter_start")
        )
        .agg(
            count("*").alias("shipments"),
            total("qty").alias("units"),
            avg((col("eta") <= col("original_eta")).cast("int")).alias("on_time_share"),
            mean_days("po_date", "ex_factory_date").alias("production_days"),
            mean_days("etd", "eta").alias("transit_days"),
        )
    )


def arrival_slippage(shipments: DataFrame) -> DataFrame:
    """Summarize slippage from the original ETA by shipping method and planned month."""
    group_cols = ["ship_method", "planned_month"]
    histogram = (
        with_slip_days(shipments.dropna(subset=["eta", "original_eta"]))
        .withColumn("planned_month", trunc("original_eta", "month"))
        .groupBy(*group_cols, "slip")
        .agg(count("*").alias("rows"), F.sum("qty").alias("units"))
    )
    is_late = col("slip") > 0
    return (
        rank_histogram(histogram, group_cols, "slip", "rows")
        .groupBy(*group_cols)
        .agg(
            F.sum("rows").alias("shipments"),
            total("rows", is_late).alias("late_shipments"),
            total("units", is_late).alias("late_units"),
            (F.sum(col("slip") * col("rows")) / F.sum("rows")).alias("mean_slip"),
            quantile("slip", 50).alias("median_slip"),
            quantile("slip", 90).alias("p90_slip"),
        )
    )
