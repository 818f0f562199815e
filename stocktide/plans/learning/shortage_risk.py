"""Estimate each part's shortage probability at the end of each upcoming week.

The baseline projection treats all dates and orders as deterministic. Here only events up to the
business date are certain, and three sources of uncertainty are estimated from history:

* Further shipment delays, based on past shipments with the same shipping method.
* Unshipped lines being cancelled and open lines lapsing, based on past lines with the same reply status.
* New order lines, which arrive at the part's past-year rate and follow historical order-to-ship times.

Each contributes a closed-form mean and variance to the week's balance, and a normal approximation
converts those into a probability. There is no simulation, so the result is reproducible and costs about
as much as the projection itself. The approximation is least accurate for parts with few stock movements.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    datediff,
    desc,
    exp,
    explode,
    expm1,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    sequence,
    sort_array,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from stocktide.functions.order_lines import ship_day, ships_in
from stocktide.horizon import Period, closed_months
from stocktide.operators.reshape import union_by_name
from stocktide.operators.skew import join_dimension
from stocktide.plans.stock.inbound import with_slip_days
from stocktide.plans.stock.projection import StockPlan, part_day_window, running_balance
from stocktide.session import materialize


def compute_shortage_risk(plan: StockPlan) -> DataFrame:
    """Compute planned and expected balance, standard deviation and shortage risk per merged part and ``week_end``."""
    week_end_dates = week_ends(Period(plan.as_of, plan.horizon.end))
    ledger_df = plan.ledger(
        *plan.movements(),
        _estimate_late_arrivals(plan, week_end_dates),
        _estimate_uncertain_order_lines(plan),
        _estimate_daily_order_rates(plan),
    )
    cumulative_cols = (
        "doubt_shift",
        "doubt_variance",
        "daily_lines",
        "daily_units",
        "daily_squares",
    )
    exposure_by_week = map_from_arrays(
        lit(week_end_dates), lit(_days_of_new_orders_shipped(plan, week_end_dates))
    )
    weekly_df = (
        running_balance(ledger_df, plan.horizon)
        .withColumns(
            {name: F.sum(name).over(part_day_window()) for name in cumulative_cols}
        )
        .select("*", explode(exposure_by_week).alias("week_end", "new_order_days"))
        .filter("week_end BETWEEN day AND last_day")
    )
    moments_df = weekly_df.selectExpr(
        "part_no",
        "week_end",
        "balance",
        "balance - IF(week_end = day, late_units, 0) + doubt_shift AS known_mean",
        "IF(week_end = day, late_variance, 0) + doubt_variance AS known_variance",
        "new_order_days * daily_lines AS new_lines",
        "new_order_days * daily_units AS new_mean",
        "new_order_days * daily_squares AS new_variance",
    )
    return moments_df.select(
        "part_no",
        "week_end",
        col("balance").alias("planned_balance"),
        expr("known_mean - new_mean AS expected_balance"),
        expr("sqrt(known_variance + new_variance) AS balance_deviation"),
        _shortage_probability().alias("shortage_probability"),
    )


def _shortage_probability() -> Column:
    """Compute risk as a mixture of no new lines and at least one; a single normal fits intermittent demand poorly."""
    known_mean = col("known_mean")
    known_variance = col("known_variance")
    new_mean = col("new_mean")
    new_order_prob = -expm1(-col("new_lines"))
    conditional_mean = try_divide(new_mean, new_order_prob)
    conditional_variance = (
        try_divide(col("new_variance") + new_mean**2, new_order_prob)
        - conditional_mean**2
    )
    conditional_shortage_prob = _probability_below_zero(
        known_mean - conditional_mean, known_variance + conditional_variance
    )
    return (1 - new_order_prob) * _probability_below_zero(
        known_mean, known_variance
    ) + zeroifnull(new_order_prob * conditional_shortage_prob)


def _probability_below_zero(mean: Column, variance: Column) -> Column:
    """Approximate P(X < 0) for a near-normal integer X, with continuity correction (Bowling et al., 2009)."""
    z = (-0.5 - mean) / sqrt(greatest(variance, lit(1e-12)))
    return 1 / (1 + exp(-1.5976 * z - 0.07056 * z**3))


def week_ends(period: Period) -> list[date]:
    """Return every Sunday in the period, plus its last day."""
    return [day for day in period.days() if day.isoweekday() == 7 or day == period.end]


def _estimate_late_arrivals(plan: StockPlan, week_end_dates: list[date]) -> DataFrame:
    """Estimate the mean and variance of overdue units at each week end; the values are not cumulative.

    Each pending shipment is modelled on past shipments with the same method and at least its current delay.
    """
    arrived_df = plan.shipments.filter(
        (col("eta") <= plan.as_of) & isnotnull("original_eta")
    )
    pending_df = plan.shipments.filter(
        (col("eta") > plan.as_of) & plan.horizon.holds("eta")
    )
    arrived_df, pending_df = (
        with_slip_days(shipments).fillna({"ship_method": "", "slip": 0})
        for shipments in (arrived_df, pending_df)
    )
    tail_counts_df = materialize(
        _delay_tail_counts(arrived_df, pending_df, plan.horizon.day_count)
    )
    overdue_prob = try_divide(
        get("at_least", datediff("day", "eta") + 1), get("at_least", 0)
    )
    return (
        join_dimension(
            pending_df, tail_counts_df, ["ship_method", "slip"], "shipment_key"
        )
        .withColumn("day", explode(lit(week_end_dates)))
        .withColumn("chance", overdue_prob)
        .filter("day >= eta AND chance > 0")
        .selectExpr(
            "part_no",
            "day",
            "chance * qty AS late_units",
            "chance * (1 - chance) * qty * qty AS late_variance",
        )
    )


def _delay_tail_counts(
    arrived_df: DataFrame, pending_df: DataFrame, max_days: int
) -> DataFrame:
    """For each pending method and ``slip``, count past shipments delayed ``at_least`` 0 to ``max_days`` days more.

    The method's full histogram is summed in descending order of delay, so arbitrarily long delays count.
    """
    histogram_df = arrived_df.groupBy(
        "ship_method", col("slip").alias("length")
    ).count()
    delay_thresholds = explode(sequence("slip", col("slip") + max_days))
    thresholds_df = (
        pending_df.select("ship_method", "slip")
        .distinct()
        .withColumn("length", delay_thresholds)
    )
    tail_count = zeroifnull(
        F.sum("count").over(Window.partitionBy("ship_method").orderBy(desc("length")))
    )
    tail_counts_df = (
        union_by_name([histogram_df, thresholds_df])
        .withColumn("tail", tail_count)
        .filter("slip IS NOT NULL")
    )
    return tail_counts_df.groupBy("ship_method", "slip").agg(
        sort_array(collect_list("tail"), False).alias("at_least")
    )


def _estimate_uncertain_order_lines(plan: StockPlan) -> DataFrame:
    """Estimate the ship-date balance adjustment and variance from unshipped firm lines cancelling or open lines converting.

    An open line may also lapse without a decision. The lapse rate is the share of lines still open
    after their ship date, divided by the share open before it.
    """
    statuses = plan.statuses
    is_open = statuses.is_open()
    is_past = ship_day() <= plan.as_of
    orders = plan.orders.fillna({"reply_status": ""}).withColumn(
        "firm", statuses.is_firm().cast("double")
    )
    past_open_rate, future_open_rate = (
        avg(when(condition, is_open.cast("double")))
        for condition in (is_past, ~is_past)
    )
    rates_df = materialize(
        orders.groupBy("reply_status").agg(
            avg(when(is_past & ~is_open, col("firm"))).alias("survives"),
            least(try_divide(past_open_rate, future_open_rate), lit(1.0)).alias(
                "lapses"
            ),
        )
    )
    is_uncertain = is_open | (statuses.is_firm() & isnull("actual_ship_date"))
    ship_prob = col("survives") * when(is_open, 1 - col("lapses")).otherwise(1)
    return (
        join_dimension(
            orders.filter(is_uncertain & ships_in(plan.horizon)),
            rates_df,
            "reply_status",
            "line_id",
        )
        .withColumns({"day": ship_day(), "chance": ship_prob})
        .selectExpr(
            "part_no",
            "day",
            "(firm - chance) * quantity AS doubt_shift",
            "chance * (1 - chance) * quantity * quantity AS doubt_variance",
        )
    )


def _past_year_firm_orders(plan: StockPlan) -> DataFrame:
    is_in_past_year = closed_months(plan.as_of, 12).holds("order_date")
    return plan.orders.filter(
        plan.statuses.is_firm() & is_in_past_year & (col("quantity") > 0)
    )


def _estimate_daily_order_rates(plan: StockPlan) -> DataFrame:
    """Estimate the mean and variance of daily new demand, modelling the past year's lines as a Poisson process."""
    num_days = closed_months(plan.as_of, 12).day_count
    return _past_year_firm_orders(plan).select(
        "part_no",
        lit(plan.horizon.start).alias("day"),
        lit(1 / num_days).alias("daily_lines"),
        (col("quantity") / num_days).alias("daily_units"),
        (F.pow("quantity", 2) / num_days).alias("daily_squares"),
    )


def _days_of_new_orders_shipped(
    plan: StockPlan, week_end_dates: list[date]
) -> list[float]:
    """Estimate how many days' worth of orders placed after the business date will ship by each week end."""
    remaining_days = (plan.horizon.end - plan.as_of).days
    lead_time = datediff(ship_day(), "order_date")
    # Collects at most one row per horizon day to the driver.
    lead_time_counts = dict(
        _past_year_firm_orders(plan)
        .filter(lead_time >= 0)
        .groupBy(least(lead_time, lit(remaining_days)))
        .count()
        .collect()
    )
    line_count = max(sum(lead_time_counts.values()), 1)
    lead_time_cdf = accumulate(
        lead_time_counts.get(days, 0) / line_count for days in range(remaining_days)
    )
    cumulative_exposure = list(accumulate(lead_time_cdf, initial=0.0))
    return [
        cumulative_exposure[(week_end - plan.as_of).days] for week_end in week_end_dates
    ]
