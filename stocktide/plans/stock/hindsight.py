"""Compare plans with later stock counts: count reconciliation and projection backtesting.

Counts, movements and history records are aggregated to one row per key and date before any window or join,
so each part, order line or shipment has at most one row per calendar day.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    map_from_entries,
    max_by,
    month,
    sequence,
    struct,
    year,
)

from stocktide.functions.aggregates import total
from stocktide.functions.order_lines import STATUSES, OrderStatuses, ship_day
from stocktide.horizon import Period
from stocktide.operators.reshape import union_by_name
from stocktide.plans.stock.projection import StockPlan, part_day_window
from stocktide.session import shuffle_partitions

_OUTCOMES = (
    "array<struct<as_of date, month_end date, projected bigint, counted bigint>>"
)


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest non-null stock count for each part and ``day`` as ``counted``."""
    valid_counts = counts.dropna(subset=["part_no", "counted_qty"]).withColumnRenamed(
        "month_end", "day"
    )
    return valid_counts.groupBy("part_no", "day").agg(
        max_by("counted_qty", "count_id").alias("counted")
    )


def reconcile_counts(
    counts: DataFrame,
    orders: DataFrame,
    shipments: DataFrame,
    statuses: OrderStatuses = STATUSES,
) -> DataFrame:
    """Reconcile each stock count with the previous count and the movements between them.

    ``unexplained`` is the remaining discrepancy. Each part's first count is omitted.
    """
    arrivals = shipments.selectExpr("part_no", "eta AS day", "qty AS units_in")
    departures = orders.filter(statuses.is_firm()).withColumns(
        {"day": ship_day(), "units_out": col("quantity")}
    )
    events = union_by_name(
        [
            get_latest_counts(counts),
            arrivals,
            departures.select("part_no", "day", "units_out"),
        ]
    )
    daily = events.dropna(subset=["part_no", "day"]).groupBy("part_no", "day")
    window = part_day_window()
    unit_cols = ("units_in", "units_out")
    return (
        daily.agg(
            F.max("counted").alias("counted"),
            *(F.sum(total(name)).over(window).alias(name) for name in unit_cols),
        )
        .filter("counted IS NOT NULL")
        .select(
            "part_no",
            col("day").alias("month_end"),
            "counted",
            lag("day").over(window).alias("previous_end"),
            lag("counted").over(window).alias("previous_count"),
            *((col(name) - lag(name).over(window)).alias(name) for name in unit_cols),
        )
        .filter("previous_end IS NOT NULL")
        .withColumn(
            "unexplained", expr("units_out - units_in + counted - previous_count")
        )
    )


def backtest_projection(
    plan: StockPlan,
    status_history: DataFrame,
    eta_history: DataFrame,
    counts: DataFrame,
    period: Period,
) -> DataFrame:
    """Project every merged part from each month end in ``period`` to later month ends within ``plan.days``.

    Each projection starts from the counts on its ``as_of`` date and applies the pending movements, using the
    order statuses and ETAs known at that time. ``error`` is ``projected`` minus ``counted``.
    """
    month_ends = period.month_ends()
    month_pairs = [
        (i, j)
        for i, j in combinations(range(len(month_ends)), 2)
        if (month_ends[j] - month_ends[i]).days <= plan.days
    ]
    max_months_ahead = max((j - i for i, j in month_pairs), default=0)
    # Counts are the only entries whose due month equals their as-of month.
    latest_counts = get_latest_counts(
        counts.filter(col("month_end").isin(month_ends))
    ).withColumn("due", _month_index("day", period))
    entries = union_by_name(
        [
            _compute_expected_movements(
                plan, status_history, eta_history, period, max_months_ahead
            ),
            latest_counts.selectExpr(
                "part_no",
                "due AS since",
                "due AS through",
                "due",
                "bigint(counted) AS units",
            ),
            plan.products.selectExpr("part_no", "0 AS since", "0 AS through"),
        ]
    )
    balances = (
        expr(f"sum(IF(due <= as_of + {offset}, units, NULL))")
        for offset in range(max_months_ahead + 1)
    )
    # The aggregations and product master joins share one shuffle, leaving one row per part to merge.
    # Set the partition count explicitly: Spark would size tasks by the row count before the explode into months.
    stock_by_part = (
        entries.repartition(shuffle_partitions(counts.sparkSession), "part_no")
        .withColumn("as_of", explode(sequence("since", "through")))
        .groupBy("part_no", "as_of")
        .agg(array(*balances).alias("by_months_ahead"))
        .groupBy("part_no")
        .agg(
            map_from_entries(collect_list(struct("as_of", "by_months_ahead"))).alias(
                "stock"
            )
        )
    )
    outcomes_sql = ", ".join(
        f"(DATE '{month_ends[i]}', DATE '{month_ends[j]}', zeroifnull(sum(stock[{i}][{j - i}])), sum(stock[{j}][0]))"
        for i, j in month_pairs
    )
    return (
        plan.merge_parts(stock_by_part)
        .groupBy("part_no")
        .agg(expr(f"array({outcomes_sql})").cast(_OUTCOMES).alias("outcomes"))
        .select("part_no", inline("outcomes"))
        .withColumn("error", expr("projected - counted"))
    )


def _compute_expected_movements(
    plan: StockPlan,
    status_history: DataFrame,
    eta_history: DataFrame,
    period: Period,
    max_months_ahead: int,
) -> DataFrame:
    """Sum the expected ``units`` by part, ``due`` month and inclusive as-of range (``since`` to ``through``).

    Months are indexes into ``period``, and the lookahead is limited to ``max_months_ahead``.
    """
    flagged_history = status_history.withColumn("is_firm", plan.statuses.is_firm())
    statuses = _get_month_end_values(
        flagged_history, "line_id", "is_firm", "changed_at", "change_id", period
    )
    lines = plan.orders.withColumns(
        {
            "due": _month_index("estimated_ship_date", period),
            "done": _month_index("actual_ship_date", period),
        }
    ).selectExpr("line_id", "part_no", "due", "done", "-bigint(quantity) AS units")
    arrivals = eta_history.withColumn("due", _month_index("eta", period))
    estimates = _get_month_end_values(
        arrivals, "shipment_key", "due", "revised_at", "revision_id", period
    )
    shipments = plan.shipments.withColumn(
        "done", _month_index("eta", period)
    ).selectExpr("shipment_key", "part_no", "done", "bigint(qty) AS units")
    return (
        union_by_name(
            [
                statuses.filter("is_firm").join(lines, "line_id"),
                estimates.join(shipments, "shipment_key"),
            ]
        )
        .filter(col("due").between(1, len(period.month_ends()) - 1))
        .withColumn("since", greatest("since", col("due") - max_months_ahead, lit(0)))
        .withColumn("through", least("until", "done", "due") - 1)
        .filter("since <= through")
        .groupBy("part_no", "since", "through", "due")
        .agg(total("units").alias("units"))
    )


def _get_month_end_values(
    history: DataFrame,
    key_col: str,
    value_col: str,
    time_col: str,
    id_col: str,
    period: Period,
) -> DataFrame:
    """Return each key's month-end values, valid from month index ``since`` to ``until`` (exclusive).

    Records from the period's last month onward are dropped because no projection starts there.
    """
    latest_value = max_by(value_col, struct(time_col, id_col)).alias(value_col)
    indexed = history.withColumn("since", _month_index(time_col, period)).filter(
        col("since") < len(period.month_ends()) - 1
    )
    # Set the partition count explicitly: these rows compress so well that Spark would give one task too many to sort.
    monthly = (
        indexed.groupBy(key_col, "since")
        .agg(latest_value)
        .repartition(shuffle_partitions(history.sparkSession), key_col)
    )
    return monthly.withColumn(
        "until", lead("since").over(Window.partitionBy(key_col).orderBy("since"))
    )


def _month_index(date_col: str, period: Period) -> Column:
    """Return the zero-based month index of a date, relative to the start of ``period``."""
    return (
        12 * (year(date_col) - period.start.year) + month(date_col) - period.start.month
    )
