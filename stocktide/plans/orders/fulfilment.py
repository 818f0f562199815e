"""Order fulfilment metrics: overdue backlog and on-time delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    trunc,
    try_divide,
    when,
)

from stocktide.functions.aggregates import total
from stocktide.functions.order_lines import STATUSES, OrderStatuses
from stocktide.operators.cleansing import coerce_dates

AGE_LIMITS = (14, 30, 90)


def overdue_backlog(
    orders: DataFrame,
    as_of: date,
    age_limits: Sequence[int] = AGE_LIMITS,
    statuses: OrderStatuses = STATUSES,
) -> DataFrame:
    """Aggregate unshipped firm order lines due before ``as_of`` by contractor and age band."""
    due_date = col("estimated_ship_date")
    days_overdue = datediff(lit(as_of), due_date)
    age_bands = (
        when(days_overdue <= high, f"{low + 1}-{high}")
        for low, high in pairwise((0, *age_limits))
    )
    return (
        orders.filter(
            statuses.is_firm() & isnull("actual_ship_date") & (due_date < as_of)
        )
        .groupBy(
            "contractor",
            coalesce(*age_bands, lit(f"over {age_limits[-1]}")).alias("age_band"),
        )
        .agg(
            count("*").alias("order_lines"),
            total("quantity").alias("units"),
            count_distinct("estimate_no").alias("estimates"),
            F.min(due_date).alias("oldest_due"),
        )
    )


def delivery_performance(
    orders: DataFrame, statuses: OrderStatuses = STATUSES
) -> DataFrame:
    """Return the on-time delivery rate and delay statistics of firm order lines per contractor and month.

    Lines whose requested delivery is not a date, such as ``ASAP``, are counted but excluded from these metrics.
    """
    delivered = coerce_dates(
        orders.filter(statuses.is_firm() & isnotnull("delivery_date")),
        ["desired_delivery"],
    )
    delay = datediff("delivery_date", "desired_delivery")
    rated_count = count(delay)
    on_time_count = count_if(delay <= 0)
    days_late = when(delay > 0, delay)
    return delivered.groupBy(
        "contractor", trunc("delivery_date", "month").alias("delivery_month")
    ).agg(
        count("*").alias("delivered_lines"),
        rated_count.alias("rated_lines"),
        on_time_count.alias("on_time_lines"),
        try_divide(on_time_count, rated_count).alias("on_time_share"),
        avg(days_late).alias("mean_days_late"),
        F.max(days_late).alias("worst_days_late"),
    )
