"""Quote-to-order conversion rate and time to convert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    struct,
    trunc,
    when,
)

from stocktide.functions.order_lines import STATUSES, OrderStatuses
from stocktide.operators.skew import join_dimension


def quotation_conversion(
    history: DataFrame, orders: DataFrame, statuses: OrderStatuses = STATUSES
) -> DataFrame:
    """Count won, lost and undecided lines per contractor and quote month.

    A line is quoted at its first open status and decided at the first non-open status after that. Both are
    computed with ``min`` aggregates, which avoids sorting or collecting each line's history.
    """
    event_order = col("moment")
    events = history.select(
        "line_id",
        "change_id",
        "status",
        struct("changed_at", "change_id").alias("moment"),
    )
    quotes = (
        events.filter(statuses.is_open())
        .groupBy("line_id")
        .agg(F.min(event_order).alias("quoted"))
    )
    is_decision = ~statuses.is_open() & (event_order > col("quoted"))
    line_outcomes = (
        join_dimension(events, quotes, "line_id", "change_id", "inner")
        .groupBy("line_id")
        .agg(
            F.min("quoted.changed_at").alias("quoted_at"),
            F.min(
                when(is_decision, struct(event_order, statuses.is_firm().alias("won")))
            ).alias("decision"),
            F.max(when(statuses.is_cancelled(), event_order)).alias("last_cancelled"),
        )
    )
    is_won = col("decision.won")
    return (
        line_outcomes.join(orders.select("line_id", "contractor"), "line_id")
        .groupBy("contractor", trunc("quoted_at", "month").alias("quote_month"))
        .agg(
            count("*").alias("quoted_lines"),
            count_if(is_won).alias("won_lines"),
            count_if(~is_won).alias("lost_lines"),
            count_if(is_won.isNull()).alias("undecided_lines"),
            count_if(is_won & (col("last_cancelled") > col("decision.moment"))).alias(
                "won_then_cancelled"
            ),
            avg(is_won.cast("int")).alias("win_share"),
            avg(
                when(is_won, datediff("decision.moment.changed_at", "quoted_at"))
            ).alias("mean_days_to_win"),
        )
    )
