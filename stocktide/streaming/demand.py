"""Streaming jobs over stored order lines and shipments: weekly demand and live shortage alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, trunc
from pyspark.sql.streaming import StreamingQuery

from stocktide.functions.aggregates import total
from stocktide.functions.order_lines import STATUSES, OrderStatuses
from stocktide.operators.reshape import union_by_name
from stocktide.plans.stock.parts import join_master_attributes
from stocktide.plans.stock.projection import StockPlan, running_balance
from stocktide.plans.stock.shortages import summarize_shortages
from stocktide.sources.store import TableStore, Transaction
from stocktide.streaming.sink import write_to_store

WEEKLY_DEMAND = "weekly_demand"
DAILY_NET_UNITS = "daily_net_units"
SHORTAGE_ALERTS = "shortage_alerts"


def track_weekly_demand(
    order_lines: DataFrame,
    products: DataFrame,
    store: TableStore,
    interval: str | None = None,
    statuses: OrderStatuses = STATUSES,
) -> StreamingQuery:
    """Incrementally update ``weekly_demand`` per category and order week. Weeks start on Monday.

    Each batch is pre-aggregated by part before the join to the product master, then added to the stored totals.
    """
    measures = {
        "order_lines": count("*"),
        "firm_lines": count_if(statuses.is_firm()),
        "firm_units": total("quantity", statuses.is_firm()),
        "open_units": total("quantity", statuses.is_open()),
    }

    def process_batch(batch: DataFrame, txn: Transaction) -> None:
        per_part = batch.groupBy("part_no", "week_start").agg(
            *(expr.alias(name) for name, expr in measures.items())
        )
        demand_df = join_master_attributes(per_part, products, "category").drop(
            "part_no"
        )
        if WEEKLY_DEMAND in txn.tables:
            demand_df = demand_df.unionByName(txn.read(WEEKLY_DEMAND))
        totals = demand_df.groupBy("category", "week_start").agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        txn.reload(WEEKLY_DEMAND, totals)

    dated_lines = order_lines.filter("order_date IS NOT NULL").select(
        "part_no", "status", "quantity", trunc("order_date", "week").alias("week_start")
    )
    return write_to_store(dated_lines, store, WEEKLY_DEMAND, process_batch, interval)


def watch_shortages(
    plan: StockPlan, store: TableStore, interval: str | None = None
) -> StreamingQuery:
    """Raise, update and clear ``shortage_alerts`` for a plan whose orders and shipments are streams.

    The state is the net movement per part and horizon day, so it grows with the catalogue rather than with
    order volume. Opening stock for every part is added once, in the first batch. Each batch then recomputes
    the projection only for the merged parts it changed.
    """
    movements = plan.arrivals().unionByName(plan.departures())

    def process_batch(updates: DataFrame, txn: Transaction) -> None:
        entries = updates.join(
            plan.part_map().select("part_no", "merged_no"), "part_no"
        )
        if DAILY_NET_UNITS not in txn.tables:
            entries = union_by_name(
                [
                    entries,
                    plan.ledger(plan.opening()).withColumnRenamed(
                        "part_no", "merged_no"
                    ),
                ]
            )
        upserted = txn.upsert(
            DAILY_NET_UNITS,
            entries,
            ["merged_no", "part_no", "day"],
            found_by=["merged_no"],
        )
        by_day = txn.read_matching(DAILY_NET_UNITS, upserted).groupBy(
            col("merged_no").alias("part_no"), "day"
        )
        shortages = summarize_shortages(
            running_balance(by_day.agg(F.sum("units").alias("units")), plan.horizon)
        )
        alerts = (
            upserted.selectExpr("merged_no AS part_no")
            .distinct()
            .join(shortages, "part_no", "left")
        )
        txn.upsert(
            SHORTAGE_ALERTS, alerts, ["part_no"], gone_if="first_short_day IS NULL"
        )

    net_units = movements.groupBy("part_no", "day").agg(total("units").alias("units"))
    return write_to_store(net_units, store, SHORTAGE_ALERTS, process_batch, interval)
