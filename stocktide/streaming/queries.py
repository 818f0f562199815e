"""Streaming queries over a data directory. Each processes all available files and returns its result table.

When rerun with the same ``target`` store, a job reads only new files. Without a target
it creates a new store in the session's shared directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stocktide.functions.order_lines import ship_day
from stocktide.operators.reshape import union_by_name
from stocktide.plans.stock.projection import StockPlan
from stocktide.sources.store import TableStore
from stocktide.sources.tables import read_table, stream_table
from stocktide.specs import ORDERS, PRODUCTS, SHIPMENTS
from stocktide.streaming import demand, sheets


def stream_order_validation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the validation outcome of each order row, with the main columns of accepted rows."""
    store = TableStore(spark, target)
    sheets.validate_orders(
        stream_table(spark, data_dir, ORDERS.sheet_table, files_per_batch), store
    )
    snapshot = store.snapshot()
    accepted = snapshot.read(sheets.ACCEPTED_ORDERS).select(
        "row_id",
        "src_file",
        lit(True).alias("accepted"),
        "part_no",
        "quantity",
        ship_day().alias("ship_day"),
    )
    rejected = snapshot.read(sheets.QUARANTINED_ORDERS).selectExpr(
        "row_id", "src_file", "false AS accepted"
    )
    return union_by_name([accepted, rejected])


def stream_shipment_consolidation(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return one consolidated shipment per part and arrival date."""
    store = TableStore(spark, target)
    raw_df = stream_table(spark, data_dir, SHIPMENTS.sheet_table, files_per_batch)
    sheets.consolidate_shipments(raw_df, store)
    return store.read(sheets.CONSOLIDATED_SHIPMENTS).select(
        "first_row_id",
        "part_no",
        "eta",
        "qty",
        "po_no",
        "original_eta",
        "ship_method",
        "status",
        "row_count",
    )


def stream_latest_order_lines(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return the latest version of each order line."""
    store = TableStore(spark, target)
    raw_df = stream_table(spark, data_dir, ORDERS.sheet_table, files_per_batch)
    sheets.track_order_lines(raw_df, store)
    return store.read(sheets.CURRENT_ORDER_LINES)


def stream_weekly_demand(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return order intake per product category and week."""
    store = TableStore(spark, target)
    order_lines = stream_table(spark, data_dir, ORDERS.name, files_per_batch)
    demand.track_weekly_demand(
        order_lines, read_table(spark, data_dir, PRODUCTS.name), store
    )
    return store.read(demand.WEEKLY_DEMAND)


def stream_shortage_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    **rules,
) -> DataFrame:
    """Return the parts with a projected shortage, using ``rules`` to configure the :class:`StockPlan`."""
    store = TableStore(spark, target)
    orders, shipments = (
        stream_table(spark, data_dir, spec.name, files_per_batch)
        for spec in (ORDERS, SHIPMENTS)
    )
    plan = replace(
        StockPlan.from_folder(spark, data_dir, **rules),
        orders=orders,
        shipments=shipments,
    )
    demand.watch_shortages(plan, store)
    return store.read(demand.SHORTAGE_ALERTS)
