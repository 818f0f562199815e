"""Entry points that build reports from a directory of tables and return the written output.

``target`` is the root path of the table store for the reports and for any tables a job loads first.
If it is omitted, the job creates a new store in the session's shared directory.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stocktide.horizon import DEFAULT_RUN_TIME
from stocktide.operators import reshape
from stocktide.plans.loading.refresh import refresh_from_folder
from stocktide.plans.reports.contractors import export_contractor_workbooks
from stocktide.plans.reports.stock import (
    publish_formatted_report,
    publish_stock_workbook,
    save_projection,
    summarize_saved_projections,
)
from stocktide.plans.reports.summary import export_summary, order_summary
from stocktide.plans.stock.projection import StockPlan
from stocktide.sources.store import TableStore
from stocktide.sources.tables import ALIASES, EXCLUSIONS, read_table, read_tables
from stocktide.specs import CUSTOMERS, ORDERS, PRODUCTS, SHIPMENTS, UNIQUE_ORDERS

# An initial run, a run in the following month, and a rerun of the first.
DEFAULT_SNAPSHOT_TIMES = (
    DEFAULT_RUN_TIME,
    datetime(2025, 4, 1, 18, 30),
    DEFAULT_RUN_TIME,
)


def summary_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Export the order summary built from the stored tables."""
    summary = order_summary(
        *read_tables(spark, data_dir, ORDERS.name, PRODUCTS.name, CUSTOMERS.name)
    )
    return export_summary(summary, TableStore(spark, target), run_time)


def load_then_export(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load all sheets, deduplicating order lines by estimate and part, then commit and export the order summary."""
    store = TableStore(spark, target)
    snapshot = refresh_from_folder(
        store, data_dir, [CUSTOMERS, SHIPMENTS, UNIQUE_ORDERS, PRODUCTS]
    )
    summary = order_summary(
        *(snapshot.read(spec.name) for spec in (ORDERS, PRODUCTS, CUSTOMERS)),
        key="row_id",
    )
    return export_summary(summary, store, run_time)


def load_then_project(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load and commit orders, shipments and products, then save a stock projection from the new snapshot."""
    store = TableStore(spark, target)
    snapshot = refresh_from_folder(store, data_dir, [SHIPMENTS, ORDERS, PRODUCTS])
    plan = StockPlan.from_snapshot(
        snapshot, *read_tables(spark, data_dir, ALIASES, EXCLUSIONS)
    )
    return save_projection(plan, store, run_time).drop("is_month_end")


def report_snapshots(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_times: Sequence[datetime] = DEFAULT_SNAPSHOT_TIMES,
) -> DataFrame:
    """Save a projection for each run time to one report store, then summarize all projections in that store."""
    report_store = TableStore(spark, target)
    plan = StockPlan.from_folder(spark, data_dir)
    for run_time in run_times:
        save_projection(plan, report_store, run_time)
    return summarize_saved_projections(report_store)


def formatted_stock_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish projected balances as a human-readable CSV report."""
    plan = StockPlan.from_folder(spark, data_dir, as_of=run_time.date())
    return publish_formatted_report(plan, TableStore(spark, target), run_time)


def inventory_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Publish projected balances as a part-by-day matrix, in Parquet and in styled workbooks."""
    plan = StockPlan.from_folder(spark, data_dir, as_of=run_time.date())
    return publish_stock_workbook(plan, TableStore(spark, target), run_time)


def contractor_workbooks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export order lines to workbooks partitioned by contractor."""
    return export_contractor_workbooks(
        read_table(spark, data_dir, ORDERS.name), TableStore(spark, target)
    )


def column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the width of each order report column from its longest value."""
    return reshape.column_widths(read_table(spark, data_dir, ORDERS.name))
