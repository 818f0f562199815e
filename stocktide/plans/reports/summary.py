"""Build and export the order summary report."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, lit, when

from stocktide.operators.cleansing import coerce_dates
from stocktide.operators.skew import join_dimension, repartition_small_scan
from stocktide.sources.reports import run_stamp, write_report
from stocktide.sources.store import Snapshot, TableStore
from stocktide.sources.workbook_export import SheetLayout, publish_workbooks
from stocktide.specs import CUSTOMERS, ORDERS, PRODUCTS

SUMMARY_REPORT = "order_summary"
# Stay well below the sheet row limit so that files open quickly and are written in parallel.
SUMMARY_LAYOUT = SheetLayout("summary", rows_per_file=20_000)
SUMMARY_DATES = (
    "order_date",
    "actual_ship_date",
    "estimated_ship_date",
    "delivery_date",
    "desired_date",
    "standard_date",
)
# Date range that spreadsheets can display.
EARLIEST_DATE = date(1900, 1, 1)
LATEST_DATE = date(9999, 12, 31)


def order_summary(
    orders: DataFrame, products: DataFrame, customers: DataFrame, key: str = "line_id"
) -> DataFrame:
    """Enrich order lines with product attributes, the customer table's code and the standard delivery date.

    ``desired_date`` remains a raw string; it is parsed as a date on export.
    """
    lines = join_dimension(
        repartition_small_scan(orders, key),
        products.select("part_no", "model", "category", "lead_days"),
        "part_no",
        key,
    )
    lines = join_dimension(
        lines.drop("customer_code"),
        customers.select("contractor", "customer_code"),
        "contractor",
        key,
    )
    lead_day_bounds = [
        datediff(lit(limit), "order_date") for limit in (EARLIEST_DATE, LATEST_DATE)
    ]
    standard_date = when(
        col("lead_days").between(*lead_day_bounds), date_add("order_date", "lead_days")
    )
    attributes = (
        "estimate_no",
        "status",
        "part_no",
        "model",
        "category",
        "quantity",
        "contractor",
        "customer_code",
    )
    return lines.withColumns(
        {"desired_date": col("desired_delivery"), "standard_date": standard_date}
    ).select(key, *attributes, *SUMMARY_DATES)


def export_summary(
    view: DataFrame | str,
    reports: TableStore,
    run_time: datetime,
    date_columns: Sequence[str] = SUMMARY_DATES,
    name: str = SUMMARY_REPORT,
) -> DataFrame:
    """Export an entire DataFrame, table or view as a CSV report and return the written rows.

    Any ``date_columns`` present are formatted as ``yyyy-MM-dd``; missing or unparseable values are left blank.
    """
    df = reports.spark.table(view) if isinstance(view, str) else view
    return write_report(coerce_dates(df, date_columns), reports, name, run_time, "csv")


def export_summary_workbooks(
    view: DataFrame,
    reports: TableStore,
    run_time: datetime,
    order: Sequence[str],
    date_columns: Sequence[str] = SUMMARY_DATES,
    name: str = SUMMARY_REPORT,
) -> DataFrame:
    """Export the summary as workbooks with typed cells, sorted by the key ``order``, and return the files."""
    output_path = f"{name}_workbooks/{run_stamp(run_time)}"
    return publish_workbooks(
        coerce_dates(view, date_columns), reports, output_path, SUMMARY_LAYOUT, order
    )


def create_summary_view(snapshot: Snapshot) -> None:
    """Register a snapshot's tables and the derived ``order_summary`` as temporary views."""
    snapshot.create_views()
    summary = order_summary(
        *(snapshot.read(spec.name) for spec in (ORDERS, PRODUCTS, CUSTOMERS))
    )
    summary.createOrReplaceTempView(SUMMARY_REPORT)
