"""Entry points for load jobs that run on a data folder and return what they wrote.

``target`` is the root path of the output table store. If omitted, the job creates a new store in the
session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stocktide.operators.validation import coerce_cells
from stocktide.plans.loading import upsert
from stocktide.plans.loading.audit import summarize_audit, compute_table_totals
from stocktide.plans.loading.refresh import (
    import_tables,
    read_with_row_id,
    refresh_from_folder,
)
from stocktide.sources.store import TableStore
from stocktide.sources.tables import read_sheet, read_table
from stocktide.specs import (
    CUSTOMERS,
    ORDERS,
    PRICE_LIST,
    PRODUCTS,
    SHIPMENTS,
    CellType,
    TableSpec,
    choose_tables,
)


def _load(
    spark: SparkSession, data_dir: str, spec: TableSpec, target: str | None
) -> DataFrame:
    return read_with_row_id(
        refresh_from_folder(TableStore(spark, target), data_dir, [spec]), spec
    )


def load_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the order table with the valid sheet rows, numbered in load order."""
    return _load(spark, data_dir, ORDERS, target).select("row_id", *ORDERS.schema.names)


def load_shipments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the shipment table with one row per part and arrival date."""
    return _load(spark, data_dir, SHIPMENTS, target).selectExpr(
        "row_id AS first_row_id", *SHIPMENTS.schema.names
    )


def load_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the product master with the first valid row per part."""
    return _load(spark, data_dir, PRODUCTS, target).select(
        *PRODUCTS.column_names, "row_id"
    )


def load_customer_codes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the customer codes with the first valid row per contractor."""
    return _load(spark, data_dir, CUSTOMERS, target)


def refresh_all_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the four stored tables from their sheets in one commit, and return the audit summary."""
    store = import_tables(TableStore(spark, target), data_dir)
    return summarize_audit(refresh_from_folder(store, data_dir))


def refresh_selected(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    choice: str = PRODUCTS.name,
) -> DataFrame:
    """Refresh one table, or ``"all"``, and return the resulting totals for all four tables."""
    selected_specs = choose_tables(choice)
    store = import_tables(TableStore(spark, target), data_dir)
    is_refreshed = col("table_name").isin([spec.name for spec in selected_specs])
    return compute_table_totals(
        refresh_from_folder(store, data_dir, selected_specs)
    ).select(
        "table_name", is_refreshed.alias("refreshed"), "row_count", "control_total"
    )


def recreate_product_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recreate the product table in the legacy price list layout, replacing both schema and data."""
    store = import_tables(TableStore(spark, target), data_dir, [PRODUCTS])
    snapshot = refresh_from_folder(store, data_dir, [PRICE_LIST], recreate=True)
    return snapshot.read(PRICE_LIST.name).select("row_id", *PRICE_LIST.column_names)


def upsert_products(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the product sheets into the product master."""
    store = import_tables(TableStore(spark, target), data_dir, [PRODUCTS])
    return upsert.merge_products(store, read_sheet(spark, data_dir, PRODUCTS))


def upsert_shipments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the shipment sheet into the shipment table."""
    store = import_tables(TableStore(spark, target), data_dir, [SHIPMENTS])
    return upsert.merge_shipments(store, read_sheet(spark, data_dir, SHIPMENTS))


def product_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes a full refresh would make to the product master."""
    return upsert.product_change_set(
        read_table(spark, data_dir, PRODUCTS.name),
        read_sheet(spark, data_dir, PRODUCTS),
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each part's list price history from the product sheets."""
    return upsert.product_price_history(read_sheet(spark, data_dir, PRODUCTS))


def coerce_shipment_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type-coerced shipment rows before consolidation, each with its count of unparseable cells."""
    date_columns = [
        column.name for column in SHIPMENTS.columns if column.type is CellType.DATE
    ]
    return coerce_cells(read_sheet(spark, data_dir, SHIPMENTS), SHIPMENTS).select(
        "row_id",
        "part_no",
        "qty",
        *date_columns,
        "eta_year",
        "shipment_key",
        "unreadable_cells",
    )
