"""Entry points that run the data quality checks on a directory of tables.

Checks that also write a table accept ``target``, the root path of a table store. If it is omitted,
they create a new store in the session's shared directory.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from stocktide.functions.cells import strip_text
from stocktide.operators.cleansing import clean_columns
from stocktide.operators.skew import repartition_small_scan
from stocktide.plans.quality import master, order_lines, repeats, sheets, workbooks
from stocktide.sources.store import TableStore
from stocktide.sources.tables import (
    ALIASES,
    EXCLUSIONS,
    read_sheet,
    read_table,
    read_tables,
)
from stocktide.sources.workbooks import scan_workbook_table, extract_cells
from stocktide.specs import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    SHIPMENTS,
    STORED_TABLES,
    TableSpec,
)


def _read_sheets(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> sheets.Sheets:
    return {spec: read_sheet(spark, data_dir, spec) for spec in specs}


def workbook_scan(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the raw cells of all workbooks, recording files that fail to open in the ``unreadable_files`` table."""
    chunks = scan_workbook_table(spark, data_dir)
    with TableStore(spark, target).transaction() as txn:
        readable, unreadable = txn.stage_split(
            "workbook_chunks", chunks, isnull("problem")
        )
        txn.recreate("workbook_chunks", readable)
        txn.recreate("unreadable_files", unreadable.select(["file_id", "problem"]))
    return extract_cells(txn.read("workbook_chunks"))


def header_mapping_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook's sheets and headers against the declared mapping."""
    return workbooks.validate_headers(scan_workbook_table(spark, data_dir), "file_id")


def infer_date_columns(
    spark: SparkSession, data_dir: str, token: str = workbooks.DATE_HEADER_TOKEN
) -> DataFrame:
    """Return the cells of workbook columns whose header contains ``token``, as ISO date strings."""
    cells = extract_cells(scan_workbook_table(spark, data_dir)).filter(
        workbooks.is_date_column(token)
    )
    return (
        workbooks.rewrite_date_cells(cells, token)
        .withColumn("header", strip_text(col("header")))
        .withColumnRenamed("cell_text", "iso_text")
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write invalid order, product and contractor rows to ``sheet_rejects`` and return the rejection reasons."""
    rejected = sheets.sheet_rejects(
        _read_sheets(spark, data_dir, ORDERS, PRODUCTS, CUSTOMERS)
    )
    return sheets.explode_reject_reasons(
        TableStore(spark, target).publish("sheet_rejects", rejected)
    )


def normalize_order_text(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the cleansed order sheet to a table of the same name, and return every cell that changed."""
    sheet = read_sheet(spark, data_dir, ORDERS)
    TableStore(spark, target).publish(
        ORDERS.sheet_table,
        clean_columns(repartition_small_scan(sheet, "row_id"), ORDERS.column_names),
    )
    return sheets.cleaning_changes(sheet, ORDERS)


def sheet_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, rewritten, invalid and distinct values in each mapped sheet column."""
    return sheets.profile_sheet_quality(_read_sheets(spark, data_dir, *STORED_TABLES))


def key_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and contractor keys with inconsistent spellings."""
    return sheets.key_spelling_conflicts(
        _read_sheets(spark, data_dir, PRODUCTS, CUSTOMERS)
    )


def unknown_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find part numbers in orders or shipments that are missing from the product master."""
    return master.unknown_parts(
        *read_tables(
            spark, data_dir, ORDERS.name, SHIPMENTS.name, PRODUCTS.name, ALIASES
        )
    )


def unknown_part_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest match in the product master for each unknown part number."""
    return master.unknown_part_matches(
        *read_tables(spark, data_dir, ORDERS.name, SHIPMENTS.name, PRODUCTS.name)
    )


def alias_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistencies in the alias and exclusion lists."""
    return master.alias_rule_check(
        *read_tables(spark, data_dir, ALIASES, EXCLUSIONS, PRODUCTS.name)
    )


def dedup_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first order line per estimate and part, and count the dropped lines and units."""
    return order_lines.dedup_order_lines(read_table(spark, data_dir, ORDERS.name))


def double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find firm lines that duplicate a recent line from another estimate."""
    return repeats.find_duplicate_orders(read_table(spark, data_dir, ORDERS.name))


def order_amount_audit(
    spark: SparkSession, data_dir: str, tax_rate: Decimal = order_lines.TAX_RATE
) -> DataFrame:
    """Flag prices and amounts that fail to parse or differ from their expected values."""
    return order_lines.order_amount_audit(
        *read_tables(spark, data_dir, ORDERS.name, PRODUCTS.name), tax_rate
    )


def customer_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the customer codes on order lines with the customer table."""
    return order_lines.customer_code_audit(
        *read_tables(spark, data_dir, ORDERS.name, CUSTOMERS.name)
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order quantities far above the median for their part."""
    return order_lines.quantity_outliers(read_table(spark, data_dir, ORDERS.name))
