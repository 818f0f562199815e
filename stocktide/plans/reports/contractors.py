"""Export order lines to workbooks partitioned by contractor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    isnull,
    raise_error,
    when,
)

from stocktide.functions.aggregates import total
from stocktide.sources.store import TableStore
from stocktide.sources.workbook_export import (
    SheetLayout,
    file_number,
    is_empty_string_group,
    publish_workbooks,
)
from stocktide.sources.workbooks import scan_workbooks

CONTRACTOR_WORKBOOKS = "contractor_workbooks"
ORDER_LAYOUT = SheetLayout("orders")
_CONTROL_COLUMNS = ("line_id", "contractor", "quantity", "actual_ship_date")


def export_contractor_workbooks(
    orders: DataFrame, report_store: TableStore, layout: SheetLayout = ORDER_LAYOUT
) -> DataFrame:
    """Write each contractor's lines in ``line_id`` order, then save and return an index of the files."""
    files = publish_workbooks(
        orders,
        report_store,
        CONTRACTOR_WORKBOOKS,
        layout,
        order=["line_id"],
        by="contractor",
    )
    return report_store.publish(
        f"{CONTRACTOR_WORKBOOKS}_index", _read_index(files, orders.columns)
    )


def _read_index(files: DataFrame, columns: list[str]) -> DataFrame:
    """Read back the exported files and return the contractor and control totals for each."""
    column_positions = {name: columns.index(name) + 1 for name in _CONTROL_COLUMNS}

    def get_cell(name: str) -> Column:
        return get("cells", column_positions[name] - 1)

    line_id = get_cell("line_id").cast("long")
    rows_or_error = when(isnull("problem"), col("rows")).otherwise(
        raise_error(col("problem"))
    )
    # Empty and null contractor names both read back as a blank cell, so use the file name to distinguish them.
    contractor = coalesce(
        get_cell("contractor"), when(is_empty_string_group("file_name"), "")
    )
    return (
        scan_workbooks(files, only_columns=column_positions.values())
        .select(col("src_file").alias("file_name"), inline(rows_or_error))
        .groupBy("file_name", contractor.alias("contractor"))
        .agg(
            F.min(line_id).alias("first_line_id"),
            count("*").alias("line_count"),
            F.max(line_id).alias("last_line_id"),
            total(get_cell("quantity").cast("long")).alias("units"),
            count_if(isnull(get_cell("actual_ship_date"))).alias("unshipped"),
        )
        .withColumn("file_no", file_number("file_name"))
        .select(
            "first_line_id",
            "contractor",
            "file_no",
            "line_count",
            "last_line_id",
            "units",
            "unshipped",
            "file_name",
        )
    )
