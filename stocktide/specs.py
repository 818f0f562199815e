"""Specs for the stored tables: sheet names, headers, column types and keys.

Every loader is driven by a :class:`TableSpec`, so supporting a new layout only requires a new spec.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

# Source lineage of a sheet row. ``row_id`` defines load order: the "first" row has the lowest id.
LINEAGE_COLUMNS = ("row_id", "src_file", "src_row")


class CellType(Enum):
    """The expected type of a cell, mapped to the Spark type it is stored as."""

    TEXT = StringType()
    INTEGER = IntegerType()
    MONEY = DecimalType(15, 2)
    DATE = DateType()


@dataclass(frozen=True)
class ColumnSpec:
    """A mapping from a workbook header to a stored column."""

    name: str
    header: str
    type: CellType = CellType.TEXT


@dataclass(frozen=True)
class Consolidation:
    """Rules for aggregating sheet rows that share a key into one stored row.

    Rows are grouped by ``keys``: ``total`` is summed and every other column takes its first
    value. ``label`` is a derived column built from ``label_parts``. ``year_of`` pairs a year
    column with the date column to fall back on when the year is missing.
    """

    keys: tuple[str, ...]
    total: str
    label: str
    label_parts: tuple[str, ...]
    year_of: tuple[tuple[str, str], ...] = ()


@dataclass(frozen=True)
class TableSpec:
    """A stored table and the rules for loading it.

    ``sheet_table`` holds its raw sheet rows, and ``sheet_names`` lists the accepted worksheet names,
    the preferred one first. ``key`` is a primary key to enforce, and ``unique`` is a set of nullable
    columns to deduplicate on, keeping the first row. Set ``ignore_key_case`` if a downstream
    database compares keys case-insensitively.

    ``serial`` is a generated 1..N row number and ``position`` is a column that records the load order.
    The audit sums ``control_column`` as a control total.
    """

    name: str
    sheet_table: str
    sheet_names: tuple[str, ...]
    columns: tuple[ColumnSpec, ...]
    key: str | None = None
    unique: tuple[str, ...] = ()
    ignore_key_case: bool = False
    serial: str | None = None
    position: str | None = None
    consolidation: Consolidation | None = None
    control_column: str | None = None

    def __post_init__(self) -> None:
        if sum(map(bool, (self.key, self.unique, self.serial, self.consolidation))) > 1:
            raise ValueError(
                f"{self.name}: choose one of key, unique, serial and consolidation"
            )
        if unknown := set(self.distinct_columns) - set(self.column_names):
            raise ValueError(
                f"{self.name}: the key columns {sorted(unknown)} are not mapped"
            )

    @property
    def distinct_columns(self) -> tuple[str, ...]:
        """The columns whose combined values must be unique across loaded rows."""
        return (self.key,) if self.key else self.unique

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def headers(self) -> list[str]:
        return [column.header for column in self.columns]

    @property
    def rejects_name(self) -> str:
        """The name of the quarantine table for rejected rows."""
        return f"{self.name}_rejects"

    @property
    def staging_name(self) -> str:
        """The name of the staging table for raw rows from a watched drop folder."""
        return f"{self.name}_staged"

    @property
    def schema(self) -> StructType:
        """The stored schema: the generated key if any, the mapped columns, then the load position."""
        schema = StructType()
        if self.serial:
            schema.add(self.serial, LongType())
        if self.consolidation:
            schema.add(self.consolidation.label, StringType())
        for column in self.columns:
            schema.add(column.name, column.type.value)
        if self.position:
            schema.add(self.position, LongType())
        return schema


# The four stored tables. Sheet names and headers match the source workbooks exactly.

CUSTOMERS = TableSpec(
    name="customer_codes",
    sheet_table="sheet_customers",
    sheet_names=("CustomerCode", "Customer Code"),
    key="contractor",
    columns=(
        ColumnSpec("contractor", "ASP施工店"),
        ColumnSpec("customer_code", "Customer code"),
    ),
)

SHIPMENTS = TableSpec(
    name="factory_shipment",
    sheet_table="sheet_shipments",
    sheet_names=("FactoryShipment",),
    control_column="qty",
    consolidation=Consolidation(
        keys=("part_no", "eta"),
        total="qty",
        label="shipment_key",
        label_parts=("part_no", "eta"),
        year_of=(("eta_year", "eta"),),
    ),
    columns=(
        ColumnSpec("po_date", "PO_Date", CellType.DATE),
        ColumnSpec("item", "Item"),
        ColumnSpec("po_no", "PO_NO"),
        ColumnSpec("part_no", "Part_No"),
        ColumnSpec("qty", "Qty", CellType.INTEGER),
        ColumnSpec("ex_factory_date", "Actual_Ex_fac_date", CellType.DATE),
        ColumnSpec("etd", "ETD", CellType.DATE),
        ColumnSpec("eta", "ETA", CellType.DATE),
        ColumnSpec("original_eta", "Original_ETA", CellType.DATE),
        ColumnSpec("ship_method", "ship_method"),
        ColumnSpec("eta_year", "ETA_Year"),
        ColumnSpec("status", "Status"),
    ),
)

ORDERS = TableSpec(
    name="order_info",
    sheet_table="sheet_orders",
    sheet_names=("Orderinfo",),
    serial="line_id",
    control_column="quantity",
    columns=(
        ColumnSpec("po_received", "注文書受領"),
        ColumnSpec("pull_in_history", "Pull in 履歴"),
        ColumnSpec("reply_status", "見積書回答状況"),
        ColumnSpec("order_date", "注文日", CellType.DATE),
        ColumnSpec("estimate_no", "見積り番号"),
        ColumnSpec("status", "注文書"),
        ColumnSpec("actual_ship_date", "實際出荷日", CellType.DATE),
        ColumnSpec("estimated_ship_date", "預計出荷日", CellType.DATE),
        ColumnSpec("delivery_date", "納品日", CellType.DATE),
        ColumnSpec("desired_delivery", "希望納期"),
        ColumnSpec("standard_delivery", "標準納期"),
        ColumnSpec("station_name", "工事名/局名"),
        ColumnSpec("product_name_psi", "品名・規格(PSI)"),
        ColumnSpec("set_mark", "SET"),
        ColumnSpec("foc_option", "FOC/Option"),
        ColumnSpec("part_no", "品名・規格"),
        ColumnSpec("quantity", "台数", CellType.INTEGER),
        ColumnSpec("contractor", "発注先"),
        ColumnSpec("person_in_charge", "担当者"),
        ColumnSpec("recipient", "送り先"),
        ColumnSpec("contact_person", "連絡人"),
        ColumnSpec("contact_address", "住所"),
        ColumnSpec("contact_phone", "電話"),
        ColumnSpec("contact_notes", "註"),
        ColumnSpec("so_no", "SO＃"),
        ColumnSpec("dn_no", "DN＃"),
        ColumnSpec("customer_code", "CustomerCode"),
        ColumnSpec("unit_price", "單價"),
        ColumnSpec("amount", "見積り＄(請求税抜き)"),
        ColumnSpec("amount_with_tax", "見積り＄(請求税込み)"),
        ColumnSpec("waybill_no", "送り状番号"),
    ),
)

PRODUCTS = TableSpec(
    name="product_info",
    sheet_table="sheet_products",
    sheet_names=("Productinfo",),
    key="part_no",
    position="src_row",
    control_column="month_end_stock",
    columns=(
        ColumnSpec("part_no", "PartNO"),
        ColumnSpec("remark", "Remark"),
        ColumnSpec("category", "Category"),
        ColumnSpec("pack_mark", "1SET10PCS"),
        ColumnSpec("customer_model", "Customer_Model_Name"),
        ColumnSpec("model", "Model"),
        ColumnSpec("unit_price", "税抜単価", CellType.INTEGER),
        ColumnSpec("lead_days", "標準納期", CellType.INTEGER),
        ColumnSpec("month_end_stock", "月末庫存", CellType.INTEGER),
    ),
)

# Legacy product layout: a price list with decimal values, no stock column and no key.
PRICE_LIST = TableSpec(
    name=PRODUCTS.name,
    sheet_table=PRODUCTS.sheet_table,
    sheet_names=PRODUCTS.sheet_names,
    columns=(
        ColumnSpec("part_no", "PartNO"),
        ColumnSpec("category", "Category"),
        ColumnSpec("customer_model", "Customer_Model_Name"),
        ColumnSpec("model", "Model"),
        ColumnSpec("unit_price", "税抜単価", CellType.MONEY),
        ColumnSpec("lead_days", "標準納期", CellType.MONEY),
    ),
)

# Legacy order rule: no line numbers, and only the first line per estimate and part is kept.
UNIQUE_ORDERS = replace(ORDERS, serial=None, unique=("estimate_no", "part_no"))

STORED_TABLES = (CUSTOMERS, SHIPMENTS, ORDERS, PRODUCTS)


def choose_tables(choice: str) -> tuple[TableSpec, ...]:
    """Return the spec of the named table, or all four specs for ``"all"``."""
    selected = tuple(spec for spec in STORED_TABLES if choice in ("all", spec.name))
    if not selected:
        names = ", ".join(spec.name for spec in STORED_TABLES)
        raise ValueError(f"unknown table {choice!r}: choose one of {names}, or all")
    return selected
