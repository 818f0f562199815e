"""DuckDB reference queries that compute the expected results of the load jobs for tests."""

from __future__ import annotations

from stocktide.functions.sql import (
    as_date,
    as_integer,
    as_money,
    parse_number_sql,
    cleaned,
    sum_where_sql,
    too_long,
)
from stocktide.specs import (
    CUSTOMERS,
    ORDERS,
    PRICE_LIST,
    PRODUCTS,
    SHIPMENTS,
    STORED_TABLES,
    CellType,
    TableSpec,
)

_READERS = {
    CellType.TEXT: str,
    CellType.DATE: as_date,
    CellType.INTEGER: as_integer,
    CellType.MONEY: as_money,
}


def is_uncastable(cell: str, cell_type: CellType) -> str:
    """Build a predicate that is true when a cleaned cell is non-null but cannot be stored as ``cell_type``."""
    is_invalid = (
        too_long(cell)
        if cell_type is CellType.TEXT
        else f"{_READERS[cell_type](cell)} IS NULL"
    )
    return f"({cell} IS NOT NULL AND {is_invalid})"


def cleaned_sheet(spec: TableSpec) -> str:
    """Build the ``clean_<table>`` CTE with the sheet's lineage columns and cleaned mapped columns."""
    cell_exprs = ", ".join(
        f"cells[{index}] AS {name}" for index, name in enumerate(spec.column_names, 1)
    )
    return f"""clean_{spec.name} AS MATERIALIZED (
      SELECT row_id, src_file, src_row, saved_at, {cell_exprs}
      FROM (SELECT *, list_transform([{", ".join(spec.column_names)}], lambda cell: {cleaned("cell")}) AS cells
            FROM {spec.sheet_table}))"""


def loaded_sheet(spec: TableSpec) -> str:
    """Build the ``storable_<table>`` (valid typed rows) and ``new_<table>`` (rows to load) CTEs."""
    cast_exprs = ", ".join(
        f"{_READERS[column.type]('c.' + column.name)} AS {column.name}"
        for column in spec.columns
    )
    is_invalid = " OR ".join(
        is_uncastable(f"c.{column.name}", column.type) for column in spec.columns
    )
    keys = ", ".join([spec.key] if spec.key else spec.unique)
    dedup_clause = (
        f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY row_id) = 1"
        if keys
        else ""
    )
    return f"""{cleaned_sheet(spec)},
    storable_{spec.name} AS (SELECT row_id, saved_at, {cast_exprs} FROM clean_{spec.name} c WHERE NOT ({is_invalid})),
    new_{spec.name} AS (SELECT * FROM storable_{spec.name} WHERE {spec.key or "row_id"} IS NOT NULL {dedup_clause})"""


_SHIPMENT_DATES = ("po_date", "ex_factory_date", "etd", "eta", "original_eta")
_SHIPMENT_TEXTS = (
    "shipment_key",
    "item",
    "po_no",
    "part_no",
    "ship_method",
    "eta_year",
    "status",
)

COERCED_SHIPMENTS = f"""{cleaned_sheet(SHIPMENTS)},
typed_shipments AS (
  SELECT * REPLACE ({parse_number_sql("qty")} AS qty, {", ".join(f"{as_date(name)} AS {name}" for name in _SHIPMENT_DATES)})
  FROM clean_factory_shipment),
coerced_shipments AS (
  SELECT * REPLACE (coalesce(eta_year, CAST(year(eta) AS VARCHAR)) AS eta_year), concat(part_no, eta) AS shipment_key
  FROM typed_shipments)"""


def loaded_shipments(keys: str = "part_no, eta") -> str:
    """Build the ``merged_shipments`` (one row per key) and ``new_factory_shipment`` (valid merged rows) CTEs."""
    first_non_null_exprs = ", ".join(
        f"first(c.{name} ORDER BY c.row_id) FILTER (WHERE c.{name} IS NOT NULL) AS {name}"
        for name in (*_SHIPMENT_DATES, *_SHIPMENT_TEXTS)
    )
    return f"""{COERCED_SHIPMENTS},
    merged_shipments AS (
      SELECT min(row_id) AS first_row_id, count(*) AS row_count,
             TRY_CAST(trunc(coalesce(sum(qty), 0)) AS INT) AS qty, {first_non_null_exprs}
      FROM coerced_shipments c GROUP BY {", ".join(f"c.{key}" for key in keys.split(", "))}),
    new_factory_shipment AS (
      SELECT * FROM merged_shipments
      WHERE qty IS NOT NULL AND NOT ({" OR ".join(is_uncastable(name, CellType.TEXT) for name in _SHIPMENT_TEXTS)}))"""


ALL_LOADED = f"{loaded_sheet(ORDERS)}, {loaded_shipments()}, {loaded_sheet(PRODUCTS)}, {loaded_sheet(CUSTOMERS)}"


def table_totals_sql(spec: TableSpec, source: str) -> str:
    """Build a single-row query returning the table name, and the row count and control total of ``source``."""
    control_expr = sum_where_sql(spec.control_column or "0")
    return f"SELECT '{spec.name}' AS table_name, count(*) AS row_count, {control_expr} AS control_total FROM {source}"


LOAD_ORDERS_SQL = f"""
WITH {loaded_sheet(ORDERS)}
SELECT row_id, row_number() OVER (ORDER BY row_id) AS line_id, * EXCLUDE (row_id, saved_at) FROM new_order_info
"""

LOAD_PRODUCTS_SQL = f"WITH {loaded_sheet(PRODUCTS)} SELECT * EXCLUDE (row_id, saved_at), row_id FROM new_product_info"

LOAD_CUSTOMER_CODES_SQL = f"""
WITH {loaded_sheet(CUSTOMERS)} SELECT contractor, customer_code, row_id FROM new_customer_codes
"""

LOAD_SHIPMENTS_SQL = f"""
WITH {loaded_shipments()} SELECT first_row_id, {", ".join(SHIPMENTS.schema.names)} FROM new_factory_shipment
"""

RECREATE_PRODUCT_TABLE_SQL = (
    f"WITH {loaded_sheet(PRICE_LIST)} SELECT * EXCLUDE (saved_at) FROM new_product_info"
)

COERCE_SHIPMENT_CELLS_SQL = f"""
WITH {COERCED_SHIPMENTS}
SELECT row_id, t.part_no, t.qty, {", ".join(f"t.{name}" for name in _SHIPMENT_DATES)}, t.eta_year, shipment_key,
       {" + ".join(f"CAST(c.{name} IS NOT NULL AND t.{name} IS NULL AS INT)" for name in ("qty", *_SHIPMENT_DATES))}
         AS unreadable_cells
FROM coerced_shipments t JOIN clean_factory_shipment c USING (row_id)
"""


def _audit_row_sql(spec: TableSpec) -> str:
    validation_input = "merged_shipments" if spec.consolidation else spec.sheet_table
    return f"""
      SELECT table_name, (SELECT count(*) FROM {spec.name}) AS rows_before,
             (SELECT count(*) FROM {spec.sheet_table}) AS rows_read, row_count AS rows_loaded,
             (SELECT count(*) FROM {validation_input}) - row_count AS rows_rejected, control_total
      FROM ({table_totals_sql(spec, "new_" + spec.name)})"""


REFRESH_ALL_TABLES_SQL = f"""
WITH {ALL_LOADED}, audit AS ({" UNION ALL ".join(map(_audit_row_sql, STORED_TABLES))})
SELECT * FROM audit UNION ALL SELECT 'total', CAST(sum(COLUMNS(* EXCLUDE (table_name))) AS BIGINT) FROM audit
"""

REFRESH_SELECTED_SQL = f"""
WITH {loaded_sheet(PRODUCTS)}
SELECT table_name, table_name = 'product_info' AS refreshed, row_count, control_total
FROM ({table_totals_sql(PRODUCTS, "new_product_info")}
      UNION ALL {" UNION ALL ".join(table_totals_sql(spec, spec.name) for spec in (ORDERS, SHIPMENTS, CUSTOMERS))})
"""


def _upsert_sql(spec: TableSpec, key: str, source_table: str) -> str:
    columns = [name for name in spec.column_names if name != key]
    is_unchanged = " AND ".join(
        f"n.{name} IS NOT DISTINCT FROM o.{name}" for name in columns
    )
    return f"""
      SELECT n.{key}, {", ".join(f"n.{name}" for name in columns)},
             CASE WHEN o.{key} IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS outcome
      FROM {source_table} n LEFT JOIN {spec.name} o ON n.{key} = o.{key}
      UNION ALL
      SELECT {key}, {", ".join(columns)}, 'kept' FROM {spec.name} ANTI JOIN {source_table} USING ({key})"""


UPSERT_PRODUCTS_SQL = f"""
WITH {loaded_sheet(PRODUCTS)},
newest AS (
  SELECT * FROM storable_product_info WHERE part_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY part_no ORDER BY saved_at DESC, row_id) = 1)
{_upsert_sql(PRODUCTS, "part_no", "newest")}
"""

UPSERT_SHIPMENTS_SQL = f"""
WITH {loaded_shipments("shipment_key")} {_upsert_sql(SHIPMENTS, "shipment_key", "new_factory_shipment")}
"""

PRODUCT_CHANGE_SET_SQL = f"""
WITH {loaded_sheet(PRODUCTS)}
SELECT part_no, NULL AS column_name, 'added' AS change_type, NULL AS old_value, NULL AS new_value
FROM new_product_info ANTI JOIN product_info USING (part_no)
UNION ALL
SELECT part_no, NULL, 'removed', NULL, NULL FROM product_info ANTI JOIN new_product_info USING (part_no)
""" + "".join(
    f"""UNION ALL
    SELECT part_no, '{name}', 'changed', CAST(o.{name} AS VARCHAR), CAST(n.{name} AS VARCHAR)
    FROM product_info o JOIN new_product_info n USING (part_no) WHERE o.{name} IS DISTINCT FROM n.{name}
    """ for name in PRODUCTS.column_names[1:]
)

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH {loaded_sheet(PRODUCTS)},
stated AS (
  SELECT * FROM storable_product_info WHERE part_no IS NOT NULL AND unit_price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY part_no, saved_at ORDER BY row_id) = 1),
changes AS (
  SELECT * FROM stated
  QUALIFY unit_price IS DISTINCT FROM lag(unit_price) OVER (PARTITION BY part_no ORDER BY saved_at))
SELECT part_no, CAST(row_number() OVER in_time AS INT) AS version_no, unit_price, saved_at AS valid_from,
       lead(saved_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY part_no ORDER BY saved_at)
"""
