"""DuckDB reference queries used to test the individual steps on the default business date."""

from __future__ import annotations

from stocktide.functions.sql import (
    IS_FIRM_SQL,
    SHIP_DATE_SQL,
    as_date,
    as_integer,
    parse_number_sql,
    cleaned,
    strip_sql,
    sum_where_sql,
)
from stocktide.plans.loading import sql as loading
from stocktide.plans.quality.sql import REJECTED_ROWS_SQL, sheet_cells
from stocktide.plans.reports import sql as reports
from stocktide.plans.stock import sql as stock
from stocktide.specs import ORDERS, PRODUCTS, SHIPMENTS, STORED_TABLES

MISSING_TO_NULL_SQL = f"""
WITH {sheet_cells(SHIPMENTS)}
SELECT row_id, column_name, raw_value FROM cells WHERE raw_value IS NOT NULL AND clean_value IS NULL
"""

STRIP_TEXT_SQL = (
    f"SELECT row_id, {strip_sql('part_no')} AS part_no FROM sheet_shipments"
)

NORMALIZE_TEXT_SQL = f"""
WITH {loading.cleaned_sheet(PRODUCTS)} SELECT * EXCLUDE (src_file, src_row, saved_at) FROM clean_product_info
"""

COERCE_DATES_SQL = f"""
SELECT line_id, {as_date("desired")} AS desired_delivery, {as_date("standard")} AS standard_delivery
FROM (SELECT line_id, {cleaned("desired_delivery")} AS desired, {cleaned("standard_delivery")} AS standard
      FROM order_info)
"""

COERCE_NUMBER_SQL = f"""
SELECT row_id, {parse_number_sql("cell")} AS quantity FROM (SELECT row_id, {cleaned("quantity")} AS cell FROM sheet_orders)
"""

TRUNCATE_TO_DATE_SQL = f"""
SELECT row_id, CAST(saved_at AS DATE) AS saved_at, {as_date("cell")} AS order_date
FROM (SELECT row_id, saved_at, {cleaned("order_date")} AS cell FROM sheet_orders)
"""

FILL_ETA_YEAR_SQL = f"WITH {loading.COERCED_SHIPMENTS} SELECT row_id, eta, eta_year FROM coerced_shipments"

COMPOSITE_KEY_SQL = (
    "SELECT line_id, concat(estimate_no, part_no) AS line_label FROM order_info"
)

CAST_TO_SPEC_SQL = f"""
SELECT * REPLACE ({as_integer("unit_price")} AS unit_price, {as_integer("lead_days")} AS lead_days,
                  {as_integer("month_end_stock")} AS month_end_stock)
FROM ({NORMALIZE_TEXT_SQL})
"""

REJECT_ROWS_SQL = f"""
SELECT row_id, src_file, src_row,
       string_agg(column_name || ':' || reason, ',' ORDER BY list_position({ORDERS.column_names}, column_name))
         AS faults
FROM ({REJECTED_ROWS_SQL}) WHERE sheet = 'sheet_orders' GROUP BY ALL
"""

ENFORCE_PRIMARY_KEY_SQL = f"""
WITH {loading.loaded_sheet(PRODUCTS)}
SELECT row_id, part_no, row_id IN (SELECT row_id FROM new_product_info) AS takes_key FROM storable_product_info
"""

CONSOLIDATE_SHIPMENTS_SQL = f"""
WITH {loading.COERCED_SHIPMENTS}
SELECT part_no, eta, coalesce(sum(qty), 0) AS qty,
       first(po_no ORDER BY row_id) FILTER (WHERE po_no IS NOT NULL) AS po_no, count(*) AS row_count
FROM coerced_shipments GROUP BY part_no, eta
"""

SURROGATE_KEY_SQL = """
SELECT row_id, src_file, src_row, row_number() OVER (ORDER BY row_id) AS load_position FROM sheet_orders
"""

TABLE_CREATE_SQL = "SELECT * FROM factory_shipment"

TABLE_RELOAD_SQL = (
    f"SELECT * EXCLUDE (row_id), row_id AS src_row FROM ({loading.LOAD_PRODUCTS_SQL})"
)

TABLE_RECREATE_SQL = f"SELECT * EXCLUDE (first_row_id), first_row_id AS row_id FROM ({loading.LOAD_SHIPMENTS_SQL})"

REFRESH_ATOMIC_SQL = f"WITH {loading.ALL_LOADED} " + " UNION ALL ".join(
    f"SELECT *, '{phase}' AS moment FROM ({loading.table_totals_sql(spec, prefix + spec.name)})"
    for phase, prefix in (("before", ""), ("after", "new_"))
    for spec in STORED_TABLES
)

LOAD_AUDIT_SQL = f"""
SELECT CAST(1 AS BIGINT) AS version, true AS committed, CAST(NULL AS VARCHAR) AS cause, table_name,
       'memo' AS unmapped_columns, '' AS absent_columns, CAST(0 AS BIGINT) AS rows_before,
       rows_read, rows_loaded, rows_rejected, control_total
FROM ({loading.REFRESH_ALL_TABLES_SQL}) WHERE table_name <> 'total'
"""

VIEW_SCAN_SQL = f"""
SELECT s.* REPLACE (desired_delivery AS desired_date)
FROM ({reports.SUMMARY_EXPORT_SQL}) s JOIN order_info USING (line_id)
"""

SELECT_INPUTS_SQL = f"""
SELECT 'factory_data' AS input_name, part_no, eta AS day, qty AS quantity, status, NULL AS model FROM factory_shipment
UNION ALL SELECT 'order_data', part_no, {SHIP_DATE_SQL}, quantity, status, NULL FROM order_info
UNION ALL SELECT 'product_data', part_no, NULL, month_end_stock, NULL, model FROM product_info
"""

EFFECTIVE_SHIP_DATE_SQL = f"SELECT line_id, {SHIP_DATE_SQL} AS ship_day FROM order_info"

FILTER_FIRM_ORDERS_SQL = (
    f"SELECT line_id, part_no, status FROM order_info WHERE {IS_FIRM_SQL}"
)

FILTER_HORIZON_SQL = f"SELECT line_id, part_no, {SHIP_DATE_SQL} AS ship_day FROM order_info WHERE ship_day {stock.HORIZON}"

HORIZON_CALENDAR_SQL = f"""
WITH {stock.MOVEMENTS_CTE}
SELECT day, count(*) FILTER (WHERE firm) AS movements FROM {stock.CALENDAR} LEFT JOIN movements USING (day) GROUP BY day
"""

DROP_INCOMPLETE_SQL = f"""
SELECT row_id, part_no, month_end_stock FROM ({NORMALIZE_TEXT_SQL})
WHERE part_no IS NOT NULL AND month_end_stock IS NOT NULL
"""

DEDUP_KEEP_FIRST_SQL = (
    f"{DROP_INCOMPLETE_SQL} QUALIFY row_id = min(row_id) OVER (PARTITION BY part_no)"
)

DISTINCT_PARTS_SQL = f"SELECT part_no, master_position FROM ({stock.OPENING_STOCK_SQL})"


def _daily_units_sql(direction: str) -> str:
    return f"""
    WITH {stock.MOVEMENTS_CTE}
    SELECT part_no, day, {sum_where_sql("units")} AS units FROM movements
    WHERE direction = '{direction}' AND firm AND day {stock.HORIZON} GROUP BY part_no, day"""


DAILY_RECEIPTS_SQL = _daily_units_sql("in")

DAILY_DEMAND_SQL = _daily_units_sql("out")

KNOWN_PARTS_SQL = (
    f"SELECT * FROM ({DAILY_DEMAND_SQL}) SEMI JOIN product_info USING (part_no)"
)

EXCLUDE_PARTS_SQL = (
    "SELECT * FROM product_info ANTI JOIN product_exclusions USING (part_no)"
)


def _opening_stock_by_rule_kind_sql(kind: str) -> str:
    return f"""
    SELECT coalesce(main_no, part_no) AS part_no, {sum_where_sql("month_end_stock")} AS opening, count(*) AS source_parts
    FROM ({EXCLUDE_PARTS_SQL}) LEFT JOIN product_aliases ON variant_no = part_no AND kind = '{kind}' GROUP BY 1"""


MERGE_ALIAS_PAIRS_SQL = _opening_stock_by_rule_kind_sql("pair")

MERGE_ALIAS_GROUPS_SQL = _opening_stock_by_rule_kind_sql("group")

_DAILY_CHANGES = f"""
WITH {stock.PROJECTED}
SELECT part_no, day, balance - lag(balance, 1, 0) OVER (PARTITION BY part_no ORDER BY day) AS units, balance
FROM balances
"""

RUNNING_BALANCE_SQL = f"""
WITH {stock.included_parts()}, {stock.MERGED_MOVEMENTS},
moving(part_no, day) AS (
  SELECT merged_no, DATE '2025-03-01' FROM counted
  UNION SELECT part_no, eta FROM arrivals UNION SELECT part_no, ship_day FROM lines WHERE {IS_FIRM_SQL})
SELECT *, coalesce(lead(day) OVER (PARTITION BY part_no ORDER BY day) - 1, DATE '2025-08-28') AS last_day
FROM ({_DAILY_CHANGES}) SEMI JOIN moving USING (part_no, day)
"""

PART_CALENDAR_SQL = "SELECT part_no, DATE '2025-03-01' + CAST(unnest(range(181)) AS INT) AS day FROM product_info"

DENSIFY_MOVEMENTS_SQL = f"""
SELECT part_no, day, coalesce(units_in, 0) AS units_in, coalesce(units_out, 0) AS units_out
FROM ({PART_CALENDAR_SQL}) LEFT JOIN ({stock.DAILY_MOVEMENTS_SQL}) USING (part_no, day)
"""

ATTACH_MODEL_SQL = (
    f"SELECT DISTINCT part_no, model FROM ({stock.INVENTORY_PROJECTION_SQL})"
)

MONTH_END_FLAG_SQL = (
    "SELECT shipment_key, eta, day(eta + 1) = 1 AS is_month_end FROM factory_shipment"
)

SHORTAGE_FLAG_SQL = f"""
SELECT part_no, day, balance,
       CASE WHEN is_short AND is_month_end THEN 'short_month_end' WHEN is_short THEN 'short'
            WHEN is_month_end THEN 'month_end' ELSE 'plain' END AS emphasis
FROM ({stock.INVENTORY_PROJECTION_SQL})
"""

REPORT_ORDER_SQL = reports.REPORT_ROWS

PIVOT_REPORT_SQL = reports.INVENTORY_REPORT_SQL

FORMAT_VALUES_SQL = """
SELECT coalesce(CAST(COLUMNS(*) AS VARCHAR), '')
FROM (SELECT * REPLACE (format('{:,}', qty) AS qty) FROM factory_shipment)
"""

REPORT_SNAPSHOT_SQL = stock.INVENTORY_PROJECTION_SQL

WORKBOOK_SINK_SQL = f"""
SELECT header, count(*) AS cells
FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ({reports.SUMMARY_EXPORT_SQL}))
      ON COLUMNS(*) INTO NAME header VALUE cell)
WHERE cell <> '' GROUP BY header
"""
