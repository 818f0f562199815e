"""Batch DuckDB SQL equivalents of the streaming queries, used by the tests to check their final results."""

from __future__ import annotations

from stocktide.functions.sql import (
    IS_FIRM_SQL,
    IS_OPEN_SQL,
    SHIP_DATE_SQL,
    sum_where_sql,
)
from stocktide.plans.loading.sql import loaded_sheet, loaded_shipments
from stocktide.plans.stock.sql import PROJECTED
from stocktide.specs import ORDERS

STREAM_ORDER_VALIDATION_SQL = f"""
WITH {loaded_sheet(ORDERS)}
SELECT s.row_id, src_file, o.row_id IS NOT NULL AS accepted, part_no, quantity, {SHIP_DATE_SQL} AS ship_day
FROM (SELECT row_id, src_file FROM sheet_orders) s LEFT JOIN storable_order_info o ON o.row_id = s.row_id
"""

STREAM_SHIPMENT_CONSOLIDATION_SQL = f"""
WITH {loaded_shipments()}
SELECT first_row_id, part_no, eta, qty, po_no, original_eta, ship_method, status, row_count FROM merged_shipments
"""

STREAM_LATEST_ORDER_LINES_SQL = f"""
WITH {loaded_sheet(ORDERS)}
SELECT estimate_no, part_no, row_id, saved_at, status, quantity, {SHIP_DATE_SQL} AS ship_day,
       count(*) OVER (PARTITION BY estimate_no, part_no) AS versions
FROM storable_order_info WHERE estimate_no IS NOT NULL AND part_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY estimate_no, part_no ORDER BY saved_at DESC, row_id) = 1
"""

STREAM_WEEKLY_DEMAND_SQL = f"""
SELECT category, CAST(date_trunc('week', order_date) AS DATE) AS week_start, count(*) AS order_lines,
       count(*) FILTER (WHERE {IS_FIRM_SQL}) AS firm_lines, {sum_where_sql("quantity", IS_FIRM_SQL)} AS firm_units,
       {sum_where_sql("quantity", IS_OPEN_SQL)} AS open_units
FROM order_info LEFT JOIN product_info USING (part_no) WHERE order_date IS NOT NULL GROUP BY category, week_start
"""

STREAM_SHORTAGE_ALERTS_SQL = f"""
WITH {PROJECTED}
SELECT part_no, min(day) AS first_short_day, CAST(count(*) AS INT) AS short_days, min(balance) AS lowest_balance
FROM balances WHERE balance < 0 GROUP BY part_no
"""
