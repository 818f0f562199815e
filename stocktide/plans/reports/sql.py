"""DuckDB reference queries used to test the reports at the default run time."""

from __future__ import annotations

from stocktide.functions.sql import as_date, cleaned
from stocktide.horizon import DEFAULT_BUSINESS_DATE, planning_horizon
from stocktide.plans.loading.sql import loaded_sheet
from stocktide.plans.stock import sql as stock
from stocktide.specs import CUSTOMERS, ORDERS, PRODUCTS, UNIQUE_ORDERS


def _order_summary_sql(key: str, prefix: str = "") -> str:
    return f"""
    SELECT o.{key}, estimate_no, status, part_no, model, category, quantity, contractor, c.customer_code,
           order_date, actual_ship_date, estimated_ship_date, delivery_date, {as_date("desired")} AS desired_date,
           CASE WHEN lead_days BETWEEN DATE '1900-01-01' - order_date AND DATE '9999-12-31' - order_date
                THEN order_date + lead_days END AS standard_date
    FROM (SELECT *, {cleaned("desired_delivery")} AS desired FROM {prefix}order_info) o
    LEFT JOIN {prefix}product_info USING (part_no) LEFT JOIN {prefix}customer_codes c USING (contractor)"""


SUMMARY_EXPORT_SQL = _order_summary_sql("line_id")

LOAD_THEN_EXPORT_SQL = f"""
WITH {loaded_sheet(UNIQUE_ORDERS)}, {loaded_sheet(PRODUCTS)}, {loaded_sheet(CUSTOMERS)} {_order_summary_sql("row_id", "new_")}
"""

LOAD_THEN_PROJECT_SQL = f"""
WITH {stock.PROJECTED_FROM_SHEETS}
SELECT part_no, day, model, balance, balance < 0 AS is_short
FROM new_balances LEFT JOIN new_product_info USING (part_no)
"""

REPORT_SNAPSHOTS_SQL = f"""
WITH {stock.PROJECTED}, {stock.balances("april", start="2025-04-01")}
SELECT run_stamp, part_no, min(day) AS first_day, count(*) AS day_count, min(balance) AS lowest_balance,
       last(balance ORDER BY day) AS closing_balance
FROM (SELECT '2025-03-15_09-05' AS run_stamp, * FROM balances UNION ALL SELECT '2025-04-01_18-30', * FROM april)
GROUP BY run_stamp, part_no
"""

FORMATTED_STOCK_REPORT_SQL = f"""
WITH {stock.PROJECTED}
SELECT part_no, strftime(day, '%Y-%m-%d') AS day_text, coalesce(model, '') AS model_text,
       format('{{:,}}', balance) AS balance_text,
       CASE WHEN balance < 0 AND day = last_day(day) THEN 'short_month_end' WHEN balance < 0 THEN 'short'
            WHEN day = last_day(day) THEN 'month_end' ELSE 'plain' END AS emphasis
FROM balances LEFT JOIN product_info USING (part_no)
"""

REPORT_ROWS = f"""
WITH {stock.included_parts()},
places AS (
  SELECT merged_no, min(rule_no) AS first_rule,
         coalesce(min(src_row) FILTER (WHERE kind IS NULL), arg_min(src_row, rule_no) FILTER (WHERE kind = 'pair'))
           AS place
  FROM counted LEFT JOIN product_aliases ON variant_no = part_no GROUP BY merged_no)
SELECT merged_no AS part_no, place IS NULL AS is_created,
       row_number() OVER (ORDER BY place IS NULL, coalesce(place, first_rule), merged_no) AS report_row
FROM places
"""

_BALANCE_BY_DAY = ", ".join(
    f"""any_value(balance) FILTER (WHERE day = DATE '{day}') AS "{day}" """
    for day in planning_horizon(DEFAULT_BUSINESS_DATE).days()
)

INVENTORY_REPORT_SQL = f"""
SELECT report_row, part_no, model, {_BALANCE_BY_DAY}
FROM ({stock.INVENTORY_PROJECTION_SQL}) JOIN ({REPORT_ROWS}) USING (part_no) GROUP BY ALL
"""

COLUMN_WIDTHS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {column_no} AS column_no,
           CAST(coalesce(max(length(CAST({name} AS VARCHAR))), 0) AS INT) AS longest_value,
           2 + greatest(longest_value, {len(name)}) AS width
    FROM order_info WHERE typeof({name}) = 'VARCHAR' OR CAST({name} AS VARCHAR) <> '0'"""
    for column_no, name in enumerate(ORDERS.schema.names, 1)
)
