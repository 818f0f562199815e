"""DuckDB reference queries for testing the stock jobs on the default business date.

These use the naive approach: project every master part on every day, then merge aliased parts.
"""

from __future__ import annotations

from stocktide.functions.sql import (
    IS_FIRM_SQL,
    IS_OPEN_SQL,
    SHIP_DATE_SQL,
    as_integer,
    cleaned,
    sum_where_sql,
)
from stocktide.plans.loading.sql import cleaned_sheet, loaded_sheet, loaded_shipments
from stocktide.specs import ORDERS, PRODUCTS

HORIZON = "BETWEEN DATE '2025-03-01' AND DATE '2025-08-28'"
_PAST_YEAR = "BETWEEN DATE '2024-03-01' AND DATE '2025-02-28'"
CALENDAR = "(SELECT DATE '2025-03-01' + CAST(i AS INT) AS day FROM range(181) days(i))"


def included_parts(prefix: str = "") -> str:
    """Build the ``counted`` CTE: non-excluded product master rows with their ``merged_no``."""
    return f"""{prefix}counted AS (
      SELECT p.*, coalesce(main_no, part_no) AS merged_no
      FROM {prefix}product_info p ANTI JOIN product_exclusions USING (part_no)
      LEFT JOIN product_aliases ON variant_no = part_no)"""


def balances(
    name: str = "balances",
    prefix: str = "",
    start: str = "2025-03-01",
    demand: str = IS_FIRM_SQL,
) -> str:
    """Build the CTE ``name``: daily balances per merged part, from the tables prefixed with ``prefix``."""
    return f"""{name} AS (
      WITH moves AS (
        SELECT part_no, day, sum(units) AS units FROM (
          SELECT part_no, eta AS day, CAST(qty AS BIGINT) AS units FROM {prefix}factory_shipment
          UNION ALL SELECT part_no, {SHIP_DATE_SQL}, -CAST(quantity AS BIGINT) FROM {prefix}order_info WHERE {demand})
        GROUP BY ALL),
      grid AS (SELECT *, DATE '{start}' + CAST(unnest(range(181)) AS INT) AS day FROM {prefix}counted),
      own AS (
        SELECT merged_no, day, coalesce(month_end_stock, 0)
               + sum(coalesce(units, 0)) OVER (PARTITION BY part_no ORDER BY day) AS balance
        FROM grid LEFT JOIN moves USING (part_no, day))
      SELECT merged_no AS part_no, day, {sum_where_sql("balance")} AS balance FROM own GROUP BY ALL)"""


PROJECTED = f"{included_parts()}, {balances()}"
PROJECTED_FROM_SHEETS = f"""{loaded_sheet(ORDERS)}, {loaded_shipments()}, {loaded_sheet(PRODUCTS)},
{included_parts("new_")}, {balances("new_balances", "new_")}"""

MERGED_MOVEMENTS = f"""
lines AS (
  SELECT o.* REPLACE (merged_no AS part_no), {SHIP_DATE_SQL} AS ship_day FROM order_info o JOIN counted USING (part_no)),
arrivals AS (SELECT s.* REPLACE (merged_no AS part_no) FROM factory_shipment s JOIN counted USING (part_no))"""

INVENTORY_PROJECTION_SQL = f"""
WITH {PROJECTED}
SELECT part_no, day, model, balance, day = last_day(day) AS is_month_end, balance < 0 AS is_short
FROM balances LEFT JOIN product_info USING (part_no)
"""

PROJECTION_CHANGE_SQL = f"""
WITH {PROJECTED}, {PROJECTED_FROM_SHEETS}
SELECT part_no, min(o.balance) AS old_lowest, min(n.balance) AS new_lowest,
       CAST(count(*) FILTER (WHERE o.balance IS DISTINCT FROM n.balance) AS INT) AS changed_days
FROM balances o FULL JOIN new_balances n USING (part_no, day) GROUP BY ALL
"""

SHORTAGE_EPISODES_SQL = f"""
WITH {PROJECTED},
short_days AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY part_no ORDER BY day) AS INT) AS episode
  FROM balances WHERE balance < 0)
SELECT part_no, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INT) AS short_days,
       min(balance) AS lowest_balance, first(day ORDER BY balance, day) AS lowest_day,
       max(day) < DATE '2025-08-28' AS recovers
FROM short_days GROUP BY part_no, episode
"""

AVAILABLE_TO_PROMISE_SQL = f"""
WITH {PROJECTED}
SELECT part_no, day, balance, greatest(min(balance) OVER ahead, 0) AS available,
       (min({{'balance': balance, 'day': day}}) OVER ahead).day AS limiting_day
FROM balances WINDOW ahead AS (PARTITION BY part_no ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""

REPLENISHMENT_PLAN_SQL = f"""
WITH {PROJECTED},
lows AS (
  SELECT *, least(0, min(balance) OVER (PARTITION BY part_no ORDER BY day
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS earlier_low
  FROM balances)
SELECT part_no, day AS need_day, earlier_low - balance AS units,
       CASE WHEN lead_days BETWEEN 0 AND 3650 THEN day - lead_days END AS release_day,
       release_day < DATE '2025-03-15' AS is_overdue
FROM lows LEFT JOIN product_info USING (part_no) WHERE balance < earlier_low
"""

QUOTATION_EXPOSURE_SQL = f"""
WITH {PROJECTED}, {MERGED_MOVEMENTS}, {balances("with_open", demand=f"{IS_FIRM_SQL} OR {IS_OPEN_SQL}")},
quoted AS (
  SELECT part_no, count(*) AS open_lines, {sum_where_sql("quantity")} AS open_units
  FROM lines WHERE {IS_OPEN_SQL} AND ship_day {HORIZON} GROUP BY ALL)
SELECT part_no, open_lines, open_units, min(b.balance) AS lowest_firm, min(w.balance) AS lowest_with_open,
       min(day) FILTER (WHERE w.balance < 0) AS first_short_day,
       min(b.balance) >= 0 AND min(w.balance) < 0 AS newly_short
FROM quoted JOIN balances b USING (part_no) JOIN with_open w USING (part_no, day)
GROUP BY part_no, open_lines, open_units
"""

EXPEDITE_CANDIDATES_SQL = f"""
WITH {PROJECTED}, {MERGED_MOVEMENTS},
first_short AS (
  SELECT * FROM balances WHERE balance < 0 QUALIFY row_number() OVER (PARTITION BY part_no ORDER BY day) = 1)
SELECT s.part_no, day AS short_day, -balance AS shortfall, shipment_key, eta, qty,
       CAST(eta - day AS INT) AS pull_in_days
FROM first_short s LEFT JOIN arrivals a ON a.part_no = s.part_no AND qty > 0 AND eta > day
QUALIFY row_number() OVER (PARTITION BY s.part_no ORDER BY eta, shipment_key) = 1
"""

DEFERRABLE_SHIPMENTS_SQL = f"""
WITH {PROJECTED}, {MERGED_MOVEMENTS}
SELECT shipment_key, part_no, eta, qty, min(day) FILTER (WHERE balance - qty < 0) AS needed_on,
       CAST(needed_on - eta AS INT) AS slack_days
FROM arrivals JOIN balances USING (part_no) WHERE qty > 0 AND eta > DATE '2025-03-15' AND day >= eta
GROUP BY shipment_key, part_no, eta, qty HAVING needed_on IS DISTINCT FROM eta
"""

STOCK_COVER_SQL = f"""
WITH {PROJECTED}, {MERGED_MOVEMENTS},
demand AS (
  SELECT part_no, ship_day AS day, sum(quantity) AS units FROM lines
  WHERE {IS_FIRM_SQL} AND ship_day > DATE '2025-03-15' GROUP BY ALL),
ahead AS (
  SELECT part_no, day, units, first(balance) OVER in_time AS on_hand, sum(coalesce(units, 0)) OVER in_time AS so_far
  FROM balances LEFT JOIN demand USING (part_no, day) WHERE day >= DATE '2025-03-15'
  WINDOW in_time AS (PARTITION BY part_no ORDER BY day))
SELECT part_no, on_hand, {sum_where_sql("units")} AS coming_demand,
       CAST(min(day - DATE '2025-03-15') FILTER (WHERE on_hand < so_far) AS INT) AS cover_days,
       on_hand > 0 AND part_no NOT IN (SELECT part_no FROM lines WHERE {IS_FIRM_SQL} AND ship_day >= DATE '2024-09-15')
         AS is_idle
FROM ahead GROUP BY part_no, on_hand
"""

ALLOCATION_CTES = f"""{included_parts()}, {MERGED_MOVEMENTS},
demand AS (
  SELECT line_id, part_no, ship_day, quantity,
         sum(quantity) OVER (PARTITION BY part_no ORDER BY ship_day, line_id) AS demanded
  FROM lines WHERE {IS_FIRM_SQL} AND quantity > 0 AND ship_day {HORIZON}),
supply AS (
  SELECT merged_no AS part_no, 'stock' AS kind, NULL AS shipment_key, DATE '2025-03-01' AS day,
         {sum_where_sql("month_end_stock")} AS units
  FROM counted GROUP BY merged_no
  UNION ALL SELECT part_no, 'shipment', shipment_key, eta, qty FROM arrivals WHERE qty > 0 AND eta {HORIZON})"""

ORDER_COVER_DATES_SQL = f"""
WITH {ALLOCATION_CTES},
so_far AS (SELECT part_no, day, sum(units) OVER (PARTITION BY part_no ORDER BY day) AS supplied FROM supply)
SELECT line_id, d.part_no, ship_day, quantity, min(day) AS cover_day,
       CAST(CASE WHEN min(day) < ship_day THEN 0 ELSE min(day) - ship_day END AS INT) AS days_late
FROM demand d LEFT JOIN so_far s ON s.part_no = d.part_no AND supplied >= demanded
GROUP BY line_id, d.part_no, ship_day, quantity
"""

ESTIMATE_READY_DATES_SQL = f"""
SELECT estimate_no, count(ship_day) AS order_lines, count(ship_day) - count(cover_day) AS uncovered_lines,
       count(*) - count(ship_day) AS unplanned_lines, max(ship_day) AS due_day,
       CASE WHEN count(*) = count(cover_day) THEN max(cover_day) END AS ready_day,
       last(c.part_no ORDER BY cover_day NULLS LAST, c.part_no) FILTER (WHERE ship_day IS NOT NULL) AS last_part
FROM order_info o LEFT JOIN ({ORDER_COVER_DATES_SQL}) c USING (line_id)
WHERE estimate_no IS NOT NULL AND {IS_FIRM_SQL} AND o.quantity > 0 AND (ship_day IS NOT NULL OR actual_ship_date IS NULL)
GROUP BY estimate_no
"""

SUPPLY_PEGGING_SQL = f"""
WITH {ALLOCATION_CTES},
so_far AS (
  SELECT *, sum(units) OVER (PARTITION BY part_no ORDER BY day, shipment_key NULLS FIRST) AS supplied
  FROM supply WHERE units > 0),
pegs AS (
  SELECT line_id, kind AS supply_kind, shipment_key, part_no, day AS supply_day,
         CAST(least(demanded, supplied) - greatest(demanded - quantity, supplied - units) AS BIGINT) AS units
  FROM demand JOIN so_far s USING (part_no) WHERE supplied > demanded - quantity AND demanded > supplied - s.units)
SELECT * FROM pegs
UNION ALL
SELECT line_id, 'none', NULL, d.part_no, NULL, quantity - {sum_where_sql("units")} AS lacking
FROM demand d LEFT JOIN pegs USING (line_id) GROUP BY line_id, d.part_no, quantity HAVING lacking > 0
"""

MOVEMENTS_CTE = f"""movements AS (
  SELECT 'in' AS direction, part_no, eta AS day, qty AS units, true AS firm, NULL AS contractor FROM factory_shipment
  UNION ALL SELECT 'out', part_no, {SHIP_DATE_SQL}, quantity, {IS_FIRM_SQL}, contractor FROM order_info)"""

DAILY_MOVEMENTS_SQL = f"""
WITH {MOVEMENTS_CTE}
SELECT part_no, day, {sum_where_sql("units", "direction = 'in'")} AS units_in,
       {sum_where_sql("units", "direction = 'out'")} AS units_out, units_in - units_out AS net_units,
       count(*) FILTER (WHERE direction = 'out') AS order_lines
FROM movements SEMI JOIN product_info USING (part_no) WHERE firm AND day {HORIZON} GROUP BY part_no, day
"""

_WATCHED_PARTS = ("QRM-2400-H", "QRM-2410-H", "NKB-0300-E", "JFN-0420-F", "VCB-0700-A")
_WATCHED_SUMS = ", ".join(
    sum_where_sql("units", f"part_no = '{part}'")
    + " AS "
    + part.lower().replace("-", "_")
    for part in _WATCHED_PARTS
)

PIVOT_MOVEMENTS_SQL = f"""
WITH {MOVEMENTS_CTE}, known AS (SELECT * FROM movements SEMI JOIN product_info USING (part_no) WHERE firm)
SELECT direction, day, {_WATCHED_SUMS}, {sum_where_sql("units", f"part_no NOT IN {_WATCHED_PARTS}")} AS other_parts
FROM (SELECT unnest(['in', 'out']) AS direction, day FROM {CALENDAR}) LEFT JOIN known USING (direction, day)
GROUP BY direction, day
"""

MOVEMENT_RECONCILIATION_SQL = f"""
WITH {MOVEMENTS_CTE},
classed AS (
  SELECT *, CASE WHEN NOT firm THEN 'not_firm' WHEN day IS NULL THEN 'undated'
                 WHEN day < DATE '2025-03-01' THEN 'before_horizon' WHEN day > DATE '2025-08-28' THEN 'after_horizon'
                 WHEN part_no IS NULL OR part_no NOT IN (SELECT part_no FROM product_info) THEN 'unknown_part'
                 WHEN part_no IN (SELECT part_no FROM product_exclusions) THEN 'excluded' ELSE 'counted' END AS outcome
  FROM movements)
SELECT direction, outcome, count(*) AS row_count, {sum_where_sql("units")} AS units, count(DISTINCT part_no) AS part_count
FROM classed GROUP BY direction, outcome
"""

SUPPLY_DEMAND_ROLLUP_SQL = f"""
WITH {included_parts()}, {MOVEMENTS_CTE},
labelled AS (
  SELECT p.category, merged_no AS part_no, CAST(date_trunc('month', day) AS DATE) AS month_start,
         direction, units, contractor
  FROM movements JOIN counted USING (part_no) LEFT JOIN product_info p ON p.part_no = merged_no
  WHERE firm AND day IS NOT NULL)
SELECT CASE grouping(category, part_no, month_start)
         WHEN 0 THEN 'month' WHEN 1 THEN 'part' WHEN 3 THEN 'category' ELSE 'total' END AS rollup_level,
       category, part_no, month_start, {sum_where_sql("units", "direction = 'in'")} AS units_in,
       {sum_where_sql("units", "direction = 'out'")} AS units_out, count(DISTINCT contractor) AS contractors
FROM labelled GROUP BY ROLLUP (category, part_no, month_start) HAVING count(*) > 0
"""

MONTH_END_STOCK_VALUE_SQL = f"""
WITH {PROJECTED}
SELECT day AS month_end, category, count(*) AS part_count, {sum_where_sql("balance", "balance > 0")} AS units_on_hand,
       {sum_where_sql("-balance", "balance < 0")} AS units_short,
       CAST(coalesce(sum(CAST(balance AS HUGEINT) * unit_price) FILTER (WHERE balance > 0), 0) AS DECIMAL(38, 0))
         AS stock_value,
       count(*) FILTER (WHERE balance > 0 AND unit_price IS NULL) AS unpriced_parts
FROM balances LEFT JOIN product_info USING (part_no) WHERE day = last_day(day) GROUP BY day, category
"""

ABC_CLASSES_SQL = f"""
WITH {included_parts()},
valued AS (
  SELECT merged_no AS part_no, coalesce(sum(CAST(quantity AS HUGEINT) * c.unit_price), 0) AS worth
  FROM counted c LEFT JOIN order_info o
    ON o.part_no = c.part_no AND {IS_FIRM_SQL} AND quantity > 0 AND c.unit_price > 0 AND {SHIP_DATE_SQL} {_PAST_YEAR}
  GROUP BY merged_no),
ranked AS (
  SELECT part_no, CAST(worth AS DECIMAL(38, 0)) AS usage_value, row_number() OVER by_worth AS value_rank,
         (sum(worth) OVER by_worth - worth) / nullif(sum(worth) OVER (), 0) AS share_before
  FROM valued WINDOW by_worth AS (ORDER BY worth DESC, part_no))
SELECT *, CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class FROM ranked
"""

SAFETY_STOCK_LEVELS_SQL = f"""
WITH demand AS (
  SELECT part_no, {SHIP_DATE_SQL} AS day, sum(quantity) AS units FROM order_info WHERE {IS_FIRM_SQL} AND quantity > 0 GROUP BY ALL),
grid AS (SELECT part_no, lead_days, DATE '2024-03-01' + CAST(unnest(range(365)) AS INT) AS day FROM product_info)
SELECT part_no, avg(coalesce(units, 0)) AS daily_mean, stddev_pop(coalesce(units, 0)) AS daily_deviation,
       CASE WHEN lead_days >= 0 THEN 1.65 * daily_deviation * sqrt(lead_days) END AS safety_stock,
       daily_mean * lead_days + safety_stock AS reorder_point
FROM grid LEFT JOIN demand USING (part_no, day) GROUP BY part_no, lead_days
"""

GOODS_IN_TRANSIT_SQL = f"""
SELECT part_no, day, count(*) AS shipments, {sum_where_sql("qty")} AS units, min(eta) AS next_eta
FROM factory_shipment JOIN {CALENDAR} ON etd <= day AND day < eta WHERE part_no IS NOT NULL GROUP BY part_no, day
"""

ARRIVAL_SLIPPAGE_SQL = f"""
WITH slips AS (
  SELECT translate({cleaned("ship_method")}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mode,
         CAST(date_trunc('month', original_eta) AS DATE) AS planned_month, CAST(eta - original_eta AS INT) AS slip, qty
  FROM factory_shipment WHERE eta IS NOT NULL AND original_eta IS NOT NULL)
SELECT mode AS ship_method, planned_month, count(*) AS shipments, count(*) FILTER (WHERE slip > 0) AS late_shipments,
       {sum_where_sql("qty", "slip > 0")} AS late_units, avg(slip) AS mean_slip,
       list(slip ORDER BY slip)[(count(*) + 1) // 2] AS median_slip,
       list(slip ORDER BY slip)[(count(*) * 9 + 9) // 10] AS p90_slip
FROM slips GROUP BY mode, planned_month
"""

FACTORY_SCORECARD_SQL = f"""
SELECT split_part(po_no, '-', 1) AS factory, CAST(date_trunc('quarter', eta) AS DATE) AS quarter_start,
       count(*) AS shipments, {sum_where_sql("qty")} AS units,
       count(*) FILTER (WHERE eta <= original_eta) / nullif(count(original_eta), 0) AS on_time_share,
       avg(ex_factory_date - po_date) FILTER (WHERE ex_factory_date >= po_date) AS production_days,
       avg(eta - etd) FILTER (WHERE eta >= etd) AS transit_days
FROM factory_shipment
WHERE eta <= DATE '2025-03-15'
  AND coalesce(lower({cleaned("status")}), '') NOT IN ('cancel', 'hold', 'in transit', 'open')
GROUP BY factory, quarter_start
"""

OPENING_STOCK_SQL = f"""
WITH {cleaned_sheet(PRODUCTS)},
parts AS (
  SELECT part_no, min(row_id) AS first_row_id, last(model ORDER BY row_id) AS model, count(*) AS row_count,
         first(month_end_stock ORDER BY row_id) FILTER (WHERE month_end_stock IS NOT NULL) AS stated
  FROM clean_product_info WHERE part_no IS NOT NULL GROUP BY part_no)
SELECT part_no, row_number() OVER (ORDER BY first_row_id) AS master_position,
       CAST(coalesce({as_integer("stated")}, 0) AS BIGINT) AS opening, model, row_count
FROM parts
"""

STOCKED_PART_COUNT_SQL = """
SELECT count(*) AS master_parts, count(*) FILTER (WHERE month_end_stock > 0) AS stocked_parts,
       count(*) FILTER (WHERE month_end_stock = 0 OR month_end_stock IS NULL) AS zero_parts,
       count(*) FILTER (WHERE month_end_stock < 0) AS negative_parts
FROM product_info
"""

MERGED_STOCK_SOURCES_SQL = f"""
WITH {included_parts()},
totals AS (
  SELECT merged_no, {sum_where_sql("month_end_stock")} AS merged_opening, count(*) AS source_parts FROM counted GROUP BY ALL)
SELECT part_no,
       CASE WHEN merged_no IS NULL THEN 'excluded' WHEN main_no IS NULL THEN 'own'
            WHEN main_no IN (SELECT part_no FROM counted) THEN 'merged'
            WHEN kind = 'pair' THEN 'renamed' ELSE 'created' END AS outcome,
       merged_no AS counted_under, CAST(coalesce(p.month_end_stock, 0) AS BIGINT) AS opening,
       merged_opening, source_parts
FROM product_info p LEFT JOIN counted USING (part_no) LEFT JOIN totals USING (merged_no)
LEFT JOIN product_aliases ON variant_no = part_no
"""

RESOLVE_ALIAS_CHAINS_SQL = """
WITH RECURSIVE ended AS (
  SELECT variant_no, main_no AS final_no, 1 AS hops FROM product_aliases
  WHERE main_no NOT IN (SELECT variant_no FROM product_aliases)
  UNION ALL
  SELECT a.variant_no, final_no, hops + 1 FROM product_aliases a JOIN ended e ON a.main_no = e.variant_no)
SELECT variant_no, final_no, hops, final_no IS NULL AS is_cyclic FROM product_aliases LEFT JOIN ended USING (variant_no)
"""

REWORK_FAMILIES_SQL = f"""
WITH RECURSIVE ties AS (
  SELECT variant_no AS a, main_no AS b FROM product_aliases
  UNION SELECT variant_no, split_part(variant_no, '(', 1) FROM product_aliases WHERE strpos(variant_no, '(') > 1),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reach AS (
  SELECT part_no, part_no AS relative FROM product_info
  UNION SELECT part_no, b FROM reach JOIN links ON a = relative)
SELECT r.part_no, min(relative) AS family_no, count(*) AS family_parts, {sum_where_sql("month_end_stock")} AS family_stock
FROM reach r JOIN product_info p ON p.part_no = relative GROUP BY r.part_no
"""

_LATEST_COUNTS_CTE = """counts AS (
  SELECT DISTINCT ON (part_no, month_end) part_no, month_end, counted_qty FROM stock_counts
  WHERE part_no IS NOT NULL AND counted_qty IS NOT NULL ORDER BY count_id DESC)"""

STOCK_COUNT_RECONCILIATION_SQL = f"""
WITH {_LATEST_COUNTS_CTE},
moved AS (
  SELECT c.part_no, c.month_end, c.counted_qty AS counted, p.month_end AS previous_end, p.counted_qty AS previous_count,
         (SELECT {sum_where_sql("qty")} FROM factory_shipment s
          WHERE s.part_no = c.part_no AND eta BETWEEN p.month_end + 1 AND c.month_end) AS units_in,
         (SELECT {sum_where_sql("quantity")} FROM order_info o
          WHERE o.part_no = c.part_no AND {IS_FIRM_SQL} AND {SHIP_DATE_SQL} BETWEEN p.month_end + 1 AND c.month_end) AS units_out
  FROM counts c ASOF JOIN counts p ON c.part_no = p.part_no AND c.month_end > p.month_end)
SELECT *, CAST(counted AS BIGINT) - previous_count - units_in + units_out AS unexplained FROM moved
"""

PROJECTION_BACKTEST_SQL = f"""
WITH {included_parts()}, {_LATEST_COUNTS_CTE},
ends AS (SELECT last_day(DATE '2023-02-01' + to_months(CAST(i AS INT))) AS as_of FROM range(24) months(i)),
pairs AS (SELECT a.as_of, b.as_of AS month_end FROM ends a JOIN ends b ON b.as_of - a.as_of BETWEEN 1 AND 181),
statuses AS (
  SELECT as_of, line_id, last(status ORDER BY changed_at, change_id) AS status
  FROM ends JOIN order_status_history ON changed_at < as_of + 1 GROUP BY ALL),
estimates AS (
  SELECT as_of, shipment_key, last(eta ORDER BY revised_at, revision_id) AS due
  FROM ends JOIN eta_history ON revised_at < as_of + 1 GROUP BY ALL),
expected AS (
  SELECT part_no, month_end AS as_of, month_end + 1 AS due, CAST(counted_qty AS BIGINT) AS units FROM counts
  UNION ALL
  SELECT part_no, as_of, due, qty FROM estimates JOIN factory_shipment USING (shipment_key)
  WHERE (eta <= as_of) IS NOT TRUE
  UNION ALL
  SELECT part_no, as_of, estimated_ship_date, -CAST(quantity AS BIGINT)
  FROM (FROM statuses WHERE {IS_FIRM_SQL}) JOIN order_info USING (line_id) WHERE (actual_ship_date <= as_of) IS NOT TRUE),
own AS (
  SELECT merged_no, c.part_no, p.as_of, month_end, sum(units) AS units
  FROM counted c CROSS JOIN pairs p
  LEFT JOIN expected e ON e.part_no = c.part_no AND e.as_of = p.as_of AND due > e.as_of AND due <= month_end
  GROUP BY ALL)
SELECT merged_no AS part_no, as_of, month_end, {sum_where_sql("units")} AS projected,
       CAST(sum(counted_qty) AS BIGINT) AS counted, projected - CAST(sum(counted_qty) AS BIGINT) AS error
FROM own LEFT JOIN counts USING (part_no, month_end) GROUP BY merged_no, as_of, month_end
"""
