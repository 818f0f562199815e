"""DuckDB reference queries for testing the data quality checks."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from stocktide.functions.sql import (
    IS_FIRM_SQL,
    SHIP_DATE_SQL,
    as_money,
    parse_number_sql,
    cleaned,
    sum_where_sql,
)
from stocktide.plans.loading.sql import is_uncastable
from stocktide.specs import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    STORED_TABLES,
    CellType,
    TableSpec,
)


def sheet_cells(*specs: TableSpec) -> str:
    """Build the ``cells`` CTE with each mapped cell's raw value, cleaned value and invalid-value flag."""
    raw_cells_sql = " UNION ALL ".join(
        f"""SELECT '{spec.sheet_table}' AS sheet, row_id, src_file, src_row, unnest({spec.column_names}) AS column_name,
                   unnest({[column.type.name for column in spec.columns]}) AS kind,
                   unnest({[name == spec.key for name in spec.column_names]}) AS is_key,
                   unnest([{", ".join(spec.column_names)}]) AS raw_value
            FROM {spec.sheet_table}"""
        for spec in specs
    )
    when_clauses = " ".join(
        f"WHEN '{cell_type.name}' THEN {is_uncastable('clean_value', cell_type)}"
        for cell_type in CellType
    )
    return f"""clean AS MATERIALIZED (SELECT *, {cleaned("raw_value")} AS clean_value FROM ({raw_cells_sql})),
    cells AS (SELECT *, CASE kind {when_clauses} END AS is_unfit FROM clean)"""


NORMALIZE_ORDER_TEXT_SQL = f"""
WITH {sheet_cells(ORDERS)}
SELECT row_id, column_name, raw_value, clean_value FROM cells WHERE raw_value IS DISTINCT FROM clean_value
"""

SHEET_QUALITY_PROFILE_SQL = f"""
WITH {sheet_cells(*STORED_TABLES)},
declared(sheet, column_name) AS (
  VALUES {", ".join(str((spec.sheet_table, name)) for spec in STORED_TABLES for name in spec.column_names)})
SELECT sheet, column_name, count(row_id) AS row_count, count(row_id) - count(clean_value) AS missing_cells,
       count(*) FILTER (WHERE clean_value <> raw_value) AS rewritten_cells,
       count(*) FILTER (WHERE is_unfit) AS unstorable_cells, count(DISTINCT clean_value) AS distinct_values
FROM declared LEFT JOIN cells USING (sheet, column_name) GROUP BY sheet, column_name
"""

REJECTED_ROWS_SQL = f"""
WITH {sheet_cells(ORDERS, PRODUCTS, CUSTOMERS)},
faults AS (
  SELECT *, CASE WHEN kind = 'TEXT' THEN 'too_long' WHEN kind = 'DATE' THEN 'bad_date'
                 WHEN {parse_number_sql("clean_value")} IS NULL THEN 'bad_number' ELSE 'out_of_range' END AS reason
  FROM cells WHERE is_unfit),
key_faults AS (
  SELECT *, CASE WHEN clean_value IS NULL THEN 'null_key'
                 WHEN row_id > min(row_id) OVER (PARTITION BY sheet, clean_value) THEN 'repeated_key' END AS reason
  FROM cells ANTI JOIN faults USING (sheet, row_id) WHERE is_key)
SELECT sheet, row_id, column_name, src_file, src_row, reason, raw_value
FROM (SELECT * FROM faults UNION ALL SELECT * FROM key_faults) WHERE reason IS NOT NULL
"""

KEY_SPELLING_CONFLICTS_SQL = f"""
WITH {sheet_cells(PRODUCTS, CUSTOMERS)}
SELECT sheet, translate(clean_value, '{ascii_uppercase}', '{ascii_lowercase}') AS loose_key, count(*) AS row_count,
       count(DISTINCT raw_value) AS raw_spellings, count(DISTINCT clean_value) AS clean_spellings,
       min(row_id) AS first_row_id, first(clean_value ORDER BY row_id) AS first_key
FROM cells WHERE is_key AND clean_value IS NOT NULL GROUP BY sheet, loose_key HAVING raw_spellings > 1
"""

_UNKNOWN_PART_USAGE = f"""uses AS (
  SELECT * FROM (
    SELECT part_no, true AS is_line, {IS_FIRM_SQL} AS firm, quantity AS units, {SHIP_DATE_SQL} AS day FROM order_info
    UNION ALL SELECT part_no, false, false, qty, eta FROM factory_shipment)
  ANTI JOIN product_info USING (part_no) WHERE part_no IS NOT NULL)"""

UNKNOWN_PARTS_SQL = f"""
WITH {_UNKNOWN_PART_USAGE}
SELECT part_no, count(*) FILTER (WHERE is_line) AS order_lines, {sum_where_sql("units", "firm")} AS firm_units,
       count(*) FILTER (WHERE NOT is_line) AS shipments, {sum_where_sql("units", "NOT is_line")} AS inbound_units,
       max(day) AS last_day, any_value(main_no) AS listed_main
FROM uses LEFT JOIN product_aliases ON variant_no = part_no GROUP BY part_no
"""

_WORD = f"translate({cleaned('part_no')}, '{ascii_lowercase}', '{ascii_uppercase}')"

UNKNOWN_PART_MATCHES_SQL = f"""
WITH {_UNKNOWN_PART_USAGE},
mistyped AS MATERIALIZED (SELECT DISTINCT part_no, {_WORD} AS a FROM uses),
listed AS MATERIALIZED (SELECT part_no AS suggestion, {_WORD} AS b FROM product_info),
compared AS (
  SELECT *, list_filter(range(1, length(a) + 2), lambda n: a[n] <> b[n])[1] AS i
  FROM mistyped JOIN listed ON abs(length(a) - length(b)) <= 1
   AND (length(a) < 8 OR left(a, 3) = left(b, 3) OR right(a, 3) = right(b, 3))),
near AS (
  SELECT part_no, suggestion, CAST(a <> b AS INT) AS distance FROM compared
  WHERE a = b OR a[i + 1:] = b[i + 1:] OR a[i + 1:] = b[i:] OR a[i:] = b[i + 1:]
     OR (a[i] = b[i + 1] AND a[i + 1] = b[i] AND a[i + 2:] = b[i + 2:])
  QUALIFY distance = min(distance) OVER (PARTITION BY part_no))
SELECT part_no, min(suggestion) AS suggestion, min(distance) AS distance, count(suggestion) AS candidates
FROM mistyped LEFT JOIN near USING (part_no) GROUP BY part_no
"""

ALIAS_RULE_CHECK_SQL = """
WITH known AS (SELECT part_no FROM product_info), variants AS (SELECT variant_no FROM product_aliases)
SELECT variant_no AS part_no, 'chain' AS finding, main_no FROM product_aliases WHERE main_no IN (FROM variants)
UNION SELECT variant_no, 'variant_unknown', main_no FROM product_aliases WHERE variant_no NOT IN (FROM known)
UNION SELECT variant_no, 'main_unknown', main_no FROM product_aliases WHERE main_no NOT IN (FROM known)
UNION SELECT variant_no, 'variant_excluded', main_no FROM product_aliases WHERE variant_no IN (FROM product_exclusions)
UNION SELECT variant_no, 'main_excluded', main_no FROM product_aliases WHERE main_no IN (FROM product_exclusions)
UNION SELECT part_no, 'unused_exclusion', NULL FROM product_exclusions WHERE part_no NOT IN (FROM known)
UNION SELECT part_no, 'unlisted_variant', NULL FROM known
      WHERE contains(part_no, '(') AND part_no NOT IN (FROM product_exclusions) AND part_no NOT IN (FROM variants)
"""

DEDUP_ORDER_LINES_SQL = """
SELECT line_id, estimate_no, part_no, concat(estimate_no, part_no) AS line_label, status, quantity,
       count(*) OVER later AS dropped_lines, CAST(coalesce(sum(quantity) OVER later, 0) AS BIGINT) AS dropped_units
FROM order_info
WINDOW later AS (PARTITION BY estimate_no, part_no ORDER BY line_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY line_id = min(line_id) OVER (PARTITION BY estimate_no, part_no)
"""

DOUBLE_ORDERS_SQL = f"""
WITH lines AS (SELECT * FROM order_info WHERE {IS_FIRM_SQL})
SELECT a.line_id, part_no, quantity, count(*) AS matches,
       last(b.line_id ORDER BY b.order_date, b.line_id) AS earlier_line_id,
       CAST(min(a.order_date - b.order_date) AS INT) AS days_apart
FROM lines a JOIN lines b USING (contractor, station_name, part_no, quantity)
WHERE a.estimate_no <> b.estimate_no
  AND (a.order_date - b.order_date BETWEEN 1 AND 7 OR (a.order_date = b.order_date AND b.line_id < a.line_id))
GROUP BY a.line_id, part_no, quantity
"""

ORDER_AMOUNT_AUDIT_SQL = f"""
WITH lines AS (
  SELECT line_id, quantity, CASE WHEN foc_option IS DISTINCT FROM 'FOC' THEN p.unit_price END AS list_price,
         [o.unit_price, amount, amount_with_tax] AS raw
  FROM order_info o LEFT JOIN product_info p USING (part_no)),
clean AS (SELECT *, list_transform(raw, lambda cell: {cleaned("cell")}) AS texts FROM lines),
priced AS (SELECT *, list_transform(texts, lambda cell: {as_money("cell")}) AS money FROM clean),
cells AS (
  SELECT line_id, unnest(['unit_price', 'amount', 'amount_with_tax']) AS column_name, unnest(raw) AS raw_value,
         unnest(texts) AS clean_value, unnest(money) AS stated,
         unnest([CAST(list_price AS DECIMAL(38, 3)), quantity * CAST(money[1] AS DECIMAL(38, 3)), money[2] * 1.1])
           AS expected
  FROM priced)
SELECT line_id, column_name, CASE WHEN stated IS NULL THEN 'unreadable' ELSE 'differs' END AS finding,
       raw_value, stated, expected
FROM cells WHERE (clean_value IS NOT NULL AND stated IS NULL) OR abs(stated - expected) >= 1
"""

CUSTOMER_CODE_AUDIT_SQL = """
WITH usual AS (
  SELECT contractor, customer_code AS usual_code FROM order_info WHERE customer_code IS NOT NULL
  GROUP BY contractor, customer_code
  QUALIFY row_number() OVER (PARTITION BY contractor ORDER BY count(*) DESC, customer_code) = 1)
SELECT contractor, count(c.contractor) > 0 AS is_listed, any_value(c.customer_code) AS listed_code,
       count(line_id) AS order_lines, count(line_id) - count(o.customer_code) AS uncoded_lines,
       count(*) FILTER (WHERE o.customer_code <> c.customer_code) AS differing_lines,
       any_value(usual_code) AS usual_code
FROM order_info o FULL JOIN customer_codes c USING (contractor) LEFT JOIN usual USING (contractor)
WHERE contractor IS NOT NULL GROUP BY 1
"""

QUANTITY_OUTLIERS_SQL = f"""
WITH centred AS (
  SELECT line_id, part_no, quantity, median(CAST(quantity AS DOUBLE)) OVER (PARTITION BY part_no) AS median_quantity
  FROM order_info WHERE {IS_FIRM_SQL} AND part_no IS NOT NULL AND quantity > 0
  QUALIFY count(*) OVER (PARTITION BY part_no) >= 8),
spread AS (
  SELECT *, median(abs(quantity - median_quantity)) OVER (PARTITION BY part_no) AS median_deviation FROM centred)
SELECT *, (quantity - median_quantity) / greatest(median_deviation, 1) AS score FROM spread WHERE score > 10
"""
