"""DuckDB reference queries for testing the order book jobs on the default business date."""

from __future__ import annotations

from stocktide.functions.sql import (
    IS_FIRM_SQL,
    IS_OPEN_SQL,
    as_date,
    as_money,
    cleaned,
    sum_where_sql,
)

OVERDUE_BACKLOG_SQL = f"""
WITH overdue AS (
  SELECT *, DATE '2025-03-15' - estimated_ship_date AS age FROM order_info
  WHERE {IS_FIRM_SQL} AND actual_ship_date IS NULL AND estimated_ship_date < DATE '2025-03-15')
SELECT contractor,
       CASE WHEN age > 90 THEN 'over 90' WHEN age > 30 THEN '31-90' WHEN age > 14 THEN '15-30' ELSE '1-14' END
         AS age_band,
       count(*) AS order_lines, {sum_where_sql("quantity")} AS units, count(DISTINCT estimate_no) AS estimates,
       min(estimated_ship_date) AS oldest_due
FROM overdue GROUP BY contractor, age_band
"""

DELIVERY_PERFORMANCE_SQL = f"""
WITH delivered AS (
  SELECT contractor, delivery_date, delivery_date - {as_date("desired")} AS delay
  FROM (SELECT *, {cleaned("desired_delivery")} AS desired FROM order_info)
  WHERE {IS_FIRM_SQL} AND delivery_date IS NOT NULL)
SELECT contractor, CAST(date_trunc('month', delivery_date) AS DATE) AS delivery_month, count(*) AS delivered_lines,
       count(delay) AS rated_lines, count(*) FILTER (WHERE delay <= 0) AS on_time_lines,
       on_time_lines / nullif(rated_lines, 0) AS on_time_share, avg(delay) FILTER (WHERE delay > 0) AS mean_days_late,
       CAST(max(delay) FILTER (WHERE delay > 0) AS INT) AS worst_days_late
FROM delivered GROUP BY contractor, delivery_month
"""

_PRICED_LINES = f"""lines AS (
  SELECT *, {IS_FIRM_SQL} AS firm, {as_money("net_text")} AS net, {as_money("gross_text")} AS gross
  FROM (SELECT *, {cleaned("amount")} AS net_text, {cleaned("amount_with_tax")} AS gross_text FROM order_info))"""

_AMOUNTS = """CAST(coalesce(sum(net) FILTER (WHERE firm), 0) AS DECIMAL(38, 2)) AS net_amount,
       CAST(coalesce(sum(gross) FILTER (WHERE firm), 0) AS DECIMAL(38, 2)) AS gross_amount"""

ESTIMATE_TOTALS_SQL = f"""
WITH {_PRICED_LINES}
SELECT estimate_no, first(contractor ORDER BY line_id) FILTER (WHERE contractor IS NOT NULL) AS contractor,
       min(order_date) AS order_date, count(*) AS line_count, count(*) FILTER (WHERE firm) AS firm_lines,
       count(actual_ship_date) FILTER (WHERE firm) AS shipped_lines, {sum_where_sql("quantity", "firm")} AS units, {_AMOUNTS},
       CASE WHEN firm_lines = 0 THEN 'not_firm' WHEN shipped_lines = firm_lines THEN 'shipped'
            WHEN shipped_lines = 0 THEN 'open' ELSE 'partly_shipped' END AS progress
FROM lines WHERE estimate_no IS NOT NULL GROUP BY estimate_no
"""

MONTHLY_BILLING_SQL = f"""
WITH {_PRICED_LINES},
monthly AS (
  SELECT coalesce(l.customer_code, c.customer_code) AS customer_code,
         CAST(date_trunc('month', actual_ship_date) AS DATE) AS ship_month, count(*) AS order_lines, {_AMOUNTS},
         count(*) - count(net) AS unpriced_lines
  FROM lines l LEFT JOIN customer_codes c USING (contractor) WHERE firm AND actual_ship_date IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(net_amount) OVER (PARTITION BY customer_code, year(ship_month) ORDER BY ship_month) AS net_year_to_date
FROM monthly
"""

DELIVERY_SITE_CLUSTERS_SQL = f"""
WITH RECURSIVE contacts AS (
  SELECT line_id, {cleaned("contact_address")} AS address,
         regexp_replace({cleaned("contact_phone")}, '[^0-9]', '', 'g') AS digits
  FROM order_info),
clues AS (
  SELECT line_id, min(line_id) OVER (PARTITION BY address) AS other FROM contacts WHERE address IS NOT NULL
  UNION SELECT line_id, min(line_id) OVER (PARTITION BY digits) FROM contacts WHERE length(digits) >= 9),
links AS (SELECT DISTINCT x.other AS a, y.other AS b FROM clues x JOIN clues y USING (line_id)),
reach AS (SELECT a, a AS lowest FROM links UNION SELECT b, lowest FROM reach JOIN links USING (a) WHERE lowest < b),
placed AS (
  SELECT line_id, recipient, coalesce(min(lowest), line_id) AS site_id
  FROM order_info LEFT JOIN clues USING (line_id) LEFT JOIN (SELECT a, min(lowest) AS lowest FROM reach GROUP BY a)
    ON a = other
  GROUP BY line_id, recipient),
named AS (
  SELECT site_id, recipient AS site_name FROM placed WHERE recipient IS NOT NULL GROUP BY site_id, recipient
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, recipient) = 1)
SELECT line_id, site_id, count(*) OVER (PARTITION BY site_id) AS site_lines, site_name
FROM placed LEFT JOIN named USING (site_id)
"""

FREQUENT_KITS_SQL = f"""
WITH members AS (
  SELECT estimate_no, part_no, count(*) OVER (PARTITION BY part_no) / count(DISTINCT estimate_no) OVER () AS share,
         count(DISTINCT estimate_no) OVER () AS all_baskets
  FROM (SELECT DISTINCT estimate_no, part_no FROM order_info
        WHERE {IS_FIRM_SQL} AND estimate_no IS NOT NULL AND part_no IS NOT NULL))
SELECT a.part_no AS part_a, b.part_no AS part_b, NULL AS part_c, count(*) AS baskets,
       count(*) / any_value(a.all_baskets * a.share * b.share) AS lift
FROM members a JOIN members b USING (estimate_no) WHERE a.part_no < b.part_no GROUP BY 1, 2 HAVING baskets >= 5
UNION ALL
SELECT a.part_no, b.part_no, c.part_no, count(*), count(*) / any_value(a.all_baskets * a.share * b.share * c.share)
FROM members a JOIN members b USING (estimate_no) JOIN members c USING (estimate_no)
WHERE a.part_no < b.part_no AND b.part_no < c.part_no GROUP BY 1, 2, 3 HAVING count(*) >= 5
"""

QUOTATION_CONVERSION_SQL = f"""
WITH spelled AS (
  SELECT line_id, list(CAST(changed_at AS DATE) ORDER BY changed_at, change_id) AS days,
         string_agg(CASE WHEN {IS_OPEN_SQL} THEN 'o' WHEN {IS_FIRM_SQL} THEN 'f' ELSE 'c' END, '' ORDER BY changed_at, change_id) AS s
  FROM order_status_history GROUP BY line_id),
quoted AS (
  SELECT line_id, days[strpos(s, 'o')] AS quoted_on, length(regexp_extract(s, '^[fc]*o+')) + 1 AS decision,
         days[decision] AS decided_on, substr(s, decision) AS sequel
  FROM spelled WHERE contains(s, 'o'))
SELECT contractor, CAST(date_trunc('month', quoted_on) AS DATE) AS quote_month, count(*) AS quoted_lines,
       count(*) FILTER (WHERE sequel LIKE 'f%') AS won_lines, count(*) FILTER (WHERE sequel LIKE 'c%') AS lost_lines,
       count(*) FILTER (WHERE sequel = '') AS undecided_lines,
       count(*) FILTER (WHERE sequel LIKE 'f%c%') AS won_then_cancelled,
       won_lines / nullif(won_lines + lost_lines, 0) AS win_share,
       avg(decided_on - quoted_on) FILTER (WHERE sequel LIKE 'f%') AS mean_days_to_win
FROM quoted JOIN order_info USING (line_id) GROUP BY contractor, quote_month
"""
