"""DuckDB reference SQL for testing the intermittent demand rate, the only model result with a closed form."""

from __future__ import annotations

from stocktide.functions.sql import IS_FIRM_SQL

INTERMITTENT_DEMAND_RATE_SQL = f"""
WITH monthly AS (
  SELECT part_no, date_diff('month', DATE '2023-02-01', order_date) AS month_no, sum(quantity) AS units
  FROM order_info SEMI JOIN product_info USING (part_no)
  WHERE {IS_FIRM_SQL} AND quantity > 0 AND order_date BETWEEN DATE '2023-03-01' AND DATE '2025-02-28' GROUP BY ALL),
weighted AS (
  SELECT *, month_no - lag(month_no, 1, 0) OVER in_time AS gap,
         pow(0.9, count(*) OVER (PARTITION BY part_no) - row_number() OVER in_time)
           * CASE WHEN row_number() OVER in_time = 1 THEN 1 ELSE 0.1 END AS weight
  FROM monthly WINDOW in_time AS (PARTITION BY part_no ORDER BY month_no))
SELECT part_no, CAST(count(*) AS INT) AS demand_months, sum(weight * units) AS smoothed_size,
       sum(weight * gap) AS smoothed_gap, smoothed_size / smoothed_gap AS monthly_rate
FROM weighted GROUP BY part_no
"""
