"""Test sketch-based estimates against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from stocktide.functions.sql import IS_FIRM_SQL
from stocktide.operators.reshape import union_by_name
from stocktide.plans.orders import queries
from stocktide.plans.orders.sketches import busiest_parts, station_reach
from tests.compare import collect_rows, run_sql


def assert_reach_estimates_close(estimates_df, data_dir: str, since: str) -> None:
    expected = run_sql(
        data_dir,
        f"""SELECT part_no, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter,
                   count(*), count(DISTINCT station_name)
            FROM order_info
            WHERE {IS_FIRM_SQL} AND part_no IS NOT NULL AND station_name IS NOT NULL AND order_date >= '{since}'
            GROUP BY ROLLUP (part_no, quarter)""",
    )
    actual = {
        (part, quarter): metrics
        for part, quarter, *metrics in collect_rows(estimates_df)
    }
    assert len(actual) == len(expected)
    for part, quarter, line_count, station_count in expected:
        actual_line_count, approx_station_count = actual[part, quarter]
        assert actual_line_count == line_count and abs(
            approx_station_count - station_count
        ) <= max(0.05 * station_count, 2)


def test_station_reach_and_saved_sketch_rollups_are_within_tolerance(case, store):
    assert_reach_estimates_close(
        queries.approx_station_reach(*case, store.root), case[1], since="1900-01-01"
    )
    recent_sketches_df = store.read("station_sketches").filter(
        "quarter_start >= '2024-07-01'"
    )
    assert_reach_estimates_close(
        station_reach(recent_sketches_df), case[1], since="2024-07-01"
    )


def test_lead_time_quantiles_are_within_rank_tolerance(case):
    expected = run_sql(
        case[1],
        f"""SELECT part_no, lead_days, list_sort(list(delivery_date - order_date))
            FROM order_info JOIN product_info USING (part_no)
            WHERE {IS_FIRM_SQL} AND delivery_date >= order_date GROUP BY ALL""",
    )
    actual = {
        part: metrics
        for part, *metrics in collect_rows(queries.approx_lead_time_quantiles(*case))
    }
    assert len(actual) == len(expected)
    for part, lead_days, lead_times in expected:
        assert actual[part][:2] == [len(lead_times), lead_days]
        rank_tolerance = 0.01 * len(lead_times) + 1
        for quantile, value in zip((0.5, 0.9, 0.99), actual[part][2:], strict=True):
            assert value in lead_times
            assert (
                bisect_left(lead_times, value) + 1 - rank_tolerance
                <= quantile * len(lead_times)
                <= bisect_right(lead_times, value) + rank_tolerance
            )


def test_busiest_parts_when_cardinality_exceeds_sketch_capacity(spark):
    line_counts = {"hot": 60_000, "just in": 1000, "borderline": 900, "just out": 799}
    frequent_dfs = [
        spark.range(count).selectExpr(f"'{part}' AS part_no")
        for part, count in line_counts.items()
    ]
    rare_df = spark.range(200_000 - sum(line_counts.values())).selectExpr(
        "string(id) AS part_no"
    )
    approx_counts = {
        part: count
        for part, count, _ in collect_rows(
            busiest_parts(union_by_name([*frequent_dfs, rare_df]).repartition(4))
        )
    }
    assert (
        {"hot", "just in"} <= approx_counts.keys() <= {"hot", "just in", "borderline"}
    )
    assert all(
        0 <= count - line_counts[part] <= 200 for part, count in approx_counts.items()
    )


def test_busiest_parts_match_exact_counts(case):
    line_counts = dict(
        run_sql(
            case[1],
            "SELECT part_no, count(*) FROM order_info WHERE part_no IS NOT NULL GROUP BY ALL",
        )
    )
    total_lines = sum(line_counts.values())
    expected = sorted(
        (part, count, total_lines)
        for part, count in line_counts.items()
        if count * 200 >= total_lines
    )
    assert sorted(collect_rows(queries.approx_busiest_parts(*case))) == expected
