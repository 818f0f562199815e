"""Test allocations that cannot be expressed in SQL against brute-force implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest

from stocktide.operators import ordering
from stocktide.plans.stock import allocation, sql
from stocktide.plans.stock.queries import rework_allocation, whole_line_allocation
from tests.awkward import write_tables
from tests.brute_force import assert_feasible, max_flow
from tests.compare import assert_same_rows, collect_rows, run_sql


def reference_allocation(data_dir: str) -> list[tuple]:
    events_sql = f"""
        WITH {sql.ALLOCATION_CTES}
        SELECT line_id, part_no, ship_day, quantity FROM demand UNION ALL SELECT NULL, part_no, day, units FROM supply
        ORDER BY ship_day, line_id NULLS FIRST"""
    stock, lines = Counter(), []
    for line_id, part, day, units in run_sql(data_dir, events_sql):
        if line_id is None:
            stock[part] += units
        else:
            is_fulfilled = stock[part] >= units
            stock[part] -= units * is_fulfilled
            lines.append((line_id, part, day, units, is_fulfilled, stock[part]))
    return lines


def test_whole_line_allocation_matches_brute_force(case):
    assert_same_rows(
        collect_rows(whole_line_allocation(*case)), reference_allocation(case[1])
    )


def test_whole_line_allocation_with_one_part_spanning_many_blocks(wide_spark, tmp_path):
    rng = random.Random(4)
    days = [date(2025, 3, day) for day in range(1, 6)]
    tables = {
        "product_info": [{"part_no": "A", "month_end_stock": -40, "src_row": 1}],
        "factory_shipment": [
            {"shipment_key": str(day), "part_no": "A", "eta": day, "qty": 611}
            for day in days[1:]
        ],
        "order_info": [
            {
                "line_id": line_id,
                "part_no": "A",
                "actual_ship_date": rng.choice(days),
                "quantity": rng.choice([7, 10, 10, 90]),
            }
            for line_id in range(500)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    expected = reference_allocation(data_dir)
    assert 50 < sum(is_fulfilled for *_, is_fulfilled, _ in expected) < 450
    assert_same_rows(
        collect_rows(whole_line_allocation(wide_spark, data_dir)), expected
    )


@pytest.mark.parametrize(("blocks", "arriving"), [(12, 0), (48, 0), (48, 47)])
def test_unallocatable_stock_carries_over_all_blocks_without_extra_passes(
    spark, tmp_path, blocks, arriving
):
    days = [date(2025, 3, 1 + i // 16) for i in range(8 * blocks)]
    tables = {
        "product_info": [{"part_no": "A", "month_end_stock": 23, "src_row": 1}],
        "factory_shipment": [
            {"shipment_key": str(day), "part_no": "A", "eta": day, "qty": arriving}
            for day in set(days)
        ],
        "order_info": [
            {
                "line_id": line_id,
                "part_no": "A",
                "actual_ship_date": day,
                "quantity": 10,
            }
            for line_id, day in enumerate(days)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    walk_patch = patch.object(
        allocation, "_walk_stretches", wraps=allocation._walk_stretches
    )
    with patch.object(ordering, "BLOCK_BITS", 3), walk_patch as walk_spy:
        assert_same_rows(
            collect_rows(whole_line_allocation(spark, data_dir)),
            reference_allocation(data_dir),
        )
    assert walk_spy.call_count == 2


def test_rework_allocation_achieves_max_flow(case):
    data_dir = case[1]
    min_balances = dict(
        run_sql(
            data_dir,
            f"WITH {sql.PROJECTED} SELECT part_no, min(balance) FROM balances GROUP BY ALL",
        )
    )
    aliases = run_sql(data_dir, "SELECT variant_no, main_no FROM product_aliases")
    rework_pairs = {
        (main, variant.split("(")[0])
        for variant, main in aliases
        if "(" in variant and "rework" in variant
    }
    valid_pairs = sorted(
        pair for pair in rework_pairs if len(min_balances.keys() & pair) == 2
    )
    surplus, shortage = (
        {part: max(sign * balance, 0) for part, balance in min_balances.items()}
        for sign in (1, -1)
    )

    allocations = collect_rows(rework_allocation(*case))
    assert valid_pairs and sorted(row[:2] for row in allocations) == valid_pairs
    assert_feasible(allocations, surplus, shortage)
    assert sum(units for *_, units in allocations) == max_flow(
        valid_pairs, surplus, shortage
    )
