"""Test inventory projection rules against a hand-calculated example and check the physical plan."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.functions.order_lines import OrderStatuses
from stocktide.horizon import Period, add_months, closed_months, planning_horizon
from stocktide.plans.stock.movements import pivot_movements
from stocktide.plans.stock.parts import build_alias_rules, report_order
from stocktide.plans.stock.projection import StockPlan, project_inventory
from stocktide.sources.tables import create_literal_df
from tests.compare import collect_rows


def march(day: int) -> date:
    return date(2025, 3, day)


@pytest.fixture(scope="module")
def plan(spark) -> StockPlan:
    products = [
        (1, "A", 10, "M-A"),
        (2, "A(free)", 2, "M-AF"),
        (4, "B", None, "M-B"),
        (3, "C(free)", 5, "M-C"),
        (5, "FEE", 99, ""),
    ]
    shipments = [
        ("A", date(2025, 2, 28), 100, "open"),
        ("A", march(1), 5, "open"),
        ("A", None, 9, "open"),
        ("B", march(31), 4, "cancel"),
        ("B", date(2025, 8, 28), 1, "open"),
        ("B", date(2025, 8, 29), 50, "open"),
        ("B(free)", march(2), 30, "open"),
        ("Z", march(2), 7, "open"),
    ]
    orders = [
        ("A", march(2), march(10), 3, "ordered"),
        ("A(free)", None, march(3), 4, None),
        ("B", None, march(2), 6, "Cancel"),
        ("A", march(2), None, 50, "cancel"),
        ("A", date(2025, 2, 27), march(5), 8, "ordered"),
        ("A", None, None, 1, "ordered"),
    ]
    return StockPlan(
        create_literal_df(
            spark,
            orders,
            "part_no string, actual_ship_date date, estimated_ship_date date, quantity int, status string",
        ),
        create_literal_df(
            spark, shipments, "part_no string, eta date, qty int, status string"
        ),
        create_literal_df(
            spark,
            products,
            "src_row long, part_no string, month_end_stock int, model string",
        ),
        build_alias_rules(spark, {"A(free)": "A", "B(free)": "B", "C(free)": "C"}, {}),
        create_literal_df(spark, [["FEE"]], "part_no string"),
        as_of=march(15),
    )


def balances_on(plan: StockPlan, *days: date) -> dict[tuple, list[int]]:
    balances = {
        (row.part_no, row.model, row.day): row.balance
        for row in project_inventory(plan).collect()
    }
    return {
        (part, model): [balances[part, model, day] for day in days]
        for part, model, _ in balances
    }


def test_projection_matches_hand_calculated_balances(plan):
    assert balances_on(
        plan, march(1), march(2), march(3), march(31), date(2025, 8, 28)
    ) == {
        ("A", "M-A"): [17, 14, 10, 10, 10],
        ("B", "M-B"): [0, -6, -6, -2, -1],
        ("C", None): [5, 5, 5, 5, 5],
    }
    projection = project_inventory(plan).collect()
    assert len(projection) == 3 * 181
    assert min(
        (row.day, row.part_no)
        for row in projection
        if row.is_short and row.is_month_end
    ) == (march(31), "B")


def test_variant_reintroduces_excluded_main_part(spark, plan):
    plan_excluding_a = replace(
        plan, exclusions=create_literal_df(spark, [["A"], ["A"]], "part_no string")
    )
    assert balances_on(plan_excluding_a, march(1), march(3))["A", "M-A"] == [2, -2]


def test_as_of_date_horizon_and_statuses_are_configurable(plan):
    february_plan = replace(
        plan,
        as_of=date(2025, 2, 10),
        days=29,
        statuses=OrderStatuses(open=(), cancelled=()),
    )
    assert project_inventory(february_plan).count() == 3 * 30
    assert balances_on(february_plan, date(2025, 2, 27), march(2))["A", "M-A"] == [
        4,
        56,
    ]


MOVEMENTS = st.lists(
    st.tuples(
        st.sampled_from(["A", "A(free)", "B", "C(free)"]),
        st.dates(date(2025, 2, 25), date(2025, 9, 2)),
        st.integers(-(2**31), 2**31 - 1),
    ),
    max_size=20,
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(inbound=MOVEMENTS, outbound=MOVEMENTS)
def test_merging_variants_preserves_daily_totals(spark, plan, inbound, outbound):
    generated_plan = replace(
        plan,
        shipments=create_literal_df(
            spark, [(*movement, None) for movement in inbound], plan.shipments.schema
        ),
        orders=create_literal_df(
            spark,
            [(part, day, None, units, None) for part, day, units in outbound],
            plan.orders.schema,
        ),
    )

    def sum_units_through(movements: list[tuple], end_date: date) -> int:
        return sum(units for _, day, units in movements if march(1) <= day <= end_date)

    expected = {
        day: 17 + sum_units_through(inbound, day) - sum_units_through(outbound, day)
        for day in plan.horizon.days()
    }
    assert (
        dict(
            collect_rows(
                project_inventory(generated_plan).groupBy("day").sum("balance")
            )
        )
        == expected
    )


def test_report_order_keeps_renamed_part_position_and_appends_new_part(spark, plan):
    def get_ordered_parts(aliases_df) -> list[str]:
        return [
            part
            for part, *_ in collect_rows(
                report_order(plan.products, aliases_df, plan.exclusions).orderBy(
                    "report_row"
                )
            )
        ]

    assert get_ordered_parts(plan.aliases) == ["A", "C", "B"]
    assert get_ordered_parts(
        build_alias_rules(spark, {}, {"C": ["C(free)"], "A": ["A(free)"]})
    ) == ["A", "B", "C"]


def test_conflicting_alias_rules_and_pivot_columns_are_rejected(spark, plan):
    with pytest.raises(ValueError, match="more than one rule"):
        build_alias_rules(spark, {"X": "A"}, {"B": ["X"]})
    with pytest.raises(ValueError, match="clashing"):
        pivot_movements(plan, ["A-1", "a/1"])


def test_period_boundaries():
    assert planning_horizon(march(15)) == Period(march(1), date(2025, 8, 28))
    assert closed_months(date(2024, 3, 31), 12) == Period(
        date(2023, 3, 1), date(2024, 2, 29)
    )
    assert add_months(date(2025, 8, 31), -6) == date(2025, 2, 28)
    with pytest.raises(ValueError):
        planning_horizon(march(15), days=-1)


def test_plan_prunes_columns_pushes_down_filters_and_avoids_shuffle_after_explode(
    wide_spark, sample_dir, capsys
):
    project_inventory(StockPlan.from_folder(wide_spark, sample_dir)).explain(
        "formatted"
    )
    plan_text = capsys.readouterr().out
    assert not re.search("Python|Arrow|Cartesian|Broadcast|SinglePartition", plan_text)
    assert (
        "struct<status:string,actual_ship_date:date,estimated_ship_date:date,part_no:string,quantity:int>"
        in plan_text
    )
    assert (
        "GreaterThanOrEqual(estimated_ship_date,2025-03-01)" in plan_text
        and "LessThanOrEqual(eta,2025-08-28)" in plan_text
    )
    assert plan_text.index("Generate") < plan_text.index("Exchange")
