"""Tests that run jobs on small tables and check against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from stocktide.operators.reshape import format_values
from stocktide.plans.orders.queries import quotation_conversion
from stocktide.plans.steps.queries import densify_movements
from stocktide.plans.stock import queries
from stocktide.sources.tables import create_literal_df
from tests.awkward import write_tables
from tests.compare import assert_same_rows, collect_rows
from tests.plans import get_shuffle_columns

PRODUCT_MASTER = {
    "product_info": [{"part_no": "A", "month_end_stock": 7, "src_row": 1}]
}
FIRST_DAY = date(2025, 3, 1)
DUE = date(2025, 4, 1)


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def test_estimate_with_unplanned_line_has_no_ready_date(spark, tmp_path):
    order_lines = table(
        "line_id estimate_no part_no quantity estimated_ship_date actual_ship_date status",
        (1, "ready", "A", 1, DUE, None, None),
        (2, "ready", "gone", 1, None, date(2025, 1, 9), None),
        (3, "ready", "gone", 1, DUE, None, "cancel"),
        (4, "unknown part", "A", 1, DUE, None, None),
        (5, "unknown part", "gone", 1, DUE, None, None),
        (6, "off the calendar", "A", 1, date(2025, 2, 28), None, None),
        (7, "off the calendar", "A", 1, None, None, None),
        (8, "short", "A", 6, DUE, None, None),
    )
    data_dir = write_tables(tmp_path, PRODUCT_MASTER | {"order_info": order_lines})
    assert sorted(collect_rows(queries.estimate_ready_dates(spark, data_dir))) == [
        ("off the calendar", 0, 0, 2, None, None, None),
        ("ready", 1, 0, 0, DUE, FIRST_DAY, "A"),
        ("short", 1, 1, 0, DUE, None, "A"),
        ("unknown part", 1, 0, 1, DUE, None, "A"),
    ]


def test_scorecard_excludes_shipments_with_undelivered_status(spark, tmp_path):
    shipments = table(
        "shipment_key po_no qty original_eta eta status",
        ("1", "F-1", 5, FIRST_DAY, FIRST_DAY, "arrived"),
        ("2", "F-2", 6, FIRST_DAY, date(2025, 3, 2), None),
        *(
            (status, "F-3", 99, FIRST_DAY, FIRST_DAY, status)
            for status in ("cancel", "Hold ", "in transit", "open")
        ),
    )
    scorecard = queries.factory_scorecard(
        spark, write_tables(tmp_path, {"factory_shipment": shipments})
    )
    assert collect_rows(scorecard) == [("F", date(2025, 1, 1), 2, 11, 0.5, None, None)]


def test_movements_exclude_opening_stock(spark, tmp_path):
    tables = {
        "product_info": table(
            "part_no month_end_stock src_row", ("idle", 7, 1), ("busy", 7, 2)
        ),
        "factory_shipment": table(
            "shipment_key part_no eta qty", ("1", "busy", DUE, 5)
        ),
        "order_info": table(
            "line_id part_no estimated_ship_date quantity", (1, "busy", DUE, 2)
        ),
    }
    daily_movements = collect_rows(
        densify_movements(spark, write_tables(tmp_path, tables))
    )
    assert len(daily_movements) == 2 * 181
    assert [row for row in daily_movements if row[2:] != (0, 0)] == [
        ("busy", DUE, 5, 2)
    ]


def test_numeric_types_are_formatted_as_integers_with_thousands_separators(spark):
    rows = [
        (1234567, Decimal("1234566.50"), 12345678.0, -2.5),
        (0, Decimal("-0.40"), -0.4, None),
    ]
    df = create_literal_df(
        spark, rows, "whole long, money decimal(15,2), large double, small float"
    )
    assert collect_rows(format_values(df)) == [
        ("1,234,567", "1,234,567", "12,345,678", "-3"),
        ("0", "0", "0", ""),
    ]


def test_stock_counts_are_reconciled_and_backtest_uses_point_in_time_data(
    spark, tmp_path
):
    october = date(2024, 10, 31)
    december = date(2024, 12, 31)
    tables = PRODUCT_MASTER | {
        "stock_counts": table(
            "count_id part_no month_end counted_qty",
            (1, "A", october, 99),
            (2, "A", october, 10),
            (3, "A", october, None),
            (4, "A", december, 8),
        ),
        "factory_shipment": table(
            "shipment_key part_no eta qty", ("late", "A", date(2025, 1, 9), 5)
        ),
        "eta_history": table(
            "revision_id shipment_key eta revised_at",
            (1, "late", december, datetime(2024, 10, 31, 23)),
            (2, "late", date(2025, 1, 9), datetime(2024, 11, 1)),
        ),
        "order_info": table(
            "line_id part_no quantity estimated_ship_date status",
            (1, "A", 3, date(2024, 11, 5), "cancel"),
            (2, "A", 1, december, None),
        ),
        "order_status_history": table(
            "change_id line_id status changed_at", (1, 1, None, datetime(2024, 9, 2))
        ),
    }
    data_dir = write_tables(tmp_path, tables)
    assert collect_rows(queries.stock_count_reconciliation(spark, data_dir)) == [
        ("A", december, 8, october, 10, 0, 1, -1)
    ]
    assert sorted(
        row[2:]
        for row in collect_rows(queries.projection_backtest(spark, data_dir))
        if row[1] == october
    ) == [
        (date(2024, 11, 30), 7, None, None),
        (december, 12, 8, 4),
        (date(2025, 1, 31), 12, None, None),
    ]


def test_backtest_merges_part_aliases_with_nulls_and_duplicates(wide_spark, tmp_path):
    november = date(2024, 11, 30)
    december = date(2024, 12, 31)
    january = date(2025, 1, 31)
    created_at = datetime(2020, 1, 1)
    withdrawn_at = datetime(2024, 12, 1)
    # Synthetic edge cases: null keys and dates, duplicate rows, and a stock count between month ends.
    tables = {
        "product_info": table(
            "part_no", ("A",), ("A",), ("A(free)",), ("idle",), (None,)
        ),
        "product_aliases": table("variant_no main_no", ("A(free)", "A")),
        "stock_counts": table(
            "count_id part_no month_end counted_qty",
            (1, "A", november, 1000),
            (1, "A", november, 1000),
            (2, "A(free)", november, 2000),
            (3, "A(free)", january, 0),
            (4, "A", date(2024, 12, 30), 7),
            (5, "A", None, 7),
            (6, None, december, 7),
        ),
        "order_info": table(
            "line_id part_no quantity estimated_ship_date actual_ship_date",
            (1, "A", 1, january, None),
            (1, "A", 1, january, None),
            (2, "A(free)", 10, january, december),
            (3, "A", 7, None, None),
            (4, "A", None, december, None),
            (5, "A", 7, december, None),
            (None, "A", 7, december, None),
        ),
        "order_status_history": table(
            "change_id line_id status changed_at",
            *(
                (line_id, line_id, None, created_at)
                for line_id in (1, 2, 2, 3, 4, None)
            ),
            (5, 5, None, None),
        ),
        "factory_shipment": table(
            "shipment_key part_no eta qty", ("withdrawn", "A", None, 100)
        ),
        "eta_history": table(
            "revision_id shipment_key eta revised_at",
            (1, "withdrawn", january, created_at),
            (2, "withdrawn", None, withdrawn_at),
        ),
    }
    expected = [
        ("A", november, december, 3000, None, None),
        ("A", november, january, 3088, 0, 3088),
        ("A", december, january, -2, 0, -2),
    ]
    expected += [
        ("idle", as_of, month_end, 0, None, None)
        for _, as_of, month_end, *_ in expected
    ]
    assert_same_rows(
        collect_rows(
            queries.projection_backtest(wide_spark, write_tables(tmp_path, tables), 3)
        ),
        expected,
    )


@pytest.mark.parametrize(
    "rules", [{"months": 1}, {"days": 27}], ids=["one month", "short horizon"]
)
def test_backtest_is_empty_when_no_month_end_is_in_range(spark, tmp_path, rules):
    assert (
        queries.projection_backtest(
            spark, write_tables(tmp_path, PRODUCT_MASTER), **rules
        ).collect()
        == []
    )


def test_backtest_shuffles_entries_only_for_aggregation_and_grouping(
    wide_spark, awkward_dir
):
    shuffles = get_shuffle_columns(queries.projection_backtest(wide_spark, awkward_dir))
    assert (
        len(
            [
                cols
                for cols in shuffles
                if {"part_no", "due"} <= set(cols) and "line_id" not in cols
            ]
        )
        == 2
    )


def test_quotation_outcome_uses_first_subsequent_status(spark, tmp_path):
    status_histories = [
        ["cancel", "quotation", "confirming", None, "cancel"],
        ["quotation", "cancel", "ordered"],
        ["ordered", "confirming"],
        ["ordered"],
    ]
    status_changes = [
        (10 * line_id + day, line_id, status, datetime(2025, 3, day))
        for line_id, history in enumerate(status_histories)
        for day, status in enumerate(history, 1)
    ]
    tables = {
        "order_info": [
            {"line_id": line_id} for line_id in range(len(status_histories))
        ],
        "order_status_history": table(
            "change_id line_id status changed_at", *status_changes
        ),
    }
    conversion = quotation_conversion(spark, write_tables(tmp_path, tables))
    assert collect_rows(conversion) == [(None, FIRST_DAY, 3, 1, 1, 1, 1, 0.5, 2.0)]
