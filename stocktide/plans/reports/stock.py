"""Stock projection reports: run snapshots, formatted text, and the part-by-day matrix."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    flatten,
    max_by,
    sort_array,
    struct,
)

from stocktide.functions.display import (
    blank_if_null,
    format_date,
    emphasis,
    format_number,
)
from stocktide.operators.reshape import column_widths
from stocktide.plans.stock.parts import join_master_attributes, report_order
from stocktide.plans.stock.projection import (
    StockPlan,
    project_inventory,
    step_duration_days,
)
from stocktide.sources.reports import read_reports, run_stamp, write_report
from stocktide.sources.store import TableStore
from stocktide.sources.workbook_export import SheetLayout, publish_workbooks
from stocktide.sources.xlsx_writer import Style

PROJECTION_REPORT = "stock_projection"
FORMATTED_REPORT = "stock_report"
MATRIX_REPORT = "stock_matrix"
# With one column per day, this is close to a million cells per workbook.
PARTS_PER_WORKBOOK = 5000


def save_projection(
    plan: StockPlan, reports: TableStore, run_time: datetime
) -> DataFrame:
    """Project stock from the first day of the run's month and save the balances alongside earlier runs."""
    return write_report(
        project_inventory(replace(plan, as_of=run_time.date())),
        reports,
        PROJECTION_REPORT,
        run_time,
    )


def summarize_saved_projections(reports: TableStore) -> DataFrame:
    """Return the first day, day count, lowest balance and closing balance per saved run and part."""
    return (
        read_reports(reports, PROJECTION_REPORT)
        .groupBy("run_stamp", "part_no")
        .agg(
            F.min("day").alias("first_day"),
            count("*").alias("day_count"),
            F.min("balance").alias("lowest_balance"),
            max_by("balance", "day").alias("closing_balance"),
        )
    )


def format_projection(projection: DataFrame) -> DataFrame:
    """Format daily balances for display, with an ``emphasis`` label in place of red or bold styling."""
    return projection.select(
        "part_no",
        format_date("day").alias("day_text"),
        blank_if_null("model").alias("model_text"),
        format_number("balance").alias("balance_text"),
        emphasis(col("is_short"), col("is_month_end")).alias("emphasis"),
    )


def publish_formatted_report(
    plan: StockPlan, reports: TableStore, run_time: datetime
) -> DataFrame:
    """Write the formatted balances as UTF-8 CSV under the run timestamp and return the written rows."""
    return write_report(
        format_projection(project_inventory(plan)),
        reports,
        FORMATTED_REPORT,
        run_time,
        "csv",
    )


def stock_matrix(plan: StockPlan) -> DataFrame:
    """Return one row per merged part, with its ``report_row``, model and one balance column per day.

    Each part's balance steps are collected into an array and then split into columns, which is much
    cheaper than a pivot with one aggregate per day.
    """
    step_balances = struct(
        "day", array_repeat("balance", step_duration_days()).alias("balances")
    )
    sorted_steps = sort_array(collect_list(step_balances))
    daily_balances = (
        plan.steps()
        .groupBy("part_no")
        .agg(flatten(sorted_steps["balances"]).alias("days"))
    )
    return (
        join_master_attributes(daily_balances, plan.products, "model")
        .join(report_order(plan.products, plan.aliases, plan.exclusions), "part_no")
        .selectExpr(
            "report_row",
            "part_no",
            "model",
            *(
                f"days[{index}] AS `{day}`"
                for index, day in enumerate(plan.horizon.days())
            ),
        )
    )


def publish_stock_workbook(
    plan: StockPlan, reports: TableStore, run_time: datetime
) -> DataFrame:
    """Write the matrix as Parquet and workbooks under the run timestamp and return the written rows.

    Each sheet has part and model columns plus one column per date. Shortages are red, month ends
    are bold, the header row is frozen and columns are sized to fit their values.
    """
    matrix = write_report(stock_matrix(plan), reports, MATRIX_REPORT, run_time)
    month_ends = plan.horizon.month_ends()
    width_rows = column_widths(matrix.drop("report_row")).collect()
    layout = SheetLayout(
        name="stock",
        styles={
            str(day): Style.BOLD_BALANCE if day in month_ends else Style.BALANCE
            for day in plan.horizon.days()
        },
        widths=[row.width for row in width_rows],
        hidden=["report_row"],
        date_headers={str(day): day for day in plan.horizon.days()},
        rows_per_file=PARTS_PER_WORKBOOK,
    )
    publish_workbooks(
        matrix,
        reports,
        f"{MATRIX_REPORT}_workbooks/{run_stamp(run_time)}",
        layout,
        ["report_row"],
    )
    return matrix
