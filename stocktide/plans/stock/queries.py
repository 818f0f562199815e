"""Entry points for stock jobs that read their tables from a data directory.

``**rules`` are forwarded to :class:`StockPlan`: the business date ``as_of``, the horizon length in
``days`` and the order ``statuses``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.horizon import DEFAULT_BUSINESS_DATE, add_months, closed_months
from stocktide.operators.validation import get_valid_rows
from stocktide.plans.stock import (
    allocation,
    hindsight,
    inbound,
    movements,
    parts,
    policy,
    rework,
    shortages,
)
from stocktide.plans.stock.projection import (
    StockPlan,
    compare_projections,
    project_inventory,
)
from stocktide.sources.tables import (
    ALIASES,
    ETA_HISTORY,
    EXCLUSIONS,
    STATUS_HISTORY,
    STOCK_COUNTS,
    read_sheet,
    read_table,
    read_tables,
)
from stocktide.specs import ORDERS, PRODUCTS, SHIPMENTS

DEFAULT_WATCH_LIST = (
    "QRM-2400-H",
    "QRM-2410-H",
    "NKB-0300-E",
    "JFN-0420-F",
    "VCB-0700-A",
)


def inventory_projection(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Project each merged part's closing stock for every day of the horizon."""
    return project_inventory(StockPlan.from_folder(spark, data_dir, **rules))


def projection_change(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Report how loading the newer sheets would change each part's projected stock."""
    current_plan = StockPlan.from_folder(spark, data_dir, **rules)
    orders, shipments, products = (
        get_valid_rows(read_sheet(spark, data_dir, spec), spec)
        for spec in (ORDERS, SHIPMENTS, PRODUCTS)
    )
    return compare_projections(
        current_plan,
        replace(current_plan, orders=orders, shipments=shipments, products=products),
    )


def shortage_episodes(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Return each run of consecutive shortage days per part."""
    return shortages.shortage_episodes(StockPlan.from_folder(spark, data_dir, **rules))


def available_to_promise(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Compute the available-to-promise quantity per part and day."""
    return shortages.available_to_promise(
        StockPlan.from_folder(spark, data_dir, **rules)
    )


def replenishment_plan(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Return the purchases needed to cover all shortages, with their order dates."""
    return shortages.replenishment_plan(StockPlan.from_folder(spark, data_dir, **rules))


def quotation_exposure(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Return the parts that would run short if open quotations became firm orders."""
    return shortages.quotation_exposure(StockPlan.from_folder(spark, data_dir, **rules))


def expedite_candidates(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Return the shipment to expedite for each part with a projected shortage."""
    return shortages.expedite_candidates(
        StockPlan.from_folder(spark, data_dir, **rules)
    )


def deferrable_shipments(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Return upcoming shipments that could be deferred or canceled."""
    return inbound.deferrable_shipments(StockPlan.from_folder(spark, data_dir, **rules))


def stock_cover(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Compute how long current stock will last and identify idle stock."""
    return shortages.stock_cover(StockPlan.from_folder(spark, data_dir, **rules))


def order_cover_dates(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Return the date on which stock will cover each firm order line."""
    return allocation.order_cover_dates(StockPlan.from_folder(spark, data_dir, **rules))


def estimate_ready_dates(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Return the date each estimate can ship in full, along with its bottleneck part."""
    return allocation.estimate_ready_dates(
        StockPlan.from_folder(spark, data_dir, **rules)
    )


def supply_pegging(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Peg each firm order line to the stock or shipments that supply it."""
    return allocation.supply_pegging(StockPlan.from_folder(spark, data_dir, **rules))


def whole_line_allocation(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Allocate stock to order lines without allowing partial fulfillment."""
    return allocation.whole_line_allocation(
        StockPlan.from_folder(spark, data_dir, **rules)
    )


def daily_movements(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Sum inbound and outbound units by master part and day."""
    return movements.daily_movements(StockPlan.from_folder(spark, data_dir, **rules))


def pivot_movements(
    spark: SparkSession,
    data_dir: str,
    watch_list: Sequence[str] = DEFAULT_WATCH_LIST,
    **rules,
) -> DataFrame:
    """Pivot daily movements to one column per watched part."""
    return movements.pivot_movements(
        StockPlan.from_folder(spark, data_dir, **rules), watch_list
    )


def movement_reconciliation(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Summarize the order lines and shipments included in the projection, and why the rest are dropped."""
    return movements.reconcile_movements(
        StockPlan.from_folder(spark, data_dir, **rules)
    )


def supply_demand_rollup(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Roll up supply and demand by category, part and month, with subtotals."""
    return movements.supply_demand_rollup(
        StockPlan.from_folder(spark, data_dir, **rules)
    )


def month_end_stock_value(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Value projected month-end stock at list price, by category."""
    return policy.month_end_stock_value(StockPlan.from_folder(spark, data_dir, **rules))


def abc_classes(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Rank parts by annual demand value and assign ABC classes."""
    return policy.abc_classes(StockPlan.from_folder(spark, data_dir, **rules))


def safety_stock_levels(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Compute each part's safety stock and reorder point."""
    return policy.safety_stock_levels(StockPlan.from_folder(spark, data_dir, **rules))


def goods_in_transit(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Return the quantity in transit from factories per part and day."""
    plan = StockPlan.from_folder(spark, data_dir, **rules)
    return inbound.goods_in_transit(plan.shipments, plan.horizon)


def arrival_slippage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ETA slippage by shipping method and month."""
    return inbound.arrival_slippage(read_table(spark, data_dir, SHIPMENTS.name))


def factory_scorecard(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Compute volume, on-time rate and lead times by factory and quarter."""
    return inbound.factory_scorecard(read_table(spark, data_dir, SHIPMENTS.name), as_of)


def opening_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the part list, opening stock and model labels from the raw product sheet."""
    return parts.opening_stock(read_sheet(spark, data_dir, PRODUCTS))


def stocked_part_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count master parts with positive, zero and negative opening stock."""
    return parts.count_stocked_parts(read_table(spark, data_dir, PRODUCTS.name))


def merged_stock_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each master part's reporting part number and the opening stock it contributes."""
    return parts.stock_sources(
        *read_tables(spark, data_dir, PRODUCTS.name, ALIASES, EXCLUSIONS)
    )


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each variant to its final main part and detect cycles in the alias rules."""
    return rework.resolve_alias_chains(read_table(spark, data_dir, ALIASES))


def rework_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parts with interchangeable stock into families."""
    return rework.rework_families(*read_tables(spark, data_dir, ALIASES, PRODUCTS.name))


def rework_allocation(spark: SparkSession, data_dir: str, **rules) -> DataFrame:
    """Allocate rework to cover as much of the projected shortage as possible."""
    return rework.rework_allocation(StockPlan.from_folder(spark, data_dir, **rules))


def stock_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile consecutive stock counts with movements to find unexplained gains and losses."""
    return hindsight.reconcile_counts(
        *read_tables(spark, data_dir, STOCK_COUNTS, ORDERS.name, SHIPMENTS.name)
    )


def projection_backtest(
    spark: SparkSession, data_dir: str, months: int = 24, **rules
) -> DataFrame:
    """Backtest projections against later stock counts, using month ends before the product master's stock date."""
    plan = StockPlan.from_folder(spark, data_dir, **rules)
    history_tables = read_tables(
        spark, data_dir, STATUS_HISTORY, ETA_HISTORY, STOCK_COUNTS
    )
    return hindsight.backtest_projection(
        plan, *history_tables, closed_months(add_months(plan.as_of, -1), months)
    )
