"""Entry points that run each model on a directory of tables and return its predictions.

Training periods are counted back from the month of ``as_of``. Models and metrics are saved to the
store at ``target``; if it is omitted, a new store is created in the session's shared directory.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.horizon import DEFAULT_BUSINESS_DATE, closed_months
from stocktide.plans.learning import demand
from stocktide.plans.learning.arrivals import train_arrival_delay_model
from stocktide.plans.learning.categories import train_category_classifier
from stocktide.plans.learning.order_risks import (
    cancellation_cases,
    lateness_cases,
    train_risk_model,
)
from stocktide.plans.learning.registry import publish_model
from stocktide.plans.learning.shortage_risk import compute_shortage_risk
from stocktide.plans.stock.projection import StockPlan
from stocktide.sources.store import TableStore
from stocktide.sources.tables import read_table, read_tables
from stocktide.specs import ORDERS, PRODUCTS, SHIPMENTS

HELD_OUT_SHIPMENT_MONTHS = 3
HELD_OUT_ORDER_MONTHS = 5


def _monthly_demand(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return demand.monthly_demand(
        *read_tables(spark, data_dir, ORDERS.name, PRODUCTS.name), as_of
    )


def arrival_delay_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Predict the arrival delay of recent and upcoming shipments."""
    tables = read_tables(spark, data_dir, SHIPMENTS.name, PRODUCTS.name)
    result = train_arrival_delay_model(
        *tables, closed_months(as_of, HELD_OUT_SHIPMENT_MONTHS).start
    )
    return publish_model(TableStore(spark, target), "arrival_delay", result)


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Predict the cancellation probability of each recent order line or open quotation."""
    tables = read_tables(spark, data_dir, ORDERS.name, PRODUCTS.name)
    result = train_risk_model(
        cancellation_cases, *tables, closed_months(as_of, HELD_OUT_ORDER_MONTHS).start
    )
    return publish_model(TableStore(spark, target), "cancellation_risk", result)


def late_delivery_risk(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Predict the probability that each recent firm order line misses its requested delivery date."""
    tables = read_tables(spark, data_dir, ORDERS.name, PRODUCTS.name)
    result = train_risk_model(
        lateness_cases, *tables, closed_months(as_of, HELD_OUT_ORDER_MONTHS).start
    )
    return publish_model(TableStore(spark, target), "late_delivery_risk", result)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Return forecast and actual demand per part for the last three closed months."""
    result = demand.train_demand_forecast_model(
        _monthly_demand(spark, data_dir, as_of), as_of
    )
    predictions = publish_model(TableStore(spark, target), "demand_forecast", result)
    return predictions.select(
        "part_no", "month_start", "actual_units", "forecast_units"
    )


def intermittent_demand_rate(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Return each part's smoothed monthly demand rate."""
    return demand.intermittent_demand_rate(_monthly_demand(spark, data_dir, as_of))


def demand_segments(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = DEFAULT_BUSINESS_DATE,
) -> DataFrame:
    """Assign each part to a demand segment, and save the mean profiles as ``demand_segment_profiles``."""
    result, centroids_df = demand.train_demand_segment_model(
        _monthly_demand(spark, data_dir, as_of)
    )
    return publish_model(
        TableStore(spark, target),
        "demand_segments",
        result,
        demand_segment_profiles=centroids_df,
    )


def category_suggestions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Suggest a category for uncategorised and held-out products."""
    result = train_category_classifier(read_table(spark, data_dir, PRODUCTS.name))
    return publish_model(TableStore(spark, target), "category_suggestions", result)


def shortage_risk_forecast(
    spark: SparkSession, data_dir: str, **plan_options
) -> DataFrame:
    """Estimate each part's weekly shortage probability. ``plan_options`` configure the :class:`StockPlan`."""
    return compute_shortage_risk(StockPlan.from_folder(spark, data_dir, **plan_options))
