"""Entry points for order analytics jobs that run on a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.horizon import DEFAULT_BUSINESS_DATE
from stocktide.plans.orders import (
    billing,
    fulfilment,
    kits,
    quotations,
    sites,
    sketches,
)
from stocktide.sources.store import TableStore
from stocktide.sources.tables import STATUS_HISTORY, read_table, read_tables
from stocktide.specs import CUSTOMERS, ORDERS, PRODUCTS


def overdue_backlog(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_BUSINESS_DATE
) -> DataFrame:
    """Aggregate overdue firm order lines by contractor and age band."""
    return fulfilment.overdue_backlog(read_table(spark, data_dir, ORDERS.name), as_of)


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time delivery rate per contractor and month."""
    return fulfilment.delivery_performance(read_table(spark, data_dir, ORDERS.name))


def quotation_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quote-to-order conversion rate and time to convert per contractor and month."""
    return quotations.quotation_conversion(
        *read_tables(spark, data_dir, STATUS_HISTORY, ORDERS.name)
    )


def estimate_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts and shipping progress per estimate."""
    return billing.estimate_totals(read_table(spark, data_dir, ORDERS.name))


def monthly_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipped amounts per customer code and month."""
    return billing.monthly_billing(
        *read_tables(spark, data_dir, ORDERS.name, CUSTOMERS.name)
    )


def delivery_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order line to a delivery site."""
    return sites.delivery_site_clusters(read_table(spark, data_dir, ORDERS.name))


def frequent_kits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of parts that are frequently ordered together."""
    return kits.frequent_kits(read_table(spark, data_dir, ORDERS.name))


def approx_station_reach(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct stations per part, saving quarterly sketches as ``station_sketches`` in the ``target`` store."""
    quarterly_sketches = sketches.station_sketches(
        read_table(spark, data_dir, ORDERS.name)
    )
    return sketches.station_reach(
        TableStore(spark, target).publish("station_sketches", quarterly_sketches)
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail lead times per part."""
    return sketches.lead_time_quantiles(
        *read_tables(spark, data_dir, ORDERS.name, PRODUCTS.name)
    )


def approx_busiest_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently ordered parts by approximate order line count."""
    return sketches.busiest_parts(read_table(spark, data_dir, ORDERS.name))
