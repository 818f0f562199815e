"""Approximate aggregates over order lines, using fixed-size sketches that support map-side aggregation."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    percentile_approx,
    trunc,
    xxhash64,
)

from stocktide.functions.order_lines import STATUSES, OrderStatuses

# 2^14 registers keep the standard error of a distinct count under 1%.
SKETCH_PRECISION = 14
# Limits the quantile rank error to 0.1% of the row count.
QUANTILE_ACCURACY = 1000


def station_sketches(
    orders: DataFrame, statuses: OrderStatuses = STATUSES
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the stations on firm order lines, per part and calendar quarter."""
    return (
        orders.filter(statuses.is_firm())
        .dropna(subset=["part_no", "station_name", "order_date"])
        .groupBy("part_no", trunc("order_date", "quarter").alias("quarter_start"))
        # Hash station names first, because the sketch ignores empty strings.
        .agg(
            count("*").alias("order_lines"),
            hll_sketch_agg(xxhash64("station_name"), SKETCH_PRECISION).alias("sketch"),
        )
    )


def station_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations per part and quarter, per part, and overall, using only the sketches."""
    return sketches.rollup("part_no", "quarter_start").agg(
        F.sum("order_lines").alias("order_lines"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("stations"),
    )


def lead_time_quantiles(
    orders: DataFrame, products: DataFrame, statuses: OrderStatuses = STATUSES
) -> DataFrame:
    """Return approximate p50/p90/p99 order-to-delivery days and the standard lead time for each part in ``products``."""
    percentiles = (50, 90, 99)
    lead_time = datediff("delivery_date", "order_date")
    quantiles = percentile_approx(
        lead_time, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        orders.filter(statuses.is_firm() & (lead_time >= 0))
        .groupBy("part_no")
        .agg(count("*").alias("order_lines"), quantiles.alias("quantiles"))
        .join(products.select("part_no", "lead_days"), "part_no")
        .select(
            "part_no",
            "order_lines",
            "lead_days",
            *(
                col("quantiles")[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def busiest_parts(
    orders: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find parts on at least ``min_share`` of all lines (heavy hitters) in one pass with a frequent-items sketch.

    Counts are never underestimated, and are overestimated by at most ``max_error`` of all lines. There are
    therefore no false negatives, and any false positive is within ``max_error`` of the threshold.
    """
    # With n counters, the sketch's error is less than 3.5 / n of the total line count.
    top_parts = expr(
        f"approx_top_k(part_no, {ceil(1 / (min_share - max_error))}, {ceil(3.5 / max_error)})"
    )
    return (
        orders.filter("part_no IS NOT NULL")
        .agg(top_parts.alias("busiest"), count("*").alias("total_lines"))
        .select(inline("busiest").alias("part_no", "estimated_lines"), "total_lines")
        .filter(col("estimated_lines") / col("total_lines") >= min_share)
    )
