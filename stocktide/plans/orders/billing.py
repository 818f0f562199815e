"""Order amounts by estimate and by month. Amounts are stored as text; unparseable values are excluded from sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    trunc,
    when,
    year,
)

from stocktide.functions.aggregates import first_non_null, total
from stocktide.functions.cells import read_money
from stocktide.functions.order_lines import STATUSES, OrderStatuses
from stocktide.operators.cleansing import clean_columns

_AMOUNTS = ("amount", "amount_with_tax")


def _with_amounts(lines: DataFrame) -> DataFrame:
    decimal_amounts = {
        name: read_money(name).cast("decimal(38,2)") for name in _AMOUNTS
    }
    return clean_columns(lines, _AMOUNTS).withColumns(decimal_amounts)


def _amount_totals(condition: Column | None = None) -> list[Column]:
    return [
        total("amount", condition).alias("net_amount"),
        total("amount_with_tax", condition).alias("gross_amount"),
    ]


def estimate_totals(orders: DataFrame, statuses: OrderStatuses = STATUSES) -> DataFrame:
    """Return firm order units, amounts and shipping progress for each estimate."""
    is_firm = statuses.is_firm()
    firm_lines = col("firm_lines")
    shipped_lines = col("shipped_lines")
    progress = (
        when(firm_lines == 0, "not_firm")
        .when(shipped_lines == firm_lines, "shipped")
        .when(shipped_lines == 0, "open")
        .otherwise("partly_shipped")
    )
    return (
        _with_amounts(orders.filter("estimate_no IS NOT NULL"))
        .groupBy("estimate_no")
        .agg(
            first_non_null("contractor", "line_id").alias("contractor"),
            F.min("order_date").alias("order_date"),
            count("*").alias("line_count"),
            count_if(is_firm).alias("firm_lines"),
            count_if(is_firm & isnotnull("actual_ship_date")).alias("shipped_lines"),
            total("quantity", is_firm).alias("units"),
            *_amount_totals(is_firm),
        )
        .withColumn("progress", progress)
    )


def monthly_billing(
    orders: DataFrame, customers: DataFrame, statuses: OrderStatuses = STATUSES
) -> DataFrame:
    """Return shipped amounts per customer code and month, with a year-to-date total.

    Lines without a customer code fall back to their contractor's code in ``customers``. The lookup runs
    after aggregation, once per contractor and month.
    """
    # Lines with a customer code need no lookup. Using that code as their join key avoids null-key skew.
    billed_to = coalesce("customer_code", "contractor").alias("billed_to")
    unpriced_count = count_if(isnull("amount")).alias("unpriced_lines")
    monthly_totals = (
        _with_amounts(orders.filter(statuses.is_firm() & isnotnull("actual_ship_date")))
        .groupBy(
            "customer_code",
            billed_to,
            trunc("actual_ship_date", "month").alias("ship_month"),
        )
        .agg(count("*").alias("order_lines"), *_amount_totals(), unpriced_count)
    )
    code_lookup = customers.selectExpr(
        "contractor AS billed_to", "customer_code AS listed_code"
    )
    ytd_window = Window.partitionBy("customer_code", year("ship_month")).orderBy(
        "ship_month"
    )
    return (
        monthly_totals.join(code_lookup, "billed_to", "left")
        .groupBy(
            coalesce("customer_code", "listed_code").alias("customer_code"),
            "ship_month",
        )
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (
                    "order_lines",
                    "net_amount",
                    "gross_amount",
                    "unpriced_lines",
                )
            )
        )
        .withColumn("net_year_to_date", F.sum("net_amount").over(ytd_window))
    )
