"""Data quality checks for order lines: duplicates, amounts, customer codes and quantity outliers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from stocktide.functions.aggregates import most_frequent, total
from stocktide.functions.cells import clean_text, read_money
from stocktide.functions.order_lines import STATUSES, OrderStatuses
from stocktide.functions.text import composite_label
from stocktide.operators.quantiles import with_median
from stocktide.operators.reshape import union_by_name
from stocktide.operators.skew import join_dimension, repartition_small_scan

TAX_RATE = Decimal("0.1")
FREE_OF_CHARGE = "FOC"


def dedup_order_lines(orders: DataFrame) -> DataFrame:
    """Keep the first line per estimate and part without merging values, and count the dropped lines and units."""
    return (
        orders.groupBy("estimate_no", "part_no")
        .agg(
            F.min(struct("line_id", "status", "quantity")).alias("kept"),
            count("*").alias("lines"),
            total("quantity").alias("units"),
        )
        .select(
            "kept.line_id",
            "estimate_no",
            "part_no",
            composite_label("estimate_no", "part_no").alias("line_label"),
            "kept.status",
            "kept.quantity",
            (col("lines") - 1).alias("dropped_lines"),
            (col("units") - zeroifnull("kept.quantity")).alias("dropped_units"),
        )
    )


def order_amount_audit(
    orders: DataFrame, products: DataFrame, tax_rate: Decimal = TAX_RATE
) -> DataFrame:
    """Flag monetary values that fail to parse (``unreadable``) or differ from the expected value by 1 or more.

    The unit price should equal the list price unless the line is free of charge. The amount should
    equal quantity times unit price, and the gross amount should equal the amount plus tax.
    """
    expected_values = {
        "unit_price": when(
            ~col("foc_option").eqNullSafe(FREE_OF_CHARGE), col("list_price")
        ),
        "amount": col("quantity") * col("unit_price_stated"),
        "amount_with_tax": col("amount_stated") * (1 + Decimal(str(tax_rate))),
    }
    lines = repartition_small_scan(orders, "line_id").select(
        "line_id", "part_no", "quantity", "foc_option", *expected_values
    )
    audit_structs = (
        struct(
            lit(name).alias("column_name"),
            when(isnotnull(f"{name}_clean") & isnull(f"{name}_stated"), "unreadable")
            .when(F.abs(col(f"{name}_stated") - expected) >= 1, "differs")
            .alias("finding"),
            col(name).alias("raw_value"),
            col(f"{name}_stated").alias("stated"),
            expected.cast("decimal(38,3)").alias("expected"),
        )
        for name, expected in expected_values.items()
    )
    return (
        join_dimension(
            lines,
            products.selectExpr("part_no", "unit_price AS list_price"),
            "part_no",
            "line_id",
        )
        .withColumns({f"{name}_clean": clean_text(name) for name in expected_values})
        .withColumns(
            {f"{name}_stated": read_money(f"{name}_clean") for name in expected_values}
        )
        .select("line_id", inline(array(*audit_structs)))
        .filter("finding IS NOT NULL")
    )


def customer_code_audit(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare the customer codes on each contractor's order lines with its code in the customer table.

    The two tables are unioned and aggregated together to avoid a skewed join on high-volume contractors.
    """
    order_codes = orders.selectExpr("contractor", "customer_code", "false AS listed")
    is_listed = col("listed")
    code = col("customer_code")
    listed_code = F.max(when(is_listed, code))
    mismatch_count = when(listed_code.isNull(), 0).otherwise(
        total("lines", code.isNotNull() & ~is_listed)
    )
    return (
        union_by_name(
            [
                order_codes,
                customers.selectExpr("contractor", "customer_code", "true AS listed"),
            ]
        )
        .filter("contractor IS NOT NULL")
        .groupBy("contractor", "customer_code")
        .agg(count_if(~is_listed).alias("lines"), bool_or(is_listed).alias("listed"))
        .groupBy("contractor")
        .agg(
            bool_or(is_listed).alias("is_listed"),
            listed_code.alias("listed_code"),
            F.sum("lines").alias("order_lines"),
            total("lines", code.isNull()).alias("uncoded_lines"),
            mismatch_count.alias("differing_lines"),
            most_frequent("customer_code", "lines").alias("usual_code"),
        )
    )


def quantity_outliers(
    orders: DataFrame,
    min_lines: int = 8,
    threshold: float = 10,
    statuses: OrderStatuses = STATUSES,
) -> DataFrame:
    """Return firm lines with a quantity more than ``threshold`` median absolute deviations above the part's median.

    Medians and scores are computed on a quantity histogram; only the outliers are joined back to the lines.
    """
    lines = orders.filter(
        statuses.is_firm() & isnotnull("part_no") & (col("quantity") > 0)
    ).select("line_id", "part_no", "quantity")
    histogram = lines.groupBy("part_no", "quantity").agg(count("*").alias("lines"))
    signed_deviation = col("quantity") - col("median_quantity")
    deviations = with_median(
        histogram, "median_quantity", ["part_no"], "quantity", "lines"
    ).withColumns(
        {
            "deviation": F.abs(signed_deviation),
            "part_lines": F.sum("lines").over(Window.partitionBy("part_no")),
        }
    )
    outliers = (
        with_median(deviations, "median_deviation", ["part_no"], "deviation", "lines")
        .withColumn("score", signed_deviation / greatest("median_deviation", lit(1)))
        .filter((col("part_lines") >= min_lines) & (col("score") > threshold))
    )
    return join_dimension(
        lines, outliers, ["part_no", "quantity"], "line_id", "inner"
    ).select(*lines.columns, "median_quantity", "median_deviation", "score")
