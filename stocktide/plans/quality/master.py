"""Referential integrity checks for part numbers against the product master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from stocktide.functions.aggregates import total
from stocktide.functions.cells import clean_text
from stocktide.functions.order_lines import STATUSES, OrderStatuses, ship_day
from stocktide.functions.text import ascii_upper
from stocktide.operators.reshape import union_by_name
from stocktide.operators.skew import join_dimension
from stocktide.operators.spelling import find_closest_matches


def _filter_unknown_parts(parts: DataFrame, products: DataFrame) -> DataFrame:
    return parts.filter("part_no IS NOT NULL").join(
        products.select("part_no"), "part_no", "left_anti"
    )


def unknown_parts(
    orders: DataFrame,
    shipments: DataFrame,
    products: DataFrame,
    aliases: DataFrame,
    statuses: OrderStatuses = STATUSES,
) -> DataFrame:
    """Return referenced parts missing from the product master, with the quantities a projection would omit."""
    firm_quantity = when(statuses.is_firm(), col("quantity"))
    part_usage = union_by_name(
        [
            orders.select(
                "part_no",
                ship_day().alias("day"),
                firm_quantity.alias("out"),
                lit(1).alias("line"),
            ),
            shipments.selectExpr("part_no", "eta AS day", "qty", "1 AS shipment"),
        ]
    )
    part_totals = part_usage.groupBy("part_no").agg(
        count("line").alias("order_lines"),
        total("out").alias("firm_units"),
        count("shipment").alias("shipments"),
        total("qty").alias("inbound_units"),
        F.max("day").alias("last_day"),
    )
    alias_rules = aliases.selectExpr("variant_no AS part_no", "main_no AS listed_main")
    return _filter_unknown_parts(part_totals, products).join(
        alias_rules, "part_no", "left"
    )


def unknown_part_matches(
    orders: DataFrame, shipments: DataFrame, products: DataFrame
) -> DataFrame:
    """Fuzzy-match unknown parts to the product master within edit distance 1, ignoring case and character width."""

    def normalize_part_numbers(parts: DataFrame) -> DataFrame:
        return parts.select(
            col("part_no").alias("id"), ascii_upper(clean_text("part_no")).alias("word")
        )

    unknown = _filter_unknown_parts(
        orders.select("part_no").union(shipments.select("part_no")).distinct(), products
    )
    matches = find_closest_matches(
        normalize_part_numbers(unknown), normalize_part_numbers(products)
    ).withColumnRenamed("id", "part_no")
    return unknown.join(matches, "part_no", "left").select(
        "part_no",
        "suggestion",
        "distance",
        zeroifnull("candidates").alias("candidates"),
    )


def alias_rule_check(
    aliases: DataFrame, exclusions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return conflicts among alias rules, exclusions and the product master. Valid entries produce no rows."""
    parts_by_role = {
        "known": products.select("part_no"),
        "excluded": exclusions,
        "variant": aliases.select("variant_no"),
    }
    part_flags = (
        union_by_name(
            df.toDF("part_no").withColumn("role", lit(role))
            for role, df in parts_by_role.items()
        )
        .groupBy("part_no")
        .agg(
            struct(
                *(bool_or(col("role") == role).alias(role) for role in parts_by_role)
            ).alias("own")
        )
    )
    alias_rules = join_dimension(
        aliases.selectExpr("variant_no AS part_no", "main_no"),
        part_flags.toDF("main_no", "main"),
        "main_no",
        "part_no",
    )
    rule_checks = {
        "chain": "main.variant",
        "variant_unknown": "own.variant AND NOT own.known",
        "main_unknown": "own.variant AND NOT main.known <=> true",
        "variant_excluded": "own.variant AND own.excluded",
        "main_excluded": "main.excluded",
    }
    part_checks = {
        "unused_exclusion": "own.excluded AND NOT own.known",
        "unlisted_variant": "own.known AND contains(part_no, '(') AND NOT own.excluded AND NOT own.variant",
    }
    findings = array(
        *(
            when(expr(condition), finding)
            for finding, condition in {**rule_checks, **part_checks}.items()
        )
    )
    return (
        part_flags.join(alias_rules, "part_no", "left")
        .select("part_no", explode(array_compact(findings)).alias("finding"), "main_no")
        .withColumn("main_no", when(col("finding").isin(*rule_checks), col("main_no")))
    )
