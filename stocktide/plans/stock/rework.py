"""Interchangeable parts: alias chain resolution, rework families and rework allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    substring_index,
    zeroifnull,
)

from stocktide.functions.aggregates import total
from stocktide.functions.text import extract_base_part_number
from stocktide.operators.graphs import connected_components, resolve_chains
from stocktide.operators.skew import join_dimension
from stocktide.operators.transfers import solve_max_flow
from stocktide.plans.stock.projection import StockPlan
from stocktide.session import materialize


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each variant transitively to its final main part, flagging chains that reach a cycle."""
    chains = resolve_chains(aliases.selectExpr("variant_no AS node", "main_no AS next"))
    return chains.selectExpr(
        "node AS variant_no",
        "end AS final_no",
        "CAST(hops AS INT) AS hops",
        "end IS NULL AS is_cyclic",
    )


def rework_families(aliases: DataFrame, products: DataFrame) -> DataFrame:
    """Group master parts connected by alias rules; ``X(Yrework)``, listed under Y, also links to X."""
    edges = aliases.select(
        col("variant_no").alias("a"),
        explode(array("main_no", extract_base_part_number("variant_no"))).alias("b"),
    )
    members = products.join(
        connected_components(edges).toDF("part_no", "family"), "part_no", "left"
    ).select(
        "part_no", "month_end_stock", coalesce("family", "part_no").alias("family")
    )
    families = members.groupBy("family").agg(
        F.min("part_no").alias("family_no"),
        count("*").alias("family_parts"),
        total("month_end_stock").alias("family_stock"),
    )
    return join_dimension(
        members.select("part_no", "family"), families, "family", "part_no"
    ).drop("family")


def rework_allocation(plan: StockPlan) -> DataFrame:
    """Allocate units to each listed rework route to maximize the total shortage covered.

    A part's lowest projected balance is its surplus if positive, or its shortage if negative.
    """
    variant = col("variant_no")
    listed_routes = (
        plan.aliases.filter(variant.contains("(") & variant.contains("rework"))
        .select(
            col("main_no").alias("giver"),
            substring_index(variant, "(", 1).alias("taker"),
        )
        .filter("giver <> taker")
        .distinct()
    )
    min_balances = materialize(
        plan.steps().groupBy("part_no").agg(F.min("balance").alias("balance"))
    )
    with_surplus = join_dimension(
        listed_routes, min_balances.toDF("giver", "spare"), "giver", "taker", "inner"
    )
    requirements = min_balances.selectExpr("part_no AS taker", "-balance AS need")
    routes = materialize(
        join_dimension(with_surplus, requirements, "taker", "giver", "inner")
    )
    transfers = solve_max_flow(routes.filter("spare > 0 AND need > 0"))
    return routes.join(transfers, ["giver", "taker"], "left").select(
        col("giver").alias("from_part"),
        col("taker").alias("to_part"),
        zeroifnull("units").alias("units"),
    )
