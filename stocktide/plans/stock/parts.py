"""Part number filtering and alias resolution for stock reports."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from stocktide.functions.aggregates import first_non_null
from stocktide.functions.cells import read_integer
from stocktide.operators.cleansing import clean_columns
from stocktide.operators.ordering import number_rows
from stocktide.operators.skew import join_dimension
from stocktide.sources.tables import ALIASES, DECLARED_SCHEMAS, create_literal_df


def build_alias_rules(
    spark: SparkSession, pairs: Mapping[str, str], groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build an alias table from hand-maintained ``pairs`` (variant to main) and ``groups`` (main to variants)."""
    rules = [(variant, main, "pair") for variant, main in pairs.items()]
    rules += [
        (variant, main, "group")
        for main, variants in groups.items()
        for variant in variants
    ]
    if duplicates := [
        variant
        for variant, count in Counter(rule[0] for rule in rules).items()
        if count > 1
    ]:
        raise ValueError(f"more than one rule for {duplicates}")
    return create_literal_df(
        spark,
        [(*rule, rule_no) for rule_no, rule in enumerate(rules, 1)],
        DECLARED_SCHEMAS[ALIASES],
    )


def filter_known_parts(df: DataFrame, products: DataFrame) -> DataFrame:
    """Keep rows whose ``part_no`` has an exact match in the product master."""
    return df.join(products.select("part_no"), "part_no", "left_semi")


def exclude_parts(df: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows for excluded parts. Duplicate and unmatched exclusions have no effect."""
    return df.join(exclusions.select("part_no"), "part_no", "left_anti")


def apply_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each variant's part number with its main part number. Aliases are not resolved transitively."""
    rules = aliases.select(col("variant_no").alias("part_no"), "main_no")
    return (
        df.join(rules, "part_no", "left")
        .withColumn("part_no", coalesce("main_no", "part_no"))
        .drop("main_no")
    )


def join_master_attributes(
    df: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Left-join product master attributes, leaving nulls for unknown parts. Assumes few rows per part."""
    return df.join(products.select("part_no", *columns), "part_no", "left")


def classify_parts(
    products: DataFrame, aliases: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Add the alias rule, ``outcome`` and reporting part number (``counted_under``) to each master row.

    A variant is ``merged`` if its main part is in the master and not excluded. Otherwise the outcome
    is ``renamed`` for a pair rule and ``created`` for a group rule.
    """
    reported_parts = exclude_parts(products, exclusions).select(
        col("part_no").alias("main_no"), lit(True).alias("main_reported")
    )
    rules = join_dimension(
        aliases, reported_parts, "main_no", "variant_no"
    ).withColumnRenamed("variant_no", "part_no")
    excluded_parts = exclusions.select(
        "part_no", lit(True).alias("excluded")
    ).distinct()
    outcome = (
        when(col("excluded"), "excluded")
        .when(isnull("main_no"), "own")
        .when(col("main_reported"), "merged")
        .when(col("kind") == "pair", "renamed")
        .otherwise("created")
    )
    counted_under = when(isnull("excluded"), coalesce("main_no", "part_no"))
    return (
        products.join(excluded_parts, "part_no", "left")
        .join(rules, "part_no", "left")
        .withColumns({"outcome": outcome, "counted_under": counted_under})
        .drop("excluded", "main_reported")
    )


def stock_sources(
    products: DataFrame, aliases: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Return each master part's opening stock, the merged part it contributes to and that part's total."""
    parts = classify_parts(products, aliases, exclusions).select(
        "part_no",
        "outcome",
        "counted_under",
        zeroifnull("month_end_stock").cast("long").alias("opening"),
    )
    totals = parts.groupBy("counted_under").agg(
        F.sum("opening").alias("merged_opening"), F.count("*").alias("source_parts")
    )
    return join_dimension(parts, totals, "counted_under", "part_no").select(
        *parts.columns, "merged_opening", "source_parts"
    )


def report_order(
    products: DataFrame, aliases: DataFrame, exclusions: DataFrame
) -> DataFrame:
    """Number the merged parts 1..N as ``report_row``, in product master order.

    A renamed part takes the position of the variant with the earliest rule. Parts created by a group
    rule sort last, in rule order.
    """
    is_own = col("outcome") == "own"
    is_pair = col("kind") == "pair"
    candidate_position = struct(
        when(is_own, 0).when(is_pair, 1).otherwise(2).alias("precedence"),
        "rule_no",
        (~(is_own | is_pair)).alias("is_created"),
        when(is_own | is_pair, col("src_row")).otherwise(col("rule_no")).alias("place"),
    )
    positions = (
        classify_parts(products, aliases, exclusions)
        .filter("counted_under IS NOT NULL")
        .groupBy(col("counted_under").alias("part_no"))
        .agg(F.min(candidate_position).alias("claim"))
        .select("part_no", "claim.is_created", "claim.place")
    )
    return number_rows(
        positions, "report_row", ["is_created", "place", "part_no"]
    ).drop("place")


def opening_stock(product_sheet: DataFrame) -> DataFrame:
    """Build a deduplicated part list from a raw product sheet with duplicate and incomplete rows.

    Opening stock is the part's first non-null stock value, or 0 if that is not an integer. The model
    comes from the part's last row.
    """
    parts = (
        clean_columns(product_sheet, ["part_no", "month_end_stock", "model"])
        .filter("part_no IS NOT NULL")
        .groupBy("part_no")
        .agg(
            F.min("row_id").alias("first_row_id"),
            first_non_null("month_end_stock", "row_id").alias("stated_stock"),
            max_by("model", "row_id").alias("model"),
            F.count("*").alias("row_count"),
        )
        .withColumn("opening", zeroifnull(read_integer("stated_stock")).cast("long"))
    )
    return number_rows(parts, "master_position", ["first_row_id"]).select(
        "part_no", "master_position", "opening", "model", "row_count"
    )


def count_stocked_parts(products: DataFrame) -> DataFrame:
    """Count master parts with positive, zero and negative opening stock."""
    stock = zeroifnull("month_end_stock")
    return products.agg(
        F.count("*").alias("master_parts"),
        count_if(stock > 0).alias("stocked_parts"),
        count_if(stock == 0).alias("zero_parts"),
        count_if(stock < 0).alias("negative_parts"),
    )
