"""Exact frequent itemset mining for pairs and triples.

Enumerating every pair in every basket is quadratic in the largest basket's size. Five optimizations keep
the cost close to the output size:

* Baskets with identical items are deduplicated and weighted by their number of copies.
* Items below the minimum support are pruned.
* Each item defers its largest oversized baskets, as long as their total copies stay below ``min_baskets``.
  A frequent pair must also co-occur in a basket that neither item deferred (the prefix filter of Chaudhuri,
  Ganti and Kaushik, 2006), so deferred baskets only verify candidates and never generate them.
* Candidate generation is split into tiles of bounded size, so no task processes an entire large basket.
  Candidates are aggregated as they are generated, and only potentially frequent pairs are materialized.
* Triples reuse the pair search, restricted to each item's baskets and the items it forms frequent pairs with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stocktide.functions.aggregates import total
from stocktide.operators.skew import find_hot_keys, join_dimension
from stocktide.session import materialize, shuffle_partitions

TILE_ITEMS = 256


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return the pairs and triples found in at least ``min_baskets`` baskets.

    The output has the sorted ``items``, their support count ``baskets`` and their ``lift``.
    ``basket_items`` has non-null columns ``(basket, item)``; duplicate rows are ignored.
    """

    def count_frequent(df: DataFrame, *item_columns: str) -> DataFrame:
        return _count_baskets(df, item_columns).filter(col("count") >= min_baskets)

    distinct_rows = materialize(basket_items.select("basket", "item").distinct())
    unique_baskets = materialize(_deduplicate_baskets(distinct_rows))
    total_baskets = unique_baskets.agg(total("copies")).first()[0]
    weighted = join_dimension(
        distinct_rows, unique_baskets, "basket", "item", "inner"
    ).select(struct("basket", "copies").alias("basket"), "item")
    # Embed the support count in each item, so rare items sort first and computing lift needs no extra join.
    ranked = join_dimension(
        weighted, count_frequent(weighted, "item"), "item", "basket", "inner"
    ).select("basket", struct("count", col("item").alias("name")).alias("item"))
    cooccurrences = _find_cooccurrences(
        materialize(ranked), [], min_baskets, tile_items
    )
    pairs = materialize(count_frequent(cooccurrences, "a", "b"))
    frequent_cooccurrences = join_dimension(
        cooccurrences,
        pairs,
        ["a", "b"],
        "basket",
        "left_semi",
        find_hot_keys(pairs, ["a", "b"], "count"),
    )
    conditional_items = materialize(
        frequent_cooccurrences.selectExpr("a AS anchor", "basket", "b AS item")
    )
    triples = count_frequent(
        _find_cooccurrences(conditional_items, ["anchor"], min_baskets, tile_items),
        "anchor",
        "a",
        "b",
    )

    itemsets = pairs.selectExpr("array(a, b) AS members", "count").union(
        triples.selectExpr("array(anchor, a, b)", "count")
    )
    item_supports = transform("members", lambda item: item["count"] / total_baskets)
    expected_count = aggregate(
        item_supports, lit(float(total_baskets)), lambda acc, support: acc * support
    )
    return itemsets.select(
        sort_array("members.name").alias("items"),
        col("count").alias("baskets"),
        (col("count") / expected_count).alias("lift"),
    )


def _deduplicate_baskets(basket_items: DataFrame) -> DataFrame:
    """Deduplicate baskets by a 128-bit digest of their items, counting occurrences in ``copies``."""
    digests = {
        f"digest_{seed}": bit_xor(xxhash64(lit(seed), "item")) for seed in (0, 1)
    }
    return (
        basket_items.groupBy("basket")
        .agg(*(digest.alias(name) for name, digest in digests.items()))
        .groupBy(*digests)
        .agg(F.min("basket").alias("basket"), count("*").alias("copies"))
    )


def _count_baskets(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("basket.copies").alias("count"))


def _find_cooccurrences(
    basket_items: DataFrame, scope: Sequence[str], min_baskets: int, tile_items: int
) -> DataFrame:
    """Find the baskets where items ``a < b`` co-occur in each scope. Results are complete for every frequent pair."""
    basket_keys = [*scope, "basket"]
    large_baskets = materialize(
        basket_items.groupBy(*basket_keys)
        .agg(count("*").alias("size"))
        .filter(col("size") > tile_items)
    )
    if large_baskets.isEmpty():
        return _generate_tiled_pairs(
            basket_items.withColumn("tiles", lit(1)), basket_keys
        )

    num_tiles = coalesce(ceil(col("size") / tile_items), lit(1))
    with_sizes = join_dimension(
        basket_items, large_baskets, basket_keys, "item"
    ).withColumn("tiles", num_tiles)
    largest_first = Window.partitionBy(*scope, "item").orderBy(desc("size"), "basket")
    deferred = materialize(
        with_sizes.filter(isnotnull("size") & (col("basket.copies") < min_baskets))
        .withColumn("place", row_number().over(largest_first))
        .filter(col("place") < min_baskets)
        .withColumn("copies_so_far", F.sum("basket.copies").over(largest_first))
        .filter(col("copies_so_far") < min_baskets)
        .select(*basket_keys, "item")
    )
    candidate_pairs = _generate_tiled_pairs(
        with_sizes.join(deferred, [*basket_keys, "item"], "left_anti"), basket_keys
    )
    return candidate_pairs.unionByName(
        _match_deferred_baskets(
            candidate_pairs, basket_items, deferred, scope, min_baskets
        )
    )


def _generate_tiled_pairs(
    basket_items: DataFrame, basket_keys: Sequence[str]
) -> DataFrame:
    """Generate each basket's candidate item pairs, one pair of tiles at a time."""
    tile_keys = [*basket_keys, "low", "high"]
    item_lists = (
        expr(f"collect_list(item) FILTER (WHERE tile = {side}) AS {side}_items")
        for side in ("low", "high")
    )
    return (
        basket_items.withColumn("tile", pmod(xxhash64("item"), "tiles"))
        .withColumn("other_tile", explode(expr("sequence(0, tiles - 1)")))
        .withColumns(
            {"low": least("tile", "other_tile"), "high": greatest("tile", "other_tile")}
        )
        .repartition(shuffle_partitions(basket_items.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(*item_lists)
        .withColumn("x", explode("low_items"))
        .withColumn("y", explode("high_items"))
        .filter("low < high OR x < y")
        .select(*basket_keys, least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )


def _match_deferred_baskets(
    candidate_pairs: DataFrame,
    basket_items: DataFrame,
    deferred: DataFrame,
    scope: Sequence[str],
    min_baskets: int,
) -> DataFrame:
    """Find the deferred baskets containing both items of a candidate pair that can still reach minimum support."""
    pair_keys = [*scope, "a", "b"]
    deferred_by_item = deferred.groupBy(*scope, "item").agg(collect_list("basket"))
    pair_counts = _count_baskets(candidate_pairs, pair_keys)
    hot_keys = find_hot_keys(basket_items, [*scope, "item"])
    for side, other in ("ab", "ba"):
        pair_counts = join_dimension(
            pair_counts,
            deferred_by_item.toDF(*scope, side, f"{side}_aside"),
            [*scope, side],
            other,
            hot=hot_keys,
        )
    unchecked_baskets = array_union(
        *(coalesce(f"{side}_aside", array()) for side in "ab")
    )
    viable_pairs = pair_counts.filter(
        col("count") + size(unchecked_baskets) >= min_baskets
    )
    probes = materialize(
        viable_pairs.select(*pair_keys, explode(unchecked_baskets).alias("basket"))
    )
    for side, other in ("ab", "ba"):
        probes = join_dimension(
            probes,
            basket_items.withColumnRenamed("item", side),
            [*scope, "basket", side],
            other,
            "left_semi",
        )
    return probes
