"""Test generic operators against brute-force results, using skewed data and large-scale query plans."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product
from math import prod

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, spark_partition_id, xxhash64

from stocktide.operators import graphs, itemsets
from stocktide.operators.dedup import flag_first, keep_first
from stocktide.operators.graphs import connected_components, resolve_chains
from stocktide.operators.itemsets import find_frequent_itemsets
from stocktide.operators.ordering import (
    BLOCK,
    BLOCK_BITS,
    RunningAggregate,
    WindowFrame,
    in_blocks,
    number_rows,
    with_running_aggregates,
)
from stocktide.operators.skew import (
    find_hot_keys,
    join_dimension,
    repartition_small_scan,
)
from stocktide.operators.spelling import find_closest_matches
from stocktide.operators.transfers import solve_max_flow
from stocktide.session import materialize
from stocktide.sources.tables import create_literal_df
from tests.brute_force import assert_feasible, max_flow
from tests.compare import assert_same_rows, collect_rows


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        partition_id
        for partition_id, *_ in collect_rows(df.select(spark_partition_id(), "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    rng = random.Random(7)
    ids = rng.sample(range(-(10**15), 10**15), 1500)
    return [
        (
            rng.choice(["hot"] * 40 + list("abcdefgh")),
            row_id,
            rng.choice([None, -3, 1, 8]),
        )
        for row_id in ids
    ]


@pytest.fixture(scope="module")
def skewed(wide_spark, skewed_rows):
    return create_literal_df(wide_spark, skewed_rows, "key string, id long, value int")


def test_running_aggregates_cross_block_boundaries(skewed, skewed_rows):
    blocks_df = in_blocks(skewed, ["key", "id"])
    assert blocks_df.filter("key = 'hot'").select(BLOCK).distinct().count() > 4
    value = col("value")
    sum_aggs = {
        frame.name: RunningAggregate(F.sum, value, frame) for frame in WindowFrame
    }
    min_max_aggs = {
        "highest": RunningAggregate(F.max, value, WindowFrame.BEFORE),
        "following": RunningAggregate(F.min, col("id"), WindowFrame.AFTER),
    }

    def aggregate(agg_func, rows, column_index=2):
        values = [row[column_index] for row in rows if row[column_index] is not None]
        return agg_func(values) if values else None

    expected = []
    for key in {row[0] for row in skewed_rows}:
        group = sorted(row for row in skewed_rows if row[0] == key)
        for i, row in enumerate(group):
            sums = (
                aggregate(sum, rows)
                for rows in (group[:i], group[: i + 1], group[i + 1 :], group[i:])
            )
            expected.append(
                (
                    *row,
                    *sums,
                    aggregate(max, group[:i]),
                    aggregate(min, group[i + 1 :], 1),
                )
            )
    assert_same_rows(
        collect_rows(
            with_running_aggregates(
                blocks_df, ["key"], ["id"], **sum_aggs, **min_max_aggs
            ).drop(BLOCK)
        ),
        expected,
    )


def test_block_size_is_bounded_with_single_shuffle_partition(spark):
    single_partition_spark = spark.newSession()
    single_partition_spark.conf.set("spark.sql.shuffle.partitions", "1")
    blocks_df = in_blocks(
        single_partition_spark.range(100_000).selectExpr("'hot' AS key", "id"),
        ["key", "id"],
    )
    assert (
        blocks_df.groupBy(BLOCK).count().agg(F.max("count")).first()[0] == 2**BLOCK_BITS
    )
    running_sum_df = with_running_aggregates(
        blocks_df, ["key"], ["id"], so_far=RunningAggregate(F.sum, col("id"))
    )
    assert running_sum_df.filter("so_far = id * (id + 1) DIV 2").count() == 100_000


def test_rows_are_numbered_without_gaps(skewed, skewed_rows):
    expected = [
        (*row, row_number) for row_number, row in enumerate(sorted(skewed_rows), 1)
    ]
    assert_same_rows(
        collect_rows(number_rows(skewed.repartition(5), "number", ["key", "id"])),
        expected,
    )


def test_dedup_finds_first_rows_without_partition_skew(skewed, skewed_rows):
    first_id_by_key = {
        key: row_id
        for key, row_id, value in sorted(skewed_rows, reverse=True)
        if value is not None
    }
    flagged_df = flag_first(
        skewed, "is_first", ["key"], "id", eligible=isnotnull("value")
    )
    assert_same_rows(
        collect_rows(flagged_df),
        [(*row, row[1] == first_id_by_key[row[0]]) for row in skewed_rows],
    )
    assert largest_task_share(flagged_df) < 0.5
    assert (
        dict(collect_rows(keep_first(skewed.dropna(), ["key"], ["id"]).drop("value")))
        == first_id_by_key
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(wide_spark, skewed, how):
    dimension_df = create_literal_df(
        wide_spark,
        [("hot", "H"), ("a", "A"), ("unused", "U"), (None, "N")],
        "key string, name string",
    )
    fact_df = skewed.replace("b", None)
    assert_same_rows(
        collect_rows(join_dimension(fact_df, dimension_df, "key", "id", how)),
        collect_rows(fact_df.join(dimension_df, "key", how)),
    )


def test_only_keys_exceeding_per_task_share_are_salted(wide_spark, skewed):
    assert (
        find_hot_keys(wide_spark.range(50_000).selectExpr("id % 500 AS key"), "key")
        == {}
    )
    assert list(find_hot_keys(skewed, "key")) == [
        skewed.select(xxhash64(lit("hot"))).first()[0]
    ]


def test_dimension_join_respects_broadcast_threshold(
    spark, skewed, skewed_rows, capsys
):
    def join_and_detect_broadcast(fact_df):
        joined_df = join_dimension(fact_df, fact_df.groupBy("key").count(), "key", "id")
        joined_df.explain()
        return joined_df, "Broadcast" in capsys.readouterr().out

    salted_df, is_broadcast = join_and_detect_broadcast(skewed)
    assert not is_broadcast and largest_task_share(salted_df) < 0.5
    assert join_and_detect_broadcast(
        create_literal_df(spark, skewed_rows, skewed.schema)
    )[1]


def test_scan_is_repartitioned_only_for_few_large_files(spark, tmp_path):
    def is_repartitioned(row_count: int, file_count: int) -> bool:
        path = str(tmp_path / f"{row_count}-{file_count}")
        spark.range(0, row_count, 1, file_count).selectExpr(
            "id", "md5(string(id)) AS text"
        ).write.parquet(path)
        scan_df = spark.read.parquet(path)
        return repartition_small_scan(scan_df, "id") is not scan_df

    cores = spark.sparkContext.defaultParallelism
    assert (
        is_repartitioned(100_000, 1),
        is_repartitioned(100_000, cores),
        is_repartitioned(10, 1),
    ) == (cores > 1, False, False)


@pytest.mark.parametrize(
    "links_per_chunk", [10_000, 60], ids=["one pass", "several passes"]
)
def test_connected_components_of_path_star_and_small_graphs(
    wide_spark, monkeypatch, links_per_chunk
):
    monkeypatch.setattr(graphs, "LINKS_PER_CHUNK", links_per_chunk)
    rng = random.Random(3)
    path = [f"p{i}" for i in rng.sample(range(1000), 400)]
    groups = [
        path,
        ["hub", *(f"s{i}" for i in range(200))],
        ["", "x"],
        ["😀", "y", "z"],
    ]
    edges = [
        *zip(path, path[1:], strict=False),
        *((group[0], other) for group in groups[1:] for other in group),
    ]
    edges += [("x", ""), ("y", None), ("alone", "alone")]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(create_literal_df(wide_spark, edges, "a string, b string"))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, groups)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_chains_resolve_to_terminal_node_or_null_for_cycles(spark):
    chain_edges = [(f"n{i}", f"n{i + 1}") for i in range(70)]
    cycle_edges = [("a", "b"), ("b", "c"), ("c", "a"), ("into", "a"), ("self", "self")]
    expected = [
        *((node, "n70", 70 - i) for i, (node, _) in enumerate(chain_edges)),
        *((node, None, None) for node, _ in cycle_edges),
    ]
    assert_same_rows(
        collect_rows(
            resolve_chains(
                create_literal_df(
                    spark, chain_edges + cycle_edges, "node string, next string"
                )
            )
        ),
        expected,
    )


def test_frequent_itemsets_are_exact_with_duplicate_large_and_tiled_baskets(spark):
    rng = random.Random(5)
    sizes = [30, 22, 18, 14, 12, 9, *(rng.randint(1, 5) for _ in range(60))]
    baskets = [sorted(rng.sample([f"i{i}" for i in range(30)], size)) for size in sizes]
    baskets += [
        baskets[1],
        baskets[4],
        baskets[4],
        baskets[5],
        baskets[10],
        baskets[10],
    ]
    counts = Counter(
        items
        for basket in baskets
        for size in (1, 2, 3)
        for items in combinations(basket, size)
    )
    expected = [
        (
            items,
            count,
            count / len(baskets) / prod(counts[item,] / len(baskets) for item in items),
        )
        for items, count in counts.items()
        if len(items) > 1 and count >= 3
    ]
    basket_items = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in [*basket, basket[0]]
    ]
    itemsets_df = find_frequent_itemsets(
        create_literal_df(spark, basket_items, "basket string, item string"),
        min_baskets=3,
        tile_items=4,
    )
    assert_same_rows(
        [(tuple(items), *metrics) for items, *metrics in collect_rows(itemsets_df)],
        expected,
    )


def test_materialized_rows_are_bounded_by_input_for_large_duplicate_baskets(
    spark, monkeypatch
):
    row_counts = []

    def materialize_spy(df):
        row_counts.append((materialized_df := materialize(df)).count())
        return materialized_df

    monkeypatch.setattr(itemsets, "materialize", materialize_spy)
    basket_items_df = spark.range(25_000).selectExpr(
        "IF(id % 5 < 3, id % 5, id) AS basket", "string(id DIV 5) AS item"
    )
    assert find_frequent_itemsets(basket_items_df, min_baskets=5).isEmpty()
    assert max(row_counts) == 25_000


def test_fuzzy_matching_finds_all_closest_matches_within_one_edit(spark):
    def generate_single_edits(word: str) -> set[str]:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            head + letter + tail[skip:]
            for head, tail in splits
            for letter in ("", *"ab😀")
            for skip in (0, 1)
        }
        return edits | {head + tail[1::-1] + tail[2:] for head, tail in splits}

    words = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("ab😀", repeat=length)
    ]
    entries = random.Random(2).sample(words, 40)
    expected = []
    for word in words:
        matches = (
            [word]
            if word in entries
            else sorted(generate_single_edits(word) & set(entries))
        )
        if matches:
            expected.append((word, int(word not in entries), len(matches), matches[0]))
    queries_df, dictionary_df = (
        create_literal_df(
            spark, zip(terms, terms, strict=True), "id string, word string"
        )
        for terms in (words, entries)
    )
    assert_same_rows(
        collect_rows(find_closest_matches(queries_df, dictionary_df)), expected
    )


@pytest.mark.parametrize(("query_count", "entry_count"), [(3, 300), (300, 3)])
def test_word_variants_are_not_broadcast_even_for_small_inputs(
    spark, query_count, entry_count
):
    queries_df = spark.range(query_count).selectExpr(
        "id", "concat(md5(string(id)), 'x') AS word"
    )
    dictionary_df = spark.range(entry_count).selectExpr("id", "md5(string(id)) AS word")
    matches_df = find_closest_matches(queries_df, dictionary_df)
    assert_same_rows(collect_rows(matches_df), [(i, 1, 1, i) for i in range(3)])
    assert "Broadcast" not in matches_df._jdf.queryExecution().executedPlan().toString()


def test_max_flow_is_optimal_and_solves_components_independently(spark):
    rng = random.Random(11)
    supply = {f"g{i}": rng.randint(1, 9) for i in range(40)}
    demand = {f"t{i}": rng.randint(1, 9) for i in range(40)}
    edges = {(rng.choice(list(supply)), rng.choice(list(demand))) for _ in range(70)}
    # Add an alternating path where greedily assigning each source to its first sink is suboptimal at every step.
    edges |= {
        (f"zg{step}", f"zt{step + offset}") for step in range(4) for offset in (0, 1)
    } | {("zg9", "zt0")}
    edges |= {(f"tied{i}", "tied") for i in range(3)}
    supply |= {source: 5 for source, _ in edges if source not in supply}
    demand |= {sink: 5 for _, sink in edges if sink not in demand}
    rows = [
        (source, sink, supply[source], demand[sink]) for source, sink in sorted(edges)
    ]
    routes_df = create_literal_df(
        spark, rows, "giver string, taker string, spare long, need long"
    )
    flows = collect_rows(solve_max_flow(routes_df))
    assert sorted(row[:2] for row in flows) == sorted(edges)
    assert_feasible(flows, supply, demand)
    assert sum(units for *_, units in flows) == max_flow(edges, supply, demand)
    component_flows = collect_rows(solve_max_flow(routes_df.filter("taker = 'tied'")))
    assert_same_rows(component_flows, [row for row in flows if row[1] == "tied"])
