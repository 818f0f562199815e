"""Find near-duplicate documents with an exact, grouped prefix-filter join on their word shingle sets.

With shingles in a global order, rarest first, two similar sets must share a shingle within the *prefix* of the
larger set and the shorter *index prefix* of the smaller set. Sets with the same size and prefix get the same result
from every filter, so they are collapsed into a *group*. Pairs of groups are filtered before being expanded to
their members and verified (Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

1. Identical texts are deduplicated into one *node*. Most nodes have only unique shingles in their prefix and are
   pruned immediately.
2. Each group has a *home bucket*, keyed by a frequent shingle in its index prefix. The group is assigned to every
   bucket (the ``meeting`` column) whose home groups, in aggregate, pass the prefix, size and position filters
   against it.
3. Each task self-joins a bucket and returns only enough edges to connect the similar nodes it finds.
4. Oversized buckets are split into slices. Joining each slice with the next, and with the bucket's most central
   node, connects a near-duplicate cluster in linear time. Pairs with a node outside the bucket's largest component
   are then joined in a grid of tiles, so no edge is missed. Only this last step can take more than linear time.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stocktide.functions.aggregates import total
from stocktide.llm.arrays import counts_to_offsets, enumerate_runs
from stocktide.llm.corpus import (
    KEY,
    select_keyed_rows,
    select_keyed_texts,
    deduplicate_keyed_rows,
    checkpoint_and_release_shuffles,
)
from stocktide.llm.shingle_sets import (
    SimilarityConfig,
    text_node_id,
    build_ordered_shingle_sets,
)
from stocktide.operators.graphs import connected_components
from stocktide.operators.skew import find_hot_keys, join_dimension
from stocktide.session import release_materialized

# Slices are sized in work units. A node costs ceil(shingle count / SHINGLES_PER_UNIT) units.
SHINGLES_PER_UNIT = 512
SLICE_UNITS = 512

_PAIRS = pa.schema({"a": pa.binary(), "b": pa.binary(), "similarity": pa.float64()})


def near_duplicate_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_units: int = SLICE_UNITS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``text_id`` for each input row.

    ``component_id`` is the smallest id in the connected component; ``text_id`` is the smallest with identical text.
    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words than a shingle yields
    one shingle. A null or wordless text has no shingles and matches nothing. The similarity threshold is inclusive.
    Duplicate rows are treated like any other copy, and null ids sort last. Other columns are ignored, and empty
    input gives empty output. ``slice_units`` limits the work per task and does not affect the result.
    """
    labeled = _with_component_representatives(docs, similarity, slice_units)
    id_exprs = ("leader.doc_id AS component_id", "first.doc_id AS text_id")
    return labeled.selectExpr("rank.doc_id AS doc_id", "size AS n_shingles", *id_exprs)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_units: int = SLICE_UNITS,
) -> DataFrame:
    """Keep the full row with the smallest id in each component found by :func:`near_duplicate_components`.

    Ties on id are broken by a hash of the text, then by a hash of the full row.
    """
    duplicate_keys = (
        _with_component_representatives(docs, similarity, slice_units)
        .where("leader <> rank")
        .select("rank.*")
        .select(KEY)
    )
    return (
        deduplicate_keyed_rows(select_keyed_rows(docs))
        .join(
            checkpoint_and_release_shuffles(duplicate_keys.distinct()), KEY, "left_anti"
        )
        .select("row.*")
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_units: int = SLICE_UNITS,
) -> DataFrame:
    """Return ``text_id``, ``other_text_id`` and ``similarity`` once for each similar pair of distinct texts.

    Matching follows :func:`near_duplicate_components`, which also maps documents to their ``text_id``.
    Prefer that function when large clusters are expected, as the pair count is quadratic in cluster size.
    """
    doc_nodes, shingle_sets = _build_doc_nodes_and_sets(docs, similarity)
    assignments, _ = _assign_candidate_buckets(shingle_sets, similarity, slice_units)
    tiles = _group_by_tile(
        _in_grid(assignments, "all", lit(True), col("resides"), slice_units),
        shingle_sets,
    )
    pairs = tiles.applyInArrow(
        lambda tile: _Tile(tile, similarity).all_links(), from_arrow_schema(_PAIRS)
    )
    pairs = checkpoint_and_release_shuffles(pairs.distinct())
    min_ranks = doc_nodes.groupBy("node").agg(F.min("rank"))
    for side, other_side in ("ab", "ba"):
        pairs = join_dimension(
            pairs, min_ranks.toDF(side, f"first_{side}"), side, other_side
        )
    id_exprs = (
        "least(first_a, first_b).doc_id AS text_id",
        "greatest(first_a, first_b).doc_id AS other_text_id",
    )
    return pairs.selectExpr(*id_exprs, "similarity")


def _build_doc_nodes_and_sets(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's ``rank`` and ``node``, and each node's ordered shingle set and ``group``."""
    texts = select_keyed_texts(docs)
    rank = struct(isnull("doc_id").alias("lacks_id"), *KEY, "doc_id")
    doc_nodes = checkpoint_and_release_shuffles(
        texts.select(
            rank.alias("rank"), text_node_id(), octet_length("text").alias("bytes")
        )
    )
    shingle_sets = build_ordered_shingle_sets(
        texts, doc_nodes.agg(total("bytes")).first()[0], similarity
    )
    return doc_nodes, checkpoint_and_release_shuffles(
        shingle_sets.withColumn("group", xxhash64("size", _shingle_prefix()))
    )


def _shingle_prefix() -> Column:
    return F.slice("shingles", 1, size("tiers"))


def _with_component_representatives(
    docs: DataFrame, similarity: SimilarityConfig, slice_units: int
) -> DataFrame:
    """Return each document's ``rank``, ``size`` and the minimum rank of its text (``first``) and component (``leader``)."""
    doc_nodes, shingle_sets = _build_doc_nodes_and_sets(docs, similarity)
    nodes = doc_nodes.groupBy("node").agg(
        F.min("rank").alias("first"), F.count("*").alias("copies")
    )
    components = _find_components(shingle_sets, similarity, slice_units)
    nodes = nodes.join(shingle_sets.select("node", "size"), "node").join(
        components, "node", "left"
    )
    nodes = checkpoint_and_release_shuffles(
        nodes.withColumn("component", coalesce("component", "node"))
    )
    release_materialized(shingle_sets)
    representatives = join_dimension(
        nodes,
        nodes.groupBy("component").agg(F.min("first").alias("leader")),
        "component",
        "node",
    )
    labeled = join_dimension(
        doc_nodes,
        representatives,
        "node",
        "rank",
        hot=find_hot_keys(nodes, "node", weight="copies"),
    )
    return labeled.withColumn("leader", expr("IF(size > 0, leader, rank)"))


def _assign_candidate_buckets(
    shingle_sets: DataFrame, similarity: SimilarityConfig, slice_units: int
) -> tuple[DataFrame, DataFrame]:
    """Return the node-to-bucket assignments, and the oversized buckets with their ``slices`` and ``hub``.

    For every similar pair, one node is assigned to the other's home bucket, which is flagged by ``resides``.
    """
    members = shingle_sets.where("size(tiers) > 0").withColumn(
        "units", ceil(col("size") / SHINGLES_PER_UNIT)
    )
    by_group = members.groupBy(
        "group",
        "size",
        "tiers",
        _shingle_prefix().alias("prefix"),
        size("shingles").alias("shared"),
    )
    groups = checkpoint_and_release_shuffles(
        by_group.agg(F.sum("units").alias("units"), F.min("node").alias("head"))
    )

    def max_match_size(pos: Column) -> Column:
        return similarity.reach(col("size"), col("shared") - pos)

    top_tier = array_max(
        F.filter("tiers", lambda _, pos: max_match_size(pos) >= col("size"))
    )
    groups_with_home = groups.withColumn(
        "home_at", array_position("tiers", top_tier).cast("int") - 1
    )
    groups_with_home = groups_with_home.withColumn("home", get("prefix", "home_at"))
    postings = groups_with_home.select(
        "*", posexplode("prefix").alias("at", "shingle")
    ).withColumn("reach", max_match_size(col("at")))
    index_postings = postings.where("reach >= size").groupBy(
        "shingle", col("home").alias("meeting")
    )
    bucket_index = checkpoint_and_release_shuffles(
        index_postings.agg(
            F.min("size").alias("smallest"), F.max("reach").alias("furthest")
        )
    )

    candidates = join_dimension(
        postings, bucket_index, "shingle", "group", "inner"
    ).where("smallest <= reach AND size <= furthest")
    hub_rank_exprs = (
        "home <=> meeting AS resides",
        "(shared - home_at) / size AS centrality",
    )
    group_buckets = checkpoint_and_release_shuffles(
        candidates.selectExpr(
            "group", "meeting", "units", "head", *hub_rank_exprs
        ).distinct()
    )
    hub = max_by("head", struct("resides", "centrality", "head")).alias("hub")
    buckets = group_buckets.groupBy("meeting").agg(
        ceil(F.sum("units") / slice_units).alias("slices"), hub
    )
    assignments = join_dimension(
        members,
        group_buckets.select("group", "meeting", "resides"),
        "group",
        "node",
        "inner",
    )
    assignments = checkpoint_and_release_shuffles(
        assignments.select("node", "units", "meeting", "resides")
    )
    buckets = checkpoint_and_release_shuffles(buckets.where("slices > 2"))
    release_materialized(groups, bucket_index, group_buckets)
    return assignments, buckets


def _find_components(
    shingle_sets: DataFrame, similarity: SimilarityConfig, slice_units: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""

    def find_spanning_edges(tiled_nodes: DataFrame) -> DataFrame:
        return _group_by_tile(tiled_nodes, shingle_sets).applyInArrow(
            lambda tile: _Tile(tile, similarity).connect(), "a binary, b binary"
        )

    assignments, oversized_buckets = _assign_candidate_buckets(
        shingle_sets, similarity, slice_units
    )
    sliced = join_dimension(assignments, oversized_buckets, "meeting", "node")
    num_slices = col("slices")
    slice_id = _node_slice_id("slices")
    tiles = (
        when(num_slices.isNull(), array(lit(0)))
        .when(col("node") == col("hub"), sequence(lit(0), num_slices - 1))
        .otherwise(array(slice_id, (slice_id + 1) % num_slices))
    )
    components = connected_components(
        find_spanning_edges(sliced.withColumns({"label": col("node"), "tiles": tiles}))
    )
    if oversized_buckets.isEmpty():
        return components

    oversized_members = sliced.where(num_slices.isNotNull()).join(
        components, "node", "left"
    )
    oversized_members = checkpoint_and_release_shuffles(
        oversized_members.select(
            *assignments.columns, coalesce("component", "node").alias("label")
        )
    )
    component_sizes = (
        oversized_members.groupBy("meeting", "label")
        .agg(F.sum("units").alias("units"))
        .groupBy("meeting")
    )
    disconnected_buckets = component_sizes.agg(
        F.max(struct("units", "label"))["label"].alias("largest"),
        F.count("*").alias("parties"),
    )
    disconnected_buckets = checkpoint_and_release_shuffles(
        disconnected_buckets.where("parties > 1")
    )
    if disconnected_buckets.isEmpty():
        return components
    in_largest = col("label") == col("largest")
    is_home_bucket = col("resides")
    unresolved = join_dimension(
        oversized_members, disconnected_buckets, "meeting", "node", "inner"
    )
    inward_tiles = _in_grid(
        unresolved, "inwards", ~in_largest, is_home_bucket, slice_units
    )
    outward_tiles = _in_grid(
        unresolved, "outwards", in_largest, ~in_largest & is_home_bucket, slice_units
    )
    return connected_components(
        find_spanning_edges(inward_tiles.union(outward_tiles)).union(components)
    )


def _node_slice_id(count: str) -> Column:
    return pmod(xxhash64("node"), count)


def _in_grid(
    assignments: DataFrame,
    name: str,
    in_rows: Column,
    in_columns: Column,
    slice_units: int,
) -> DataFrame:
    """Add ``tiles`` so that, within a bucket, every ``in_rows`` node shares a tile with every ``in_columns`` node."""

    def count_slices(side: Column) -> Column:
        return ceil(F.sum(when(side, col("units"))) / slice_units)

    def tile_id(row: Column, column: Column) -> Column:
        return xxhash64(lit(name), row, column)

    def tiles_along_axis(
        condition: Column, length_col: str, tile_at: Callable[[Column], Column]
    ) -> Column:
        return when(
            condition, transform(sequence(lit(0), col(length_col) - 1), tile_at)
        ).otherwise(array())

    grid_shapes = assignments.groupBy("meeting").agg(
        count_slices(in_rows).alias("rows"), count_slices(in_columns).alias("columns")
    )
    row_tiles = tiles_along_axis(
        in_rows, "columns", lambda column: tile_id(_node_slice_id("rows"), column)
    )
    column_tiles = tiles_along_axis(
        in_columns, "rows", lambda row: tile_id(row, _node_slice_id("columns"))
    )
    grid_nodes = join_dimension(
        assignments.where(in_rows | in_columns),
        checkpoint_and_release_shuffles(grid_shapes.dropna()),
        "meeting",
        "node",
        "inner",
    )
    return grid_nodes.withColumn("tiles", array_union(row_tiles, column_tiles))


def _group_by_tile(tiled_nodes: DataFrame, shingle_sets: DataFrame) -> GroupedData:
    return (
        tiled_nodes.join(shingle_sets, "node")
        .withColumn("tiles", explode("tiles"))
        .groupBy("meeting", "tiles")
    )


class _Tile:
    """An in-memory self-join of one tile's nodes. Each set is a bitset over the shingles shared by two or more nodes."""

    def __init__(self, tile: pa.Table, similarity: SimilarityConfig) -> None:
        self.tile = tile
        self.similarity = similarity
        self.sizes = tile["size"].to_numpy()
        shingle_sets = tile["shingles"].combine_chunks()
        self.shared = shingle_sets.value_lengths().to_numpy()
        _, self.codes, self.holders = np.unique(
            shingle_sets.flatten().to_numpy(), return_inverse=True, return_counts=True
        )
        is_shared = self.holders[self.codes] > 1
        row_indices = np.repeat(np.arange(len(tile)), self.shared)
        bit_positions = np.cumsum(self.holders > 1)[self.codes]
        self.bits = np.zeros((len(tile), bit_positions.max() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self.bits,
            (row_indices, bit_positions >> 6),
            is_shared.astype(np.uint64) << (bit_positions & 63).view(np.uint64),
        )

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Filter each group against itself and earlier groups, and yield each member with its candidate matches."""
        _, first_rows, group_ids = np.unique(
            self.tile["group"].to_numpy(), return_index=True, return_inverse=True
        )
        prefix_lengths = (
            self.tile["tiers"].combine_chunks().value_lengths().to_numpy()[first_rows]
        )
        posting_groups, positions = enumerate_runs(prefix_lengths)
        postings = self.codes[
            counts_to_offsets(self.shared)[first_rows][posting_groups] + positions
        ]
        sizes = self.sizes[first_rows][posting_groups]
        max_match_sizes = self.similarity.reach(
            sizes, self.shared[first_rows][posting_groups] - positions
        )
        max_size_by_shingle = np.zeros(len(self.holders))
        for group, (start, end) in enumerate(
            pairwise(counts_to_offsets(prefix_lengths))
        ):
            max_size_by_shingle[postings[start:end]] = max_match_sizes[start:end]
            passes_filters = (sizes[:end] <= max_size_by_shingle[postings[:end]]) & (
                sizes[start] <= max_match_sizes[:end]
            )
            max_size_by_shingle[postings[start:end]] = 0
            candidates = np.flatnonzero(
                np.bincount(
                    posting_groups[:end][passes_filters], minlength=len(first_rows)
                )[group_ids]
            )
            yield from (
                (member, candidates) for member in np.flatnonzero(group_ids == group)
            )

    def _verify(
        self, member: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that meet the threshold against ``member``, and their Jaccard similarities."""
        overlaps = np.bitwise_count(self.bits[candidates] & self.bits[member]).sum(
            axis=1, dtype=np.int64
        )
        unions = self.sizes[member] + self.sizes[candidates] - overlaps
        is_match = 100 * overlaps >= self.similarity.min_percent * unions
        return candidates[is_match], (overlaps / unions)[is_match]

    def connect(self) -> pa.Table:
        """Return enough edges between labels to connect all similar nodes, skipping pairs already connected."""
        labels = self.tile["label"].combine_chunks().dictionary_encode()
        components = labels.indices.to_numpy().copy()
        for member, candidates in self._candidates():
            if len(
                unconnected := candidates[components[candidates] != components[member]]
            ):
                match_counts = np.bincount(
                    components[self._verify(member, unconnected)[0]],
                    minlength=len(components),
                )
                components[match_counts[components] > 0] = components[member]
        return pa.table(
            {"a": self.tile["label"], "b": labels.dictionary.take(components)}
        )

    def all_links(self) -> pa.Table:
        nodes = self.tile["node"].to_pylist()
        edges = set()
        for member, candidates in self._candidates():
            matches = zip(
                *self._verify(member, candidates[candidates != member]), strict=True
            )
            edges |= {
                (*sorted([nodes[member], nodes[other]]), similarity)
                for other, similarity in matches
            }
        return pa.Table.from_struct_array(pa.array(edges, pa.struct(_PAIRS)))
