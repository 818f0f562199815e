"""Connected components and chain resolution, each in a logarithmic number of iterations."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from stocktide.operators.skew import join_dimension
from stocktide.session import release_materialized, materialize

# Approximate number of edges a task holds in memory at a time.
LINKS_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected edges ``(a, b)`` with a representative of its ``component``.

    In each iteration, tasks contract the nodes connected by their local edges, and the edges are relabelled
    with the representatives until those remaining fit in one chunk. Choosing representatives with a reseeded
    hash shrinks any graph by a constant fraction per iteration (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). Edges are never grouped by node, so high-degree
    nodes do not cause skew.
    """
    remaining, mappings = _distinct_links(edges), []
    schema = "node {0}, component {0}".format(
        remaining.schema["a"].dataType.simpleString()
    )
    for seed in count():
        num_tasks = max(math.ceil(remaining.count() / LINKS_PER_CHUNK), 1)
        rank_a, rank_b, component_rank = (
            xxhash64(name, lit(seed)) for name in ("a", "b", "component")
        )
        ranked = remaining.select(
            "a", "b", rank_a.alias("rank_a"), rank_b.alias("rank_b")
        ).coalesce(num_tasks)
        local_labels = ranked.mapInArrow(
            partial(_merge_chunks, links_per_chunk=LINKS_PER_CHUNK), schema
        )
        if num_tasks == 1:
            mappings.append(materialize(local_labels))
            break
        mapping = materialize(
            local_labels.groupBy("node").agg(
                min_by("component", component_rank).alias("component")
            )
        )
        mappings.append(mapping)
        previous_edges = remaining
        remaining = _distinct_links(
            _relabel(_relabel(remaining, "a", "b", mapping), "b", "a", mapping)
        )
        release_materialized(previous_edges)
    release_materialized(remaining)
    labels = mappings.pop()
    for mapping in reversed(mappings):
        previous_labels = labels
        labels = materialize(_relabel(mapping, "component", "node", labels))
        release_materialized(previous_labels, mapping)
    return labels


def _distinct_links(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(normalized.distinct())


def _relabel(rows: DataFrame, column: str, other: str, mapping: DataFrame) -> DataFrame:
    labelled = join_dimension(rows, mapping.toDF(column, "merged"), column, other)
    return labelled.withColumn(column, coalesce("merged", column)).select(rows.columns)


def _merge_chunks(
    batches: Iterator[pa.RecordBatch], links_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk of edges to the lowest-ranked node reachable within that chunk."""
    for first_batch in batches:
        chunk, edge_count = [], 0
        for batch in chain([first_batch], batches):
            chunk.append(batch)
            if (edge_count := edge_count + len(batch)) >= links_per_chunk:
                break
        endpoints = pa.concat_arrays(
            [batch[side] for side in ("a", "b") for batch in chunk]
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate(
            [batch[side] for side in ("rank_a", "rank_b") for batch in chunk]
        )
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        roots = _find_component_roots(
            len(nodes), *np.split(np.argsort(rank_order)[codes], 2)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})


def _find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    root = np.arange(size)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, next)`` edges, one per node, to the terminal node ``end`` and the number of ``hops``.

    Pointer jumping doubles the distance covered by each unresolved chain per iteration. If an iteration
    resolves no chains, the remaining ones lead into cycles and get null ``end`` and ``hops``.
    """
    lookup = edges.selectExpr("node AS end", "true AS is_open")
    first_hops = join_dimension(
        edges.selectExpr("node", "next AS end", "1L AS hops"), lookup, "end", "node"
    )
    frontier = materialize(first_hops.fillna({"is_open": False}))
    paths, previous_count = frontier, None
    while (unresolved_count := frontier.filter("is_open").count()) not in (
        0,
        previous_count,
    ):
        lookup = paths.selectExpr(
            "node AS end", "end AS further_end", "hops AS further_hops", "is_open"
        )
        extended = join_dimension(
            frontier.filter("is_open").drop("is_open"), lookup, "end", "node", "inner"
        )
        frontier = materialize(
            extended.selectExpr(
                "node", "further_end AS end", "hops + further_hops AS hops", "is_open"
            )
        )
        paths = paths.filter("NOT is_open").unionByName(frontier)
        previous_count = unresolved_count
    is_resolved = ~col("is_open")
    return paths.select(
        "node", *(when(is_resolved, col(name)).alias(name) for name in ("end", "hops"))
    )
