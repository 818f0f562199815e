"""Index web archive captures by URL and timestamp using an external merge sort.

Each task sorts its partition into runs and splits them at shared range boundaries (splitters). Each
range is then merged independently by a k-way loser tree merge, and the ranges are concatenated to form
the index. Splitters are full sort keys, so the captures of a single heavily crawled URL can span as many
ranges as needed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    lower,
    md5,
    nullif,
    pmod,
    regexp_replace,
    reverse,
    split,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from stocktide.llm.arrays import lists
from stocktide.llm.corpus import checkpoint_and_release_shuffles
from stocktide.llm.url_filter import split_url
from stocktide.operators.ordering import BLOCK, with_block_offsets
from stocktide.operators.skew import join_dimension
from stocktide.session import release_materialized, shuffle_partitions

SAMPLES_PER_RANGE = 16
# Caps the sample size and the number of broadcast splitters.
MAX_RANGES = 100_000

Item = TypeVar("Item")


def url_key(url: Column) -> Column:
    """Build a SURT-style key that sorts URLs by site: ``https://www.a.org/X?y#z`` becomes ``org,a)/x?y``."""
    host, path, query = split_url(url)
    host_labels = split(
        regexp_replace(host, r"^(?:[^@]*@)?(?:www\.)?|:(?:80|443)$", ""), r"\."
    )
    path_and_query = concat(coalesce(nullif(path, lit("")), lit("/")), query)
    return concat(
        array_join(reverse(host_labels), ","), lit(")"), lower(path_and_query)
    )


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs using a loser tree, with one comparison per item per level. Ties go to the earlier run.

    Each internal node stores the loser of its comparison, so after an item is yielded, only the comparisons
    on the path from its run's leaf to the root are replayed.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(runs)
    sentinel = object()

    def next_entry(run_id: int) -> tuple:
        item = next(iterators[run_id], sentinel)
        return (True, 0, run_id) if item is sentinel else (False, item, run_id)

    winners = [None] * num_runs + [next_entry(run_id) for run_id in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run_id = winners[1] if num_runs else (True, 0, 0)
    while not is_exhausted:
        yield item
        winner = next_entry(run_id)
        node = (num_runs + run_id) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
        is_exhausted, item, run_id = winner


def index_captures(captures_df: DataFrame, range_rows: int = 200_000) -> DataFrame:
    """Add ``url_key`` and two 1-based row numbers: ``position`` (global) and ``capture_no`` (per URL key).

    ``captures_df`` must have ``url`` and ``captured_at``. Other columns pass through, unless an added column
    replaces them. A null or malformed URL gets the key ``)/``, and null timestamps sort first. Ties on key and
    timestamp are broken by a row hash, and duplicate rows each get their own position. Empty input produces an
    empty result. Each merge holds about ``range_rows`` captures, or more if the number of ranges is capped by
    ``MAX_RANGES``; neither setting affects the result.
    """
    input_df = captures_df.drop("url_key", "position", "capture_no")
    timestamp = coalesce(date_format("captured_at", "yyyyMMddHHmmssSSSSSS"), lit(""))
    tiebreaker = md5(to_json(struct("*")))
    sort_key = concat_ws("\0", url_key(col("url")), timestamp, tiebreaker).cast(
        "binary"
    )
    row = struct("*", url_key(col("url")).alias("url_key"))
    entries_df = checkpoint_and_release_shuffles(
        input_df.select(sort_key.alias("key"), row.alias("row"))
    )

    block_field = StructField(BLOCK, LongType())
    run_schema = StructType(
        [block_field, StructField("run", ArrayType(entries_df.schema))]
    )
    merged_schema = StructType(
        [block_field, StructField("place", LongType()), entries_df.schema["row"]]
    )
    splitters = captures_df.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(entries_df, range_rows)
    )
    runs_df = entries_df.sortWithinPartitions("key").mapInArrow(
        partial(_split_runs_by_range, splitters=splitters), run_schema
    )
    merged_df = checkpoint_and_release_shuffles(
        runs_df.groupBy(BLOCK).applyInArrow(_merge_runs, merged_schema)
    )
    release_materialized(entries_df)

    indexed_df, _ = with_block_offsets(merged_df, before=lit(1))
    indexed_df = indexed_df.select(
        "row", "row.url_key", (col("before") + col("place") + 1).alias("position")
    )
    url_stats_df = indexed_df.groupBy("url_key").agg(
        F.min("position").alias("first"), count("*").alias("captures")
    )
    joined_df = join_dimension(
        indexed_df, url_stats_df.filter("captures > 1"), "url_key", "position"
    )
    return joined_df.selectExpr(
        "row.*", "position", "position - coalesce(first, position) + 1 AS capture_no"
    )


def _sample_range_boundaries(entries_df: DataFrame, range_rows: int) -> list[bytes]:
    """Return boundary keys that split the index into roughly equal ranges, sampling a few keys per range."""
    num_rows = entries_df.count()
    num_ranges = min(
        max(shuffle_partitions(entries_df.sparkSession), num_rows // range_rows + 1),
        MAX_RANGES,
    )
    stride = max(num_rows // (num_ranges * SAMPLES_PER_RANGE), 1)
    sample_df = (
        entries_df.select("key")
        .filter(pmod(xxhash64("key"), lit(stride)) == 0)
        .distinct()
    )
    return sorted(sample_df.toArrow()["key"].to_pylist())[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]


def _split_runs_by_range(
    batches: Iterator[pa.RecordBatch], splitters: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        range_ids = np.array(
            [bisect_right(splitters.value, key) for key in batch["key"].to_pylist()],
            np.int64,
        )
        unique_ids, starts = np.unique(range_ids, return_index=True)
        yield pa.record_batch(
            {
                BLOCK: unique_ids,
                "run": lists(batch.to_struct_array(), np.append(starts, len(batch))),
            }
        )


def _merge_runs(runs: pa.Table) -> pa.Table:
    run_lists = runs["run"].combine_chunks()
    keys, rows = run_lists.flatten().flatten()
    indexed_keys = list(zip(keys.to_pylist(), range(len(keys)), strict=True))
    ends = np.cumsum(run_lists.value_lengths().to_numpy()).tolist()
    merged = loser_tree_merge(
        [indexed_keys[start:end] for start, end in zip([0, *ends], ends)]
    )
    rows = rows.take([row_index for _, row_index in merged])
    return pa.table(
        {
            BLOCK: pa.repeat(runs[BLOCK][0], len(rows)),
            "place": np.arange(len(rows)),
            "row": rows,
        }
    )
