"""Compute corpus-wide hash frequencies and map them back to the texts, shuffling the texts only once.

Texts are hash-partitioned into buckets of bounded size (the ``lot`` column). Each bucket pre-aggregates its hashes
and sends one *request* entry per distinct hash, partitioned by hash range. Each range sums the buckets' counts and
returns a *response* with each hash's frequency *tier*, ``floor(log2(count))``, so tier 0 means a single occurrence.

Responses preserve request order, so neither needs a document id or position, and even a hot hash is sent only
once per bucket. All of this depends only on the texts, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from stocktide.llm.arrays import counts_to_offsets, lists
from stocktide.session import shuffle_partitions

LOT_BYTES = 8 << 20
# Smaller buckets do not justify the overhead of a separate task.
MIN_BUCKET_BYTES = 1 << 16

REQUEST_SCHEMA = "range int, lot int, counts array<int>, hashes array<int>"
CHECKED_REQUEST_SCHEMA = f"{REQUEST_SCHEMA}, checks array<bigint>"
_RESPONSE_SCHEMA = "range int, lot int, tiers array<tinyint>"


def count_lots(spark: SparkSession, total_bytes: int) -> int:
    """Return the number of buckets needed to keep each within ``LOT_BYTES`` and to give every task work."""
    bytes_per_task = total_bytes / shuffle_partitions(spark)
    return max(
        math.ceil(total_bytes / min(max(bytes_per_task, MIN_BUCKET_BYTES), LOT_BYTES)),
        1,
    )


def hash_bucket(num_buckets: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int").alias("lot")


class FrequencyLookup:
    """A corpus-wide frequency lookup for one bucket's 64-bit ``hashes``, which may be unsorted and contain duplicates.

    The high 32 bits of a hash select its range and only the low 32 bits are sent, so a collision may overestimate a
    tier. Where that would affect correctness, pass ``checks``: 64 extra bits per hash, which are sent in full.
    """

    def __init__(self, hashes: np.ndarray, checks: np.ndarray | None = None) -> None:
        self._hashes, self._checks = hashes, checks
        self._firsts, self._codes = _unique_row_indices(
            [hashes] if checks is None else [hashes, checks]
        )

    def questions(
        self, bucket_id: pa.Scalar, range_count: int, weights: np.ndarray | None = None
    ) -> pa.Table:
        """Build one request row per non-empty hash range. ``weights`` sets each input hash's count (default 1)."""
        hashes = self._hashes[self._firsts]
        payload = {
            "counts": np.bincount(self._codes, weights).astype(np.int32),
            "hashes": hashes.astype(np.int32),
        }
        if self._checks is not None:
            payload["checks"] = self._checks[self._firsts].view(np.int64)
        range_ids = ((hashes >> 32) * range_count >> 32).astype(np.int32)
        offsets = np.flatnonzero(np.diff(range_ids, prepend=-1, append=range_count))
        list_columns = {
            name: lists(values, offsets) for name, values in payload.items()
        }
        return pa.table(
            {
                "range": range_ids[offsets[:-1]],
                "lot": pa.repeat(bucket_id, len(offsets) - 1),
                **list_columns,
            }
        )

    def tiers(self, responses: pa.Table) -> np.ndarray:
        """Return each hash's frequency tier in input order, given the responses to this bucket's requests."""
        return (
            responses.sort_by("range")["tiers"]
            .combine_chunks()
            .flatten()
            .to_numpy()[self._codes]
        )


def compute_frequency_tiers(questions: DataFrame) -> DataFrame:
    """Return ``range``, ``lot`` and ``tiers`` for each request row from all buckets' :meth:`FrequencyLookup.questions`."""
    return questions.groupBy("range").applyInArrow(
        _compute_range_tiers, _RESPONSE_SCHEMA
    )


def _compute_range_tiers(questions: pa.Table) -> pa.Table:
    list_columns = [
        column.combine_chunks()
        for column in questions.drop_columns(["range", "lot"]).columns
    ]
    counts, *keys = (column.flatten().to_numpy() for column in list_columns)
    _, codes = _unique_row_indices(keys)
    tiers = np.log2(np.bincount(codes, counts)).astype(np.int8)[codes]
    return questions.select(["range", "lot"]).append_column(
        "tiers", lists(tiers, counts_to_offsets(list_columns[0].value_lengths()))
    )


def _unique_row_indices(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, sorted by row value, and each input row's zero-based dense rank."""
    order = np.lexsort(columns[::-1]) if len(columns) > 1 else np.argsort(columns[0])
    is_new = np.ones(len(order), bool)
    is_new[1:] = np.any([np.diff(column[order]) != 0 for column in columns], axis=0)
    codes = np.empty(len(order), np.int64)
    codes[order] = np.cumsum(is_new) - 1
    return order[is_new], codes
