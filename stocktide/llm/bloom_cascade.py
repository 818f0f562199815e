"""Exact membership tests over a known universe of keys, using a Bloom filter cascade.

The first filter stores the listed keys. The second stores the first's false positives (unlisted keys),
the third stores the second's false positives (listed keys), and so on until a filter has none. A key in
the universe is listed if and only if it passes an odd number of consecutive filters, starting from the
first (Larisch et al., "CRLite", 2017). This takes a few bytes per listed key, regardless of key length.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    count_if,
    lit,
    struct,
    xxhash64,
)

from stocktide.llm.arrays import counts_to_offsets, lists, mix64
from stocktide.llm.corpus import checkpoint_and_release_shuffles, share
from stocktide.session import release_materialized

# Limits each filter's false positive rate to 1 in 2**8, so few levels are needed.
MIN_HASHES = 8


def key_digest(key: Column) -> Column:
    """Compute the 128-bit digest that identifies a key in a cascade."""
    return struct(
        xxhash64(lit(1), key).alias("high"), xxhash64(lit(2), key).alias("low")
    )


@dataclass(frozen=True)
class _BloomParams:
    level: int
    hashes: int
    words: int

    def bits(self, digests: pa.StructArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the word index and bit mask of every key, once per hash function."""
        high, low = (half.to_numpy().view(np.uint64) for half in digests.flatten())
        for hash_index in range(self.hashes):
            hash_values = mix64(mix64(high + (self.level << 16 | hash_index)) ^ low)
            yield ((hash_values >> 6) % self.words).view(np.int64), np.uint64(1) << (
                hash_values & 63
            )


@dataclass(frozen=True)
class _BloomFilter:
    shape: _BloomParams
    words: np.ndarray

    def passes(self, digests: pa.StructArray) -> np.ndarray:
        return np.all(
            [
                self.words[indices] & masks != 0
                for indices, masks in self.shape.bits(digests)
            ],
            axis=0,
        )


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for keys in its universe. Other keys may yield false positives."""

    filters: tuple[_BloomFilter, ...]

    def holds(self, digests: pa.StructArray) -> np.ndarray:
        is_listed = np.zeros(len(digests), bool)
        candidates = np.arange(len(digests))
        for bloom in self.filters:
            candidates = candidates[bloom.passes(digests.take(candidates))]
            is_listed[candidates] ^= True
        return is_listed

    def flags(self, spark: SparkSession, digests: Column) -> Column:
        """Map a column of digest arrays to boolean arrays indicating which digests are listed."""
        broadcast_cascade = share(spark, self)

        @arrow_udf("array<boolean>")
        def probe_cascade(arrays: pa.Array) -> pa.Array:
            return lists(
                broadcast_cascade.value.holds(arrays.flatten()),
                counts_to_offsets(arrays.value_lengths().to_numpy()),
            )

        return probe_cascade(digests)


def build_cascade(df: DataFrame, min_hashes: int = MIN_HASHES) -> BloomCascade:
    """Build a cascade from one row per key, with columns ``digest`` (from :func:`key_digest`) and ``is_listed``."""
    included_df = df.filter("is_listed").select("digest")
    excluded_df = df.filter("NOT is_listed").select("digest")
    num_included, num_unlisted = df.agg(
        count_if("is_listed"), count_if(~col("is_listed"))
    ).first()
    # Size the first filter so its expected false positives do not outnumber the listed keys.
    num_hashes = max(min_hashes, (num_unlisted // max(num_included, 1)).bit_length())
    filters = []
    while num_included:
        shape = _BloomParams(
            len(filters),
            num_hashes,
            math.ceil(num_included * num_hashes / math.log(2) / 64),
        )
        filters.append(_build_bloom_filter(shape, included_df))
        broadcast_filter = share(df.sparkSession, filters[-1])
        false_positives_df = checkpoint_and_release_shuffles(
            excluded_df.mapInArrow(
                partial(_apply_bloom_filter, bloom=broadcast_filter), excluded_df.schema
            )
        )
        release_materialized(excluded_df)
        included_df, excluded_df, num_included, num_hashes = (
            false_positives_df,
            included_df,
            false_positives_df.count(),
            min_hashes,
        )
    release_materialized(included_df, excluded_df)
    return BloomCascade(tuple(filters))


def _build_bloom_filter(shape: _BloomParams, keys_df: DataFrame) -> _BloomFilter:
    masks_df = keys_df.mapInArrow(
        partial(_compute_bit_masks, shape=shape), "word bigint, bits bigint"
    )
    nonzero_words = masks_df.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(shape.words, np.uint64)
    words[nonzero_words["word"].to_numpy()] = (
        nonzero_words["bits"].to_numpy().view(np.uint64)
    )
    return _BloomFilter(shape, words)


def _compute_bit_masks(
    batches: Iterator[pa.RecordBatch], shape: _BloomParams
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for indices, masks in shape.bits(batch["digest"]):
            yield pa.record_batch({"word": indices, "bits": masks.view(np.int64)})


def _apply_bloom_filter(
    batches: Iterator[pa.RecordBatch], bloom: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(bloom.value.passes(batch["digest"]))
