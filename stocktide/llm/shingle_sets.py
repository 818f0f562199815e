"""Build the word shingle set of each distinct text, sorted in a global order with the rarest shingles first.

Distinct texts are hashed into buckets (see :mod:`~stocktide.llm.lots`), and each bucket looks up the frequencies
of its shingles. A very common text or shingle is thus shuffled once per task or bucket, at four bytes per request.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, explode, md5, unhex

from stocktide.llm.arrays import (
    SPLIT_AND_LOWER,
    TokenizedTexts,
    counts_to_offsets,
    chunk_slices,
    lists,
    concat_ranges,
)
from stocktide.llm.lots import (
    REQUEST_SCHEMA,
    FrequencyLookup,
    compute_frequency_tiers,
    count_lots,
    hash_bucket,
)

_SHINGLE_SET_SCHEMA = (
    "node binary, size bigint, shingles array<bigint>, tiers array<tinyint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``shingle_words``-word shingle sets have at least ``min_percent`` Jaccard similarity."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix filter length: one more than the number of shingles a matching set may be missing."""
        return size * (100 - self.min_percent) // 100 + 1

    def reach(
        self, size: Column | np.ndarray, overlap: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return the maximum size of a matching set, given an upper bound on the overlap."""
        return overlap * (100.0 + self.min_percent) / self.min_percent - size


def text_node_id() -> Column:
    """Return the 128-bit hash of ``text``, the node id shared by all its exact duplicates."""
    return unhex(md5("text")).alias("node")


def build_ordered_shingle_sets(
    texts: DataFrame, total_bytes: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return each distinct text's ``node``, its set ``size``, and the ``shingles`` it shares with other texts.

    Shingles are sorted by *tier*, the logarithm of their document frequency, and then by hash. Shingles unique
    to one text sort first and cannot match, so they are omitted. ``tiers`` covers the shingles in the prefix.
    A set whose prefix contains only unique shingles cannot match another set, so its arrays are empty.
    """
    num_buckets = count_lots(texts.sparkSession, total_bytes)
    by_bucket = texts.groupBy(hash_bucket(num_buckets, "text"))
    distinct_texts = by_bucket.agg(collect_set("text").alias("texts")).select(
        "lot", explode("texts").alias("text")
    )
    requests = distinct_texts.groupBy("lot").applyInArrow(
        lambda bucket: _build_frequency_requests(bucket, similarity, num_buckets),
        REQUEST_SCHEMA,
    )
    cogrouped = (
        distinct_texts.withColumn("node", text_node_id())
        .groupBy("lot")
        .cogroup(compute_frequency_tiers(requests).groupBy("lot"))
    )
    return cogrouped.applyInArrow(
        lambda bucket, responses: _order(bucket, responses, similarity),
        _SHINGLE_SET_SCHEMA,
    )


def _hash_shingles(bucket: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, and the hash count per text."""
    texts = bucket["text"].combine_chunks()
    shingles = []
    sizes = []
    for row_slice in chunk_slices(texts):
        words = TokenizedTexts(texts[row_slice], SPLIT_AND_LOWER)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        widths = np.repeat(np.minimum(words.counts, width), counts)
        hashes = words.window_hashes(concat_ranges(words.bounds[:-1], counts), widths)
        offsets = counts_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][counts > 0]] = True
        shingles.append(hashes[is_first])
        sizes.append(np.diff(counts_to_offsets(is_first)[offsets]))
    return np.concatenate(shingles), np.concatenate(sizes)


def _build_frequency_requests(
    bucket: pa.Table, similarity: SimilarityConfig, num_ranges: int
) -> pa.Table:
    return FrequencyLookup(
        _hash_shingles(bucket, similarity.shingle_words)[0]
    ).questions(bucket["lot"][0], num_ranges)


def _order(
    bucket: pa.Table, responses: pa.Table, similarity: SimilarityConfig
) -> pa.Table:
    shingles, sizes = _hash_shingles(bucket, similarity.shingle_words)
    tiers = FrequencyLookup(shingles).tiers(responses)
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    singleton_counts = np.bincount(text_indices[tiers == 0], minlength=len(sizes))
    prefix_lengths = np.where(
        sizes > 0, similarity.prefix_length(sizes) - singleton_counts, 0
    ).clip(0)
    selected = np.flatnonzero((tiers > 0) & (prefix_lengths[text_indices] > 0))
    selected = selected[np.lexsort([tiers[selected], text_indices[selected]])]
    offsets = counts_to_offsets((sizes - singleton_counts) * (prefix_lengths > 0))
    return pa.table(
        {
            "node": bucket["node"],
            "size": sizes,
            "shingles": lists(shingles[selected].view(np.int64), offsets),
            "tiers": lists(
                tiers[selected[concat_ranges(offsets[:-1], prefix_lengths)]],
                counts_to_offsets(prefix_lengths),
            ),
        }
    )
