"""Test hash frequency counting across lots (batches) against an in-memory count."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktide.llm.lots import (
    LOT_BYTES,
    FrequencyLookup,
    compute_frequency_tiers,
    count_lots,
)


def compute_tiers(
    spark, lookups: list[FrequencyLookup], range_count: int
) -> list[list[int]]:
    requests = [
        lookup.questions(pa.scalar(lot, pa.int32()), range_count)
        for lot, lookup in enumerate(lookups)
    ]
    responses = compute_frequency_tiers(
        spark.createDataFrame(pa.concat_tables(requests).combine_chunks())
    ).toArrow()
    return [
        lookup.tiers(responses.filter(pc.field("lot") == lot)).tolist()
        for lot, lookup in enumerate(lookups)
    ]


def test_tiers_reflect_hash_counts_across_all_lots(spark):
    rng = np.random.default_rng(24)
    hash_pool = rng.integers(2**64, size=500, dtype=np.uint64)
    lots = [
        hash_pool[rng.zipf(1.3, size) % len(hash_pool)] for size in (900, 0, 1, 400)
    ]
    counts = Counter(np.concatenate(lots).tolist())
    expected = [
        [counts[hash_value].bit_length() - 1 for hash_value in lot.tolist()]
        for lot in lots
    ]
    assert compute_tiers(spark, [FrequencyLookup(lot) for lot in lots], 7) == expected


def test_checksums_resolve_hash_collisions_within_and_across_lots(spark):
    hashes = np.full((2, 3), 2**64 - 1, np.uint64)
    checksums = np.array([[1, 2, 1], [3, 4, 2]], np.uint64)
    assert compute_tiers(spark, list(map(FrequencyLookup, hashes, checksums)), 3) == [
        [1, 1, 1],
        [0, 0, 1],
    ]


def test_lot_size_is_bounded_for_any_input_size(spark):
    assert count_lots(spark, 0) == 1
    assert count_lots(spark, 10**14) * LOT_BYTES >= 10**14
