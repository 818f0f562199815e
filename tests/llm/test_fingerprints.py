"""Test document fingerprints against a reference implementation of closed syncmers."""

from __future__ import annotations

import random
from base64 import b64decode

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stocktide.llm.arrays import GOLDEN_RATIO_64
from stocktide.llm.fingerprints import (
    Syncmers,
    compare_fingerprints,
    fingerprint_documents,
    find_shared_passages,
)
from stocktide.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)


def reference_positions(text: str | None, k: int, s: int) -> list[int]:
    data = (text or "").encode()
    smer_hashes = [
        int.from_bytes(data[i : i + s], "little") * int(GOLDEN_RATIO_64) % 2**64 >> 32
        for i in range(len(data))
    ]
    starts = range(len(data) - k + 1)
    return [
        i
        for i in starts
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ] or [0]


@given(
    st.lists(st.text("ab é😀", max_size=60), min_size=1, max_size=5),
    st.integers(1, 8),
    st.integers(1, 20),
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(texts, s, margin):
    anchors = Syncmers(s + margin, s).anchors(pa.array(texts))
    assert [doc_anchors.positions.tolist() for doc_anchors in anchors] == [
        reference_positions(text, s + margin, s) for text in texts
    ]


def test_anchors_are_context_independent_with_bounded_gaps():
    rng, syncmers = random.Random(10), Syncmers()
    passage = random_text(rng, 300)
    prefix = random_text(rng, 7, "de")
    standalone, embedded = syncmers.anchors(
        pa.array([passage, prefix + passage + "after"])
    )
    shifted = embedded.positions - len(prefix.encode())
    in_passage = (shifted >= 0) & (shifted + syncmers.k <= len(passage))
    assert shifted[in_passage].tolist() == standalone.positions.tolist()
    assert embedded.hashes[in_passage].tolist() == standalone.hashes.tolist()
    assert np.diff(standalone.positions).max() <= syncmers.k - syncmers.s


def test_fingerprints_fully_cover_edge_case_and_very_long_texts(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (1, random_text(random.Random(11), 200_000))]
    result_df = fingerprint_documents(with_conflicting_columns(documents(spark, rows)))
    actual = collect_rows(result_df)
    expected = [
        (doc_id, tuple(reference_positions(text, 24, 5))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(doc_id, tuple(positions)) for doc_id, _, positions in actual], expected
    )
    assert all(
        len(b64decode(fingerprint)) == 4 * len(positions)
        for _, fingerprint, positions in actual
    )
    assert len({fingerprint for _, fingerprint, _ in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert "Exchange" not in get_executed_plan(result_df)


def test_similarity_reflects_text_overlap(spark):
    rng = random.Random(12)
    a, b, c, d = (random_text(rng, 500) for _ in range(4))
    versions = [(a + b, a + b, a + c, c + d), (None, "", "x", a)]
    df = create_literal_df(spark, versions, "w string, x string, y string, z string")
    (text_scores,), (null_scores,) = collect_rows(
        df.select(compare_fingerprints(*map(col, "wxyz"))["likeness"])
    )
    assert text_scores == pytest.approx([1, 1, 1 / 3, 0], abs=0.04)
    assert null_scores == [1, 1, 0, 0]


def test_locates_moved_passages_in_both_texts(spark):
    rng = random.Random(13)
    a, b, filler = (random_text(rng, 200) for _ in range(3))
    df = create_literal_df(
        spark,
        [(a + b, b + filler + a), (a, b), (None, None)],
        "text string, other string",
    )
    (moved,), *unrelated = collect_rows(
        df.select(find_shared_passages(col("text"), col("other")))
    )
    assert unrelated == [([],), ([],)]
    assert [passage["other_start"] - passage["start"] for passage in moved] == [
        len(b + filler),
        -len(a),
    ]
    assert [passage["length"] for passage in moved] == pytest.approx(
        [len(a), len(b)], abs=38
    )


def test_handles_empty_input(spark):
    assert collect_rows(fingerprint_documents(documents(spark, []))) == []
