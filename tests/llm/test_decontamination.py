"""Test decontamination against a reference edit distance, using synthetic benchmark items and edited copies."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stocktide.llm.decontamination import (
    MatchConfig,
    find_closest_span,
    drop_contaminated,
    find_leaks,
)
from stocktide.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    random_text,
    random_words,
    with_conflicting_columns,
)


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id long, text string")
    )


def edit_distance(item: list, text: list, anywhere: bool = False) -> int:
    row = [0 if anywhere else i for i in range(len(text) + 1)]
    for item_word in item:
        prev_row, row = row, [row[0] + 1]
        for i, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (item_word != text_word),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def leaks(docs_df, benchmark_df, **kwargs) -> list[tuple]:
    rows = collect_rows(find_leaks(docs_df, benchmark_df, **kwargs))
    return [
        (doc_id, tuple(tuple(leak.values()) for leak in doc_leaks))
        for doc_id, doc_leaks in rows
    ]


@given(
    st.lists(st.integers(0, 2), max_size=8), st.lists(st.integers(0, 2), max_size=20)
)
def test_closest_span_has_minimum_edit_distance(item, text):
    edits, start, end = find_closest_span(np.array(item), np.array(text))
    assert (
        edits
        == edit_distance(item, text, anywhere=True)
        == edit_distance(item, text[start:end])
    )


def test_recall_meets_target_at_edit_limit_without_false_positives(wide_spark):
    rng = random.Random(14)
    items = [
        random_words(rng, rng.choice([10, 14, 23, 37, 59, 150])) for _ in range(60)
    ]
    rows, within_limit = [], {}
    for doc_id in range(600):
        item = items[doc_id % len(items)]
        edited = apply_random_edits(rng, item, len(item) // (5 if doc_id < 480 else 3))
        words = (
            random_words(rng, rng.randrange(30))
            + edited
            + random_words(rng, rng.randrange(30))
        )
        rows.append((doc_id, " ".join(words)))
        if (edits := edit_distance(item, words, anywhere=True)) <= len(item) // 5:
            within_limit[doc_id, doc_id % len(items)] = edits
    benchmark_df = benchmark(wide_spark, enumerate(map(" ".join, items)))
    results = leaks(documents(wide_spark, rows), benchmark_df, block_bytes=10_000)
    detected = {
        (doc_id, leak[0]): leak[1]
        for doc_id, doc_leaks in results
        for leak in doc_leaks
    }
    assert detected.items() <= within_limit.items()
    assert 480 <= len(within_limit) < 600 and len(detected) >= 0.97 * len(within_limit)


@pytest.mark.parametrize("runs", [1, 2])
@pytest.mark.parametrize(
    ("removed", "added"),
    [(1, 0), (0, 1), (1, 1)],
    ids=["deleted", "inserted", "replaced"],
)
def test_recall_meets_target_with_contiguous_word_edits(spark, removed, added, runs):
    rng = random.Random(17)
    items = [
        random_words(rng, size) for size in [10, 15, 25, 35, 40, 50, 55, 60, 150] * 5
    ]
    rows = []
    for doc_id, item in enumerate(items * 10):
        edited = list(item)
        run_length = len(item) // 5 // runs
        segment_length = len(item) // runs
        for run in reversed(range(runs)):
            start = run * segment_length + rng.randrange(
                segment_length - run_length + 1
            )
            edited[start : start + removed * run_length] = random_words(
                rng, added * run_length
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    random_words(rng, rng.randrange(9)) + edited + random_words(rng, 9)
                ),
            )
        )
    results = leaks(
        documents(spark, rows), benchmark(spark, enumerate(map(" ".join, items)))
    )
    detected = [
        (doc_id, leak[0]) for doc_id, doc_leaks in results for leak in doc_leaks
    ]
    assert all(item_id == doc_id % len(items) for doc_id, item_id in detected)
    assert len(detected) >= 0.99 * len(rows)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rng = random.Random(15)
    item = random_words(rng, 20)
    other = random_text(rng, 12)
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, other),
        (2, None),
        (3, ""),
        (4, "twice the same row"),
    ]
    contaminated = [
        (1, ", ".join(item).upper(), ((1, 0, 0, 20),)),
        (
            2,
            f"{random_text(rng, 300_000)} {' '.join(item)}",
            ((1, 0, 300_000, 300_020),),
        ),
        (
            3,
            " ".join(["x", *item[:9], "x", *item[10:], *item, *item]),
            ((1, 0, 21, 41),),
        ),
        *[(None, f"{other}\n{' '.join(item)}", ((None, 0, 0, 12), (1, 0, 12, 32)))] * 2,
        *[(-5, "twice the same row", ((4, 0, 0, 4),))] * 2,
    ]
    edge_cases = [row for row in EDGE_CASE_DOCUMENTS if row[0] != -5]
    clean = [
        *edge_cases,
        (1, random_text(rng, 99)),
        (5, " ".join(item[:10])),
        (6, " ".join(item[10:])),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*(row[:2] for row in contaminated), *clean]).coalesce(1)
    )
    expected = [
        *((doc_id, doc_leaks) for doc_id, _, doc_leaks in contaminated),
        *((doc_id, ()) for doc_id, _ in clean),
    ]
    assert_same_rows(leaks(docs_df, benchmark(spark, items)), expected)
    assert_same_rows(
        collect_rows(drop_contaminated(docs_df, benchmark(spark, items))),
        collect_rows(docs_df)[len(contaminated) :],
    )


def test_detects_short_items_and_scripts_without_spaces(spark):
    items = [
        (1, "Name the seventh moon"),
        (2, "zorblat"),
        (3, "青い倉庫には箱が何個ありますか"),
        (4, "三只猫"),
        (5, "?!"),
    ]
    rows = [
        (1, "Please “name the SEVENTH moon”, zorblat", ((1, 0, 1, 5), (2, 0, 5, 6))),
        (2, "name the sixth moon of zorblats, or name the", ()),
        (3, "seventh moon", ()),
        (4, "問題：青い倉庫には箱が何個ありますかと聞く", ((3, 0, 2, 17),)),
        (5, "青い倉庫には皿が何個ありますか", ((3, 1, 0, 15),)),
        (6, "我有三只猫。", ((4, 0, 2, 5),)),
    ]
    docs_df = documents(spark, [row[:2] for row in rows]).coalesce(1)
    assert_same_rows(
        leaks(docs_df, benchmark(spark, items)),
        [(doc_id, doc_leaks) for doc_id, _, doc_leaks in rows],
    )


def test_handles_empty_documents_or_benchmark(spark):
    text = random_text(random.Random(16), 20)
    assert leaks(documents(spark, []), benchmark(spark, [(1, text)])) == []
    assert leaks(documents(spark, [(1, text)]), benchmark(spark, [])) == [(1, ())]


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="40 percent"):
        MatchConfig(max_edit_percent=50)
