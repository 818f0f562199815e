"""Test substring deduplication against a brute-force count of all word windows."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby, product

import pytest

from stocktide.llm import substring_dedup
from stocktide.llm.corpus import read_corpus
from stocktide.llm.substring_dedup import DifferenceCover, remove_repeated_windows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    get_executed_plan,
    random_text,
    random_words,
    with_conflicting_columns,
    split_words,
    write_corpus,
)


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    def sliding_windows(words: list[str]) -> list[str]:
        return [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in sliding_windows(split_words(text))
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in enumerate(sliding_windows(words))
            if ngram_counts[ngram] > 1
        ]
        removed = {
            pos for start in duplicate_starts for pos in range(start, start + window)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                tuple((run[0], run[-1] + 1) for run in runs),
                deduped_text,
            )
        )
    return results


def cleaned(docs_df, **kwargs) -> list[tuple]:
    rows = collect_rows(remove_repeated_windows(docs_df, **kwargs))
    return [
        (*counts, tuple((span["start"], span["end"]) for span in spans), text)
        for *counts, spans, text in rows
    ]


def test_removes_window_length_duplicates_but_not_shorter_ones_at_all_alignments(spark):
    rows = []
    for first_offset, second_offset, length in product(range(21), range(21), (34, 35)):
        passage = [
            f"{first_offset}.{second_offset}.{length}.{pos}" for pos in range(length)
        ]
        for offset in (first_offset, second_offset):
            unique_words = [
                f"{len(rows)}:{pos}" for pos in range(offset + first_offset % 2)
            ]
            rows.append(
                (
                    len(rows),
                    " ".join(unique_words[:offset] + passage + unique_words[offset:]),
                )
            )
    actual = cleaned(documents(spark, rows))
    assert Counter(n_removed for _, _, n_removed, _, _ in actual) == {0: 882, 35: 882}
    assert_same_rows(actual, reference_substring_dedup(rows, 35))


def test_edge_case_duplicate_and_long_texts_match_brute_force(wide_spark):
    rng = random.Random(2)
    passage = random_words(rng, 60)
    rows = [
        (1, "\t".join(passage)),
        (
            2,
            f"{random_text(rng, 250_000)} {' '.join(passage[5:50])}\n{random_text(rng, 50)}",
        ),
        (3, " ".join(passage).upper()),
        (4, "again " * 36),
        (5, "once " * 35),
        (6, f"{(repeated_text := random_text(rng, 40))} between {repeated_text}"),
        *[(7, random_text(rng, 50))] * 2,
        (None, random_text(rng, 80)),
        *(
            (100 + i, f"{random_text(rng, i)} {' '.join(passage[:40])}")
            for i in range(60)
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_same_rows(
        cleaned(with_conflicting_columns(documents(wide_spark, rows))),
        reference_substring_dedup(rows, 35),
    )


@pytest.mark.parametrize(
    ("window", "cover"),
    [(9, DifferenceCover(7, (0, 1, 3))), (7, DifferenceCover(7, (1, 2, 4)))],
)
def test_overlapping_duplicates_from_small_vocabulary_match_brute_force(
    spark, window, cover
):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(120)
    ]
    expected = reference_substring_dedup(rows, window)
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)
    assert_same_rows(
        cleaned(documents(spark, rows), window=window, cover=cover), expected
    )


def test_duplicate_rows_exceeding_batch_size_are_collapsed_and_restored(
    wide_spark, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "LOT_BYTES", 1000)
    monkeypatch.setattr(substring_dedup, "_COPIES_AT_ONCE", 7)
    rng = random.Random(21)
    hot_text = random_text(rng, 50)
    rows = [
        *[(1, hot_text)] * 49,
        *[(None, "too short")] * 50,
        (2, f"{random_text(rng, 9)} {hot_text} end"),
        (3, random_text(rng, 99)),
    ]
    rows += EDGE_CASE_DOCUMENTS
    assert_same_rows(
        cleaned(documents(wide_spark, rows)), reference_substring_dedup(rows, 35)
    )


def test_batch_with_many_chunks_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "count_lots", lambda *_: 1)
    rng = random.Random(22)
    passages = [random_text(rng, rng.randint(30, 60)) for _ in range(300)]
    rows = [
        (
            doc_id,
            f"{random_text(rng, 1200)} {rng.choice(passages)} {random_text(rng, doc_id % 9)}",
        )
        for doc_id in range(400)
    ]
    assert_same_rows(
        cleaned(documents(spark, rows)), reference_substring_dedup(rows, 35)
    )


def test_corpus_is_scanned_once(spark, tmp_path):
    rng = random.Random(23)
    data_dir = write_corpus(
        tmp_path,
        documents=list(enumerate([random_text(rng, 60) for _ in range(9)] * 2)),
    )
    result_df = remove_repeated_windows(read_corpus(spark, data_dir))
    result_df.collect()
    assert (
        get_executed_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


def test_empty_input(spark):
    assert cleaned(documents(spark, [])) == []


def test_rejects_settings_that_could_miss_duplicates(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="too short"):
        remove_repeated_windows(documents(spark, []), window=20)
