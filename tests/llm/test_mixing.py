"""Test source mixing against hand-computed token budgets and a sequential scan of each leaf's epochs."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from stocktide.llm.mixing import (
    MixtureLevel,
    MixtureConfig,
    compute_leaf_budgets,
    mix_documents,
    select_mixture,
)
from stocktide.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, with_conflicting_columns, split_words

LEVELS = (
    MixtureLevel("domain", {"web": 3, "books": 1, "spam": 0}),
    MixtureLevel("lang", {"en": 2}),
    MixtureLevel("source"),
)


def make_corpus_df(spark, rows):
    return create_literal_df(
        spark,
        rows,
        "doc_id long, text string, domain string, lang string, source string",
    )


@pytest.mark.parametrize(
    ("tokens", "expected"),
    [
        (36, [9, 9, 9, 9]),
        (120, [20, 40, 30, 30]),
        (280, [20, 100, 90, 70]),
        (800, [20, 100, 200, 480]),
        (9999, [20, 100, 200, 2000]),
    ],
    ids=[
        "by weight",
        "to a sibling source",
        "to a sibling language",
        "to another domain",
        "all there is",
    ],
)
def test_redistributes_shortfall_to_siblings_before_higher_levels(
    spark, tokens, expected
):
    eligible_leaves = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 50,
        ("web", "de", "c"): 100,
        ("books", "en", "d"): 1000,
    }
    leaves = eligible_leaves | {("spam", "en", "e"): 500}
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, "w " * size, *path)
            for doc_id, (path, size) in enumerate(leaves.items())
        ],
    )
    actual = collect_rows(
        compute_leaf_budgets(docs_df, MixtureConfig(LEVELS, tokens, max_epochs=2))
    )
    assert {tuple(path): budget for path, _, budget in actual} == dict(
        zip(eligible_leaves, expected, strict=True)
    )


def test_allocates_remainder_tokens_to_tied_siblings_in_name_order(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, "w " * 9, "web", "en", source)
            for doc_id, source in enumerate("cab")
        ],
    )
    actual = collect_rows(
        compute_leaf_budgets(docs_df, MixtureConfig(LEVELS, tokens=11))
    )
    assert {path[2]: budget for path, _, budget in actual} == {"a": 4, "b": 4, "c": 3}


def test_each_leaf_fills_token_budget_in_seeded_epoch_order(wide_spark):
    rng = random.Random(6)
    paths = [("web", "en", "hot")] * 8 + [
        ("web", "de", "a"),
        ("books", "en", "b"),
        ("books", None, None),
    ]
    rows = [(i, "w " * rng.randint(1, 30), *rng.choice(paths)) for i in range(900)]
    docs_df = make_corpus_df(wide_spark, rows)
    config = MixtureConfig(LEVELS, max_epochs=3, seed=7)
    all_epochs_df = select_mixture(docs_df, replace(config, tokens=10**9)).orderBy(
        "epoch", "draw_order"
    )
    remaining = Counter(
        {
            tuple(path): budget
            for path, _, budget in collect_rows(compute_leaf_budgets(docs_df, config))
        }
    )
    assert remaining.total() == sum(len(split_words(row[1])) for row in rows)

    expected = []
    for doc_id, path, n_tokens, epoch, _, _ in collect_rows(all_epochs_df):
        if tokens_taken := min(n_tokens, remaining[tuple(path)]):
            expected.append((doc_id, epoch, tokens_taken))
            remaining[tuple(path)] -= tokens_taken
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2} and not remaining.total()

    def collect_sample(docs_df, config) -> list[tuple]:
        return collect_rows(
            select_mixture(docs_df, config).select("doc_id", "epoch", "tokens_taken")
        )

    assert_same_rows(collect_sample(docs_df.repartition(3, "text"), config), expected)
    assert set(collect_sample(docs_df, replace(config, seed=8))) != set(expected)


def test_returns_edge_case_and_very_long_rows_intact_once_per_epoch(spark):
    rows = [
        (*row, None, None, None)
        for row in [*EDGE_CASE_DOCUMENTS, (1, "long " * 400_000)]
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    mixed_df = mix_documents(docs_df, MixtureConfig(LEVELS, tokens=10**9, max_epochs=2))
    assert mixed_df.columns == [
        *docs_df.drop("epoch").columns,
        "epoch",
        "tokens_taken",
        "draw_order",
    ]
    expected = [
        (doc_id, text, "my a.b", epoch, len(split_words(text)))
        for doc_id, text, *_ in set(rows)
        for epoch in (0, 1)
        if split_words(text)
    ]
    assert_same_rows(
        collect_rows(
            mixed_df.select("doc_id", "text", col("`a.b`"), "epoch", "tokens_taken")
        ),
        expected,
    )


def test_deduplication_is_independent_of_input_order(spark):
    rows = [(1, "one text", "a", f"crawl {i}") for i in range(6)]

    def collect_sample(rows: list[tuple]) -> list[tuple]:
        docs_df = create_literal_df(
            spark, rows, "doc_id long, text string, source string, crawl string"
        ).coalesce(1)
        return collect_rows(
            mix_documents(docs_df, MixtureConfig([MixtureLevel("source")])).select(
                docs_df.columns
            )
        )

    (selected_row,) = collect_sample(rows)
    assert selected_row in rows and collect_sample(rows[::-1]) == [selected_row]


def test_empty_input_zero_budget_or_zero_weight_selects_no_rows(spark):
    assert (
        collect_rows(mix_documents(make_corpus_df(spark, []), MixtureConfig(LEVELS)))
        == []
    )
    assert (
        collect_rows(
            select_mixture(
                make_corpus_df(spark, [(1, "w", "web", "en", "a")]),
                MixtureConfig(LEVELS, tokens=0),
            )
        )
        == []
    )
    assert (
        collect_rows(
            select_mixture(
                make_corpus_df(spark, [(1, "w", "spam", "en", "a")]),
                MixtureConfig(LEVELS),
            )
        )
        == []
    )


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="not negative"):
        MixtureLevel("lang", {"en": -1})
    with pytest.raises(ValueError, match="at least one epoch"):
        MixtureConfig(LEVELS, max_epochs=0)
