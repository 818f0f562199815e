"""Test language identification against a reference PPM coder and on held-out texts in synthetic languages."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stocktide.llm.language_id import (
    identify_languages,
    keep_known_languages,
    train_language_model,
)
from stocktide.sources.tables import create_literal_df
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    random_text,
    with_conflicting_columns,
)

ORDER = 3


def make_labelled_df(spark, rows):
    return create_literal_df(spark, rows, "text string, lang string")


def modelled(text: str) -> bytes:
    return b" " * ORDER + b"".join(
        word + b" " for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )


def reference_code_length(training: list[str], text: str) -> float:
    counts_by_context = defaultdict(Counter)
    for data in map(modelled, training):
        for i in range(ORDER, len(data)):
            for length in range(ORDER + 1):
                counts_by_context[data[i - length : i]][data[i]] += 1
    data, bits = modelled(text), 0.0
    for i in range(ORDER, len(data)):
        excluded = set()
        for counts in filter(
            None,
            (
                counts_by_context[data[i - length : i]]
                for length in range(ORDER, -1, -1)
            ),
        ):
            total_weight = sum(
                count for byte, count in counts.items() if byte not in excluded
            ) + len(counts)
            bits += math.log2(total_weight / (counts[data[i]] or len(counts)))
            if counts[data[i]]:
                break
            excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training() -> list[tuple]:
    rng = random.Random(4)
    return [
        (random_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(20)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    invalid_rows = [(None, "en"), ("", "xx"), ("123", "yy"), ("unlabelled", None)]
    return train_language_model(
        with_conflicting_columns(make_labelled_df(spark, training + invalid_rows)),
        ORDER,
    )


def test_code_lengths_match_reference_coder(model, training):
    texts = [training[0][0], "Der  Schungß, keit! 12 eau", "q", "無 😀 zzzz", "the"]
    bits, sizes = model.code_lengths(pa.array(texts))
    assert list(model.trees) == sorted(SYLLABLES)
    assert sizes.tolist() == [len(modelled(text)) - ORDER for text in texts]
    for language, actual in zip(model.trees, bits, strict=True):
        training_texts = [text for text, lang in training if lang == language]
        assert actual.tolist() == pytest.approx(
            [reference_code_length(training_texts, text) for text in texts]
        )


@pytest.mark.parametrize("context", [b"the", b" th", b"zzh", b"zzz"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_classifies_unseen_documents_using_full_text(spark, model):
    rng = random.Random(5)
    labelled_rows = [
        (random_text(rng, 8, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    labelled_rows.append(
        (f"{random_text(rng, 100_000, 'en')} {random_text(rng, 400_000, 'fr')}", "fr")
    )
    predictions = collect_rows(
        identify_languages(
            documents(spark, enumerate(text for text, _ in labelled_rows)), model
        )
    )
    assert [language for _, language, _, _ in sorted(predictions)] == [
        language for _, language in labelled_rows
    ]
    assert all(0.9 < score <= 1 for _, _, score, _ in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "12 + 34 … 😀")]
    predictions = collect_rows(
        identify_languages(with_conflicting_columns(documents(spark, rows)), model)
    )
    assert_same_rows([row[:1] for row in predictions], [row[:1] for row in rows])
    undetermined = [row for row in predictions if row[1] not in SYLLABLES]
    assert_same_rows(
        undetermined, [(doc_id, "und", 0.0, None) for doc_id in (-1, -2, -3, None, 1)]
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        make_labelled_df(spark, [("same text", "b"), ("same text", "a")])
    )
    assert identify_languages(documents(spark, [(1, "some text")]), tied_model).first()[
        1:3
    ] == ("a", 0.5)


def test_filter_keeps_full_rows_for_known_languages(spark, model, training):
    rows = [
        (1, training[0][0]),
        (1, training[0][0]),
        (None, training[-1][0]),
        (2, "無常の風"),
        (3, "qxjv kqz"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        collect_rows(keep_known_languages(docs_df, model)), collect_rows(docs_df)[:3]
    )


def test_model_size_respects_max_sequences(spark, training):
    pruned_model = train_language_model(
        make_labelled_df(spark, training), max_sequences=600
    )
    assert all(
        0 < len(tree.levels[0].grams) <= 200 for tree in pruned_model.trees.values()
    )
    texts, languages = zip(*training, strict=True)
    assert (
        tuple(pruned_model.predict(pa.array(texts)).field("lang_pred").to_pylist())
        == languages
    )


@pytest.mark.parametrize("max_sequences", [600, 1])
def test_pruning_preserves_lower_order_counts(spark, model, training, max_sequences):
    pruned_model = train_language_model(
        make_labelled_df(spark, training), ORDER, max_sequences
    )
    assert list(pruned_model.trees) == list(model.trees)
    for language, tree in pruned_model.trees.items():
        full_tree = model.trees[language]
        assert len(tree.levels[0].grams) < len(full_tree.levels[0].grams)
        for level, expected in zip(tree.levels[1:], full_tree.levels[1:], strict=True):
            assert np.array_equal(level.grams, expected.grams) and np.array_equal(
                level.counts, expected.counts
            )
        ngrams = (int.from_bytes(b" th") << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_handles_empty_input(spark, model):
    assert collect_rows(identify_languages(documents(spark, []), model)) == []
    empty_model = train_language_model(make_labelled_df(spark, []))
    assert collect_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model)
    ) == [(1, "und", 0.0, None)]
