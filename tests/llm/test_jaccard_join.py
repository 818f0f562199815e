"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import combinations

import pytest

from stocktide.llm import jaccard_join
from stocktide.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_components,
    find_similar_pairs,
)
from stocktide.llm.shingle_sets import SimilarityConfig
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    documents,
    apply_random_edits,
    random_text,
    random_words,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text: str | None, width: int) -> frozenset:
    words = split_words((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(
    shingle_sets: list[frozenset], similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= similarity.min_percent
        * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]


def reference_components(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [make_shingles(text, similarity.shingle_words) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in reference_similar_pairs(shingle_sets, similarity):
        if components[a] is not components[b]:
            components[a] |= components[b]
            for member in components[b]:
                components[member] = components[a]

    def min_doc_id(indices: Iterable[int]) -> int | None:
        return min(
            (rows[i][0] for i in indices if rows[i][0] is not None), default=None
        )

    texts = [text or "" for _, text in rows]
    return [
        (
            doc_id,
            len(shingles),
            min_doc_id(component),
            min_doc_id(i for i, other in enumerate(texts) if other == text),
        )
        for (doc_id, _), text, shingles, component in zip(
            rows, texts, shingle_sets, components, strict=True
        )
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate clusters above and below the threshold, a sliding-window chain, exact duplicates, and short texts."""
    rng, texts = random.Random(seed), []
    for size, num_copies in [(150, 120), (60, 25), (60, 25), (25, 10), (400, 5)]:
        original = random_words(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randrange(size // 20 + 1))
            for _ in range(num_copies)
        ]
    chain = random_words(rng, 200)
    texts += [chain[start : start + 50] for start in range(0, 150, 3)]
    texts += [rng.choices("ab", k=rng.randrange(16)) for _ in range(120)]
    texts += [chain[:40] + random_words(rng, rng.randrange(12)) for _ in range(40)]
    return list(
        zip(rng.sample(range(-999, 999), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(
    ("similarity", "slice_units"),
    [
        (SimilarityConfig(4, 85), 512),
        (SimilarityConfig(5, 80), 6),
        (SimilarityConfig(2, 50), 15),
    ],
    ids=["whole meetings", "sliced meetings", "low threshold"],
)
def test_components_match_brute_force(wide_spark, similarity, slice_units):
    rows = make_near_duplicate_corpus(slice_units)
    result_df = near_duplicate_components(
        documents(wide_spark, rows), similarity, slice_units
    )
    assert_same_rows(collect_rows(result_df), reference_components(rows, similarity))


def test_similar_pairs_of_distinct_texts_match_brute_force(spark):
    rows = make_near_duplicate_corpus(1)
    similarity = SimilarityConfig(3, 70)
    text_ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    ids = list(text_ids.values())
    shingle_sets = [make_shingles(text, 3) for text in text_ids]
    expected = [
        (
            *sorted([ids[a], ids[b]]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in reference_similar_pairs(shingle_sets, similarity)
    ]
    assert_same_rows(
        collect_rows(
            find_similar_pairs(documents(spark, rows), similarity, slice_units=20)
        ),
        expected,
    )


def test_copies_matching_only_the_original_are_connected_without_grid_comparison(
    spark, monkeypatch
):
    original = random_text(random.Random(19), 104)
    copies = [
        f"{original} {' '.join(f'{doc_id}.{i}' for i in range(20))}"
        for doc_id in range(300)
    ]
    monkeypatch.delattr(jaccard_join, "_in_grid")
    result_df = near_duplicate_components(
        documents(spark, enumerate([*copies, original])), slice_units=10
    )
    assert set(collect_rows(result_df.select("component_id"))) == {(0,)}


def test_pair_matches_at_threshold_but_not_one_shingle_below(spark):
    def make_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 3))

    rows = [
        (1, make_text("a", 20)),
        (2, make_text("A", 17)),
        (3, make_text("b", 20)),
        (4, make_text("b", 16)),
        (5, "É x"),
        (6, "é X"),
    ]
    result_df = near_duplicate_components(
        documents(spark, rows), SimilarityConfig(4, 85)
    ).drop("text_id")
    assert sorted(collect_rows(result_df)) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 20, 3),
        (4, 16, 4),
        (5, 1, 5),
        (6, 1, 6),
    ]


def test_edge_case_and_very_long_texts_match_brute_force(spark):
    rng = random.Random(17)
    long_text = random_words(rng, 200_000)
    rows = [*EDGE_CASE_DOCUMENTS, (1, "No id AT all"), (2, " ".join(long_text))]
    rows.append((3, " ".join(apply_random_edits(rng, long_text, 900))))
    result_df = near_duplicate_components(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_same_rows(
        collect_rows(result_df), reference_components(rows, SimilarityConfig())
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    text = random_text(random.Random(18), 100)
    unique_rows = [(1, text), (4, None), (5, ""), (6, "twice"), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*unique_rows, (2, text), (3, f"{text} more"), (None, text), (6, "twice")],
        )
    )
    assert_same_rows(
        collect_rows(drop_near_duplicates(docs_df)),
        collect_rows(docs_df)[: len(unique_rows)],
    )


def test_handles_empty_input(spark):
    assert collect_rows(near_duplicate_components(documents(spark, []))) == []


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="1 to 100"):
        SimilarityConfig(min_percent=0)
