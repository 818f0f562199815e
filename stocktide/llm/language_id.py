"""Identify languages with prediction by partial matching (PPM), choosing the model that compresses a text best.

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was observed, plus
an escape cost for every longer context in which it was not. Escapes follow method C with exclusion (Moffat,
"Implementing the PPM data compression scheme", 1990). The statistics are frozen after training, so code
lengths are exact and do not depend on how texts are ordered or batched during scoring.

Spark counts byte n-grams over all labeled documents. Only the longest contexts are ever pruned. The
trees are broadcast, so scoring needs no shuffle. Texts are lowercased, and every run of non-letter ASCII
characters is collapsed to a single space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, create_map, exists, lit

from stocktide.llm.arrays import (
    KEEP_LETTERS,
    SPACE,
    TextBytes,
    counts_to_offsets,
    chunk_slices,
    search_sorted,
    sum_runs,
)
from stocktide.llm.corpus import checkpoint_and_release_shuffles, share
from stocktide.session import release_materialized

UNDETERMINED = "und"
MAX_ORDER = 6
# Each distinct n-gram is looked up once per chunk, so larger chunks than usual are more efficient.
_CHUNK_BYTES = 2 << 20
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, bits_per_byte: double>"


class _ContextLevel:
    """Statistics for contexts of one length. A *gram* packs a context and its next byte (the low byte) into an integer."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self.gram_mask = (1 << 8 * (order + 1)) - 1
        self.grams, gram_indices = np.unique(
            grams & self.gram_mask, return_inverse=True
        )
        self.counts = np.bincount(gram_indices, counts)
        self.contexts, self._of_context, self._followers = np.unique(
            self.grams >> 8, return_inverse=True, return_counts=True
        )
        self.weights = np.bincount(self._of_context, self.counts) + self._followers
        self.gram_bits = np.log2(self.weights[self._of_context] / self.counts)
        self.escape_bits = np.log2(self.weights / self._followers)

    def exclude_from(self, lower_level: _ContextLevel | None) -> None:
        """Apply PPM exclusion: an escape rules out a context's observed bytes, making the rest likelier one order down."""
        if lower_level is None:
            remaining_mass = np.maximum(256 - self._followers, 1) / 256
        else:
            excluded_counts = lower_level.counts[
                np.searchsorted(lower_level.grams, self.grams & lower_level.gram_mask)
            ]
            parents = np.searchsorted(
                lower_level.contexts, self.contexts & (lower_level.gram_mask >> 8)
            )
            remaining_mass = (
                1
                - np.bincount(self._of_context, excluded_counts)
                / lower_level.weights[parents]
            )
        self.escape_bits += np.log2(remaining_mass)


class ContextTree:
    """Frozen PPM statistics for one language, built from counts of its n-grams of ``order + 1`` and ``order`` bytes."""

    def __init__(
        self,
        ngram_counts: tuple[np.ndarray, ...],
        suffix_counts: tuple[np.ndarray, ...],
        order: int,
    ) -> None:
        self.levels = [
            _ContextLevel(*ngram_counts, order),
            *(
                _ContextLevel(*suffix_counts, length)
                for length in reversed(range(order))
            ),
        ]
        for level, lower_level in pairwise([*self.levels, None]):
            level.exclude_from(lower_level)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for level in self.levels:
            suffixes = grams[pending] & level.gram_mask
            seen, indices = search_sorted(level.grams, suffixes)
            bits[pending[seen]] += level.gram_bits[indices]
            pending = pending[~seen]
            escapes, indices = search_sorted(level.contexts, suffixes[~seen] >> 8)
            bits[pending[escapes]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return code lengths in bits by language (rows) and text (columns), and the bytes encoded per text."""
        grams, offsets = _extract_ngrams(texts, self.order)
        codes, unique_grams = pd.factorize(grams, sort=True)
        bits = [
            sum_runs(tree.code_lengths(unique_grams)[codes], offsets)
            for tree in self.trees.values()
        ]
        return np.array(bits), np.diff(offsets)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language, its posterior probability under a uniform prior, and bits per byte."""
        is_scorable = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(
            False
        ) & bool(self.trees)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if is_scorable.any():
            bits, sizes = self.code_lengths(texts.filter(is_scorable))
            languages[is_scorable] = np.array(list(self.trees), object)[
                bits.argmin(axis=0)
            ]
            scores[is_scorable] = 1 / np.exp2(bits.min(axis=0) - bits).sum(axis=0)
            bits_per_byte[is_scorable] = bits.min(axis=0) / sizes
        columns = [
            pa.array(languages, pa.string()),
            pa.array(scores),
            pa.array(bits_per_byte, mask=~is_scorable),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "bits_per_byte"]
        )

    def prediction(self, spark: SparkSession, text_col: str) -> Column:
        """Broadcast the model and return a column that applies :meth:`predict` to ``text_col``."""
        broadcast_model = share(spark, self)

        @arrow_udf(_PREDICTION_TYPE)
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_model.value.predict(texts[chunk])
                    for chunk in chunk_slices(texts, _CHUNK_BYTES)
                ]
            )

        return predict_language(col(text_col).cast("string"))


def train_language_model(
    docs: DataFrame, order: int = 3, max_sequences: int = 2_000_000
) -> LanguageModel:
    """Train a model by counting the byte n-grams of each full ``text`` by ``lang``, skipping rows where either is null.

    ``max_sequences`` caps the highest-order n-grams and is split evenly across languages. A language over its
    quota keeps the n-grams that occur at least ``2**n`` times, for the smallest ``n`` that fits.
    Shorter contexts keep their full counts, so a pruned n-gram backs off to its lower-order statistics.
    Duplicate rows are counted each time. If the input contains no letters, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labeled = docs.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    partial_counts = labeled.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram bigint, count bigint"
    )
    counts = checkpoint_and_release_shuffles(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    frequent_counts = counts.where(
        col("count") >= _min_count_threshold(counts, max_sequences)
    ).toArrow()
    suffix = col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")
    suffix_counts = (
        counts.groupBy("lang", suffix).agg(F.sum("count").alias("count")).toArrow()
    )
    release_materialized(counts)
    trees = {}
    for language in sorted(pc.unique(suffix_counts["lang"]).to_pylist()):
        trees[language] = ContextTree(
            _get_language_counts(frequent_counts, language),
            _get_language_counts(suffix_counts, language),
            order,
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text and return ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``bits_per_byte``.

    A text that is null or has no letters gets ``und``, score 0 and null ``bits_per_byte``, as does every text if
    the model has no languages. Ties between languages are broken alphabetically. Duplicate rows each get the same
    prediction, other columns are ignored, and empty input gives empty output.
    """
    predictions = docs.select(
        "doc_id", model.prediction(docs.sparkSession, "text").alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def keep_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 6.0,
) -> DataFrame:
    """Filter ``docs`` to rows confidently classified as one of the model's languages, leaving them unchanged.

    Drops undetermined texts, texts that are ambiguous between languages, and texts that compress poorly even
    under the best model, such as noise or an unknown script.
    """
    prediction = model.prediction(docs.sparkSession, "text")
    # Bind the prediction to a lambda argument so it is evaluated once for both conditions.
    is_known = exists(
        array(prediction),
        lambda pred: (pred["score"] >= min_score)
        & (pred["bits_per_byte"] <= max_bits_per_byte),
    )
    return docs.where(is_known)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return packed n-grams of ``order + 1`` normalized bytes, and per-text offsets. Texts are left-padded with spaces."""
    text_bytes = TextBytes(pc.utf8_lower(texts), KEEP_LETTERS)
    in_word = text_bytes.data != SPACE
    keep_mask = in_word | np.roll(in_word, 1)
    offsets = counts_to_offsets(
        np.add.reduceat(keep_mask, text_bytes.bounds[:-1], dtype=np.int32)
    )
    starts, sizes = offsets[:-1], np.diff(offsets)
    normalized = text_bytes.data[keep_mask]
    grams = np.zeros(len(normalized), np.int64)
    for lag in range(order, -1, -1):
        lagged = np.roll(normalized, lag)
        for pos in range(lag):
            lagged[starts[sizes > pos] + pos] = SPACE
        grams <<= 8
        grams |= lagged
    return grams, offsets


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_slices(texts, _CHUNK_BYTES):
                codes, grams = pd.factorize(_extract_ngrams(texts[chunk], order)[0])
                languages = pa.repeat(language, len(grams))
                yield pa.record_batch(
                    {"lang": languages, "gram": grams, "count": np.bincount(codes)}
                )


def _get_language_counts(
    counts: pa.Table, language: str
) -> tuple[np.ndarray, np.ndarray]:
    language_counts = counts.filter(pc.equal(counts["lang"], language))
    return language_counts["gram"].to_numpy(), language_counts["count"].to_numpy()


def _min_count_threshold(counts: DataFrame, max_sequences: int) -> Column:
    """Return the minimum count needed to keep an n-gram. The collected histogram has at most 64 rows per language."""
    histograms = defaultdict(dict)
    for language, exponent, num_grams in (
        counts.groupBy("lang", F.length(F.bin("count")) - 1).count().collect()
    ):
        histograms[language][exponent] = num_grams
    thresholds = []
    for language, histogram in histograms.items():
        remaining_quota = max_sequences // len(histograms)
        min_count = 1
        for exponent in sorted(histogram, reverse=True):
            remaining_quota -= histogram[exponent]
            if remaining_quota < 0:
                min_count = 2 << exponent
                break
        thresholds += [lit(language), lit(min_count).cast("long")]
    return create_map(*thresholds)[col("lang")] if thresholds else lit(1)
