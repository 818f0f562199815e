"""Fuzzy-match words to a dictionary within edit distance 1, without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, length, lit, sequence, struct

# SQL expressions that split a word at position i: prefix, current character, next character and suffix.
_HEAD = "left(word, i - 1)"
_HERE = "substr(word, i, 1)"
_NEXT = "substr(word, i + 1, 1)"
_TAIL = "substr(word, i + 2)"
_DELETION_SQL = f"concat({_HEAD}, {_NEXT}, {_TAIL})"
_TRANSPOSITION_SQL = f"concat({_HEAD}, {_NEXT}, {_HERE}, {_TAIL})"
# Deleting any character in a run of repeats gives the same variant, so only the last one is deleted.
_IS_RUN_END_SQL = f"i > 0 AND {_HERE} <> {_NEXT}"

# Values of the index key ``form``. A positive value is the position of a substituted character.
_WHOLE, _SHORTENED = 0, -1


def find_closest_matches(queries: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the minimum edit ``distance`` for each query ``id`` that has a dictionary match.

    ``candidates`` is the number of matches at that distance, and ``suggestion`` is their lowest ID.

    Both inputs have columns ``(id, word)``. Distance 1 is one insertion, deletion, substitution or adjacent
    transposition. Each word is indexed under a few variants per character, so that two words share exactly
    one variant if they are one edit apart and none if they are further apart. The dictionary is aggregated
    by variant before the join, so each matching probe yields one row regardless of how many entries match.
    """
    index = (
        _generate_variants(
            dictionary,
            ("i = 0", _WHOLE, "word"),
            (_IS_RUN_END_SQL, _SHORTENED, _DELETION_SQL),
            ("i > 0", "i", _DELETION_SQL),
        )
        .groupBy("form", "spelling")
        .agg(count("*").alias("entries"), F.min("id").alias("lowest"))
    )
    probes = _generate_variants(
        queries,
        ("i = 0", _WHOLE, "word"),
        (_IS_RUN_END_SQL, _WHOLE, _DELETION_SQL),
        (f"{_IS_RUN_END_SQL} AND {_NEXT} <> ''", _WHOLE, _TRANSPOSITION_SQL),
        ("i = 0", _SHORTENED, "word"),
        ("i > 0", "i", _DELETION_SQL),
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, so it would broadcast dozens of variants per word.
    return (
        probes.join(index.hint("merge"), ["form", "spelling"])
        .groupBy("id", expr(f"IF(i = 0 AND form = {_WHOLE}, 0, 1)").alias("distance"))
        .agg(F.sum("entries").alias("candidates"), F.min("lowest").alias("suggestion"))
        .groupBy("id")
        .agg(F.min(struct("distance", "candidates", "suggestion")).alias("nearest"))
        .select("id", "nearest.*")
    )


def _generate_variants(
    words: DataFrame, *rules: tuple[str, int | str, str]
) -> DataFrame:
    """Emit one row per word, position ``i`` (0 for the whole word) and matching rule ``(condition, form, spelling)``."""
    stack_args = ", ".join(
        f"{form}, IF({condition}, {spelling}, NULL)"
        for condition, form, spelling in rules
    )
    return (
        words.withColumn("i", explode(sequence(lit(0), length("word"))))
        .selectExpr("id", "i", f"stack({len(rules)}, {stack_args}) AS (form, spelling)")
        .filter("spelling IS NOT NULL")
    )
