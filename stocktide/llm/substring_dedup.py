"""Remove every long word sequence that occurs more than once, using difference-cover anchors.

A *difference cover* modulo a period is a set of residues whose pairwise differences produce every residue. For
any two positions, some shift smaller than the period moves both into the cover. Two copies of a window therefore
contain a shorter *anchor* window at the same offset, wherever they start (Burkhardt and Kärkkäinen, "Fast
lightweight suffix array construction and checking", 2003).

1. Hash only the anchors across the whole corpus: by default, 5 out of every 21 positions.
2. Extend each repeated anchor to the full windows that contain it, and compare only those.
3. Remove the words covered by repeated windows.

Both comparisons use the bucketed frequency counts in :mod:`~stocktide.llm.lots`. Texts are shuffled once and an anchor
takes four bytes. A passage with a billion copies is sent once per bucket, with no join or pair generation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, octet_length

from stocktide.llm.arrays import (
    TokenizedTexts,
    counts_to_offsets,
    chunks,
    enumerate_runs,
    lists,
)
from stocktide.llm.corpus import KEY, select_keyed_texts
from stocktide.llm.lots import (
    CHECKED_REQUEST_SCHEMA,
    LOT_BYTES,
    REQUEST_SCHEMA,
    FrequencyLookup,
    compute_frequency_tiers,
    count_lots,
    hash_bucket,
)

# Per-row overhead in a bucket, in addition to the text.
ROW_BYTES = 32

_COPIES_AT_ONCE = 1 << 16
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, "
    "text string, copies bigint"
)


@dataclass(frozen=True)
class DifferenceCover:
    """The word positions, modulo ``period``, at which anchors start."""

    period: int = 21
    residues: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.residues for b in self.residues
        }
        if len(differences) < self.period or not all(
            0 <= residue < self.period for residue in self.residues
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs elsewhere, in the same or another document.

    Words are split on ASCII whitespace and not normalized. Windows are compared using at least 96 hash bits.
    All occurrences are removed, so no tie-breaking is needed and a duplicate row loses all its windows. No words are
    removed from null, empty or shorter texts. Other columns are ignored, and empty input yields empty output.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` ranges of word
    positions (end exclusive), and ``text``, the remaining words joined by spaces.
    """
    if window < cover.period:
        raise ValueError(
            f"a window of {window} words is too short for a period of {cover.period}"
        )
    bucketed, num_buckets = _assign_buckets(select_keyed_texts(docs))

    def build_anchor_requests(rows: pa.Table) -> pa.Table:
        return _DocumentBucket(rows, window, cover).questions(num_buckets)

    def build_window_requests(rows: pa.Table, anchor_responses: pa.Table) -> pa.Table:
        bucket = _DocumentBucket(rows, window, cover)
        bucket.extend_repeated_anchors(anchor_responses)
        return bucket.questions(num_buckets)

    def remove_words(rows: pa.Table, responses: pa.Table) -> pa.Table:
        bucket = _DocumentBucket(rows, window, cover)
        bucket.extend_repeated_anchors(responses.filter(pc.field("on_anchors")))
        return bucket.without_repeated_windows(
            responses.filter(~pc.field("on_anchors"))
        )

    def group_by_bucket(rows: DataFrame) -> GroupedData:
        # Re-alias the columns so Spark can disambiguate multiple uses of the same DataFrame.
        return rows.toDF(*rows.columns).groupBy("lot")

    anchor_responses = compute_frequency_tiers(
        group_by_bucket(bucketed).applyInArrow(build_anchor_requests, REQUEST_SCHEMA)
    )
    window_responses = compute_frequency_tiers(
        group_by_bucket(bucketed)
        .cogroup(group_by_bucket(anchor_responses))
        .applyInArrow(build_window_requests, CHECKED_REQUEST_SCHEMA)
    )
    responses = anchor_responses.selectExpr("*", "true AS on_anchors").union(
        window_responses.selectExpr("*", "false")
    )
    return _explode_copies(
        group_by_bucket(bucketed)
        .cogroup(group_by_bucket(responses))
        .applyInArrow(remove_words, _RESULT_SCHEMA)
    )


def _assign_buckets(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with their bucket id (``lot``) and duplicate count (``copies``), and the number of buckets.

    Duplicate texts are distributed by id, but rows with the same id and text hash to one bucket. If any such group
    would exceed the bucket size, duplicate rows are pre-aggregated, at the cost of an extra shuffle.
    """
    key_sizes = texts.groupBy(KEY).agg(
        F.sum(octet_length("text") + ROW_BYTES).alias("bytes"), count("*").alias("n")
    )
    total_bytes, has_hot_key = key_sizes.agg(
        F.sum("bytes"), expr(f"bool_or(n > 1 AND bytes > {LOT_BYTES})")
    ).first()
    if has_hot_key:
        rows = texts.groupBy("doc_id", "text").agg(count("*").alias("copies"))
    else:
        rows = texts.selectExpr("doc_id", "text", "1L AS copies")
    num_buckets = count_lots(texts.sparkSession, total_bytes or 0)
    return (
        rows.select("*", hash_bucket(num_buckets, "doc_id", "text")).repartition("lot"),
        num_buckets,
    )


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, exploding in two steps to keep the intermediate arrays small."""
    batches = rows.selectExpr(
        "*", f"explode(sequence(copies, 1, -{_COPIES_AT_ONCE})) AS to_come"
    )
    exploded = batches.selectExpr(
        "*", f"explode(sequence(1, least(to_come, {_COPIES_AT_ONCE}))) AS copy"
    )
    return exploded.drop("copies", "to_come", "copy")


class _DocumentBucket:
    """The documents in one bucket and their candidate duplicate sequences: first anchors, then full windows."""

    def __init__(self, rows: pa.Table, window: int, cover: DifferenceCover) -> None:
        self.number = rows["lot"][0]
        self.window = window
        self.families = [0]
        self.chunks = [
            _DocumentChunk(batch, window, cover) for batch in chunks(rows.to_batches())
        ]

    def questions(self, num_ranges: int) -> pa.Table:
        return self._inquiry().questions(
            self.number,
            num_ranges,
            np.concatenate([chunk.weights() for chunk in self.chunks]),
        )

    def extend_repeated_anchors(self, responses: pa.Table) -> None:
        """Extend repeated anchors to full windows.

        Windows get a second hash because a collision would wrongly remove words rather than just add work.
        """
        for chunk, starts in self._repeated(responses):
            chunk.extend(starts, self.window)
        self.families = [0, 1]

    def without_repeated_windows(self, responses: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [chunk.without(starts) for chunk, starts in self._repeated(responses)]
        )

    def _inquiry(self) -> FrequencyLookup:
        return FrequencyLookup(
            *(
                np.concatenate([chunk.hashes(family) for chunk in self.chunks])
                for family in self.families
            )
        )

    def _repeated(
        self, responses: pa.Table
    ) -> Iterator[tuple[_DocumentChunk, np.ndarray]]:
        offsets = counts_to_offsets([len(chunk.starts) for chunk in self.chunks])
        for chunk, tiers in zip(
            self.chunks,
            np.split(self._inquiry().tiers(responses), offsets[1:-1]),
            strict=True,
        ):
            yield chunk, chunk.starts[tiers > 0]


class _DocumentChunk:
    """A batch of documents and the ``starts`` of their candidate sequences of ``width`` words.

    Positions are word offsets within the chunk, except for ``at``, which holds offsets within each document.
    """

    def __init__(
        self, rows: pa.RecordBatch, window: int, cover: DifferenceCover
    ) -> None:
        self.rows = rows
        self.words = TokenizedTexts(rows["text"])
        self.doc, self.at = enumerate_runs(self.words.counts)
        in_cover = np.isin(np.arange(cover.period), cover.residues)
        self._choose(in_cover[self.at % cover.period], window - cover.period + 1)

    def _choose(self, is_start: np.ndarray, width: int) -> None:
        starts = np.flatnonzero(is_start)
        self.starts, self.width = (
            starts[self.at[starts] + width <= self.words.counts[self.doc[starts]]],
            width,
        )

    def hashes(self, family: int) -> np.ndarray:
        return self.words.window_hashes(self.starts, self.width, family)

    def weights(self) -> np.ndarray:
        """Return each candidate's copy count, capped at 2 because that is enough to detect a duplicate."""
        return np.minimum(self.rows["copies"].to_numpy(), 2)[self.doc[self.starts]]

    def extend(self, anchors: np.ndarray, window: int) -> None:
        """Replace the candidates with the full windows that contain any of these anchors."""
        self._choose(
            self._covered(np.maximum(anchors + self.width - window, 0), anchors + 1),
            window,
        )

    def without(self, starts: np.ndarray) -> pa.RecordBatch:
        """Return one result row per document, with the sequences at ``starts`` removed."""
        is_removed = self._covered(starts, starts + self.width)
        continues_span = is_removed & np.roll(is_removed, 1) & (self.at > 0)
        first_indices = np.flatnonzero(is_removed & ~continues_span)
        last_indices = np.flatnonzero(is_removed & ~np.roll(continues_span, -1))
        spans = pa.StructArray.from_arrays(
            [self.at[first_indices], self.at[last_indices] + 1], ["start", "end"]
        )
        return pa.record_batch(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": self.words.counts,
                "n_removed": np.diff(counts_to_offsets(is_removed)[self.words.bounds]),
                "removed": lists(
                    spans, np.searchsorted(first_indices, self.words.bounds)
                ),
                "text": self.words.joined(~is_removed),
                "copies": self.rows["copies"],
            }
        )

    def _covered(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions inside any of the ranges (end exclusive)."""
        start_counts, end_counts = (
            np.bincount(boundaries, minlength=len(self.at) + 1)
            for boundaries in (starts, ends)
        )
        return np.cumsum(start_counts - end_counts)[:-1] > 0
