"""Fingerprint documents using closed syncmers.

A k-mer (a substring of ``k`` bytes) is a *closed syncmer* if its first or last s-mer has the smallest hash of
all its s-mers (Edgar, "Syncmers are more sensitive than minimizers for selecting conserved k-mers
in biological sequences", 2021). Selection depends only on the k-mer itself, so a passage has the same
anchors in every text that contains it, and every span of ``2 * k - s - 1`` bytes has at least one.

All operations are narrow transformations and need no shuffle.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col

from stocktide.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBytes,
    counts_to_offsets,
    chunk_slices,
    lists,
)

_COMPARISON_TYPE = pa.struct({"fingerprint": pa.string(), "likeness": pa.float64()})
_PASSAGE_TYPE = pa.struct(
    {"start": pa.int64(), "other_start": pa.int64(), "length": pa.int64()}
)


class Anchors(NamedTuple):
    """Byte positions and 32-bit hashes of a text's syncmers, ordered by position."""

    positions: np.ndarray
    hashes: np.ndarray

    def fingerprint(self) -> str:
        return b64encode(self.hashes.tobytes()).decode()

    def likeness(self, other: Anchors) -> float:
        """Return the Jaccard similarity of the two sets of hashes."""
        union_size = _count_distinct(np.concatenate([self.hashes, other.hashes]))
        return (
            _count_distinct(self.hashes) + _count_distinct(other.hashes) - union_size
        ) / union_size


def _count_distinct(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    return 1 + np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1])


@dataclass(frozen=True)
class Syncmers:
    """Select ``k``-byte anchors by their ``s``-byte substrings, at a density of about ``2 / (k - s + 1)``."""

    k: int = 24
    s: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.s <= min(self.k - 1, 8):
            raise ValueError("an inner run has 1 to 8 bytes, and fewer than an anchor")

    def anchors(self, texts: pa.Array) -> Iterator[Anchors]:
        """Yield each text's anchors. A text too short to contain a syncmer is hashed as one anchor at position 0."""
        for chunk_slice in chunk_slices(texts):
            text = TextBytes(texts[chunk_slice])
            offsets = text.bounds[:-1]
            ends = text.bounds[1:] - 1
            starts = self._closed_starts(text)
            starts = starts[
                starts + self.k
                <= np.repeat(ends, np.diff(np.searchsorted(starts, text.bounds)))
            ]
            hashes = text.hash(starts, np.full(len(starts), self.k)).astype("<u4")
            bounds = np.searchsorted(starts, text.bounds)
            fallback_hashes = text.hash(
                offsets, np.where(np.diff(bounds) > 0, 0, ends - offsets)
            ).astype("<u4")
            for i, (first, end) in enumerate(pairwise(bounds.tolist())):
                if first < end:
                    yield Anchors(starts[first:end] - offsets[i], hashes[first:end])
                else:
                    yield Anchors(np.zeros(1, np.int64), fallback_hashes[i : i + 1])

    def _closed_starts(self, text: TextBytes) -> np.ndarray:
        smer_hashes = (text.read(slice(None), self.s) * GOLDEN_RATIO_64 >> 32).astype(
            np.uint32
        )
        num_smers = self.k - self.s + 1
        minima = smer_hashes
        window_size = 1
        while window_size < num_smers:
            step = min(window_size, num_smers - window_size)
            minima = np.minimum(minima[:-step], minima[step:])
            window_size = window_size + step
        return np.flatnonzero(
            (smer_hashes[: len(minima)] == minima)
            | (smer_hashes[num_smers - 1 :] == minima)
        )


def fingerprint_documents(
    docs: DataFrame, syncmers: Syncmers = Syncmers()
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint`` and the byte ``positions`` of its anchors.

    The fingerprint is the Base64 encoding of all anchor hashes, four bytes each, so it covers the whole text
    regardless of length. Identical texts, including those of duplicate rows, have identical fingerprints, and
    null text is treated as empty. An s-mer tied for the smallest hash counts as the minimum. Other columns are
    ignored, and empty input returns no rows.
    """

    @arrow_udf("struct<fingerprint: string, positions: array<bigint>>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        doc_anchors = list(syncmers.anchors(texts))
        positions = [anchors.positions for anchors in doc_anchors]
        position_lists = lists(
            np.concatenate(positions),
            counts_to_offsets([len(starts) for starts in positions]),
        )
        fingerprints = pa.array([anchors.fingerprint() for anchors in doc_anchors])
        return pa.StructArray.from_arrays(
            [fingerprints, position_lists], ["fingerprint", "positions"]
        )

    return docs.select(
        "doc_id", fingerprint(col("text").cast("string")).alias("found")
    ).select("doc_id", "found.*")


def compare_fingerprints(
    text: Column, *others: Column, syncmers: Syncmers = Syncmers()
) -> Column:
    """Return an array of ``(fingerprint, likeness)`` for ``text`` followed by each of ``others``.

    ``likeness`` is the Jaccard similarity to ``text``, from 0 to 1.
    """
    texts_per_row = 1 + len(others)

    @arrow_udf("array<struct<fingerprint: string, likeness: double>>")
    def compare(text_lists: pa.Array) -> pa.Array:
        anchors = syncmers.anchors(text_lists.flatten())
        comparisons = []
        for reference in anchors:
            rest = [
                (other.fingerprint(), reference.likeness(other))
                for other in islice(anchors, texts_per_row - 1)
            ]
            comparisons.append([(reference.fingerprint(), 1.0), *rest])
        return pa.array(comparisons, pa.list_(_COMPARISON_TYPE))

    return compare(array(text, *others))


def find_shared_passages(
    text: Column, other: Column, syncmers: Syncmers = Syncmers()
) -> Column:
    """Return passages shared by ``text`` and ``other`` as an array of ``(start, other_start, length)`` in bytes.

    Each anchor is matched to its first occurrence in ``other``. A passage is two or more consecutive anchors with
    the same relative offset. It spans only those anchors, so it may miss up to ``k - s`` bytes at either end.
    """

    def match_anchors(left: Anchors, right: Anchors) -> list[tuple[int, int, int]]:
        hashes, first_indices = np.unique(right.hashes, return_index=True)
        indices = np.searchsorted(hashes, left.hashes) % len(hashes)
        is_match = hashes[indices] == left.hashes
        offsets = right.positions[first_indices[indices]] - left.positions
        extends_passage = is_match[:-1] & is_match[1:] & (offsets[:-1] == offsets[1:])
        first, last = (
            np.flatnonzero(np.diff(extends_passage, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        starts = left.positions[first]
        return list(
            zip(
                starts,
                starts + offsets[first],
                left.positions[last] + syncmers.k - starts,
                strict=True,
            )
        )

    @arrow_udf("array<struct<start: bigint, other_start: bigint, length: bigint>>")
    def find_passages(texts: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array(
            list(map(match_anchors, syncmers.anchors(texts), syncmers.anchors(others))),
            pa.list_(_PASSAGE_TYPE),
        )

    return find_passages(text, other)
