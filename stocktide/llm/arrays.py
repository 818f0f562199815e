"""NumPy utilities for processing text as bytes, words and hashes inside Spark tasks.

Tasks process chunks of about 1 MB, so memory usage scales with the longest text rather than the partition size.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
SPACE = ord(" ")

# Byte translation tables that map word delimiters to spaces.
SPLIT_AT_WHITESPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
SPLIT_AND_LOWER = SPLIT_AT_WHITESPACE.lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(allowed_chars: str) -> bytes:
    return bytes(
        byte if byte > 127 or chr(byte) in allowed_chars else SPACE
        for byte in range(256)
    )


KEEP_LETTERS = _build_translation_table(string.ascii_letters)
KEEP_LETTERS_AND_DIGITS = _build_translation_table(string.ascii_letters + string.digits)


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive slices of whole texts, each at most ``max_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(texts)])
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    offsets = counts_to_offsets(counts)
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(offsets[-1]) - offsets[run_ids]


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at each ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of ``values``, returning 0 for empty runs. The last offset must equal ``len(values)``."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums[non_empty_runs] = np.add.reduceat(values, offsets[non_empty_runs])
    return sums


def search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``targets`` found in ``sorted_values``, and the index of each match."""
    indices = np.searchsorted(sorted_values, targets)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == targets[found]
    return found, indices[found]


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class TextBytes:
    """A buffer of UTF-8 texts, each followed by a space. Text ``i`` starts at offset ``bounds[i]`` in ``data``."""

    def __init__(self, texts: pa.Array, translation: bytes | None = None) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self._padded = b" ".join([*encoded, b" " * 8]).translate(translation)
        self.bounds = counts_to_offsets(
            np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
        )
        self.data = np.frombuffer(self._padded, np.uint8, self.bounds[-1])

    def read(self, starts: np.ndarray | slice, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        strided_view = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a position-independent 64-bit hash of each byte range."""
        hashes = (
            mix64(self.read(starts, lengths))
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_ranges = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_ranges] - 1) // 8
        run_ids, positions = enumerate_runs(extra_block_counts)
        offsets = 8 * (positions + 1)
        blocks = self.read(
            starts[long_ranges][run_ids] + offsets,
            lengths[long_ranges][run_ids] - offsets,
        )
        hashes[long_ranges] += sum_runs(
            mix64(mix64(blocks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            counts_to_offsets(extra_block_counts),
        )
        return mix64(hashes)


class TokenizedTexts:
    """Texts tokenized into a flat array of words. Text ``i`` has ``counts[i]`` words starting at ``bounds[i]``."""

    def __init__(
        self, texts: pa.Array, translation: bytes = SPLIT_AT_WHITESPACE
    ) -> None:
        self._bytes = TextBytes(texts, translation)
        word_boundaries = np.flatnonzero(
            np.diff(self._bytes.data != SPACE, prepend=False)
        )
        self._starts = word_boundaries[::2].copy()
        self._lengths = word_boundaries[1::2] - word_boundaries[::2]
        self.hashes = self._bytes.hash(self._starts, self._lengths)
        self.bounds = np.searchsorted(self._starts, self._bytes.bounds)
        self.counts = np.diff(self.bounds)

    def window_hashes(
        self, starts: np.ndarray, widths: np.ndarray | int, family: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit polynomial hash of ``widths`` words at each start. Families 0 and 1 use different bases."""
        base = MIX_MULTIPLIERS[family]
        num_words = len(self.hashes)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(num_words, base)), out=prefix_sums[1:]
        )
        inverse_powers = np.cumprod(
            np.full(num_words, pow(int(base), -1, 1 << 64), np.uint64)
        )
        return mix64(
            (prefix_sums[starts + widths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def joined(self, word_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the words selected by ``word_mask``, separated by single spaces."""
        padded_lengths = self._lengths[word_mask] + 1
        selected_bytes = self._bytes.data[
            concat_ranges(self._starts[word_mask], padded_lengths)
        ].tobytes()
        offsets = counts_to_offsets(padded_lengths)[
            counts_to_offsets(word_mask)[self.bounds]
        ]
        return pa.array(
            [
                selected_bytes[start:stop][:-1]
                for start, stop in pairwise(offsets.tolist())
            ],
            pa.string(),
        )
