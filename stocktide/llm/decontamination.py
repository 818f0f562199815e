"""Detect exact and fuzzy matches of benchmark items in documents using the CGK embedding and bit-sampling LSH.

The embedding is a random walk over a word sequence. Each step emits the current word and uses a random
bit, determined by the step and the word, to decide whether to advance. Walks over similar sequences
resynchronize after an edit, so a small edit distance becomes a small Hamming distance (Chakraborty, Goldenberg
and Koucký, "Streaming algorithms for embedding and computing edit distance in the low distance regime",
2016). A signature hashes a few sampled positions of an embedding. Walks rarely resynchronize after a long
gap, so each item is split into short windows that are embedded independently, and a gap affects only the
windows it overlaps. When a document window shares a signature with an item window, the candidate is verified
by computing the exact edit distance for the whole item.

The number of embeddings is increased until synthetic copies of the items, with the maximum allowed edits, are
detected at the target recall for each edit pattern: random, evenly spaced or contiguous. A bigram prefilter
skips embedding and verification for regions with too few shared bigrams to match, with no loss of recall.

The benchmark is broadcast in blocks of bounded size, so the search does not shuffle documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from stocktide.llm.arrays import (
    GOLDEN_RATIO_64,
    KEEP_LETTERS_AND_DIGITS,
    TokenizedTexts,
    counts_to_offsets,
    chunks,
    enumerate_runs,
    search_sorted,
    concat_ranges,
)
from stocktide.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    select_keyed_rows,
    select_keyed_texts,
    checkpoint_and_release_shuffles,
    share,
)

SIGNATURES_PER_EMBEDDING = 8
SAMPLES_PER_SIGNATURE = 4
EMBEDDING_COUNTS = (
    4,
    6,
    8,
    12,
    16,
    24,
    32,
    48,
    64,
    96,
    128,
    192,
    256,
    384,
    512,
    768,
    1024,
)
RECALL_TRIALS = 200
# Windows that start within this many words of a match are also candidates.
SLACK = 2
# Longer items are split into segments so that bigrams are counted over short spans.
MAX_PIECE_WORDS = 63
WINDOW_WORDS = 8
BLOCK_BYTES = 1 << 20

_WALK_BATCH_SIZE = 1 << 15
# (words removed, words added) for a substitution, a deletion and an insertion.
_EDITS = ((1, 1), (1, 0), (0, 1))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\PP]|[^\x00-\x7f\PZ]"
_UNSPACED_CHARACTER = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ーｰ\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Yi}]"
)
_LEAK_SCHEMA = f"{KEY_SCHEMA}, item_id bigint, edits bigint, start bigint, end bigint"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    A span matches an item if their word-level edit distance is at most ``max_edit_percent`` of the item's length.
    Items shorter than ``min_item_words`` require an exact match, because fuzzy matches would occur by chance.
    """

    max_edit_percent: int = 20
    target_recall: float = 0.99
    min_item_words: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_percent <= 40
            and 0 < self.target_recall <= 1
            and self.min_item_words >= 4
        ):
            raise ValueError(
                "allowed are up to 40 percent of edits, a recall up to 1, and items of 4 words or more"
            )

    def allowed_edits(self, words: int) -> int:
        return words * self.max_edit_percent // 100


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``leaks``, with one ``(item_id, edits, start, end)`` per matched item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching ignores case and punctuation. In scripts
    written without spaces, such as Chinese, Japanese and Thai, each character counts as a word.
    Positions are word offsets with an exclusive end. Exact matches are always found, and matches beyond the edit
    limit are never reported. The closest match per item is returned, with ties broken by earliest position. Null
    or empty texts on either side never match, and duplicate rows do not affect the matches. Other columns are
    ignored. Empty ``docs`` produces no rows, and an empty benchmark produces no leaks.
    """
    texts = select_keyed_texts(docs)
    best_matches = _find_leak_matches(texts, benchmark, config, block_bytes).groupBy(
        *KEY, "item_id"
    )
    best_matches = best_matches.agg(
        F.min(struct("item_id", "edits", "start", "end")).alias("leak")
    )
    doc_leaks = best_matches.groupBy(KEY).agg(
        sort_array(collect_list("leak")).alias("leaks")
    )
    empty = array().cast(doc_leaks.schema["leaks"].dataType)
    return (
        texts.drop("text")
        .join(doc_leaks, KEY, "left")
        .select("doc_id", coalesce("leaks", empty).alias("leaks"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows of ``docs`` in which :func:`find_leaks` detects a benchmark item, leaving the rest unchanged."""
    contaminated_keys = _find_leak_matches(
        select_keyed_texts(docs), benchmark, config, block_bytes
    ).select(KEY)
    return (
        select_keyed_rows(docs)
        .join(contaminated_keys, KEY, "left_anti")
        .select("row.*")
    )


def _find_leak_matches(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig, block_bytes: int
) -> DataFrame:
    items = (
        benchmark.selectExpr("bigint(item_id) AS item_id", "string(text) AS text")
        .filter("text <> ''")
        .distinct()
    )
    num_blocks = max(
        math.ceil(
            (items.agg(F.sum(octet_length("text"))).first()[0] or 0) / block_bytes
        ),
        1,
    )
    matches = []
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = share(
            texts.sparkSession, _BenchmarkIndex(block_items.toArrow(), config)
        )
        matches.append(
            checkpoint_and_release_shuffles(
                texts.mapInArrow(partial(_search_batches, index=index), _LEAK_SCHEMA)
            )
        )
        index.unpersist()
    return reduce(DataFrame.union, matches)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"{_NON_ASCII_SEPARATOR}|({_UNSPACED_CHARACTER})", r" \1 "
    )
    return TokenizedTexts(normalized, KEEP_LETTERS_AND_DIGITS)


def _hash_bigrams(words: np.ndarray) -> np.ndarray:
    return words[:-1] * GOLDEN_RATIO_64 + words[1:]


def _random_words(
    random: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return random.integers(2**64, size=shape, dtype=np.uint64)


class _HashPrefilter:
    """Fast approximate membership filter for hashes, with no false negatives and few false positives."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = min(len(hashes).bit_length() + 5, 24)
        self._shift = 64 - bits
        self._is_set = np.zeros(1 << bits, bool)
        self._is_set[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._is_set[(hashes >> self._shift).view(np.int64)]


class SampledWalks:
    """Independent CGK embeddings for windows of ``width`` words, with the positions sampled by each signature.

    A walk averages two steps per word. The steps are split into equal ranges, and a signature samples one from each.
    """

    def __init__(
        self, width: int, num_embeddings: int, random: np.random.Generator
    ) -> None:
        self.width = width
        self.embeddings = num_embeddings
        self.coins = _random_words(random, (2 * width, num_embeddings, 1)) | 1
        strata = np.array_split(np.arange(2 * width), SAMPLES_PER_SIGNATURE)
        steps = np.array(
            [
                random.choice(stratum, num_embeddings * SIGNATURES_PER_EMBEDDING)
                for stratum in strata
            ]
        )
        self.sampled_by = [
            np.flatnonzero((steps == step).any(axis=0)) for step in range(2 * width)
        ]

    def signatures(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Compute one column of signatures per window. Walks are zero-padded past the end of the window or text."""
        stops = np.minimum(starts + self.width, ends)
        positions = np.tile(starts, (self.embeddings, 1))
        signature_ids = np.arange(
            self.embeddings * SIGNATURES_PER_EMBEDDING, dtype=np.uint64
        )
        signatures = np.repeat(signature_ids[:, None], len(starts), axis=1)
        for multipliers, rows in zip(self.coins, self.sampled_by, strict=True):
            emitted = words.take(positions, mode="clip") * (positions < stops)
            signatures[rows] = (
                signatures[rows] + emitted[rows // SIGNATURES_PER_EMBEDDING]
            ) * GOLDEN_RATIO_64
            positions += (emitted * multipliers >> 63).view(np.int64)
        return signatures


class _HashTable:
    """Multimap from hashes to integer ids. The same hash may have multiple entries."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray) -> None:
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = ids[order].astype(np.int32)
        self._bits = _HashPrefilter(hashes)

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of every matching entry and the index in ``hashes`` that it matched."""
        candidates = np.flatnonzero(self._bits.may_hold(hashes))
        low, high = (
            np.searchsorted(self._hashes, hashes[candidates], side)
            for side in ("left", "right")
        )
        return self._owners[concat_ranges(low, high - low)].astype(np.int64), np.repeat(
            candidates, high - low
        )


class _WindowSignatures:
    """LSH index of the windows covering a set of sequences. Each sequence's last window is aligned to its end."""

    def __init__(self, walks: SampledWalks, sequences: Sequence[np.ndarray]) -> None:
        bounds = counts_to_offsets([len(sequence) for sequence in sequences])
        sequence_ids, window_ids = enumerate_runs(-(-np.diff(bounds) // walks.width))
        ends = np.minimum(
            bounds[sequence_ids] + (window_ids + 1) * walks.width,
            bounds[sequence_ids + 1],
        )
        signatures = walks.signatures(
            np.concatenate(sequences), ends - walks.width, ends
        )
        self.walks = walks
        self._table = _HashTable(
            signatures.ravel(), np.tile(sequence_ids, len(signatures))
        )

    def collisions(
        self, words: np.ndarray, bounds: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(sequence, text, start)`` columns for windows that share a signature with an indexed sequence."""
        batch_size = _WALK_BATCH_SIZE // self.walks.embeddings
        for offset in range(0, len(starts), batch_size):
            batch = starts[offset : offset + batch_size]
            text_ids = np.searchsorted(bounds, batch, "right") - 1
            sequence_ids, hits = self._table.look_up(
                self.walks.signatures(words, batch, bounds[text_ids + 1]).ravel()
            )
            sequence_ids, window_ids = np.divmod(
                np.unique(sequence_ids * len(batch) + hits % len(batch)), len(batch)
            )
            yield sequence_ids, text_ids[window_ids], batch[window_ids]


class _SizeClassIndex:
    """Bigram prefilter and LSH index for items or item segments in the size class starting at ``size`` words."""

    def __init__(
        self, size: int, segments: list[tuple[int, np.ndarray]], config: MatchConfig
    ) -> None:
        items, sequences = zip(*segments, strict=True)
        sizes = np.array([len(sequence) for sequence in sequences])
        self.items = np.array(items)
        self.signatures = _WindowSignatures(
            _calibrate_walks(size, sequences, config), sequences
        )
        self.pair_bits = _HashPrefilter(
            np.concatenate([_hash_bigrams(sequence) for sequence in sequences])
        )
        self.pairs_needed = _min_shared_bigrams(
            sizes, config.allowed_edits(sizes)
        ).min()
        self.longest_match = (sizes + config.allowed_edits(sizes)).max()

    def collisions(
        self, words: TokenizedTexts, bigrams: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield ``(item, document, start)`` rows for windows that share a signature with an item."""
        span = self.longest_match + 2 * SLACK
        hits = np.cumsum(
            np.pad(self.pair_bits.may_hold(bigrams), (SLACK + 1, span)), dtype=np.int32
        )
        candidates = np.flatnonzero(
            (hits[span:] - hits[:-span])[: len(bigrams)] >= self.pairs_needed
        )
        positions = concat_ranges(
            candidates,
            np.minimum(np.diff(candidates, append=len(bigrams)), self.longest_match),
        )
        for segment_ids, docs, starts in self.signatures.collisions(
            words.hashes, words.bounds, positions
        ):
            yield np.column_stack([self.items[segment_ids], docs, starts])


class _ExactMatchIndex:
    """Hash index for items of exactly ``size`` words that require an exact match."""

    def __init__(self, size: int, benchmark: TokenizedTexts) -> None:
        items = np.flatnonzero(benchmark.counts == size)
        self.size = size
        self.first_words = _HashPrefilter(benchmark.hashes[benchmark.bounds[items]])
        self.table = _HashTable(
            benchmark.window_hashes(benchmark.bounds[items], size), items
        )

    def collisions(
        self, words: TokenizedTexts, bigrams: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield ``(item, document, start)`` rows for windows whose hash matches an item's hash."""
        starts = np.flatnonzero(self.first_words.may_hold(words.hashes))
        starts = starts[starts + self.size <= len(words.hashes)]
        items, hits = self.table.look_up(words.window_hashes(starts, self.size))
        yield np.column_stack(
            [
                items,
                np.searchsorted(words.bounds, starts[hits], "right") - 1,
                starts[hits],
            ]
        )


def _min_shared_bigrams(words: int, edits: int) -> int:
    """Return a lower bound on the number of intact bigrams, given that each edit changes at most two."""
    return words - 1 - 2 * edits


def _calibrate_walks(
    size: int, sequences: tuple[np.ndarray, ...], config: MatchConfig
) -> SampledWalks:
    """Return walks with the fewest embeddings that reach the target recall for every edit pattern."""
    random = np.random.default_rng([config.seed, size])
    sampled_ids, source_ids = np.unique(
        random.integers(len(sequences), size=RECALL_TRIALS), return_inverse=True
    )
    originals = [sequences[i] for i in sampled_ids]
    limits = [config.allowed_edits(len(original)) for original in originals]
    edit_fns = [
        *(
            partial(fn, edit=edit)
            for fn in (_apply_evenly_spaced_edits, _apply_contiguous_edits)
            for edit in _EDITS
        ),
        _apply_random_edits,
    ]
    trials = [
        [fn(originals[i], limits[i], random) for i in source_ids] for fn in edit_fns
    ]
    for num_embeddings in EMBEDDING_COUNTS:
        signatures = _WindowSignatures(
            SampledWalks(min(size, WINDOW_WORDS), num_embeddings, random), originals
        )
        if all(
            _estimate_recall(signatures, copies, source_ids, random)
            >= config.target_recall
            for copies in trials
        ):
            return signatures.walks
    raise ValueError(
        f"{num_embeddings} embeddings do not reach a recall of {config.target_recall}; allow fewer edits"
    )


def _estimate_recall(
    index: _WindowSignatures,
    copies: list[np.ndarray],
    source_ids: np.ndarray,
    random: np.random.Generator,
) -> float:
    """Return the fraction of edited copies that collide with their source sequence when padded with random words."""
    prefix = _random_words(random, SLACK)
    suffix = _random_words(random, index.walks.width)
    texts = [np.concatenate([prefix, copy, suffix]) for copy in copies]
    bounds = counts_to_offsets([len(text) for text in texts])
    starts = concat_ranges(bounds[:-1], np.diff(bounds) - len(suffix))
    is_found = np.zeros(len(copies), bool)
    for sequence_ids, copy_ids, _ in index.collisions(
        np.concatenate(texts), bounds, starts
    ):
        is_found[copy_ids[sequence_ids == source_ids[copy_ids]]] = True
    return is_found.mean()


def _splice_words(
    words: np.ndarray,
    start: int,
    num_removed: int,
    num_added: int,
    random: np.random.Generator,
) -> np.ndarray:
    return np.concatenate(
        [words[:start], _random_words(random, num_added), words[start + num_removed :]]
    )


def _apply_random_edits(
    words: np.ndarray, edits: int, random: np.random.Generator
) -> np.ndarray:
    for _ in range(edits):
        words = _splice_words(
            words,
            random.integers(len(words)),
            *_EDITS[random.integers(len(_EDITS))],
            random,
        )
    return words


def _apply_contiguous_edits(
    words: np.ndarray, edits: int, random: np.random.Generator, edit: tuple[int, int]
) -> np.ndarray:
    num_removed = edit[0] * edits
    num_added = edit[1] * edits
    return _splice_words(
        words,
        random.integers(len(words) - num_removed + 1),
        num_removed,
        num_added,
        random,
    )


def _apply_evenly_spaced_edits(
    words: np.ndarray, edits: int, random: np.random.Generator, edit: tuple[int, int]
) -> np.ndarray:
    """Apply edits at regular intervals. This is the worst case for short windows, since none is left intact."""
    size, phase = len(words), random.random()
    for i in reversed(range(edits)):
        words = _splice_words(words, int((i + phase) * size / edits), *edit, random)
    return words


class _BenchmarkIndex:
    """Search index for one block of the benchmark.

    If a long item is within the edit limit, so is one of its segments, so a hit on any segment makes it a candidate.
    """

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = _tokenize(items["text"].combine_chunks())
        self.ids = items["item_id"].combine_chunks()
        self.sequences = np.split(words.hashes, words.bounds[1:-1])
        is_short = words.counts < config.min_item_words
        self.limits = np.where(is_short, 0, config.allowed_edits(words.counts))
        segments_by_size = defaultdict(list)
        for item in np.flatnonzero(~is_short):
            for segment in np.array_split(
                self.sequences[item], math.ceil(words.counts[item] / MAX_PIECE_WORDS)
            ):
                bucket_width = 1 << (len(segment).bit_length() - 2)
                segments_by_size[len(segment) // bucket_width * bucket_width].append(
                    (item, segment)
                )
        self.classes = [
            _SizeClassIndex(size, segments, config)
            for size, segments in segments_by_size.items()
        ]
        self.classes += [
            _ExactMatchIndex(size, words)
            for size in np.unique(words.counts[is_short])
            if size
        ]

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(document, item, edits, start, end)`` for each group of nearby collisions with a verified match."""
        bigrams = _hash_bigrams(words.hashes)
        candidates = [
            rows
            for index in self.classes
            for rows in index.collisions(words, bigrams)
            if len(rows)
        ]
        if not candidates:
            return
        candidates = np.unique(np.concatenate(candidates), axis=0)
        gaps = np.diff(candidates, axis=0)
        for group in np.split(
            candidates,
            1
            + np.flatnonzero(gaps[:, :2].any(axis=1) | (gaps[:, 2] > MAX_PIECE_WORDS)),
        ):
            (item, doc, first), last = group[0], group[-1, 2]
            sequence = self.sequences[item]
            doc_start = words.bounds[doc]
            low = max(first - 2 * len(sequence), doc_start)
            high = min(last + 2 * len(sequence), words.bounds[doc + 1])
            limit = self.limits[item]
            span_bigrams = np.sort(bigrams[low : high - 1])
            if search_sorted(span_bigrams, _hash_bigrams(sequence))[
                0
            ].sum() < _min_shared_bigrams(len(sequence), limit):
                continue
            edits, start, end = find_closest_span(sequence, words.hashes[low:high])
            if edits <= limit:
                yield doc, item, edits, low - doc_start + start, low - doc_start + end


def find_closest_span(sequence: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Return ``(edits, start, end)`` for the first span of ``text`` with the minimum edit distance to ``sequence``.

    Each dynamic programming cell stores ``edits * edit_cost + start``, so one minimum compares edits, then start.
    """
    edit_cost = len(text) + 1
    row = np.arange(edit_cost)
    insertion_costs = np.arange(edit_cost) * edit_cost
    for word in sequence:
        substitution_costs = row[:-1] + (text != word) * edit_cost
        row += edit_cost
        np.minimum(row[1:], substitution_costs, out=row[1:])
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    end = int(row.argmin())
    return *divmod(int(row[end]), edit_cost), end


def _search_batches(
    batches: Iterator[pa.RecordBatch], index: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        if matches := list(index.value.matches(_tokenize(chunk["text"]))):
            docs, items, edits, starts, ends = map(np.array, zip(*matches, strict=True))
            ids = {name: chunk[name].take(docs) for name in KEY} | {
                "item_id": index.value.ids.take(items)
            }
            yield pa.record_batch({**ids, "edits": edits, "start": starts, "end": ends})
