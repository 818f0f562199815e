"""Detect credentials by linking their components, using only Spark SQL functions.

A credential has up to three components: an identifier, a secret and an endpoint.
*Strong* detectors are precise enough to report on their own. *Weak* detectors match values that are usually
harmless, such as a user name, a host or a random-looking token. Those are reported only if an interval
join finds a complementary component nearby, in the same paragraph.

Texts are scanned in their input partitions. Only candidate positions are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stocktide.llm.corpus import (
    KEY,
    select_keyed_rows,
    select_keyed_texts,
    checkpoint_and_release_shuffles,
)

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Detector(NamedTuple):
    """A Java regex whose capture ``group`` is the candidate. The group must end where the match ends.

    Matches are leftmost and non-overlapping. A match whose candidate fails ``accept`` is dropped, but still
    consumes its input. If ``hints`` is set, texts that contain none of those literals are skipped.
    """

    kind: str
    role: str | None
    is_strong: bool
    pattern: str
    group: int = 0
    accept: str = ""
    hints: tuple[str, ...] = ()


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_ACCOUNT_NAMES = "user|username|login|client_?id"
_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_MIXED_CASE_AND_DIGITS = r"^(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])(?=[^0-9]*[0-9])"
_SIGNS, _URL = (":", "="), ("://",)

STRONG_DETECTORS = (
    Detector(
        "assign",
        SECRET,
        True,
        rf"(?i)({_SECRET_NAMES}){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        2,
        ".{6}",
        _SIGNS,
    ),
    Detector("access", IDENTIFIER, True, r"AKIA[A-Z0-9]{16,}", hints=("AKIA",)),
    Detector("hex", SECRET, True, r"[0-9a-f]{24,}"),
)
WEAK_DETECTORS = (
    Detector(
        "account",
        IDENTIFIER,
        False,
        rf"(?i)({_ACCOUNT_NAMES}){_ASSIGNMENT_PATTERN}([\w@.+-]{{3,}})",
        2,
        hints=_SIGNS,
    ),
    Detector(
        "passphrase",
        SECRET,
        False,
        rf"""(?i)(?<![a-z])(pwd|pass|auth){_ASSIGNMENT_PATTERN}([^\s"',;]{{4,}})""",
        2,
        hints=_SIGNS,
    ),
    Detector(
        "opaque",
        SECRET,
        False,
        r"[A-Za-z0-9+/]{32,}={0,2}",
        accept=_MIXED_CASE_AND_DIGITS,
    ),
    Detector(
        "host",
        ENDPOINT,
        False,
        rf"(?i)(host|server|endpoint){_ASSIGNMENT_PATTERN}(?!\w+://)({_HOST_PATTERN})",
        2,
        hints=_SIGNS,
    ),
    Detector(
        "url_user", IDENTIFIER, False, r"://([^\s:/@]++)(?=:[^\s/@]++@)", 1, hints=_URL
    ),
    Detector(
        "url_password", SECRET, False, r"://[^\s:/@]*+:([^\s/@]++)(?=@)", 1, hints=_URL
    ),
    Detector(
        "url_host",
        ENDPOINT,
        False,
        rf"://(?:[^\s/@]*+@)?({_HOST_PATTERN})",
        1,
        hints=_URL,
    ),
)
DETECTORS = STRONG_DETECTORS + WEAK_DETECTORS

_PARAGRAPH_BREAK = Detector("break", None, False, r"\n[\x20\t\r]*+\n")
_FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, is_linked: boolean>>"
)


def scan_secrets(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``: ``(kind, start, end, is_linked)`` sorted by start, then detector.

    Offsets are zero-based code points, end exclusive. A secret is linked to an identifier or endpoint if they
    are in the same paragraph, do not overlap, and are at most ``reach`` characters apart. Strong candidates
    are always reported, and weak ones only if linked. Null or empty text has no findings, and duplicate
    rows get identical findings. Other columns are ignored, and empty input yields empty output.

    With ``whole_matches``, a strong finding spans the full regex match, so an assignment starts at its
    name rather than its value. Linking always uses the candidate spans.
    """
    texts = select_keyed_texts(docs)
    with_findings = texts.drop("text").join(
        _collect_findings(texts, detectors, reach, whole_matches), KEY, "left"
    )
    return with_findings.select(
        "doc_id", coalesce("findings", array().cast(_FINDINGS_TYPE)).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    reach: int = 200,
) -> DataFrame:
    """Return ``docs`` with each finding in ``text`` replaced by ``placeholder``. Overlapping findings are merged.

    All rows and columns are preserved. Text without findings, including null, is unchanged.
    """
    with_findings = select_keyed_rows(docs).join(
        _collect_findings(select_keyed_texts(docs), detectors, reach), KEY, "left"
    )
    # Taking a substring is linear in its offset, so slice an array of characters instead.
    characters = array(split("row.text", ""))
    redacted = transform(
        characters, lambda chars: _replace_spans(chars, col("findings"), placeholder)
    )[0]
    text = when(col("findings").isNull(), col("row.text")).otherwise(redacted)
    return with_findings.select(inline(array(col("row").withField("text", text))))


def _collect_findings(
    texts: DataFrame,
    detectors: Sequence[Detector],
    reach: int,
    whole_matches: bool = False,
) -> DataFrame:
    if reach < 1:
        raise ValueError("the reach must be at least one character")
    candidates = checkpoint_and_release_shuffles(_candidates(texts, detectors))
    reported = candidates.join(
        _find_linked_candidates(candidates, reach), [*KEY, "ordinal"], "left"
    ).filter("is_strong OR is_linked")
    if whole_matches:
        reported = reported.withColumn(
            "start", expr("IF(is_strong, match_start, start)")
        )
    finding = struct(
        "kind", "start", "end", col("is_linked").isNotNull().alias("is_linked")
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "detector", finding.alias("finding")))
    )
    return checkpoint_and_release_shuffles(
        reported.groupBy(KEY).agg(sorted_findings["finding"].alias("findings"))
    )


def _candidates(texts: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return one row per candidate, with its span and its paragraph index as ``scope``.

    Spark's regex extraction returns strings rather than offsets. Each match therefore records the distance from
    the end of the detector's previous match to its own end, and a running sum converts these deltas to offsets.
    """
    all_detectors = [*detectors, _PARAGRAPH_BREAK]
    match_cols = [f"matches_{index}" for index in range(len(all_detectors))]
    matched = texts.select(
        *KEY,
        "text",
        *(
            _extract_matches(detector).alias(name)
            for detector, name in zip(detectors, match_cols[:-1])
        ),
    )
    has_candidates = reduce(or_, (size(name) > 0 for name in match_cols[:-1]))
    matched = matched.withColumn(
        match_cols[-1], when(has_candidates, _extract_matches(_PARAGRAPH_BREAK))
    )
    deltas = array(
        *(
            _match_offset_deltas(index, detector, col(match_cols[index]))
            for index, detector in enumerate(all_detectors)
        )
    )
    exploded = matched.select(
        *KEY, posexplode(flatten(array_compact(deltas))).alias("ordinal", "match")
    )
    exploded = exploded.select(*KEY, "ordinal", "match.*").distinct().repartition(*KEY)

    end = F.sum("step").over(Window.partitionBy(*KEY, "detector").orderBy("ordinal"))
    with_offsets = (
        exploded.withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .filter("is_accepted")
    )
    is_break = col("detector") == len(detectors)
    with_scope = with_offsets.withColumn(
        "scope", count_if(is_break).over(Window.partitionBy(KEY).orderBy("start"))
    )
    detector_cols = {
        field: lit([getattr(detector, field) for detector in detectors])[
            col("detector")
        ]
        for field in ("kind", "role", "is_strong")
    }
    span_cols = [
        (col("end") - col("match_length")).alias("match_start"),
        "start",
        "end",
    ]
    return (
        with_scope.filter(~is_break)
        .select(*KEY, "ordinal", "detector", "scope", *span_cols)
        .withColumns(detector_cols)
    )


def _extract_matches(detector: Detector) -> Column:
    matches = regexp_extract_all("text", lit(detector.pattern), 0)
    if not detector.hints:
        return matches
    return when(
        reduce(or_, (col("text").contains(hint) for hint in detector.hints)), matches
    )


def _match_offset_deltas(
    detector_index: int, detector: Detector, matches: Column
) -> Column:
    gaps = F.slice(split("text", detector.pattern), 1, size(matches))
    values = (
        regexp_extract_all("text", lit(detector.pattern), detector.group)
        if detector.group
        else matches
    )

    def build_delta(match: Column) -> Column:
        return struct(
            lit(detector_index).alias("detector"),
            (length(match["gap"]) + length(match["match"])).alias("step"),
            length(match["match"]).alias("match_length"),
            length(match["value"]).alias("length"),
            match["value"].rlike(detector.accept).alias("is_accepted"),
        )

    zipped = arrays_zip(
        gaps.alias("gap"), matches.alias("match"), values.alias("value")
    )
    return when(size(matches) > 0, transform(zipped, build_delta))


def _find_linked_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Return the candidates that have a complementary component within ``reach`` characters.

    Offsets are grouped into bins of width ``reach``. This turns the interval join into an equi-join with a
    bounded number of candidates per join key, regardless of how many a paragraph contains.
    """

    def explode_bins(df: DataFrame, span_col: str, margin: int) -> DataFrame:
        bins = sequence(
            floor((col("start") - margin) / reach), floor((col("end") + margin) / reach)
        )
        span = struct("ordinal", "start", "end")
        return df.select(
            *KEY, "scope", explode(bins).alias("cell"), span.alias(span_col)
        )

    is_secret = col("role") == SECRET
    secrets = explode_bins(candidates.filter(is_secret), "secret", 0)
    non_secrets = explode_bins(candidates.filter(~is_secret), "other", reach)
    gap = greatest("secret.start", "other.start") - least("secret.end", "other.end")
    links = secrets.join(non_secrets, [*KEY, "scope", "cell"]).filter(
        gap.between(0, reach)
    )
    ordinal = explode(array("secret.ordinal", "other.ordinal"))
    return links.select(
        *KEY, ordinal.alias("ordinal"), lit(True).alias("is_linked")
    ).distinct()


def _replace_spans(characters: Column, spans: Column, placeholder: str) -> Column:
    """Join the text outside the spans with ``placeholder``.

    With starts and ends sorted independently, each gap runs from an end to the next start.
    """
    gap_starts = concat(array(lit(0).cast("long")), sort_array(spans["end"]))
    gap_ends = concat(spans["start"], array(size(characters).cast("long")))

    def extract_gap(start: Column, end: Column) -> Column:
        gap_chars = F.slice(
            characters, (start + 1).cast("int"), (end - start).cast("int")
        )
        return when(start <= end, array_join(gap_chars, ""))

    return array_join(zip_with(gap_starts, gap_ends, extract_gap), placeholder)
