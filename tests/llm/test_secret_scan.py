"""Test secret scanning against a Python regex reference implementation. All credentials are fake."""

from __future__ import annotations

import random
import re
from bisect import bisect_right

import pytest

from stocktide.llm.secret_scan import (
    SECRET,
    WEAK_DETECTORS,
    redact_secrets,
    scan_secrets,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_DOCUMENTS,
    documents,
    random_text,
    with_conflicting_columns,
)

ACCESS_KEY = "AKIA" + "MADEUP0123456789"
OPAQUE_KEY = "MadeUp0" * 5
HEX_KEY = "0123abcd" * 3
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Each rule is (kind, role, pattern, capture group to report, minimum length of that group).
STRONG_RULES = (
    ("assign", "secret", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "identifier", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", "secret", r"[0-9a-f]+", 0, 24),
)


def reference_findings(text: str | None, reach: int = 200) -> tuple[tuple, ...]:
    text = text or ""
    candidates = [
        (*match.span(group), kind, role, True)
        for kind, role, pattern, group, min_length in STRONG_RULES
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    candidates += [
        (*match.span(rule.group), rule.kind, rule.role, False)
        for rule in WEAK_DETECTORS
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.accept, match[rule.group])
    ]
    paragraph_breaks = [match.start() for match in re.finditer(r"\n[ \t\r]*\n", text)]

    def is_linked(start: int, end: int, role: str) -> bool:
        return any(
            0 <= max(start, other_start) - min(end, other_end) <= reach
            and (role == SECRET) != (other_role == SECRET)
            and bisect_right(paragraph_breaks, start)
            == bisect_right(paragraph_breaks, other_start)
            for other_start, other_end, _, other_role, _ in candidates
        )

    return tuple(
        (kind, start, end, linked)
        for start, end, kind, role, is_strong in sorted(
            candidates, key=lambda candidate: candidate[0]
        )
        if (linked := is_linked(start, end, role)) or is_strong
    )


def collect_findings(docs_df, **kwargs) -> list[tuple]:
    rows = collect_rows(scan_secrets(docs_df, **kwargs))
    return [
        (doc_id, tuple(tuple(finding.values()) for finding in findings))
        for doc_id, findings in rows
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    texts = [
        f"😀 {ACCESS_KEY} {OPAQUE_KEY}",
        f"{ACCESS_KEY}\n \n{OPAQUE_KEY}",
        f"{ACCESS_KEY}{' ' * 200}{OPAQUE_KEY}",
        f"{ACCESS_KEY}{' ' * 201}{OPAQUE_KEY}",
        f"{OPAQUE_KEY} pwd=made-up",
        "user=nobody host=db.invalid",
        "db://nobody:madeup@db.invalid/x",
        "token=short token=token=longer",
    ]
    assert dict(collect_findings(documents(spark, enumerate(texts)))) == {
        0: (("access", 2, 22, True), ("opaque", 23, 58, True)),
        1: (("access", 0, 20, False),),
        2: (("access", 0, 20, True), ("opaque", 220, 255, True)),
        3: (("access", 0, 20, False),),
        4: (),
        5: (),
        6: (
            ("url_user", 5, 11, True),
            ("url_password", 12, 18, True),
            ("url_host", 19, 29, True),
        ),
        7: (("assign", 18, 30, False),),
    }


def test_random_edge_case_and_very_long_texts_match_brute_force(wide_spark):
    rng = random.Random(1)
    fragments = [
        ACCESS_KEY,
        OPAQUE_KEY,
        HEX_KEY,
        "AKIA",
        "abc",
        "PassWord",
        "api_key",
        "ſecret",
        "token",
        "user",
        "pwd",
    ]
    fragments += [
        "host",
        "://",
        "@",
        "=",
        ": ",
        '"',
        " ",
        " ",
        "\n",
        "\n\n",
        "😀",
        "x" * 30,
        "db.invalid",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=40))) for doc_id in range(300)]
    rows.append(
        (300, " ".join(f"{random_text(rng, 1000)} {text}" for _, text in rows[:200]))
    )
    rows += [*EDGE_CASE_DOCUMENTS, rows[0], (None, rows[1][1]), (2, rows[3][1])]
    expected = [(doc_id, reference_findings(text, reach=25)) for doc_id, text in rows]
    assert {finding[0] for _, findings in expected for finding in findings} >= {
        "assign",
        "access",
        "hex",
        "account",
    }
    assert_same_rows(
        collect_findings(
            with_conflicting_columns(documents(wide_spark, rows)), reach=25
        ),
        expected,
    )


def test_redaction_masks_findings_and_preserves_other_data(spark):
    redactions = {
        f'😀 token = "{HEX_KEY}" end': '😀 token = "#" end',
        f"{ACCESS_KEY} and {OPAQUE_KEY}": "# and #",
        f"secret=x{HEX_KEY}x{HEX_KEY}x.": "secret=#",
    }
    rows = [*enumerate([*redactions, OPAQUE_KEY]), *EDGE_CASE_DOCUMENTS]
    docs_df = with_conflicting_columns(documents(spark, rows))
    redacted_df = redact_secrets(docs_df, "#")
    assert redacted_df.dtypes == docs_df.dtypes
    extra_values = [f"my {name}" for name in CONFLICTING_COLUMN_NAMES]
    assert_same_rows(
        collect_rows(redacted_df),
        [(doc_id, redactions.get(text, text), *extra_values) for doc_id, text in rows],
    )


def test_handles_empty_input(spark):
    assert (
        collect_findings(documents(spark, []))
        == collect_rows(redact_secrets(documents(spark, [])))
        == []
    )


def test_rejects_zero_reach(spark):
    with pytest.raises(ValueError, match="reach"):
        scan_secrets(documents(spark, []), reach=0)
