"""Test cell cleaning and parsing. All malformed inputs are synthetic."""

from __future__ import annotations

import sys
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktide.functions import cells
from stocktide.operators.cleansing import (
    clean_columns,
    coerce_dates,
    map_columns,
    match_columns,
)
from stocktide.sources.tables import create_literal_df
from stocktide.specs import CUSTOMERS, PRODUCTS
from tests import plain_cells
from tests.compare import collect_rows


def parse_cells(spark, texts, *parsers):
    cleaned_df = clean_columns(
        create_literal_df(spark, [[text] for text in texts], "cell string"), ["cell"]
    )
    rows = collect_rows(
        cleaned_df.select(*(parser("cell") for parser in parsers))
        if parsers
        else cleaned_df
    )
    return rows if len(parsers) > 1 else [value for (value,) in rows]


def assert_parses_to(spark, expected: dict, *parsers):
    assert (
        dict(zip(expected, parse_cells(spark, expected, *parsers), strict=True))
        == expected
    )


def test_cleaning_normalizes_unicode_whitespace_and_missing_markers(spark):
    widths = {
        "ＡＢ－１２": "AB-12",
        "ｶﾞｲﾄﾞ": "ガイド",
        "㈱①": "(株)1",
        "a\u3000b": "a b",
    }
    hyphens = {
        "\N{HYPHEN}": "-",
        "\N{NON-BREAKING HYPHEN}": "-",
        "\N{MINUS SIGN}": "\N{MINUS SIGN}",
    }
    padding = {
        "\u3000a\t": "a",
        "\x1fa\nb\x85": "a\nb",
        " \r\n": None,
        "": None,
        None: None,
    }
    markers = {"N/A": None, " N/A": "N/A", "Ｎ／Ａ": "N/A", "none": "none"}
    assert_parses_to(spark, widths | hyphens | padding | markers)


def test_unicode_cleaning_matches_python_reference(spark):
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    texts = [f"{character}a{character}" for character in assigned_chars]
    assert parse_cells(spark, texts) == list(map(plain_cells.clean, texts))


def test_parses_dates(spark):
    march_4 = dict.fromkeys(
        ["2025-3-4", "2025/03/04", "2025/3/4 23:59:59", "45720", "45720.99"],
        date(2025, 3, 4),
    )
    invalid = [
        "TBD",
        "2025-02-30",
        "20250304",
        "2025-03/04",
        "1899-12-31",
        "2025-03-04 24:00:00",
        "2025-03-04T00:00:00",
    ]
    assert_parses_to(spark, march_4 | dict.fromkeys(invalid), cells.read_date)


def test_parses_numbers(spark):
    valid = {
        "12.0": 12,
        "1e3": 1000,
        "+.5": Decimal("0.5"),
        "-0.0000005": Decimal("-0.000001"),
        "9" * 20: 10**20 - 1,
    }
    extreme = {"1e-99999999": 0, "0e999": 0, "1e99999999999": None, "1e20": None}
    assert_parses_to(
        spark,
        valid | extreme | dict.fromkeys(["1,200", "12d", "Infinity", "0x1", "."]),
        cells.read_number,
    )


def test_integers_are_truncated_and_money_is_rounded(spark):
    integers = {
        "-6.75": -6,
        "0.9999995": 1,
        "2147483647.9": 2**31 - 1,
        "-2147483648.9": -(2**31),
        "2147483648": None,
    }
    assert_parses_to(spark, integers, cells.read_integer)
    money = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "9999999999999.995": None,
    }
    assert_parses_to(spark, money, cells.read_money)


def test_length_counts_utf16_units_after_cleaning(spark):
    expected = {
        "x" * 255: False,
        "x" * 256: True,
        "局" * 255: False,
        "😀" * 128: True,
        "ｶﾞ" * 255: False,
        "㈱" * 86: True,
    }
    assert_parses_to(spark, expected, cells.is_over_long)


CELL_TEXT_STRATEGY = st.one_of(
    st.text("0123456789+-.eE ,１", max_size=7),
    st.from_regex(
        r"[12][089][0-9]{2}[-/][01]?[0-9][-/][0-3]?[0-9]( [0-2][0-9]:[0-6][0-9]:[0-6]0)?\s?",
        fullmatch=True,
    ),
    st.text(
        st.characters(max_codepoint=0xFFFF, exclude_categories=["Cn", "Cs"]), max_size=6
    ),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(CELL_TEXT_STRATEGY, min_size=60, max_size=60))
def test_parsing_matches_python_reference(spark, texts):
    expected = [
        (plain_cells.to_date(text), plain_cells.to_number(text)) for text in texts
    ]
    assert parse_cells(spark, texts, cells.read_date, cells.read_number) == expected


def test_maps_columns_by_trimmed_header_or_target_name(spark):
    schema = "row_id long, src_file string, src_row long, ` Model ` string, part_no int, Extra string"
    sheet_df = create_literal_df(spark, [(1, "f", 2, "M", 7, "x")], schema)
    match = match_columns(sheet_df, PRODUCTS)
    assert match.unmapped == ["Extra"] and "remark" in match.absent
    assert collect_rows(
        map_columns(sheet_df, PRODUCTS).select("part_no", "model", "remark")
    ) == [("7", "M", None)]
    with pytest.raises(ValueError, match="none of that table's columns"):
        map_columns(sheet_df, CUSTOMERS)


def test_coerce_dates_skips_unlisted_and_missing_columns(spark):
    df = create_literal_df(
        spark,
        [("2025/3/4", 45717, "2025/3/4")],
        "`due.date` string, serial int, note string",
    )
    coerced_df = coerce_dates(df, ["due.date", "serial", "absent"])
    assert collect_rows(coerced_df) == [
        (date(2025, 3, 4), date(2025, 3, 1), "2025/3/4")
    ]


def test_max_normalization_expansion_matches_bound_used_to_skip_short_cells():
    expansion_ratios = (
        len(unicodedata.normalize("NFKD", character).encode("utf-16-be"))
        / 2
        / len(character.encode())
        for character in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(character) != "Cs"
    )
    assert max(expansion_ratios) == cells.MAX_UNITS_PER_RAW_BYTE
