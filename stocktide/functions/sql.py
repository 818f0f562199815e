"""DuckDB SQL fragments for cell parsing and order statuses, used by each package's ``sql`` module.

Nothing here runs on Spark or shares logic with the Spark code, so tests can use it as an independent reference.
"""

from __future__ import annotations

import unicodedata

from stocktide.functions.cells import MISSING_MARKERS

IS_FIRM_SQL = "(status IS NULL OR status NOT IN ('quotation', 'cancel', 'confirming', 'double cancel'))"
IS_OPEN_SQL = "status IN ('quotation', 'confirming')"
SHIP_DATE_SQL = "coalesce(actual_ship_date, estimated_ship_date)"

# DuckDB supports NFC but not NFKC, so first replace the compatibility characters common in Japanese business
# data: wide spaces, the non-breaking hyphen, circled digits, width variants, symbols and ligatures.
_NFKC_SINGLE_CHARS = "".join(
    map(chr, (0xA0, 0x2011, *range(0x2460, 0x2469), 0x3000, *range(0xFF01, 0xFFA0)))
)
_NFKC_EXPANDING_CHARS = "㈱㈲№℡㎜㎏ﬁﬂ"
_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\pZ]"


def strip_sql(cell: str) -> str:
    return f"regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def cleaned(cell: str) -> str:
    replacements = "".join(
        unicodedata.normalize("NFKC", char) for char in _NFKC_SINGLE_CHARS
    ).replace("'", "''")
    expr = f"translate({strip_sql(cell)}, '{_NFKC_SINGLE_CHARS}', '{replacements}')"
    for char in _NFKC_EXPANDING_CHARS:
        expr = f"replace({expr}, '{char}', '{unicodedata.normalize('NFKC', char)}')"
    normalized = f"replace(nfc_normalize({expr}), chr(8208), '-')"
    return (
        f"CASE WHEN {cell} NOT IN {MISSING_MARKERS} THEN nullif({normalized}, '') END"
    )


def as_date(cell: str) -> str:
    return rf"""CASE
      WHEN regexp_full_match({cell}, '\d{{5}}(\.\d+)?') THEN DATE '1899-12-30' + TRY_CAST(left({cell}, 5) AS INT)
      WHEN regexp_full_match({cell}, '\d{{4}}(-\d\d?-|/\d\d?/)\d\d?( ([01]\d|2[0-3])(:[0-5]\d){{2}})?')
       AND {cell} >= '1900' THEN TRY_CAST(split_part({cell}, ' ', 1) AS DATE) END"""


def parse_number_sql(cell: str) -> str:
    return rf"""CASE WHEN regexp_full_match({cell}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
       AND abs(TRY_CAST({cell} AS DECIMAL(38, 6))) < {10**20} THEN TRY_CAST({cell} AS DECIMAL(38, 6)) END"""


def as_integer(cell: str) -> str:
    return f"TRY_CAST(trunc({parse_number_sql(cell)}) AS INT)"


def as_money(cell: str) -> str:
    return f"TRY_CAST({parse_number_sql(cell)} AS DECIMAL(15, 2))"


def too_long(cell: str) -> str:
    return rf"length(regexp_replace({cell}, '[\x{{10000}}-\x{{10FFFF}}]', '..', 'g')) > 255"


def sum_where_sql(value: str, where: str = "true") -> str:
    return f"CAST(coalesce(sum({value}) FILTER (WHERE {where}), 0) AS BIGINT)"
