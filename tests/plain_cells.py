"""Pure-Python reference implementations of cell cleaning and parsing."""

from __future__ import annotations

import re
import unicodedata
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from stocktide.functions.cells import MISSING_MARKERS


def clean(cell: str | None) -> str | None:
    if cell is None or cell in MISSING_MARKERS or not cell.strip():
        return None
    return unicodedata.normalize("NFKC", cell.strip()).replace("\N{HYPHEN}", "-")


def to_date(cell: str | None) -> date | None:
    text = clean(cell) or ""
    if re.fullmatch(r"\d{5}(\.\d+)?", text, re.ASCII):
        return date(1899, 12, 30) + timedelta(int(text[:5]))
    match = re.fullmatch(
        r"(\d{4})([-/])(\d\d?)\2(\d\d?)(?: (\d\d):(\d\d):(\d\d))?", text, re.ASCII
    )
    if not match or int(match[1]) < 1900:
        return None
    try:
        return datetime(
            *(int(match[group] or 0) for group in (1, 3, 4, 5, 6, 7))
        ).date()
    except ValueError:
        return None


def to_number(cell: str | None) -> Decimal | None:
    text = clean(cell) or ""
    if (
        not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        or Decimal(text).copy_abs() >= 10**20
    ):
        return None
    return Decimal(text).quantize(Decimal("0.000001"), ROUND_HALF_UP)
