"""Formatting expressions for human-readable reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last_day, lit, when


def blank_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def format_date(column: str) -> Column:
    """Format a date as ``yyyy-MM-dd``; blank if null."""
    return blank_if_null(col(column).cast("date").cast("string"))


def format_number(column: str) -> Column:
    """Format a number as an integer with thousands separators, rounding half away from zero; blank if null."""
    return blank_if_null(F.format_number(F.round(column), 0))


def is_month_end(column: str) -> Column:
    return col(column) == last_day(column)


def emphasis(is_shortage: Column, at_month_end: Column) -> Column:
    """Return the style label for a balance, used in place of a red or bold font."""
    return (
        when(is_shortage & at_month_end, "short_month_end")
        .when(is_shortage, "short")
        .when(at_month_end, "month_end")
        .otherwise("plain")
    )
