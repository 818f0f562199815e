"""String expressions for building keys and labels."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    instr,
    substring_index,
    translate,
    when,
    year,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def composite_label(*columns: str) -> Column:
    """Concatenate columns as strings with no separator, skipping nulls.

    ``1`` + ``23`` and ``12`` + ``3`` produce the same label, so group by the source columns instead.
    """
    return concat_ws("", *(col(column).cast("string") for column in columns))


def fill_year(year_column: str, date_column: str) -> Column:
    """Return ``year_column``, filling nulls with the year of ``date_column`` as a string."""
    return coalesce(col(year_column), year(date_column).cast("string"))


def extract_base_part_number(column: str) -> Column:
    """Extract the part number before the first parenthesis, e.g. ``X`` from ``X(Yrework)``; null if no match."""
    return when(instr(column, "(") > 1, substring_index(column, "(", 1))
