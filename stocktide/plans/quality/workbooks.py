"""Pre-load checks on workbook sheets and headers. All operate on the output of a workbook scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from stocktide.functions.cells import clean_text, read_date, strip_text
from stocktide.sources.workbooks import resolve_sheet_name, stripped_headers
from stocktide.specs import STORED_TABLES, TableSpec

DATE_HEADER_TOKEN = "Date"


def validate_headers(
    chunks: DataFrame, file_key: str, specs: Sequence[TableSpec] = STORED_TABLES
) -> DataFrame:
    """Report the ``unmapped``, ``absent`` and ``padded`` headers in each file.

    A file missing a table's sheet is flagged ``no_sheet``; one that fails to open is flagged ``unreadable``.
    """
    findings = [_build_finding_struct(None, "unreadable", isnotnull("problem"))]
    for spec in specs:
        expected_headers = lit(spec.headers)
        is_target_sheet = col("sheet_name") == resolve_sheet_name(spec)
        findings += [
            _build_finding_struct(
                spec.name,
                "no_sheet",
                isnull("problem") & isnull(resolve_sheet_name(spec)),
            ),
            _build_finding_struct(
                spec.name,
                "unmapped",
                is_target_sheet,
                array_except("present", expected_headers),
            ),
            _build_finding_struct(
                spec.name,
                "absent",
                is_target_sheet,
                array_except(expected_headers, "present"),
            ),
            _build_finding_struct(
                spec.name,
                "padded",
                is_target_sheet,
                array_intersect("padded", expected_headers),
            ),
        ]
    padded_headers = transform(
        F.filter("headers", lambda header: header != strip_text(header)), strip_text
    )
    return (
        chunks.withColumns(
            {
                "present": F.filter(stripped_headers(), lambda header: header != ""),
                "padded": padded_headers,
            }
        )
        .select(file_key, inline(array(*findings)))
        .select(file_key, "table_name", explode("headers").alias("header"), "finding")
        .distinct()
    )


def _build_finding_struct(
    table_name: str | None,
    finding: str,
    condition: Column,
    headers: Column | None = None,
) -> Column:
    headers = expr("array(CAST(NULL AS STRING))") if headers is None else headers
    return struct(
        lit(table_name).cast("string").alias("table_name"),
        lit(finding).alias("finding"),
        when(condition, headers).alias("headers"),
    )


def is_date_column(token: str = DATE_HEADER_TOKEN) -> Column:
    """Detect date columns using the legacy rule: the header contains ``token`` (case-sensitive)."""
    return col("header").contains(token)


def rewrite_date_cells(cells: DataFrame, token: str = DATE_HEADER_TOKEN) -> DataFrame:
    """Format cells in date columns as ``yyyy-MM-dd``, or null if parsing fails. Other cells are unchanged."""
    is_date = is_date_column(token)
    return (
        cells.withColumn("cleaned", when(is_date, clean_text("cell_text")))
        .withColumn(
            "cell_text",
            when(is_date, read_date("cleaned").cast("string")).otherwise(
                col("cell_text")
            ),
        )
        .drop("cleaned")
    )
