"""DataFrame-level cleansing: header trimming, column mapping, text cleaning and date parsing."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from stocktide.functions.cells import clean_text, quoted, read_date
from stocktide.specs import LINEAGE_COLUMNS, TableSpec

_METADATA_COLUMNS = (*LINEAGE_COLUMNS, "saved_at")


class ColumnMapping(NamedTuple):
    """Target-to-source column mapping, plus the unmapped sheet columns and missing table columns."""

    sources: dict[str, str]
    unmapped: list[str]
    absent: list[str]


def trim_headers(df: DataFrame) -> DataFrame:
    """Trim whitespace from column names. No other normalization is applied: ``SO#`` differs from ``SO＃``."""
    return df.toDF(*(name.strip() for name in df.columns))


def match_columns(sheet: DataFrame, spec: TableSpec) -> ColumnMapping:
    """Match each column in the spec to a sheet column by target name or workbook header."""
    sheet_columns = [
        name.strip() for name in sheet.columns if name not in _METADATA_COLUMNS
    ]
    sources = {
        column.name: source
        for column in spec.columns
        for source in (column.header, column.name)
        if source in sheet_columns
    }
    return ColumnMapping(
        sources,
        unmapped=[name for name in sheet_columns if name not in sources.values()],
        absent=[name for name in spec.column_names if name not in sources],
    )


def map_columns(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Select a sheet's metadata columns, plus its mapped columns as strings under their target names.

    Unmapped columns are dropped and missing columns are null. A sheet with no mapped columns is
    rejected as the wrong sheet, since loading it would overwrite the table with empty rows.
    """
    sources = match_columns(sheet, spec).sources
    if not sources:
        raise ValueError(f"the sheet for {spec.name} has none of that table's columns")
    if missing_lineage := [
        name for name in LINEAGE_COLUMNS if name not in sheet.columns
    ]:
        raise ValueError(
            f"the sheet for {spec.name} lacks the origin columns {missing_lineage}"
        )
    cast_exprs = (
        f"CAST({quoted(sources[name]) if name in sources else 'NULL'} AS STRING) AS {quoted(name)}"
        for name in spec.column_names
    )
    return trim_headers(sheet).selectExpr(
        *(name for name in _METADATA_COLUMNS if name in sheet.columns), *cast_exprs
    )


def clean_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`clean_text` to the given string columns."""
    return df.withColumns({name: clean_text(name) for name in columns})


def coerce_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns to dates, skipping missing columns. Unparseable values become null."""
    types = {field.name: field.dataType for field in df.schema if field.name in columns}
    temporal_types = (DateType, TimestampType, TimestampNTZType)
    columns_to_parse = [
        name
        for name, data_type in types.items()
        if not isinstance(data_type, temporal_types)
    ]
    cast_df = df.withColumns(
        {
            name: col(quoted(name)).cast(
                "string" if name in columns_to_parse else "date"
            )
            for name in types
        }
    )
    return clean_columns(cast_df, columns_to_parse).withColumns(
        {name: read_date(name) for name in columns_to_parse}
    )
