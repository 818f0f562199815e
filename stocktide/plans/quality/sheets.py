"""Cell-level checks that preview how a load would clean and validate the scanned sheets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    min_by,
    when,
)

from stocktide.functions.aggregates import total
from stocktide.functions.cells import clean_text, is_over_long, parse_cell
from stocktide.functions.text import ascii_lower
from stocktide.operators.cleansing import map_columns
from stocktide.operators.reshape import union_by_name
from stocktide.operators.skew import repartition_small_scan
from stocktide.operators.validation import (
    check_rows,
    enforce_unique_key,
    get_rejected_rows,
)
from stocktide.sources.tables import create_literal_df
from stocktide.specs import CellType, TableSpec

Sheets = Mapping[TableSpec, DataFrame]


def _with_sheet_name(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(lit(spec.sheet_table).alias("sheet"), "*")


def _unpivot_mapped_cells(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    return map_columns(repartition_small_scan(sheet, "row_id"), spec).unpivot(
        "row_id", spec.column_names, "column_name", "raw_value"
    )


def cleaning_changes(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per mapped cell changed by cleaning, with its raw and cleaned values."""
    return (
        _unpivot_mapped_cells(sheet, spec)
        .filter("raw_value IS NOT NULL")
        .withColumn("clean_value", clean_text("raw_value"))
        .filter("NOT raw_value <=> clean_value")
    )


def sheet_rejects(sheets: Sheets) -> DataFrame:
    """Return the rows a load would reject from the given sheets, with all rejection reasons and raw cells."""
    return union_by_name(
        _with_sheet_name(
            get_rejected_rows(
                enforce_unique_key(
                    check_rows(repartition_small_scan(sheet, "row_id"), spec), spec
                ),
                spec,
            ),
            spec,
        )
        for spec, sheet in sheets.items()
    )


def explode_reject_reasons(rejected: DataFrame) -> DataFrame:
    """Explode rejected rows into one row per reason, with the raw value that failed validation."""
    return rejected.select(
        "*", explode("reasons").alias("column_name", "reason")
    ).selectExpr(
        "sheet",
        "row_id",
        "column_name",
        "src_file",
        "src_row",
        "reason",
        "raw_cells[column_name] AS raw_value",
    )


def profile_sheet_quality(sheets: Sheets) -> DataFrame:
    """Count the missing, rewritten and invalid cells and the distinct values in each mapped column.

    Cells are pre-aggregated by cleaned value, so each value is parsed only once and counting the
    aggregated rows gives an exact distinct count without shuffling the cells again.
    """
    cells = union_by_name(
        _with_sheet_name(_unpivot_mapped_cells(sheet, spec), spec)
        for spec, sheet in sheets.items()
    )
    key_cols = ["sheet", "column_name"]
    value_counts = (
        cells.withColumn("value", clean_text("raw_value"))
        .groupBy(*key_cols, "value")
        .agg(
            count("*").alias("cells"),
            count_if(col("value") != col("raw_value")).alias("rewritten"),
        )
    )
    # Safe to broadcast: one row per declared column, regardless of sheet size.
    declared_columns = create_literal_df(
        cells.sparkSession,
        [
            (spec.sheet_table, column.name, column.type.name)
            for spec in sheets
            for column in spec.columns
        ],
        "sheet string, column_name string, cell_type string",
    )
    is_invalid = when(isnull("value"), False)
    for cell_type in CellType:
        fails_type_check = (
            is_over_long("value")
            if cell_type is CellType.TEXT
            else isnull(parse_cell("value", cell_type))
        )
        is_invalid = is_invalid.when(
            col("cell_type") == cell_type.name, fails_type_check
        )
    return (
        union_by_name(
            [value_counts.join(broadcast(declared_columns), key_cols), declared_columns]
        )
        .groupBy(*key_cols)
        .agg(
            total("cells").alias("row_count"),
            total("cells", isnull("value")).alias("missing_cells"),
            total("rewritten").alias("rewritten_cells"),
            total("cells", is_invalid).alias("unstorable_cells"),
            count("value").alias("distinct_values"),
        )
    )


def key_spelling_conflicts(sheets: Sheets) -> DataFrame:
    """Find keys with multiple raw spellings that collide after cleaning and case normalization."""
    keys = union_by_name(
        _with_sheet_name(sheet.select("row_id", col(spec.key).alias("raw")), spec)
        for spec, sheet in sheets.items()
    )
    return (
        keys.withColumn("clean", clean_text("raw"))
        .filter("clean IS NOT NULL")
        .groupBy("sheet", "clean", "raw")
        .agg(count("*").alias("rows"), F.min("row_id").alias("row_id"))
        .groupBy("sheet", ascii_lower(col("clean")).alias("loose_key"))
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("raw_spellings"),
            count_distinct("clean").alias("clean_spellings"),
            F.min("row_id").alias("first_row_id"),
            min_by("clean", "row_id").alias("first_key"),
        )
        .filter("raw_spellings > 1")
    )
