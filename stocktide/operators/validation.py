"""Parse and validate raw sheet rows, recording validation errors on each row.

A *validated* DataFrame retains every row. Alongside its lineage and typed columns it has ``FAULTS``, an
error list such as ``"quantity:bad_number,eta:bad_date"`` that is empty for a valid row, and ``RAW``, the
original cell values. This allows valid and rejected rows to be written in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat_ws,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_arrays,
    min_by,
    str_to_map,
    when,
)

from stocktide.functions.aggregates import first_non_null, total
from stocktide.functions.cells import (
    MAX_TEXT_UNITS,
    any_exceeds_max_length,
    is_over_long,
    quoted,
    parse_cell,
    read_number,
)
from stocktide.functions.text import composite_label, fill_year
from stocktide.operators.cleansing import clean_columns, map_columns
from stocktide.operators.dedup import flag_first, keep_first
from stocktide.operators.skew import repartition_small_scan
from stocktide.specs import LINEAGE_COLUMNS, CellType, ColumnSpec, TableSpec

FAULTS = "_faults"
RAW = "_raw"
REJECT_COLUMNS = (*LINEAGE_COLUMNS, "reasons", "raw_cells")


def is_accepted() -> Column:
    """Return a predicate that matches rows with no validation errors."""
    return col(FAULTS) == ""


def check_rows(sheet: DataFrame, spec: TableSpec, is_mapped: bool = False) -> DataFrame:
    """Clean and parse a sheet, flagging cells that violate their column spec.

    If the table has a consolidation rule, rows are merged before validation. Otherwise, when
    ``is_mapped`` is true, any columns added to the sheet after column mapping are preserved.
    """
    if spec.consolidation:
        return _validate_merged(consolidate(coerce_cells(sheet, spec), spec), spec)
    parsed_cols = {
        column.name: f"_typed_{column.name}"
        for column in spec.columns
        if column.type is not CellType.TEXT
    }
    parse_exprs = {
        parsed_cols[c.name]: parse_cell(c.name, c.type)
        for c in spec.columns
        if c.name in parsed_cols
    }
    # Building the error list generates more code than the JVM will compile, so run a cheap check first.
    may_be_invalid = expr(
        " OR ".join(
            _parse_failed_sql(name, parsed_cols.get(name)) for name in spec.column_names
        )
    )
    errors = array_compact(
        array(
            *(
                _parse_error(column, parsed_cols.get(column.name))
                for column in spec.columns
            )
        )
    )
    return (
        _clean_sheet(sheet, spec, is_mapped)
        .withColumns(parse_exprs)
        .withColumn(FAULTS, when(may_be_invalid, array_join(errors, ",")).otherwise(""))
        .withColumns(
            {name: col(quoted(parsed_col)) for name, parsed_col in parsed_cols.items()}
        )
        .drop(*parse_exprs)
    )


def precheck_rows(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each ``row_id`` with an error flag for :func:`is_accepted`, for tables without consolidation.

    Accepts the same rows as :func:`check_rows`, but omits error details and skips most text cleaning.
    """
    cell_types = {
        column.name: column.type
        for column in spec.columns
        if column.type is not CellType.TEXT
    }
    parse_failures = (
        isnotnull(quoted(name)) & isnull(parse_cell(name, cell_type))
        for name, cell_type in cell_types.items()
    )
    is_invalid = reduce(or_, parse_failures, col("_is_over_long"))
    # Higher-order array functions are interpreted, so use a separate projection to keep codegen for the rest.
    has_long_text = any_exceeds_max_length(
        [name for name in spec.column_names if name not in cell_types]
    )
    projected_df = map_columns(sheet, spec).select(
        "row_id", *map(quoted, cell_types), has_long_text.alias("_is_over_long")
    )
    return clean_columns(projected_df, list(cell_types)).select(
        "row_id", when(is_invalid, "unnamed").otherwise("").alias(FAULTS)
    )


def _clean_sheet(
    sheet: DataFrame, spec: TableSpec, is_mapped: bool = False
) -> DataFrame:
    mapped_df = sheet if is_mapped else map_columns(sheet, spec)
    raw_values = expr(f"array({', '.join(map(quoted, spec.column_names))})")
    return clean_columns(mapped_df.withColumn(RAW, raw_values), spec.column_names)


def _parse_failed_sql(name: str, parsed_col: str | None) -> str:
    if parsed_col is None:
        return f"octet_length({quoted(name)}) > {MAX_TEXT_UNITS}"
    return f"({quoted(name)} IS NOT NULL AND {quoted(parsed_col)} IS NULL)"


def _parse_error(column: ColumnSpec, parsed_col: str | None) -> Column:
    name = column.name
    if parsed_col is None:
        return _length_error(name)
    parse_failed = expr(_parse_failed_sql(name, parsed_col))
    if column.type is CellType.DATE:
        return when(parse_failed, f"{name}:bad_date")
    is_non_numeric = isnull(read_number(name))
    return when(
        parse_failed,
        when(is_non_numeric, f"{name}:bad_number").otherwise(f"{name}:out_of_range"),
    )


def _length_error(name: str) -> Column:
    return when(is_over_long(name), f"{name}:too_long")


def coerce_cells(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse a sheet ahead of consolidation, coercing unparseable cells to null.

    The summed column keeps its fractional part, missing years are filled, the label is derived, and
    ``unreadable_cells`` counts the values coerced to null.
    """
    rule = spec.consolidation
    parse_exprs = {
        column.name: (
            read_number(column.name)
            if column.name == rule.total
            else parse_cell(column.name, column.type)
        )
        for column in spec.columns
        if column.type is not CellType.TEXT
    }
    non_null_count = expr(
        " + ".join(f"CAST({quoted(name)} IS NOT NULL AS INT)" for name in parse_exprs)
    )
    return (
        _clean_sheet(sheet, spec)
        .withColumns({"unreadable_cells": non_null_count, **parse_exprs})
        .withColumns(
            {
                "unreadable_cells": col("unreadable_cells") - non_null_count,
                rule.label: composite_label(*rule.label_parts),
                **{
                    year_col: fill_year(year_col, date_col)
                    for year_col, date_col in rule.year_of
                },
            }
        )
    )


def consolidate(coerced_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Aggregate coerced rows by key, in batch or streaming mode.

    Each output row has the untruncated total, the first non-null value of every other column, the
    lineage and raw cells of the group's first row, and ``row_count``.
    """
    rule = spec.consolidation
    attribute_cols = [
        name
        for name in (rule.label, *spec.column_names)
        if name not in (*rule.keys, rule.total)
    ]
    return coerced_df.groupBy(*rule.keys).agg(
        total(rule.total).alias(rule.total),
        *(first_non_null(name, "row_id").alias(name) for name in attribute_cols),
        F.min("row_id").alias("row_id"),
        *(min_by(name, "row_id").alias(name) for name in ("src_file", "src_row", RAW)),
        count("*").alias("row_count"),
    )


def _validate_merged(merged_df: DataFrame, spec: TableSpec) -> DataFrame:
    rule = spec.consolidation
    cast_total = col(rule.total).try_cast(spec.schema[rule.total].dataType)
    text_cols = [
        rule.label,
        *(column.name for column in spec.columns if column.type is CellType.TEXT),
    ]
    overflow_error = when(isnull(cast_total), f"{rule.total}:out_of_range")
    return merged_df.withColumns(
        {
            rule.total: cast_total,
            FAULTS: concat_ws(",", overflow_error, *map(_length_error, text_cols)),
        }
    )


def require_values(validated_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Flag otherwise valid rows that have a null in any of the given key columns."""
    null_key_errors = concat_ws(
        ",", *(when(isnull(name), f"{name}:null_key") for name in columns)
    )
    return validated_df.withColumn(
        FAULTS, when(is_accepted(), null_key_errors).otherwise(col(FAULTS))
    )


def enforce_unique_key(
    df: DataFrame, spec: TableSpec, is_checked: bool = True
) -> DataFrame:
    """Flag null and duplicate keys, accepting the first valid row per key. Invalid rows are ignored.

    If ``is_checked`` is false, the input is a raw sheet and is validated after being partitioned by key.
    This shuffles far less data, since a validated row holds both the raw and parsed value of each cell.
    """
    if not spec.distinct_columns:
        return df if is_checked else check_rows(df, spec)

    def validate(input_df: DataFrame) -> DataFrame:
        validated_df = (
            input_df if is_checked else check_rows(input_df, spec, is_mapped=True)
        )
        return require_values(validated_df, [spec.key]) if spec.key else validated_df

    keyed_df, key_cols = (
        (df, spec.distinct_columns)
        if is_checked
        else _with_key_values(map_columns(df, spec), spec)
    )
    duplicate_key_errors = ",".join(
        f"{name}:repeated_key" for name in spec.distinct_columns
    )
    return (
        flag_first(
            keyed_df,
            "_first",
            _dedup_keys(spec, key_cols),
            "row_id",
            is_accepted(),
            validate,
        )
        .withColumn(
            FAULTS,
            when(is_accepted() & ~col("_first"), duplicate_key_errors).otherwise(
                col(FAULTS)
            ),
        )
        .drop("_first", *(() if is_checked else key_cols))
    )


def _with_key_values(
    mapped_df: DataFrame, spec: TableSpec
) -> tuple[DataFrame, list[str]]:
    """Add cleaned, parsed copies of the key columns; return the DataFrame and the new column names."""
    key_specs = {
        f"_value_{column.name}": column
        for column in spec.columns
        if column.name in spec.distinct_columns
    }
    keyed_df = mapped_df.withColumns(
        {name: col(quoted(column.name)) for name, column in key_specs.items()}
    )
    parse_exprs = {
        name: parse_cell(name, column.type) for name, column in key_specs.items()
    }
    return clean_columns(keyed_df, list(key_specs)).withColumns(parse_exprs), list(
        key_specs
    )


def _dedup_keys(spec: TableSpec, columns: Sequence[str] = ()) -> list[Column]:
    return [
        lower(name) if spec.ignore_key_case else col(name)
        for name in columns or spec.distinct_columns
    ]


def with_reject_reasons(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``reasons`` and ``raw_cells`` to rejected rows, both as maps keyed by column name."""
    is_rejected = ~is_accepted()
    return validated_df.withColumns(
        {
            "reasons": when(is_rejected, str_to_map(FAULTS)),
            "raw_cells": when(
                is_rejected, map_from_arrays(lit(spec.column_names), RAW)
            ),
        }
    ).drop(RAW)


def get_rejected_rows(validated_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rejected rows with their lineage, reject reasons and raw cells."""
    return with_reject_reasons(validated_df.filter(~is_accepted()), spec).select(
        *REJECT_COLUMNS
    )


def get_valid_rows(sheet: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed rows that a load would store, for jobs that preview it without writing."""
    valid_df = (
        check_rows(repartition_small_scan(sheet, "row_id"), spec)
        .filter(is_accepted())
        .drop(FAULTS, RAW)
    )
    keyed_df = valid_df.dropna(subset=spec.key) if spec.key else valid_df
    return (
        keep_first(keyed_df, _dedup_keys(spec), ["row_id"])
        if spec.distinct_columns
        else keyed_df
    )
