"""Scan many xlsx workbooks in parallel.

Tasks only unzip files and extract cell text. They return *chunks*: up to ``ROWS_PER_CHUNK`` rows of one
sheet, with that sheet's ``headers`` and the ``sheet_names`` of the whole file. An unreadable file
produces a single chunk with only ``problem`` set. Matching headers, skipping files and reshaping
are DataFrame operations on the chunks, and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence, Set
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from stocktide.functions.cells import quoted, strip_text
from stocktide.session import shuffle_partitions
from stocktide.sources.files import HadoopFolder, list_files, open_file
from stocktide.sources.tables import WORKBOOKS, create_literal_df, read_table
from stocktide.sources.xlsx_reader import READ_ERRORS, Workbook
from stocktide.specs import TableSpec

SUFFIX = ".xlsx"
ROWS_PER_CHUNK = 500

_STRING_LIST_TYPE = pa.list_(pa.string())
_CHUNK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "sheet_names": _STRING_LIST_TYPE,
        "sheet_name": pa.string(),
        "headers": _STRING_LIST_TYPE,
        "rows": pa.list_(pa.struct({"row_no": pa.int32(), "cells": _STRING_LIST_TYPE})),
    }
)


def with_src_file(paths: DataFrame) -> DataFrame:
    """Select each ``path`` along with its base name as ``src_file``."""
    return paths.select(substring_index("path", "/", -1).alias("src_file"), "path")


def list_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``src_file`` and ``path`` for one file, or for all xlsx files in a folder regardless of name or size."""
    return with_src_file(
        create_literal_df(
            spark, zip(list_files(HadoopFolder(spark, path).uri, SUFFIX)), "path string"
        )
    )


def scan_workbooks(
    files: DataFrame,
    only_tables: Iterable[TableSpec] = (),
    only_columns: Iterable[int] = (),
) -> DataFrame:
    """Parse each file's ``path`` or ``content`` into chunks, passing the other columns through for lineage.

    ``only_tables`` restricts the scan to those tables' sheets. ``only_columns`` restricts it to the given
    1-based columns; all other cells are treated as empty.
    """
    source = "content" if "content" in files.columns else "path"
    lineage_df = files.drop(source)
    sheets = frozenset(name for spec in only_tables for name in spec.sheet_names)
    scan = partial(
        _scan_batches,
        source=source,
        only_sheets=sheets,
        only_columns=frozenset(only_columns),
    )
    repartitioned_df = files.repartition(
        shuffle_partitions(files.sparkSession), *lineage_df.columns
    )
    return repartitioned_df.mapInArrow(
        scan, StructType([*lineage_df.schema, *from_arrow_schema(_CHUNK_SCHEMA)])
    )


def scan_workbook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the files stored in the workbooks table into chunks tagged with ``file_id``."""
    return scan_workbooks(
        read_table(spark, data_dir, WORKBOOKS).select("file_id", "content")
    )


def _scan_batches(
    batches: Iterator[pa.RecordBatch],
    source: str,
    only_sheets: Set[str],
    only_columns: Set[int],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lineage_batch = batch.drop_columns(source)
        for index, file in enumerate(batch[source]):
            content = (
                _read_bytes(file.as_py()) if source == "path" else file.as_py() or b""
            )
            # Finish parsing the file before yielding any chunks, since corruption can occur anywhere in it.
            try:
                chunk_iter = _iter_chunks(Workbook(content), only_sheets, only_columns)
                chunks = [
                    pa.RecordBatch.from_pylist([chunk], _CHUNK_SCHEMA)
                    for chunk in chunk_iter
                ]
            except READ_ERRORS as error:
                chunks = [
                    pa.RecordBatch.from_pylist(
                        [{"problem": f"{type(error).__name__}: {error}"}], _CHUNK_SCHEMA
                    )
                ]
            lineage = lineage_batch.take([index])
            for chunk in chunks:
                yield pa.record_batch(
                    [*lineage.columns, *chunk.columns],
                    [*lineage.schema.names, *_CHUNK_SCHEMA.names],
                )


def _read_bytes(path: str) -> bytes:
    with open_file(path) as stream:
        return stream.read()


def _iter_chunks(
    workbook: Workbook, only_sheets: Set[str], only_columns: Set[int]
) -> Iterator[dict]:
    if not workbook.sheets:
        raise ValueError("the workbook has no sheet")
    selected_sheets = [
        name for name in workbook.sheets if name in only_sheets or not only_sheets
    ]
    if not selected_sheets:
        yield {"sheet_names": list(workbook.sheets)}
    for name in selected_sheets:
        rows = workbook.rows(name, only_columns)
        first_row_no, headers = first_row = next(rows, (1, []))
        if first_row_no > 1:
            headers, rows = [], chain([first_row], rows)
        batches = batched(rows, ROWS_PER_CHUNK)
        for batch in chain([next(batches, ())], batches):
            yield {
                "sheet_names": list(workbook.sheets),
                "sheet_name": name,
                "headers": headers,
                "rows": batch,
            }


def _origin(chunks: DataFrame) -> list[str]:
    return [name for name in chunks.columns if name not in _CHUNK_SCHEMA.names]


def extract_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, with its position and raw column header."""
    lineage_cols = [*_origin(chunks), "sheet_name"]
    return (
        chunks.select(*lineage_cols, "headers", inline("rows"))
        .select(*lineage_cols, "row_no", posexplode(arrays_zip("headers", "cells")))
        .where("col.cells IS NOT NULL")
        .selectExpr(
            *lineage_cols,
            "row_no",
            "pos + 1 AS column_no",
            "col.headers AS header",
            "col.cells AS cell_text",
        )
    )


def resolve_sheet_name(spec: TableSpec) -> Column:
    """Return the name of the table's source sheet in a chunk's workbook, or null if there is none."""
    return get(array_intersect(lit(list(spec.sheet_names)), "sheet_names"), 0)


def stripped_headers() -> Column:
    return transform("headers", strip_text)


def _missing_sheets(specs: Sequence[TableSpec]) -> Column:
    return concat_ws(
        ", ",
        *(
            when(isnull(resolve_sheet_name(spec)), spec.sheet_names[0])
            for spec in specs
        ),
    )


def summarize_file_outcomes(chunks: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return each file's outcome (``unreadable``, ``incomplete`` or ``staged``), reason and per-table row counts."""
    missing = _missing_sheets(specs)
    outcome = (
        when(isnotnull("problem"), "unreadable")
        .when(missing != "", "incomplete")
        .otherwise("staged")
    )
    reason = coalesce(
        "problem", when(missing != "", concat(lit("no sheet named "), missing))
    )
    row_counts = (
        F.sum(
            when(
                (missing == "") & (col("sheet_name") == resolve_sheet_name(spec)),
                size("rows"),
            ).otherwise(0)
        ).alias(f"{spec.name}_rows")
        for spec in specs
    )
    return chunks.groupBy(
        *_origin(chunks), outcome.alias("outcome"), reason.alias("reason")
    ).agg(*row_counts)


def filter_complete_files(chunks: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Keep only chunks from files that have a sheet for every table."""
    return chunks.where(_missing_sheets(specs) == "")


def extract_sheet_rows(chunks: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract a table's data rows as ``src_row`` plus the raw cell values under their target column names.

    Headers are stripped and matched in any order. Unmapped columns are dropped and missing columns
    are null. If a header is duplicated, the first occurrence is used.
    """
    lineage_cols = _origin(chunks)
    headers = col("headers")
    positions = transform(
        lit(spec.headers),
        lambda header: array_position(headers, header).cast("int") - 1,
    )
    cell_exprs = (
        f"get(cells, places[{index}]) AS {quoted(name)}"
        for index, name in enumerate(spec.column_names)
    )
    return (
        chunks.where(col("sheet_name") == resolve_sheet_name(spec))
        .withColumn("headers", stripped_headers())
        .select(*lineage_cols, positions.alias("places"), "rows")
        .select(*lineage_cols, "places", inline("rows"))
        .selectExpr(*lineage_cols, "CAST(row_no AS BIGINT) AS src_row", *cell_exprs)
    )
