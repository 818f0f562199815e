"""Export a table as xlsx workbooks, written in parallel by the executors.

Spark assigns rows to files, sorts them and renders each as XML. Tasks only stream those strings
into zip files, so a task holds one batch at a time and no file exceeds a sheet's row limit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import chain, groupby
from operator import itemgetter
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    concat_ws,
    expr,
    format_string,
    lit,
    md5,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
    StructType,
)

from stocktide.functions.cells import SERIAL_EPOCH, quoted
from stocktide.operators.ordering import (
    BLOCK,
    RunningAggregate,
    in_blocks,
    with_running_aggregates,
)
from stocktide.operators.reshape import COLUMN_PADDING
from stocktide.session import materialize, shuffle_partitions
from stocktide.sources.files import HadoopFolder, replacing_file
from stocktide.sources.reports import archive_superseded
from stocktide.sources.store import TableFiles, TableStore
from stocktide.sources.workbooks import list_workbook_files
from stocktide.sources.xlsx_reader import MAX_ROWS
from stocktide.sources.xlsx_writer import (
    ROW_NUMBER_PLACEHOLDER,
    Style,
    column_letters,
    write_package,
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class SheetLayout:
    """Layout options for exported sheets. ``styles`` is keyed by column name; ``widths`` is in sheet column order.

    ``hidden`` columns are used only for sorting or grouping. Columns in ``date_headers`` get a date-typed header.
    """

    name: str
    styles: Mapping[str, Style] = field(default_factory=dict)
    widths: Sequence[int] = ()
    hidden: Sequence[str] = ()
    date_headers: Mapping[str, date] = field(default_factory=dict)
    rows_per_file: int = MAX_ROWS - 1

    def __post_init__(self) -> None:
        if not 0 < self.rows_per_file < MAX_ROWS:
            raise ValueError(f"a sheet holds 1 to {MAX_ROWS - 1} rows below its header")


def publish_workbooks(
    rows: DataFrame,
    store: TableStore,
    name: str,
    layout: SheetLayout,
    order: Sequence[str],
    by: str | None = None,
) -> DataFrame:
    """Export rows as workbooks to the store folder ``name`` and return each file's ``src_file`` and ``path``.

    Re-running an export overwrites its files one at a time, then archives stale files, such as those of
    groups that no longer exist.
    """
    root = HadoopFolder(store.spark, store.root)
    folder = HadoopFolder(store.spark, f"{store.root}/{name}")
    folder.file_system.mkdirs(folder.path)
    with store.transaction() as txn:
        written_df = write_workbooks(rows, folder.uri, layout, order, by).toDF(
            "src_file"
        )
        for stale in (
            list_workbook_files(store.spark, folder.uri)
            .join(written_df, "src_file", "left_anti")
            .collect()
        ):
            archive_superseded(root, f"{name}/{stale.src_file}")
        txn.recreate(
            name,
            TableFiles(StructType.fromDDL(_FILE_SCHEMA), (folder.uri,), "binaryFile"),
        )
    return list_workbook_files(store.spark, folder.uri)


def write_workbooks(
    rows: DataFrame,
    folder: str,
    layout: SheetLayout,
    order: Sequence[str],
    by: str | None = None,
) -> DataFrame:
    """Write rows to workbooks, optionally partitioned by column ``by``, and return each ``file_name``.

    ``order`` must define a total ordering. Numbers and dates become typed cells, nulls stay blank, and text is
    never interpreted as a formula. File names are deterministic per group, so reruns overwrite earlier output.
    """
    spark = rows.sparkSession
    visible_df = rows.drop(*layout.hidden)
    folder_uri = HadoopFolder(spark, folder).uri
    group = _group_key(by)
    stem = _file_stem(layout.name, by)
    numbered_df = _with_file_no(rows, group, stem, order, layout.rows_per_file)
    # Assign the files of a large group to consecutive partitions so they are written in parallel.
    num_partitions = shuffle_partitions(spark)
    partition_id = pmod(
        F.hash(stem).cast("long") + col("_file_no"), lit(num_partitions)
    ).cast("int")
    # File names are long and can be derived from the row, so add them after the shuffle and sort.
    xml_df = (
        numbered_df.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions(group, "_file_no", *order)
        .withColumn("_file", format_string("%s-%d.xlsx", stem, "_file_no"))
        .select("_file", _row_xml(visible_df.schema, layout.styles).alias("xml"))
    )
    header = _header_xml(
        [layout.date_headers.get(name, name) for name in visible_df.columns]
    )
    widths = layout.widths or [
        max(len(name), len("yyyy-mm-dd")) + COLUMN_PADDING
        for name in visible_df.columns
    ]

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            zip(*batch.to_pydict().values(), strict=True) for batch in batches
        )
        for file_name, file_records in groupby(records, itemgetter(0)):
            with replacing_file(folder_uri, file_name) as stream:
                write_package(
                    stream,
                    layout.name,
                    chain([header], map(itemgetter(1), file_records)),
                    widths,
                )
            yield pa.record_batch({"file_name": [file_name]})

    return materialize(xml_df.mapInArrow(write_files, "file_name string"))


def _group_key(by: str | None) -> Column:
    """Return the grouping key as a string with binary collation for exact matching."""
    return (
        lit("")
        if by is None
        else collate(col(quoted(by)).cast("string"), "UTF8_BINARY")
    )


def _file_stem(sheet_name: str, by: str | None) -> Column:
    """Build a readable file stem, with a hash suffix to avoid collisions between values with the same slug."""
    if by is None:
        return lit(sheet_name)
    value = col(quoted(by)).cast("string")
    slug = substring(regexp_replace(value, r"[^A-Za-z0-9]+", "_"), 1, 40)
    return concat_ws("-", lit(sheet_name), slug, md5(value))


def file_number(file_name: str) -> Column:
    """Extract an exported workbook's 1-based sequence number within its group."""
    return regexp_extract(file_name, r"-(\d+)\.xlsx$", 1).cast("int")


def is_empty_string_group(file_name: str) -> Column:
    """Check whether an exported workbook's group value is an empty string, as opposed to null."""
    return col(file_name).contains(md5(lit("")))


def _with_file_no(
    rows: DataFrame,
    group: Column,
    stem: Column,
    order: Sequence[str],
    rows_per_file: int,
) -> DataFrame:
    """Add ``_file_no``, running a distributed ranking only for groups that exceed ``rows_per_file``.

    One hash per oversized group is collected to the driver. A hash collision harmlessly ranks a smaller group too.
    """
    group_sizes = rows.groupBy(xxhash64(group)).count()
    oversized_hashes = [
        key for key, _ in group_sizes.filter(col("count") > rows_per_file).collect()
    ]
    single_file_df = rows.withColumn("_file_no", lit(1))
    if not oversized_hashes:
        return single_file_df
    is_oversized = xxhash64(group).isin(oversized_hashes)
    blocks = in_blocks(
        rows.filter(is_oversized).withColumn("_stem", stem), ["_stem", *order]
    )
    ranked_df = with_running_aggregates(
        blocks, ["_stem"], order, _rank=RunningAggregate(F.sum, lit(1))
    )
    numbered_df = ranked_df.withColumn(
        "_file_no", expr(f"CAST((_rank - 1) DIV {rows_per_file} + 1 AS INT)")
    )
    return single_file_df.filter(~is_oversized).unionByName(
        numbered_df.drop("_stem", BLOCK, "_rank")
    )


def _header_xml(headers: Sequence[str | date]) -> str:
    def render_cell(header: str | date) -> str:
        if isinstance(header, date):
            return f's="{Style.DATE_HEADER}"><v>{(header - date.fromisoformat(SERIAL_EPOCH)).days}</v>'
        return f's="{Style.HEADER}" t="inlineStr"><is><t>{escape(header)}</t></is>'

    cells = (
        f'<c r="{column_letters(number)}1" {render_cell(header)}</c>'
        for number, header in enumerate(headers, 1)
    )
    return f'<row r="1">{"".join(cells)}</row>'


def _row_xml(schema: StructType, styles: Mapping[str, Style]) -> Column:
    cells = (
        _cell_xml(column, number, styles.get(column.name))
        for number, column in enumerate(schema, 1)
    )
    return concat_ws(
        "", lit(f'<row r="{ROW_NUMBER_PLACEHOLDER}">'), *cells, lit("</row>")
    )


def _cell_xml(column: StructField, number: int, style: Style | None) -> Column:
    """Render a ``<c>`` element. A null value produces null, which leaves the cell blank."""
    value = quoted(column.name)
    prefix = "><v>"
    suffix = "</v></c>"
    if isinstance(column.dataType, DateType):
        value = f"datediff({value}, DATE '{SERIAL_EPOCH}')"
        style = Style.DATE
    elif isinstance(column.dataType, FloatType | DoubleType):
        value = f"IF(abs({value}) < double('inf'), {value}, NULL)"
    elif not isinstance(column.dataType, NumericType):
        value = f"CAST({value} AS STRING)"
        for char, entity in (
            ("&", "&amp;"),
            ("<", "&lt;"),
            (">", "&gt;"),
            ("\r", "&#13;"),
        ):
            value = f"replace({value}, '{char}', '{entity}')"
        prefix = ' t="inlineStr"><is><t xml:space="preserve">'
        suffix = "</t></is></c>"
    style_attr = f' s="{style}"' if style else ""
    return expr(
        f"""concat('<c r="{column_letters(number)}{ROW_NUMBER_PLACEHOLDER}"{style_attr}{prefix}', {value}, '{suffix}')"""
    )
