"""Read input tables stored in a data directory as ``<name>.parquet``, either a file or a folder of files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from stocktide.specs import STORED_TABLES, TableSpec

ALIASES = "product_aliases"
EXCLUSIONS = "product_exclusions"
WORKBOOKS = "workbooks"
STATUS_HISTORY = "order_status_history"
ETA_HISTORY = "eta_history"
STOCK_COUNTS = "stock_counts"

# Explicit schemas avoid a schema inference job per table. Sheets are omitted: their columns are validated on load.
DECLARED_SCHEMAS = {
    **{spec.name: spec.schema for spec in STORED_TABLES},
    ALIASES: "variant_no string, main_no string, kind string, rule_no bigint",
    EXCLUSIONS: "part_no string",
    WORKBOOKS: "file_id bigint, file_name string, saved_at timestamp_ntz, content binary",
    STATUS_HISTORY: "change_id bigint, line_id bigint, status string, changed_at timestamp_ntz",
    ETA_HISTORY: "revision_id bigint, shipment_key string, eta date, revised_at timestamp_ntz",
    STOCK_COUNTS: "count_id bigint, part_no string, month_end date, counted_qty int",
}


def table_file_name(name: str) -> str:
    return f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(f"{data_dir}/{table_file_name(name)}")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_sheet(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read the scanned rows of a stored table's source sheet."""
    return read_table(spark, data_dir, spec.sheet_table)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that includes both existing and newly added files."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a path to a single file but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{{{table_file_name(name)}}}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a calendar, as a local relation that needs no Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
