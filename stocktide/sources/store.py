"""A file-based table store with atomic multi-table commits.

Spark has no multi-table transactions, so each transaction writes to new folders and then publishes one
small commit file that lists the folders of every table::

    <root>/<table>/<run>/part-*.parquet
    <root>/_commits/<version>.json

Readers use the latest commit, so they always see a consistent snapshot that excludes files left by
failed runs. Data files are never modified or deleted, so earlier versions stay readable.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stocktide.operators.dedup import keep_first
from stocktide.session import new_folder
from stocktide.sources.files import HadoopFolder

log = logging.getLogger(__name__)

# Compact the most recent folders of an upserted table once it has this many folders.
MAX_UPSERT_FOLDERS = 16
# Number of key hash buckets. Upserted rows are sorted by bucket so lookups benefit from Parquet data skipping.
KEY_BUCKETS = 4096
_VERSION = "_version"
_BUCKET = "_bucket"
_IS_GONE = "_is_gone"

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Each CSV file stays small enough to open in a spreadsheet.
_WRITE_OPTIONS = {"csv": {**_CSV_DIALECT, "maxRecordsPerFile": "1048575"}}
# Use a null marker that never occurs in the data, so a blank field reads as null and "" as an empty string.
_READ_OPTIONS = {
    "csv": {**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}
}


class DefinitionMismatch(ValueError):
    """Incoming rows are incompatible with the target table's schema."""


class ConcurrentCommitError(RuntimeError):
    """Another transaction committed to the store after this one began."""


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and data folders.

    If ``keys`` is set, the latest row per key wins. ``found_by`` is the subset of keys used for bucketed lookups.
    """

    schema: StructType
    folders: tuple[str, ...] = ()
    format: str = "parquet"
    keys: tuple[str, ...] = ()
    found_by: tuple[str, ...] = ()

    def select(self, columns: Sequence[str]) -> TableFiles:
        """Return a projection of the same Parquet files onto ``columns``."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def read(
        self, spark: SparkSession, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        df = self.newest(spark, buckets)
        return (
            df.filter(~col(_IS_GONE)).drop(_VERSION, _BUCKET, _IS_GONE)
            if self.keys
            else df
        )

    def newest(
        self, spark: SparkSession, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Return the latest version of each row, including tombstones and metadata columns."""
        reader = (
            spark.read.format(self.format)
            .schema(self.schema)
            .options(**_READ_OPTIONS.get(self.format, {}))
        )
        df = reader.load(list(self.folders))
        if buckets is not None:
            df = df.filter(f"{_BUCKET} IN ({', '.join(map(str, buckets)) or 'NULL'})")
        return (
            keep_first(df, self.keys, [desc(_VERSION)])
            if self.keys and len(self.folders) > 1
            else df
        )

    def to_json(self) -> dict:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: Mapping) -> TableFiles:
        schema = StructType.fromJson(entry["schema"])
        found_by = tuple(entry.get("found_by", ()))
        return cls(
            schema,
            tuple(entry["folders"]),
            entry["format"],
            tuple(entry["keys"]),
            found_by,
        )


@dataclass
class Snapshot:
    """All tables as of one commit. ``batches`` holds the last batch ID applied by each stream."""

    spark: SparkSession
    version: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        if name not in self.tables:
            raise KeyError(
                f"no table {name!r} has been published; there are {sorted(self.tables)}"
            )
        return self.tables[name].read(self.spark)

    def read_matching(self, name: str, rows: DataFrame) -> DataFrame:
        """Semi-join an upserted table with ``rows`` on ``found_by``, reading only the matching buckets."""
        table = self.tables[name]
        lookup_df = rows.select(*table.found_by).distinct()
        buckets = [
            bucket
            for (bucket,) in rows.select(_bucket(table.found_by)).distinct().collect()
        ]
        return table.read(self.spark, buckets).join(
            lookup_df, lookup_df.columns, "left_semi"
        )

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name, excluding saved reports."""
        for name in filter(str.isidentifier, self.tables):
            self.read(name).createOrReplaceTempView(name)


class Transaction(Snapshot):
    """The uncommitted next version of a store. Reads include the transaction's own writes."""

    def __init__(self, root: str, base: Snapshot) -> None:
        super().__init__(
            base.spark, base.version + 1, dict(base.tables), dict(base.batches)
        )
        self.base = base
        self._root = root

    def new_folder(self, name: str) -> str:
        """Return a unique output path for table ``name`` in this transaction."""
        return f"{self._root}/{name}/{self.version:06d}-{uuid.uuid4().hex[:8]}"

    def stage(
        self, name: str, rows: DataFrame | TableFiles, file_format: str = "parquet"
    ) -> TableFiles:
        """Write rows to a new folder without adding them to a table."""
        if isinstance(rows, TableFiles):
            return rows
        folder = self.new_folder(name)
        rows.write.format(file_format).options(
            **_WRITE_OPTIONS.get(file_format, {})
        ).save(folder)
        return TableFiles(rows.schema.toNullable(), (folder,), file_format)

    def stage_split(
        self, name: str, rows: DataFrame, is_accepted: Column
    ) -> tuple[TableFiles, TableFiles]:
        """Stage accepted and rejected rows as separate partitions in a single pass over ``rows``."""
        folder = HadoopFolder(self.spark, self.new_folder(name))
        rows.withColumn("accepted", is_accepted).write.partitionBy("accepted").parquet(
            folder.uri
        )

        def get_partition(subdir: str) -> TableFiles:
            return TableFiles(
                rows.schema.toNullable(),
                (f"{folder.uri}/{subdir}",) if folder.has(subdir) else (),
            )

        return get_partition("accepted=true"), get_partition("accepted=false")

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist. An existing table must contain every column in ``schema``."""
        self._check_fits(name, schema)
        self.tables.setdefault(name, TableFiles(schema))

    def recreate(self, name: str, rows: DataFrame | TableFiles) -> None:
        """Overwrite a table's schema and data."""
        self.tables[name] = self.stage(name, rows)

    def reload(self, name: str, rows: DataFrame | TableFiles) -> None:
        """Overwrite a table's data, preserving its schema. Missing columns read as null."""
        self.create(name, rows.schema.toNullable())
        self.tables[name] = replace(
            self.tables[name], folders=self.stage(name, rows).folders
        )

    def append(self, name: str, rows: DataFrame | TableFiles) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.create(name, rows.schema.toNullable())
        table = self.tables[name]
        self.tables[name] = replace(
            table, folders=table.folders + self.stage(name, rows).folders
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        found_by: Sequence[str] = (),
        gone_if: str = "false",
    ) -> DataFrame:
        """Upsert ``rows``, which must be unique on ``keys``. Only the incoming rows are written and returned.

        ``found_by`` sets the lookup keys for :meth:`read_matching` and defaults to ``keys``. A row that
        matches the ``gone_if`` predicate is a tombstone that deletes its key from the table.
        """
        keys, found_by = tuple(keys), tuple(found_by or keys)
        metadata = {
            _VERSION: lit(self.version).cast("long"),
            _BUCKET: _bucket(found_by),
            _IS_GONE: expr(gone_if),
        }
        staged = self.stage(
            name, rows.withColumns(metadata).sortWithinPartitions(_BUCKET)
        )
        self.append(name, staged)
        self.tables[name] = replace(self.tables[name], keys=keys, found_by=found_by)
        if len(self.tables[name].folders) >= MAX_UPSERT_FOLDERS:
            self._merge_newest(name)
        return replace(staged, keys=keys).read(self.spark)

    def _merge_newest(self, name: str) -> None:
        """Compact the most recent folders, stopping at an older one that exceeds twice their combined size."""
        table = self.tables[name]
        sizes = [HadoopFolder(self.spark, folder).size() for folder in table.folders]
        start = len(sizes) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        latest_df = replace(table, folders=table.folders[start:]).newest(self.spark)
        retained_df = latest_df if start else latest_df.filter(~col(_IS_GONE))
        compacted = self.stage(
            name, retained_df.repartitionByRange(_BUCKET).sortWithinPartitions(_BUCKET)
        )
        self.tables[name] = replace(
            table, folders=table.folders[:start] + compacted.folders
        )

    def _check_fits(self, name: str, schema: StructType) -> None:
        if name not in self.tables:
            return
        existing = {column.simpleString() for column in self.tables[name].schema}
        if missing := [
            column.simpleString()
            for column in schema
            if column.simpleString() not in existing
        ]:
            raise DefinitionMismatch(
                f"table {name} is not defined with {', '.join(missing)}"
            )


class TableStore:
    """Versioned tables under one root folder, supporting a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open or create the store at ``root``. If omitted, create a new store in the shared folder."""
        self.spark = spark
        self.root = HadoopFolder(spark, root or new_folder(spark, "store")).uri
        self._commits = HadoopFolder(spark, f"{self.root}/_commits")

    def latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on commits being numbered consecutively."""

        def is_unused(version: int) -> bool:
            return not self._commits.has(_commit_file_name(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest commit."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self.spark)
        commit = json.loads(self._commits.read_text(_commit_file_name(version)))
        tables = {
            name: TableFiles.from_json(entry)
            for name, entry in commit["tables"].items()
        }
        return Snapshot(self.spark, version, tables, commit["batches"])

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table. Use :meth:`snapshot` for consistent reads across tables."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. Nothing is committed if it raises."""
        txn = Transaction(self.root, self.snapshot())
        yield txn
        commit = {
            "tables": {name: table.to_json() for name, table in txn.tables.items()},
            "batches": txn.batches,
        }
        try:
            self._commits.publish_text(
                _commit_file_name(txn.version), json.dumps(commit)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"version {txn.version} of {self.root} already exists"
            ) from error
        for name, table in txn.tables.items():
            if table != txn.base.tables.get(name):
                log.info(
                    "version %d: %s is in %s",
                    txn.version,
                    name,
                    "".join(table.folders[-1:]) or "no files",
                )

    def publish(self, name: str, rows: DataFrame | TableFiles) -> DataFrame:
        """Overwrite a table in its own transaction and return the committed data."""
        with self.transaction() as txn:
            txn.recreate(name, rows)
        return txn.read(name)


def _bucket(columns: Sequence[str]) -> Column:
    return pmod(xxhash64(*columns), lit(KEY_BUCKETS)).cast("int")


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
