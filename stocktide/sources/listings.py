"""Streaming source for folder listings, including files that Spark's built-in file source skips."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from stocktide.sources.files import HadoopFolder, list_files

PATHS_PER_TASK = 100_000


def stream_listing(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Emit a micro-batch with the ``path`` of every file matching ``suffix`` whenever that set of files changes."""
    spark.dataSource.register(_ListingDataSource)
    return (
        spark.readStream.format(_ListingDataSource.name())
        .options(folder=HadoopFolder(spark, folder).uri, suffix=suffix)
        .load()
    )


class _ListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "folder_listing"

    def schema(self) -> str:
        return "path string"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["folder"], self.options["suffix"])


class _ListingReader(DataSourceStreamReader):
    def __init__(self, folder: str, suffix: str) -> None:
        self._folder = folder
        self._suffix = suffix
        self._paths = None

    def initialOffset(self) -> dict:
        return {"digest": ""}

    def latestOffset(self) -> dict:
        self._paths = list_files(self._folder, self._suffix)
        return {"digest": hashlib.sha256("\0".join(self._paths).encode()).hexdigest()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        paths = self._paths or list_files(self._folder, self._suffix)
        return [InputPartition(chunk) for chunk in batched(paths, PATHS_PER_TASK)] or [
            InputPartition(())
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        return zip(partition.value)
