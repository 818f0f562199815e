"""File utilities that resolve the file system from the path. None of them delete files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed with the Spark session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self.path = self._path_type(str(path))
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self.file_system.makeQualified(self.path).toString()

    def _child(self, name: str):
        return self._path_type(f"{self.uri}/{name}")

    def has(self, name: str) -> bool:
        return self.file_system.exists(self._child(name))

    def size(self) -> int:
        """Return the total size of the folder's files in bytes."""
        return self.file_system.getContentSummary(self.path).getLength()

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, never overwriting an existing file."""
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self.file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder. The destination must not exist."""
        target = self._child(new_name)
        self.file_system.mkdirs(target.getParent())
        if self.has(new_name) or not self.file_system.rename(self._child(name), target):
            raise OSError(f"{self.uri}/{name} could not be moved to {new_name}")


def _resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return arrow_fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def open_file(uri: str) -> BinaryIO:
    """Open a file for reading inside a task, without decompressing it."""
    file_system, path = _resolve_arrow_path(uri)
    return file_system.open_input_file(path)


@contextmanager
def replacing_file(folder_uri: str, name: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file inside a task, then rename it to ``name`` on success.

    This prevents failed or duplicate task attempts from leaving a partial file at the final path.
    """
    file_system, folder = _resolve_arrow_path(folder_uri)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, f"{folder}/{name}")


def list_files(uri: str, suffix: str) -> list[str]:
    """Return the sorted URIs of files whose lowercased name ends with ``suffix``, or ``[uri]`` if it is a file.

    Spark's file scans would silently skip empty files and those whose name starts with ``_`` or ``.``.
    """
    file_system, path = _resolve_arrow_path(uri)
    if file_system.get_file_info(path).is_file:
        return [uri]
    names = (
        entry.base_name
        for entry in file_system.get_file_info(arrow_fs.FileSelector(path))
        if entry.is_file
    )
    return sorted(f"{uri}/{name}" for name in names if name.lower().endswith(suffix))
