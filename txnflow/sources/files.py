"""Metadata operations for Hadoop-compatible file systems. This module never deletes files."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# Parquet options for tables that store full request bodies. Readers decompress up to one row
# group at a time, which for such rows would be about a gigabyte at the default row group size.
LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.enable.dictionary": "false",
}


class Folder:
    """A directory accessed through relative paths. The file system must support atomic renames."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def location(self, name: str) -> str:
        """Return the qualified path, since the catalog resolves relative paths in the warehouse."""
        return self._fs.makeQualified(self._at(name)).toString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str) -> None:
        if not self._fs.mkdirs(self._at(name)):
            raise OSError(f"cannot create {self / name}")

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"cannot rename {self / source} to {self / target}")

    def size_bytes(self, name: str) -> int:
        return self._fs.getContentSummary(self._at(name)).getLength()

    def usage(self, name: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of `name`."""
        summary = self._fs.getContentSummary(self._at(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text_once(self, name: str, text: str) -> None:
        """Atomically write a small text file unless it already exists."""
        if self.exists(name):
            return
        temp_path = _sibling_temp_path(name)
        stream = self._fs.create(self._at(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_path, name)

    def settle(self, name: str, default: Any) -> Any:
        """Return the JSON value stored at `name`, first writing `default` if there is none."""
        self.write_text_once(name, json.dumps(default))
        return json.loads(self.read_text(name))

    def write_parquet_once(self, name: str, writer: DataFrameWriter) -> bool:
        """Atomically write a Parquet directory unless it exists. Return whether it was written.

        A failed write leaves only a hidden temporary directory, so retries are always safe.
        """
        if self.exists(name):
            return False
        temp_path = _sibling_temp_path(name)
        # The rename commits the write, so skip the overhead of Hadoop's _SUCCESS marker.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(self / temp_path)
        self.rename(temp_path, name)
        return True

    def write_folder_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Like `write_parquet_once`, but `write_fn` creates the directory at a given temp path."""
        if self.exists(name):
            return False
        temp_path = _sibling_temp_path(name)
        write_fn(temp_path)
        self.rename(temp_path, name)
        return True


def list_input_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame of the input `file` paths, including empty files, and the file count."""
    spark = df.sparkSession
    paths = df._jdf.inputFiles()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    dataset = spark._jsparkSession.createDataset(path_seq, string_encoder)
    return DataFrame(dataset.toDF(), spark).toDF("file"), len(paths)


def _sibling_temp_path(name: str) -> str:
    parent, separator, _ = name.rpartition("/")
    return f"{parent}{separator}_attempt-{uuid.uuid4().hex}"
