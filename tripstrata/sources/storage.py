"""File listing and small-file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through Hadoop's ``FileSystem`` API, using the session's credentials.

    This class handles only file metadata and small commit records; row data is always read and written by Spark.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._jvm = spark._jvm
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(location).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._at(pattern)) or []

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str) -> bool:
        return self._fs.isDirectory(self._at(name))

    def visible_files(self, name: str) -> list[str]:
        """Recursively list the files at ``name``, relative to this directory, skipping those Spark treats as hidden."""
        if not self.is_folder(name):
            return [name]
        entries = sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(name))
        )
        return [
            file
            for entry in entries
            if entry[0] not in "._"
            for file in self.visible_files(f"{name}/{entry}")
        ]

    def parquet_columns(self, name: str) -> str:
        """Return the columns in a Parquet footer as a string for schema comparison, without running a Spark job."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._at(name), self._fs.getConf()
        )
        reader = parquet.ParquetFileReader.open(input_file)
        try:
            return reader.getFileMetaData().getSchema().getFields().toString()
        finally:
            reader.close()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob."""
        return sorted(entry.getPath().getName() for entry in self._matches(pattern))

    def paths(self, pattern: str) -> list[str]:
        """Return the full paths of the entries that match a glob."""
        return [entry.getPath().toString() for entry in self._matches(pattern)]

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob."""
        return len(self._matches(pattern))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def modified_at(self, name: str) -> datetime:
        """Return an entry's modification time as a naive UTC datetime."""
        millis = self._fs.getFileStatus(self._at(name)).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_name, self / name)
        except FileExistsError:
            self.delete(temp_name)
            raise

    def move(self, name: str, destination: str) -> None:
        """Move an entry to a full path on the same file system, failing if the destination exists."""
        target = self._hadoop_path(destination)
        if self._fs.exists(target):
            raise FileExistsError(destination)
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._at(name), target):
            error_type = FileExistsError if self._fs.exists(target) else OSError
            raise error_type(f"could not move {self / name} to {destination}")

    def delete(self, name: str) -> None:
        """Delete an entry recursively. Callers must pass only entries they created in the current run."""
        self._fs.delete(self._at(name), True)
