"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed with the session's Hadoop configuration. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(path).getFileSystem(self._settings)
        qualified_path = self._files.makeQualified(self._to_path(path))
        self.path: str = qualified_path.toString()
        self.uri: str = qualified_path.toUri().toASCIIString()

    def setting(self, key: str) -> str | None:
        """Return a value from the Hadoop configuration used to access the directory."""
        return self._settings.get(key)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._to_path(self.path))

    def names(self, subdir: str = ".") -> list[str]:
        """List the non-hidden entries of a subdirectory, sorted by name. Return an empty list if it does not exist."""
        if not self._files.exists(self._child(subdir)):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._child(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subdirectory."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def parquet_rows(self, name: str) -> int:
        """Return the row count from a Parquet file's footer."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._child(name), self._settings
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRecordCount()

    def discard(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on one the caller has just created under a unique name."""
        self._files.delete(self._child(name), True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The target must not already exist."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._child(name), target
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _child(self, name: str):
        return self._to_path(self.path, name)
