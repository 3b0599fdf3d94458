"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. The file system is resolved from the path."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._as_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str) -> list[str]:
        """List the names in a subfolder in sorted order, excluding those Spark treats as hidden."""
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def summary(self, name: str) -> tuple[int, ...]:
        """Return the file count, byte size and modification time of a file or subfolder, or `()` if it is missing."""
        if not self.has(name):
            return ()
        summary = self._fs.getContentSummary(self._child(name))
        status = self._fs.getFileStatus(self._child(name))
        return summary.getFileCount(), summary.getLength(), status.getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises FileExistsError if it already exists."""
        target_path = self._child(name)
        temp_path = self._as_path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def new_subfolder(self, prefix: str, *, until_exit: bool = False) -> str:
        """Create a uniquely named subfolder. If `until_exit` is set, it is deleted when the application exits."""
        subfolder = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(subfolder)
        if until_exit:
            self._fs.deleteOnExit(subfolder)
        return subfolder.toString()

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the context exits."""
        subfolder = self.new_subfolder(prefix)
        try:
            yield subfolder
        finally:
            self._fs.delete(self._as_path(subfolder), True)
