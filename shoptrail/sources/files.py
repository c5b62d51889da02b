"""File utilities for any file system that Spark supports: local, HDFS or object stores."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved the same way as in Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def size_in_bytes(self) -> int:
        """Return the file size or recursive directory size, or 0 if the path doesn't exist."""
        if not self.exists():
            return 0
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        parent_dir, _, _ = self.path.rpartition("/")
        temp_file = Location(self._spark, f"{parent_dir}/.draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            raise FileExistsError(f"another writer has created {self.path}")

    def new_subfolder(self) -> "OwnFolder":
        """Return the location of a new, uniquely named subdirectory."""
        return OwnFolder(self)


class OwnFolder(Location):
    """A uniquely named directory owned by this run. No other location supports deletion."""

    def __init__(self, parent: Location):
        self.name = uuid.uuid4().hex
        super().__init__(parent._spark, f"{parent.path}/{self.name}")

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete the directory, or a single entry listed by :meth:`names`."""
        target = self if entry is None else self / entry
        self._file_system.delete(target._hadoop_path, True)
