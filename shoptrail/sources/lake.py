"""Batch and streaming access to lake tables, whether appended to by streams or rewritten."""

import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from shoptrail.schema import HIT_SCHEMA
from shoptrail.sources.files import Location
from shoptrail.sources.snapshots import SnapshotTable

# Formats that store the schema in their own metadata and reject a user-specified one.
_SELF_DESCRIBING_FORMATS = ("delta", "iceberg")

# Optional partition column for hit tables.
DATE_COLUMN = "visit_date"


@dataclass(frozen=True)
class LakeTable:
    """A table at any path accessible to Spark.

    Spark's file sink commits each batch to a metadata log inside the table. Readers use that log,
    so they never see a partial batch, and replaying a batch after a crash is idempotent.
    ``files_per_batch`` limits the files a stream reads per micro-batch. Reads return the columns
    of ``schema``, followed by those added with :meth:`widen`.
    """

    path: str
    schema: StructType = HIT_SCHEMA
    format: str = "parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""
        snapshot_table = SnapshotTable(spark, self.path)
        if snapshot_table.exists():
            folders = [f"{self.path}/{name}" for name in snapshot_table.folders()]
            return self._load(spark, spark.read, folders)
        return self._load(spark, spark.read, self.path)

    def read_stream(
        self, spark: SparkSession, progress_path: str | None = None
    ) -> DataFrame:
        """Stream the table's existing rows and all subsequent appends.

        For a :class:`SnapshotTable`, the stream reads the version committed at startup. Resuming
        after a rewrite would double-count rows, and raises an error if ``progress_path`` is set.
        """
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        snapshot_table = SnapshotTable(spark, self.path)
        # A file stream accepts only one directory or a glob, so use a glob for anything else.
        if snapshot_table.exists():
            folders = snapshot_table.folders()
            if progress_path:
                self._refuse_rewrite(
                    Location(spark, f"{progress_path}/followed"), folders
                )
            return self._load(
                spark, reader, f"{self.path}/{{{','.join(folders) or 'data/none'}}}"
            )
        if Location(spark, self.path).is_file():
            parent_dir, separator, name = self.path.rpartition("/")
            return self._load(spark, reader, f"{parent_dir}{separator}{{{name}}}")
        return self._load(spark, reader, self.path)

    def widen(self, spark: SparkSession, columns: Sequence[StructField]) -> None:
        """Add columns to the schema without rewriting files. Missing values are read as null.

        A previously added column must keep its type, or existing files would become unreadable.
        """
        existing_columns = {column.name: column for column in self.added_columns(spark)}
        for column in columns:
            if existing_columns.get(column.name, column).dataType != column.dataType:
                raise ValueError(
                    f"{self.path} holds {existing_columns[column.name].simpleString()}"
                )
        new_columns = [
            column for column in columns if column.name not in existing_columns
        ]
        for index, column in enumerate(new_columns, start=len(existing_columns)):
            (self._declarations(spark) / f"{index:06d}.json").create_json(
                column.jsonValue()
            )

    def added_columns(self, spark: SparkSession) -> list[StructField]:
        """Return the columns added with :meth:`widen`, in the order they were added."""
        folder = self._declarations(spark)
        names = sorted(name for name in folder.names() if name.endswith(".json"))
        return [StructField.fromJson((folder / name).read_json()) for name in names]

    def _declarations(self, spark: SparkSession) -> Location:
        return Location(spark, f"{self.path}/_added_columns")

    def _refuse_rewrite(self, log_dir: Location, folders: list[str]) -> None:
        """Record a stream's source folders, failing if a previously recorded one is missing."""
        entry_count = sum(name.endswith(".json") for name in log_dir.names())
        previous_folders = (
            (log_dir / f"{entry_count}.json").read_json() if entry_count else []
        )
        if not set(previous_folders) <= set(folders):
            raise RuntimeError(
                f"{self.path} has been rewritten; start anew with other progress"
            )
        if previous_folders != folders:
            (log_dir / f"{entry_count + 1}.json").create_json(folders)

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        path: str | list[str],
    ) -> DataFrame:
        if self.format in _SELF_DESCRIBING_FORMATS:
            return reader.load(path, self.format)
        added_fields = [
            field
            for field in self.added_columns(spark)
            if field.name not in self.schema.names
        ]
        full_schema = StructType([*self.schema, *added_fields])
        # Spark puts partition columns last. Requesting that order keeps a stream's schema
        # stable when the first partition directory appears.
        read_schema = StructType(
            sorted(full_schema, key=lambda field: field.name == DATE_COLUMN)
        )
        return reader.load(path, self.format, read_schema).selectExpr(
            *full_schema.names
        )


def append_files(df: DataFrame, path: str, *partition_by: str) -> None:
    """Append Parquet files to a plain directory.

    A random attempt ID avoids also committing files left behind by a crashed attempt.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", random.getrandbits(31)
    )
    writer.parquet(path, "append", list(partition_by) or None)
