"""A shop's data directory: five Parquet tables with fixed names, read by the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail import schema
from shoptrail.operators.exports import Exports
from shoptrail.sources.files import Location
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.topics import FolderTopic

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Dataset:
    """Readers for the tables in ``folder``, each a file or directory named ``<table>.parquet``.

    For expensive per-row work, set ``spread`` to repartition a table that is too small to use
    every core. The option never shuffles larger tables.
    """

    spark: SparkSession
    folder: str

    def hits(self, spread: bool = False) -> DataFrame:
        """Read the stored hit history."""
        return self._read("lake_hits", schema.STORED_HIT_SCHEMA, spread)

    def messages(self, spread: bool = False) -> DataFrame:
        """Read the topic's retained messages."""
        return self._read("topic_messages", schema.ENVELOPE_SCHEMA, spread)

    def export_lines(self, spread: bool = False) -> DataFrame:
        """Read the raw records of the CSV exports."""
        return self._read("export_lines", schema.EXPORT_LINE_SCHEMA, spread)

    def exports(self) -> Exports:
        """Read the CSV exports and parse them into cells."""
        return Exports.of_lines(self.export_lines(spread=True))

    def erasure_requests(self) -> DataFrame:
        """Read the requests to delete visitor data."""
        return self._read("erasure_requests", schema.ERASURE_REQUEST_SCHEMA)

    def recode_rules(self) -> DataFrame:
        """Read the manually maintained rules for replacing misspelled values."""
        return self._read("value_recodes", schema.RECODE_RULE_SCHEMA)

    def lake(self) -> LakeTable:
        """Return the hit history as a table that can be used as a streaming source."""
        return LakeTable(self.path("lake_hits"), schema.STORED_HIT_SCHEMA)

    def topic(self) -> FolderTopic:
        """Return the retained messages as a topic that streaming jobs can subscribe to."""
        path = self.path("topic_messages")
        return FolderTopic(path, min_tasks=self._tasks_if_small(path))

    def path(self, table: str) -> str:
        """Return the path of the given table."""
        return f"{self.folder}/{table}.parquet"

    def _read(
        self, table: str, table_schema: StructType, spread: bool = False
    ) -> DataFrame:
        path = self.path(table)
        df = self.spark.read.schema(table_schema).parquet(path)
        num_partitions = self._tasks_if_small(path) if spread else None
        return df.repartition(num_partitions) if num_partitions else df

    def _tasks_if_small(self, path: str) -> int | None:
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            Location(self.spark, path).size_in_bytes()
            < parallelism * _MIN_SPLIT_BYTES / 2
        )
        return parallelism if is_small else None
