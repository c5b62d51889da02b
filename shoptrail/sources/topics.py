"""Keyless message topics, backed by Kafka or by a directory when no broker is available.

Both return rows with :data:`~shoptrail.schema.ENVELOPE_SCHEMA`, so jobs can use either.
"""

import json
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, lit

from shoptrail.operators.numbering import long_array_literal, with_row_index
from shoptrail.schema import ENVELOPE_SCHEMA
from shoptrail.sources.files import Location
from shoptrail.sources.lake import LakeTable, append_files
from shoptrail.workspace import Scratch

DEFAULT_TOPIC = "sessions"

# Starting offsets for a new subscriber: earliest, latest, or an explicit offset per partition.
StartPosition = Literal["earliest", "latest"] | Mapping[int, int]

_CREATE_TIME_TYPE = 0
_KAFKA_COLUMNS = {
    "offset": "msg_offset",
    "partition": "msg_partition",
    "timestamp": "msg_time",
    "timestampType": "msg_time_type",
    "key": "msg_key",
    "value": "msg_value",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka`` package.

    ``min_tasks`` splits large partitions, so parsing is not limited to one core per partition.
    ``client_options`` are passed to the Kafka client, e.g. ``{"security.protocol": "SSL"}``.
    """

    servers: str
    name: str = DEFAULT_TOPIC
    min_tasks: int | None = None
    messages_per_batch: int | None = None
    client_options: Mapping[str, str] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""
        reader = spark.read.format("kafka").options(**self.reader_options("earliest"))
        return rename_kafka_columns(reader.load())

    def subscribe(
        self, spark: SparkSession, progress_path: str, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Stream messages from ``start``. Spark stores the starting offsets in the checkpoint."""
        reader = spark.readStream.format("kafka").options(**self.reader_options(start))
        return rename_kafka_columns(reader.load())

    def publish(self, messages: DataFrame) -> int:
        """Publish each ``msg_value`` and return the count. An unacknowledged send fails the job."""
        observation = Observation()
        values = messages.select(col("msg_value").alias("value"))
        writer = values.observe(observation, F.count("*").alias("sent")).write.format(
            "kafka"
        )
        writer.options(**self._connection(), topic=self.name).save()
        return observation.get["sent"]

    def reader_options(self, start: StartPosition) -> dict[str, str]:
        """Build the Kafka source options for reading from ``start``."""
        options = {
            "subscribe": self.name,
            "startingOffsets": (
                start
                if isinstance(start, str)
                else json.dumps({self.name: dict(start)})
            ),
            "minPartitions": self.min_tasks,
            "maxOffsetsPerTrigger": self.messages_per_batch,
        }
        return self._connection() | {
            key: str(value) for key, value in options.items() if value
        }

    def _connection(self) -> dict[str, str]:
        client_config = {
            "bootstrap.servers": self.servers,
            **(self.client_options or {}),
        }
        return {f"kafka.{key}": value for key, value in client_config.items()}


def rename_kafka_columns(records: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to match the envelope schema."""
    return records.withColumnsRenamed(_KAFKA_COLUMNS).select(*ENVELOPE_SCHEMA.names)


@dataclass(frozen=True)
class Sent:
    """The result of a send: the message count and each message's topic, partition and offset."""

    count: int
    rows: DataFrame


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files of message envelopes. Supports one publisher at a time.

    Messages are written to the first ``partitions`` partitions. If that is ``None``, they go to
    the non-empty partitions, falling back to partition 0. ``min_tasks`` repartitions the log so
    that parsing runs in parallel even with few files. Each publish caches the log's end offsets
    in ``<path>-offsets``.
    """

    path: str
    name: str = DEFAULT_TOPIC
    partitions: int | None = 8
    min_tasks: int | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a batch DataFrame."""
        return self._spread(self._log.read(spark))

    def subscribe(
        self, spark: SparkSession, progress_path: str, start: StartPosition = "earliest"
    ) -> DataFrame:
        """Stream messages from ``start``.

        The first subscription saves its offsets in ``progress_path``; after that ``start`` is
        ignored. A partition without a start offset is read from its beginning.
        """
        offsets_file = Location(spark, f"{progress_path}/start_offsets.json")
        if not offsets_file.exists():
            offsets_file.create_json(list(self._start_offsets(spark, start).items()))
        messages = self._log.read_stream(spark)
        if offsets := offsets_file.read_json():
            messages = messages.filter(is_at_or_after_offsets(dict(offsets)))
        return self._spread(messages)

    def publish(self, messages: DataFrame) -> int:
        """Publish each ``msg_value`` and return the count."""
        with Scratch(messages.sparkSession) as scratch:
            return self.send(messages.select("msg_value"), scratch).count

    def send(self, messages: DataFrame, scratch: Scratch) -> Sent:
        """Write each ``msg_value`` to the partitions round-robin, without a shuffle.

        The returned rows are ``messages`` with their topic, partition and offset. They are valid
        only for the lifetime of ``scratch``.
        """
        spark = messages.sparkSession
        end_offsets = self.end_offsets(spark)
        partition_ids = (
            list(range(self.partitions))
            if self.partitions
            else sorted(end_offsets) or [0]
        )
        start_index = sum(end_offsets.values()) % len(partition_ids)
        partition_ids = partition_ids[start_index:] + partition_ids[:start_index]
        partition_index = (col("_number") % len(partition_ids)).cast("int")
        base_offset = long_array_literal(
            end_offsets.get(partition, 0) for partition in partition_ids
        )[partition_index]
        assigned_messages = with_row_index(messages, (), "_number", scratch).select(
            *messages.columns,
            lit(self.name).alias("topic"),
            long_array_literal(partition_ids)[partition_index]
            .cast("int")
            .alias("msg_partition"),
            (base_offset + expr(f"_number DIV {len(partition_ids)}")).alias(
                "msg_offset"
            ),
        )
        metadata_columns = {
            "msg_time": current_timestamp(),
            "msg_time_type": lit(_CREATE_TIME_TYPE),
            "msg_key": lit(None).cast("binary"),
        }
        self.mirror(assigned_messages.withColumns(metadata_columns))
        count = assigned_messages.count()
        for index, partition in enumerate(partition_ids[:count]):
            end_offsets[partition] = end_offsets.get(partition, 0) + len(
                range(index, count, len(partition_ids))
            )
        if not (cache_file := self._noted_ends(spark)).exists():
            cache_file.create_json(list(end_offsets.items()))
        return Sent(count, assigned_messages)

    def mirror(self, envelopes: DataFrame) -> None:
        """Append messages that already have a partition and offset, e.g. from another topic."""
        append_files(envelopes.select(*ENVELOPE_SCHEMA.names), self.path)

    def end_offsets(self, spark: SparkSession) -> dict[int, int]:
        """Return the offset after the last message in each partition.

        The log is scanned only if its most recent change was not a publish.
        """
        if not Location(spark, self.path).exists():
            return {}
        if (cache_file := self._noted_ends(spark)).exists():
            return dict(cache_file.read_json())
        end_offsets = (
            self._log.read(spark).groupBy("msg_partition").agg(F.max("msg_offset") + 1)
        )
        return dict(end_offsets.collect())

    def _noted_ends(self, spark: SparkSession) -> Location:
        """Return the end-offset cache file, keyed by log size so that log changes invalidate it."""
        log_dir = Location(spark, self.path)
        return Location(spark, f"{log_dir.path}-offsets/{log_dir.size_in_bytes()}.json")

    def _start_offsets(
        self, spark: SparkSession, start: StartPosition
    ) -> Mapping[int, int]:
        if not isinstance(start, str):
            return start
        if start not in ("earliest", "latest"):
            raise ValueError(
                f"start must be 'earliest', 'latest' or offsets, not {start!r}"
            )
        return self.end_offsets(spark) if start == "latest" else {}

    @property
    def _log(self) -> LakeTable:
        return LakeTable(
            self.path, ENVELOPE_SCHEMA, files_per_batch=self.files_per_batch
        )

    def _spread(self, messages: DataFrame) -> DataFrame:
        if not self.min_tasks:
            return messages
        return messages.repartition(self.min_tasks, "msg_partition", "msg_offset")


def is_at_or_after_offsets(start_offsets: Mapping[int, int]) -> Column:
    """Build a predicate matching messages at or after their partition's start offset.

    The predicate is written in a form that supports Parquet data skipping.
    """
    partition = col("msg_partition")
    offset = col("msg_offset")
    predicates = [
        (partition == partition_id) & (offset >= start)
        for partition_id, start in start_offsets.items()
    ]
    # Match the remaining partitions with ranges, which allow min/max file skipping, unlike NOT IN.
    predicates += [partition < min(start_offsets), partition > max(start_offsets)]
    predicates += [
        partition.between(a + 1, b - 1)
        for a, b in pairwise(sorted(start_offsets))
        if b > a + 1
    ]
    # Combine as a balanced tree: a chain of thousands of ORs would overflow the planner's stack.
    while len(predicates) > 1:
        predicates = [
            reduce(operator.or_, predicates[i : i + 2])
            for i in range(0, len(predicates), 2)
        ]
    return predicates[0]


Topic = KafkaTopic | FolderTopic
