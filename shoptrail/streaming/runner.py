"""Helpers for starting streaming queries and awaiting their termination."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptrail.operators.merging import align_to_schema
from shoptrail.sources.files import Location
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.workspace import session_settings

_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 0.02
_APPENDING_STREAM = "appending_stream"
_LAST_BATCH = "last_appended_batch"

# Target range of compressed source bytes per state partition.
_MIN_PARTITION_BYTES = 1024 * 1024
_MAX_PARTITION_BYTES = 32 * 1024 * 1024

# Use RocksDB because exact reports and deduplication track more keys than fit on the heap.
# Changelog checkpointing uploads only each batch's changes. Row count tracking is disabled because
# it costs an extra lookup per row. Session settings take precedence over these defaults.
_DEFAULT_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
}

# For jobs that emit results immediately, where state eviction can wait until more data arrives.
SKIP_NO_DATA_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": False}


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state partitioning options for a streaming job.

    ``every`` is a processing-time trigger interval, such as ``"30 seconds"``. If set, the job runs
    until stopped; otherwise it processes the available data and terminates. ``state_partitions``
    overrides the session's shuffle partitions and is fixed by the first run of a checkpoint.
    """

    every: str | None = None
    state_partitions: int | None = None


def get_backlog_options(spark: SparkSession, source_path: str) -> RunOptions:
    """Return options for one pass over a static source, with state partitions sized to its data."""
    source_bytes = Location(spark, source_path).size_in_bytes()
    parallelism = min(
        math.ceil(source_bytes / _MIN_PARTITION_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = max(parallelism, math.ceil(source_bytes / _MAX_PARTITION_BYTES), 1)
    return RunOptions(
        state_partitions=min(
            num_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF_KEY))
        )
    )


def parse_interval_seconds(spark: SparkSession, interval: str) -> float:
    """Convert an interval string such as ``"30 seconds"`` to seconds using Spark's parser."""
    end = timestamp_micros(lit(0)) + lit(interval).cast("interval")
    return spark.range(1).select(unix_micros(end) / 1e6).first()[0]


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    progress_path: str,
    options: RunOptions,
    settings: Mapping[str, Any] | None = None,
) -> StreamingQuery:
    """Start ``writer`` with ``settings`` applied to the query, leaving the session unchanged."""
    query_conf = {
        key: value
        for key, value in _DEFAULT_STATE_STORE_CONF.items()
        if not spark.conf.get(key, None)
    }
    query_conf.update(settings or {})
    if options.state_partitions:
        query_conf[_SHUFFLE_PARTITIONS_CONF_KEY] = options.state_partitions
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    with session_settings(spark, query_conf):
        writer = writer.option("checkpointLocation", checkpoint_path(progress_path))
        return writer.trigger(**trigger).start()


def start_appending(
    stream: DataFrame,
    table_path: str,
    progress_path: str,
    options: RunOptions,
    settings: Mapping[str, Any] | None = None,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each batch of ``stream`` to a lake table, exactly once.

    Raises ``RuntimeError`` if the table has committed batches but the checkpoint is new. Batch IDs
    would restart, and the file sink skips IDs it has already committed, silently dropping rows.
    """
    spark = stream.sparkSession
    has_batches = Location(spark, f"{table_path}/_spark_metadata").size_in_bytes() > 0
    if has_batches and not Location(spark, checkpoint_path(progress_path)).exists():
        raise RuntimeError(
            f"{table_path} was filled under other progress than {progress_path}"
        )
    require_table_on_resume(spark, table_path, progress_path)
    writer = (
        stream.writeStream.format(table_format)
        .outputMode("append")
        .option("path", table_path)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return start_query(spark, writer, progress_path, options, settings)


def start_snapshot_append(
    stream: DataFrame, table: SnapshotTable, progress_path: str, options: RunOptions
) -> StreamingQuery:
    """Append each batch exactly once to a table that maintenance jobs rewrite between runs.

    The last committed batch ID is stored in the table metadata, which rewrites preserve. Existing
    columns are kept and new columns from ``stream`` are added. A stream started with
    :func:`start_appending` can resume here once its table has been rewritten in place.
    """
    spark = stream.sparkSession
    sink_log_files = Location(spark, f"{table.path}/_spark_metadata").names()
    sink_batch_ids = [
        int(stem)
        for name in sink_log_files
        if (stem := name.partition(".")[0]).isdigit()
    ]
    last_batch_id = table.notes().get(_LAST_BATCH, max(sink_batch_ids, default=-1))
    mismatch_message = (
        f"{table.path} was filled under other progress than {progress_path}"
    )
    if (
        last_batch_id >= 0
        and not Location(spark, checkpoint_path(progress_path)).exists()
    ):
        raise RuntimeError(mismatch_message)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if table.notes().get(_APPENDING_STREAM, stream_id) != stream_id:
            raise RuntimeError(mismatch_message)
        if batch_id > last_batch_id:
            schema_template = table.read(()).unionByName(
                batch, allowMissingColumns=True
            )
            metadata = {_APPENDING_STREAM: stream_id, _LAST_BATCH: batch_id}
            table.append(align_to_schema(schema_template, batch), metadata)
        else:
            # A replayed batch must still be consumed for the state store to advance.
            batch.write.format("noop").mode("append").save()

    return start_query(
        spark, stream.writeStream.foreachBatch(append_batch), progress_path, options
    )


def require_table_on_resume(
    spark: SparkSession, table_path: str, progress_path: str
) -> None:
    """Raise if a job would resume into a new table, which would lack its committed batches."""
    if (
        has_finished_batches(spark, progress_path)
        and not Location(spark, table_path).exists()
    ):
        raise RuntimeError(
            f"{progress_path} holds the progress of another table than {table_path}"
        )


def has_finished_batches(spark: SparkSession, progress_path: str) -> bool:
    """Return whether the checkpoint under ``progress_path`` has any committed batches."""
    return bool(Location(spark, f"{checkpoint_path(progress_path)}/commits").names())


def checkpoint_path(progress_path: str) -> str:
    """Return the checkpoint location where Spark stores a job's offsets and state."""
    return f"{progress_path}/checkpoint"


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On the first failure, stop the others and re-raise."""
    active_queries = list(queries)
    with stopped_on_failure(active_queries):
        while active_queries:
            active_queries[:] = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]


@contextmanager
def stopped_on_failure(queries: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all ``queries`` if the ``with`` block raises, including any added inside the block."""
    try:
        yield queries
    except BaseException:
        for query in queries:
            query.stop()
        raise
