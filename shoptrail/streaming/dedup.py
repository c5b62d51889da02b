"""Streaming deduplication of hits over all history and of raw messages within a time window."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    sha2,
    unhex,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.catalog import query
from shoptrail.functions.hits import present
from shoptrail.functions.times import DAY, HOUR, micros
from shoptrail.operators.dedup import deduplicate_stream, first_per_key
from shoptrail.schema import ENVELOPE_SCHEMA, HIT_KEY, MESSAGE_KEY
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.files import Location
from shoptrail.sources.lake import LakeTable, append_files
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.runner import (
    RunOptions,
    get_backlog_options,
    require_table_on_resume,
    start_appending,
    start_query,
)
from shoptrail.workspace import cached, new_work_folder


def start_hit_dedup(
    hits: DataFrame,
    table_path: str,
    progress_path: str,
    key: Sequence[str] = HIT_KEY,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Append the first row for each ``key`` to a table. Seen keys are stored in the checkpoint."""
    return start_appending(
        deduplicate_stream(hits, key), table_path, progress_path, options
    )


def start_retry_filter(
    messages: DataFrame,
    table_path: str,
    progress_path: str,
    horizon: timedelta = HOUR,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Append messages to a table, dropping identical payloads within ``horizon`` of a stored one.

    The only state is the table itself, which is partitioned by day. Each batch is anti-joined
    against the digests stored within ``horizon`` of its messages; older ones are not read again.
    Messages can therefore arrive in any order without losing a payload, and replaying a batch is
    idempotent.
    """
    spark = messages.sparkSession
    sent_micros = coalesce(unix_micros("msg_time"), lit(0))
    payloads = messages.filter(present("msg_value")).withColumns(
        {
            "digest": unhex(sha2("msg_value", 256)),
            "sent": sent_micros,
            "day": floor(sent_micros / micros(DAY)),
        }
    )
    reader = spark.read.schema(payloads.schema)
    require_table_on_resume(spark, table_path, progress_path)
    if not Location(spark, table_path).exists():
        append_files(reader.parquet(), table_path, "day")

    def read_digests_within_horizon(batch: DataFrame) -> DataFrame:
        stored_messages = reader.parquet()
        for day, (start, end) in _get_time_ranges_by_day(
            batch, micros(horizon)
        ).items():
            if (partition_dir := Location(spark, f"{table_path}/day={day}")).exists():
                day_messages = reader.parquet(partition_dir.path)
                stored_messages = stored_messages.union(
                    day_messages.filter(col("sent").between(start, end))
                )
        return stored_messages.select(
            col("digest").alias("kept_digest"), col("sent").alias("kept_sent")
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_within_horizon = F.abs(col("sent") - col("kept_sent")) < micros(horizon)
        is_retry = (col("digest") == col("kept_digest")) & is_within_horizon
        with cached(
            first_per_key(batch, ["digest"], ["sent", *MESSAGE_KEY])
        ) as deduplicated:
            append_files(
                deduplicated.join(
                    read_digests_within_horizon(deduplicated), is_retry, "left_anti"
                ),
                table_path,
                "day",
            )

    return start_query(
        spark, payloads.writeStream.foreachBatch(write_batch), progress_path, options
    )


def _get_time_ranges_by_day(
    batch: DataFrame, horizon_micros: int
) -> dict[int, tuple[int, int]]:
    """Return the send-time range to scan for each day within ``horizon_micros`` of a message."""
    time_ranges: dict[int, tuple[int, int]] = {}
    for _, min_sent, max_sent in sorted(
        batch.groupBy("day").agg(F.min("sent"), F.max("sent")).collect()
    ):
        start = min_sent - horizon_micros
        end = max_sent + horizon_micros
        for day in range(start // micros(DAY), end // micros(DAY) + 1):
            time_ranges[day] = (time_ranges.get(day, (start,))[0], end)
    return time_ranges


def count_messages_per_payload(
    sent_messages: DataFrame, stored_messages: DataFrame
) -> DataFrame:
    """Count the messages for each distinct payload before and after deduplication."""
    all_messages = sent_messages.withColumn("is_kept", lit(False)).union(
        stored_messages.withColumn("is_kept", lit(True))
    )
    return (
        all_messages.filter(present("msg_value"))
        .groupBy(sha2("msg_value", 256).alias("payload_sha256"))
        .agg(count_if(~col("is_kept")).alias("sent"), count_if("is_kept").alias("kept"))
    )


@query()
def stream_dedup_by_hit_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream by hit key, however late duplicates and revisions arrive."""
    lake = Dataset(spark, data_dir).lake()
    work_dir = new_work_folder(spark, "first-hits")
    table = LakeTable(f"{work_dir}/hits", lake.schema)
    hits = lake.read_stream(spark)
    options = get_backlog_options(spark, lake.path)
    start_hit_dedup(
        hits, table.path, f"{work_dir}/progress", options=options
    ).awaitTermination()
    return table.read(spark)


@query()
def stream_dedup_within_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop producer retries within an hour using bounded memory, and count messages per payload."""
    topic = FolderTopic(Dataset(spark, data_dir).topic().path)
    work_dir = new_work_folder(spark, "retries")
    table = LakeTable(f"{work_dir}/messages", ENVELOPE_SCHEMA)
    checkpoint_path = f"{work_dir}/progress"
    messages = topic.subscribe(spark, checkpoint_path)
    options = get_backlog_options(spark, topic.path)
    start_retry_filter(
        messages, table.path, checkpoint_path, options=options
    ).awaitTermination()
    return count_messages_per_payload(topic.read(spark), table.read(spark))
