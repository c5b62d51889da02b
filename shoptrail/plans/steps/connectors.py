"""Run each source and sink in isolation to check for data loss or corruption."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.catalog import query
from shoptrail.operators.cleaning import clean
from shoptrail.operators.dedup import deduplicate_stream_by_digest
from shoptrail.schema import HIT_COLUMNS
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.reports import run_reports_to_completion
from shoptrail.streaming.runner import RunOptions, get_backlog_options, start_appending
from shoptrail.workspace import new_work_folder


def _drain_stream(
    stream: DataFrame, work_dir: str, options: RunOptions = RunOptions()
) -> DataFrame:
    start_appending(
        stream, f"{work_dir}/rows", f"{work_dir}/progress", options
    ).awaitTermination()
    return LakeTable(f"{work_dir}/rows", stream.schema).read(stream.sparkSession)


@query(sql="all_messages")
def source_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and return the message envelopes."""
    topic = FolderTopic(Dataset(spark, data_dir).path("topic_messages"))
    work_dir = new_work_folder(spark, "subscription")
    return _drain_stream(topic.subscribe(spark, f"{work_dir}/progress"), work_dir)


@query(sql="all_hits")
def source_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake table as a stream and return its rows."""
    hits = Dataset(spark, data_dir).lake().read_stream(spark)
    return _drain_stream(hits, new_work_folder(spark, "replica"))


@query(sql="resent_messages")
def sink_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every payload to a new topic and read it back."""
    topic = FolderTopic(new_work_folder(spark, "topic"))
    topic.publish(Dataset(spark, data_dir).messages())
    return topic.read(spark).select("topic", "msg_key", "msg_value")


@query(sql="cleaned_hits")
def sink_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stored hits and append them to a new table in micro-batches."""
    hits = Dataset(spark, data_dir).lake().read_stream(spark)
    return _drain_stream(clean(hits), new_work_folder(spark, "clean-replica"))


@query(sql="visitors_per_channel")
def sink_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the streaming channel report after each micro-batch and return the final result."""
    return run_reports_to_completion(
        spark, data_dir, ["channels"], console=True
    ).current("channels")


@query(sql="distinct_hits")
def stream_dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake table into a new table, dropping exact duplicates."""
    lake = Dataset(spark, data_dir).lake()
    hits = deduplicate_stream_by_digest(
        lake.read_stream(spark).select(*HIT_COLUMNS), HIT_COLUMNS
    )
    return _drain_stream(
        hits,
        new_work_folder(spark, "distinct-hits"),
        get_backlog_options(spark, lake.path),
    )
