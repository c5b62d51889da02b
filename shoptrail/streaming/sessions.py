"""Streaming sessionization of visitor hits."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.catalog import query
from shoptrail.functions.hits import is_action, present
from shoptrail.functions.times import format_duration
from shoptrail.plans.journeys.visits import SESSION_GAP
from shoptrail.schema import Action
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import LakeTable
from shoptrail.streaming.lateness import LATENESS_LIMIT, on_time_hits
from shoptrail.streaming.runner import (
    RunOptions,
    checkpoint_path,
    get_backlog_options,
    has_finished_batches,
    start_appending,
)
from shoptrail.workspace import new_work_folder

_SESSION_SCHEMA = (
    "full_visitor_id string, started_at timestamp, ended_at timestamp, hits bigint, "
    "purchased boolean"
)

# Merge sessions within each partition first to avoid shuffling the raw hits of high-volume bots.
_MERGE_BEFORE_SHUFFLE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": True
}


def start_sessions(
    hits: DataFrame,
    table_path: str,
    progress_path: str,
    pause: timedelta = SESSION_GAP,
    lateness: timedelta = LATENESS_LIMIT,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Append each session to a table and evict its state once the watermark passes it.

    Until then the session stays open in the state store, where an out-of-order hit can extend it
    or merge it with another session.
    """
    session_aggregates = (
        on_time_hits(hits, lateness)
        .filter(present("full_visitor_id"))
        .groupBy("full_visitor_id", session_window("hit_time", format_duration(pause)))
        .agg(
            F.min("hit_time").alias("started_at"),
            F.max("hit_time").alias("ended_at"),
            count("*").alias("hits"),
            F.sum(when(is_action(Action.PURCHASE), 1).otherwise(0)).alias("purchases"),
        )
    )
    closed_sessions = _as_sessions(session_aggregates)
    return start_appending(
        closed_sessions, table_path, progress_path, options, _MERGE_BEFORE_SHUFFLE_CONF
    )


def read_closed_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the closed sessions written by :func:`start_sessions`."""
    return LakeTable(table_path, StructType.fromDDL(_SESSION_SCHEMA)).read(spark)


def read_all_sessions(
    spark: SparkSession, table_path: str, progress_path: str
) -> DataFrame:
    """Read closed sessions from the table and open sessions from the state store.

    The result is only guaranteed to be consistent while the job is idle or stopped.
    """
    closed_sessions = read_closed_sessions(spark, table_path)
    if not has_finished_batches(spark, progress_path):
        return closed_sessions
    state = spark.read.format("statestore").load(checkpoint_path(progress_path))
    return closed_sessions.unionByName(_as_sessions(state.select("value.*")))


def _as_sessions(session_aggregates: DataFrame) -> DataFrame:
    """Convert aggregation output or state store rows to the session schema.

    Columns are renamed by position, since both inputs have the grouping columns followed by the
    aggregates in the same order.
    """
    columns = ["full_visitor_id", "started_at", "ended_at", "hits"]
    renamed = session_aggregates.drop("session_window").toDF(*columns, "purchases")
    return renamed.select(*columns, (col("purchases") > 0).alias("purchased"))


@query(sql="on_time_sessions")
def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of hits, extending and merging sessions as out-of-order hits arrive."""
    lake = Dataset(spark, data_dir).lake()
    work_dir = new_work_folder(spark, "sessions")
    hits = lake.read_stream(spark)
    options = get_backlog_options(spark, lake.path)
    path = f"{work_dir}/sessions"
    progress_path = f"{work_dir}/progress"
    start_sessions(hits, path, progress_path, options=options).awaitTermination()
    return read_all_sessions(spark, path, progress_path)
