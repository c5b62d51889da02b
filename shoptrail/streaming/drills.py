"""Restart and late-start scenarios that validate ingestion on a retained log before rollout."""

from collections.abc import Mapping
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, when

from shoptrail.catalog import query
from shoptrail.plans.reports.traffic import traffic_totals
from shoptrail.schema import HIT_COLUMNS
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.ingest import IngestJob
from shoptrail.streaming.runner import (
    RunOptions,
    await_all,
    get_backlog_options,
    stopped_on_failure,
)
from shoptrail.workspace import materialize, new_work_folder

SCENARIO_CUTOFF = datetime(2025, 5, 5, tzinfo=UTC)


def run_restart_scenario(
    spark: SparkSession,
    source_topic: FolderTopic,
    work_dir: str,
    stop_time: datetime = SCENARIO_CUTOFF,
) -> DataFrame:
    """Run ingestion three times with and without deduplication, returning table metrics per run.

    The first run reads the messages sent before ``stop_time``, the second has no new input, and
    the third reads the remaining messages.
    """
    replay_topic = FolderTopic(f"{work_dir}/topic", min_tasks=source_topic.min_tasks)
    jobs = {
        name: IngestJob(
            replay_topic,
            f"{work_dir}/{name}/hits",
            f"{work_dir}/{name}/progress",
            dedup_key=key,
        )
        for name, key in {"plain": (), "dedup": HIT_COLUMNS}.items()
    }
    options = get_backlog_options(spark, source_topic.path)
    messages = FolderTopic(source_topic.path).read(spark)
    is_before_stop = col("msg_time") < stop_time

    run_metrics = []
    for run_no, message_filter in enumerate(
        [is_before_stop, None, ~is_before_stop], start=1
    ):
        if message_filter is not None:
            replay_topic.mirror(messages.filter(message_filter))
        run_metrics.append(
            _run_and_measure(spark, jobs, options).withColumn("run_no", lit(run_no))
        )

    job_window = Window.partitionBy("job").orderBy("run_no")
    previous_row_count = lag("product_views", default=0).over(job_window)
    return _union_all(run_metrics).select(
        "job",
        "run_no",
        col("product_views").alias("table_rows"),
        (col("product_views") - previous_row_count).alias("rows_added"),
        "unique_visitors",
    )


def _run_and_measure(
    spark: SparkSession, jobs: Mapping[str, IngestJob], options: RunOptions
) -> DataFrame:
    with stopped_on_failure([]) as queries:
        for job in jobs.values():
            queries += job.start(spark, options)
    await_all(queries)
    totals = [
        traffic_totals(job.table.read(spark)).withColumn("job", lit(name))
        for name, job in jobs.items()
    ]
    return materialize(_union_all(totals))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def run_late_start_scenario(
    spark: SparkSession,
    source_topic: FolderTopic,
    work_dir: str,
    start_time: datetime = SCENARIO_CUTOFF,
) -> DataFrame:
    """Ingest from the latest offsets as of ``start_time`` and return per-partition metrics."""
    backlog_end_offset = (
        F.max(when(col("msg_time") < start_time, col("msg_offset"))) + 1
    )
    offset_ranges = materialize(
        FolderTopic(source_topic.path)
        .read(spark)
        .groupBy("msg_partition")
        .agg(
            coalesce(backlog_end_offset, F.min("msg_offset")).alias("start_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
        )
    )
    job = IngestJob(
        source_topic,
        f"{work_dir}/hits",
        f"{work_dir}/progress",
        start_at=dict(offset_ranges.select("msg_partition", "start_offset").collect()),
        quarantine_path=f"{work_dir}/rejected",
        provenance=True,
    )
    job.run(spark)

    metrics = offset_ranges
    for name, table in {"accepted": job.table, "rejected": job.quarantine}.items():
        row_counts = (
            table.read(spark).groupBy("msg_partition").agg(count("*").alias(name))
        )
        metrics = metrics.join(row_counts, "msg_partition", "left")
    return metrics.fillna(0).select(
        "msg_partition",
        "start_offset",
        (col("accepted") + col("rejected")).alias("messages_read"),
        col("accepted").alias("hits_written"),
        "next_offset",
    )


@query(sql="table_sizes_across_restarts")
def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart both ingest jobs as the topic grows, showing that no hit is lost or written twice."""
    return run_restart_scenario(
        spark, Dataset(spark, data_dir).topic(), new_work_folder(spark, "restart")
    )


@query(sql="messages_after_late_start")
def ingest_from_latest_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a topic from its latest offsets, skipping the backlog like a new subscriber."""
    work_dir = new_work_folder(spark, "late-start")
    return run_late_start_scenario(spark, Dataset(spark, data_dir).topic(), work_dir)
