"""Scenario that runs ingestion and maintenance on one lake table while live reports track it."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptrail.catalog import query
from shoptrail.operators.cleaning import with_minutes_on_site
from shoptrail.plans.maintenance.backfill import open_merge_target
from shoptrail.plans.maintenance.compaction import compact_into
from shoptrail.plans.maintenance.erasure import erase
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.drills import SCENARIO_CUTOFF
from shoptrail.streaming.ingest import IngestJob
from shoptrail.streaming.reports import LiveReports
from shoptrail.streaming.runner import get_backlog_options
from shoptrail.workspace import new_work_folder, stored


def run_maintenance_scenario(
    dataset: Dataset, work_dir: str, cutoff: datetime = SCENARIO_CUTOFF
) -> DataFrame:
    """Run five stages on a copy of the lake table and return the reports published after each.

    1. Ingest the messages sent before ``cutoff``.
    2. Compact the table.
    3. Apply the erasure requests made before ``cutoff``.
    4. Ingest the remaining messages, which may reintroduce erased visitors.
    5. Apply all erasure requests.
    """
    spark = dataset.spark
    source_topic = dataset.topic()
    table = open_merge_target(with_minutes_on_site(dataset.hits()), f"{work_dir}/hits")
    audit_table = SnapshotTable(spark, f"{work_dir}/audit")
    topic = FolderTopic(f"{work_dir}/topic", min_tasks=source_topic.min_tasks)
    job = IngestJob(topic, table.path, f"{work_dir}/progress/ingest")
    reports = LiveReports(
        spark, job.table, f"{work_dir}/progress/reports", f"{work_dir}/reports"
    )
    options = get_backlog_options(spark, dataset.lake().path)

    def ingest(message_filter: Column) -> None:
        topic.mirror(dataset.messages().filter(message_filter))
        job.run(spark, handle=table)

    def erase_visitors(requests: DataFrame) -> None:
        if residual_paths := erase(table, requests, audit_table):
            raise RuntimeError(f"erased rows may remain in {', '.join(residual_paths)}")

    stages = [
        lambda: ingest(col("msg_time") < cutoff),
        lambda: compact_into(table, table.read()),
        lambda: erase_visitors(
            dataset.erasure_requests().filter(col("requested_at") < cutoff)
        ),
        lambda: ingest(col("msg_time") >= cutoff),
        lambda: erase_visitors(dataset.erasure_requests()),
    ]
    dashboards = []
    for stage_number, run_stage in enumerate(stages, start=1):
        run_stage()
        reports.run(options)
        dashboards.append(
            stored(reports.dashboard().select(lit(stage_number).alias("stage"), "*"))
        )
    return reduce(lambda acc, df: acc.union(df), dashboards)


@query(sql="dashboards_through_upkeep")
def live_reports_through_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, compaction and erasure on one table, keeping the four live reports current."""
    return run_maintenance_scenario(
        Dataset(spark, data_dir), new_work_folder(spark, "upkeep")
    )
