"""End-to-end pipeline from CSV exports through a topic and lake table to streaming reports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shoptrail.catalog import query
from shoptrail.operators.exports import Exports
from shoptrail.operators.joins import look_up
from shoptrail.plans.reports.traffic import TOP_N
from shoptrail.plans.transport.publishing import publish_exports
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.sources.topics import FolderTopic, Topic
from shoptrail.streaming.ingest import IngestJob
from shoptrail.streaming.reports import LiveReports
from shoptrail.streaming.runner import (
    RunOptions,
    await_all,
    get_backlog_options,
    stopped_on_failure,
)
from shoptrail.workspace import new_work_folder

_IMMEDIATE_TRIGGER_INTERVAL = "0 seconds"


def run_streaming_pipeline(
    exports: Exports,
    topic: Topic,
    work_dir: str,
    top_size: int = TOP_N,
    options: RunOptions = RunOptions(),
) -> LiveReports:
    """Publish ``exports`` to the topic, then run ingestion and the reports concurrently.

    The lake table, reports and checkpoints are stored under ``work_dir``. A later run with the
    same directory publishes only new files. Unless ``options`` sets a trigger interval, the
    queries stop once the reports include every message.
    """
    spark = exports.records.sparkSession
    _publish_new_files(
        exports, topic, SnapshotTable(spark, f"{work_dir}/progress/publish")
    )

    ingest_job = IngestJob(topic, f"{work_dir}/hits", f"{work_dir}/progress/ingest")
    reports = LiveReports(
        spark,
        ingest_job.table,
        f"{work_dir}/progress/reports",
        f"{work_dir}/reports",
        top_size=top_size,
    )
    concurrent_options = replace(
        options, every=options.every or _IMMEDIATE_TRIGGER_INTERVAL
    )
    with stopped_on_failure(ingest_job.start(spark, concurrent_options)) as queries:
        queries += reports.start(concurrent_options)
        if not options.every:
            # The ingest query comes first, so each report is drained after the last append.
            for stream in queries:
                stream.processAllAvailable()
                stream.stop()
    await_all(queries)
    return reports


def _publish_new_files(
    exports: Exports, topic: Topic, published_files: SnapshotTable
) -> None:
    """Publish the export files not yet recorded in ``published_files``.

    Delivery is at-least-once: after a crash between publishing and recording, the files are sent
    again, as in a producer retry.
    """
    if published_files.exists():
        new_files = look_up(
            exports.headers, published_files.read(), ["file_id"], "left_anti"
        )
        exports = replace(exports, headers=new_files)
    publish_exports(exports, topic)
    published_files.append(exports.headers.select("file_id"))


@query(sql="dashboard_of_exports")
def exports_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the CSV exports and return the four final reports."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "chain")
    options = get_backlog_options(spark, dataset.path("export_lines"))
    topic = FolderTopic(f"{work_dir}/topic")
    return run_streaming_pipeline(
        dataset.exports(), topic, work_dir, options=options
    ).dashboard()
