"""Real-time bot alerts for visitors whose clicks per minute reach a threshold."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from shoptrail.catalog import query
from shoptrail.functions.hits import present
from shoptrail.functions.times import utc_date, week_start
from shoptrail.operators.dedup import deduplicate_stream
from shoptrail.plans.reports.audience import HIGH_ACTIVITY_CLICKS
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.streaming.lateness import LATENESS_LIMIT, on_time_hits
from shoptrail.streaming.runner import (
    SKIP_NO_DATA_BATCHES_CONF,
    RunOptions,
    get_backlog_options,
    require_table_on_resume,
    start_query,
)
from shoptrail.workspace import cached, new_work_folder

_CLICK_KEY = ("full_visitor_id", "hit_time")


def start_robot_alerts(
    hits: DataFrame,
    table_path: str,
    progress_path: str,
    busy_from: int = HIGH_ACTIVITY_CLICKS,
    lateness: timedelta = LATENESS_LIMIT,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Upsert an alert per visitor and clock minute with at least ``busy_from`` distinct hit times.

    The batch that reaches the threshold writes the alert, and later hits update its ``clicks``.
    Counts only increase, so taking the maximum makes batch replays idempotent. A minute's state
    is evicted once the watermark passes it.
    """
    watermarked_hits = on_time_hits(hits.filter(present("full_visitor_id")), lateness)
    minute_start = col("window.start")
    alerts = (
        deduplicate_stream(watermarked_hits.select(*_CLICK_KEY), _CLICK_KEY)
        .groupBy("full_visitor_id", window("hit_time", "1 minute"))
        .agg(count("*").alias("clicks"))
        .filter(col("clicks") >= busy_from)
        .select(
            week_start(utc_date(minute_start)).alias("week"),
            "full_visitor_id",
            minute_start.alias("minute_start"),
            "clicks",
        )
    )
    require_table_on_resume(hits.sparkSession, table_path, progress_path)
    table = SnapshotTable(hits.sparkSession, table_path, partition_by="week")
    table.create_if_missing(alerts.schema)

    def upsert_alerts(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if weeks := table.partitions_of(batch):
                combined = table.read(weeks).unionByName(batch)
                grouped = combined.groupBy("week", "full_visitor_id", "minute_start")
                table.replace(grouped.agg(F.max("clicks").alias("clicks")), weeks)

    writer = alerts.writeStream.outputMode("update").foreachBatch(upsert_alerts)
    return start_query(
        hits.sparkSession, writer, progress_path, options, SKIP_NO_DATA_BATCHES_CONF
    )


@query(sql="busy_minutes")
def stream_robot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely bots in the stream as soon as their clicks per minute reach the threshold."""
    lake = Dataset(spark, data_dir).lake()
    work_dir = new_work_folder(spark, "robot-alerts")
    hits = lake.read_stream(spark)
    options = get_backlog_options(spark, lake.path)
    path = f"{work_dir}/alerts"
    start_robot_alerts(
        hits, path, f"{work_dir}/progress", options=options
    ).awaitTermination()
    return SnapshotTable(spark, path).read().drop("week")
