"""An incrementally refreshed summary table by day and channel."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import is_page_view
from shoptrail.operators.joins import look_up
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import PARALLEL_WRITE_CONF, SnapshotTable
from shoptrail.workspace import new_work_folder, session_settings

INITIAL_BUILD_CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)

_HIGH_WATERMARK = "read_up_to_micros"


def daily_summary(hits: DataFrame) -> DataFrame:
    """Aggregate hits, page views, distinct visitors and load times by visit date and channel."""
    return hits.groupBy("visit_date", "channel_grouping").agg(
        count("*").alias("hits"),
        count_if(is_page_view()).alias("page_views"),
        count_distinct("full_visitor_id").alias("unique_visitors"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def refresh_summary(
    hits: DataFrame, path: str, loaded_before: datetime | None = None
) -> SnapshotTable:
    """Incrementally refresh the summary at ``path``, creating it if it does not exist.

    The latest processed load time is stored as a high watermark. Dates with newer rows are fully
    recomputed because distinct visitor counts are not additive. Other partitions are unchanged.
    """
    summary = SnapshotTable(hits.sparkSession, path, partition_by="visit_date")
    summary.create_if_missing(daily_summary(hits).schema)

    new_hits = hits
    if loaded_before is not None:
        new_hits = new_hits.filter(col("loaded_at") < loaded_before)
    if (watermark := summary.notes().get(_HIGH_WATERMARK)) is not None:
        new_hits = new_hits.filter(col("loaded_at") > timestamp_micros(lit(watermark)))
    # Collects only one row per date. Filtering on literal dates enables partition pruning.
    load_times = new_hits.groupBy("visit_date").agg(F.max(unix_micros("loaded_at")))
    latest_load_by_date = dict(load_times.collect())
    if not latest_load_by_date:
        return summary

    watermark = max(latest_load_by_date.values())
    is_affected = col("visit_date").isin(
        [day for day in latest_load_by_date if day is not None]
    )
    if None in latest_load_by_date:
        is_affected |= isnull("visit_date")
    affected_hits = hits.filter(
        is_affected & (col("loaded_at") <= timestamp_micros(lit(watermark)))
    )
    with session_settings(hits.sparkSession, PARALLEL_WRITE_CONF):
        summary.replace(
            daily_summary(affected_hits),
            latest_load_by_date,
            {_HIGH_WATERMARK: watermark},
        )
    return summary


def with_date_status(summary: DataFrame, since: datetime) -> DataFrame:
    """Label each date ``unchanged``, ``new`` or ``restated`` based on loads from ``since`` on."""
    state = (
        when(F.max("last_loaded") < since, "unchanged")
        .when(F.min("first_loaded") >= since, "new")
        .otherwise("restated")
    )
    date_states = summary.groupBy("visit_date").agg(state.alias("date_state"))
    return look_up(
        summary.drop("first_loaded", "last_loaded"), date_states, ["visit_date"]
    )


@query(sql="daily_summary")
def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily channel summary up to the initial cutoff, then refresh it incrementally."""
    hits = Dataset(spark, data_dir).hits()
    path = new_work_folder(spark, "daily-summary")
    refresh_summary(hits, path, loaded_before=INITIAL_BUILD_CUTOFF)
    return with_date_status(refresh_summary(hits, path).read(), INITIAL_BUILD_CUTOFF)
