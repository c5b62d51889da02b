"""Event-time window aggregations for hourly traffic and trending products."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.catalog import query
from shoptrail.functions.hits import is_page_view, present
from shoptrail.functions.times import DAY, HOUR, format_duration, utc_date, week_start
from shoptrail.operators.joins import look_up, broadcast_materialized_if_small
from shoptrail.operators.ranking import top_with_ties
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.streaming.lateness import LATENESS_LIMIT, is_on_time, on_time_hits
from shoptrail.streaming.runner import (
    RunOptions,
    await_all,
    get_backlog_options,
    start_appending,
    stopped_on_failure,
)
from shoptrail.streaming.tallies import (
    BATCH_ID_COLUMN,
    RowCount,
    RunningAggregate,
    start_aggregation,
)
from shoptrail.workspace import new_work_folder

_RANKING_SCHEMA = "window_start timestamp, product_name string, product_views bigint, rank int, week date"


def start_hourly_traffic(
    hits: DataFrame,
    table_path: str,
    progress_path: str,
    side_path: str | None = None,
    lateness: timedelta = LATENESS_LIMIT,
    options: RunOptions = RunOptions(),
) -> list[StreamingQuery]:
    """Count hits, page views and exact unique visitors per hour and channel, partitioned by week.

    Open windows are also written, and updated as hits arrive. A window's state is evicted once
    the watermark passes it. Hits that are not on time are appended to the side output table at
    ``side_path``, which defaults to ``<table_path>-set-aside``.
    """
    spark = hits.sparkSession
    windowed_hits = on_time_hits(hits, lateness).withColumn(
        "window", F.window("hit_time", "1 hour")
    )
    aggregate = RunningAggregate(
        keys=["window", "channel_grouping"],
        totals={"hits": count("*"), "page_views": count_if(is_page_view())},
        distinct={"unique_visitors": col("full_visitor_id")},
    )
    table = SnapshotTable(spark, table_path, partition_by="week")
    to_table_schema = partial(_with_window_start, name="hour_start")
    side_path = side_path or f"{table_path.rstrip('/')}-set-aside"
    late_hits = hits.filter(~is_on_time(lateness))
    with stopped_on_failure([]) as queries:
        queries.append(
            start_aggregation(
                windowed_hits,
                aggregate,
                table,
                f"{progress_path}/hours",
                options,
                to_table_schema,
            )
        )
        queries.append(
            start_appending(late_hits, side_path, f"{progress_path}/side", options)
        )
    return queries


def start_trending_products(
    hits: DataFrame,
    table_path: str,
    progress_path: str,
    size: int = 5,
    length: timedelta = DAY,
    step: timedelta = 6 * HOUR,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Maintain the top ``size`` products by page views in each sliding window, including ties.

    A late hit can change any past ranking, so counts for all windows are kept in a table under
    ``progress_path``. Each batch appends its counts and re-ranks only the affected windows.
    """
    spark = hits.sparkSession
    window = F.window("hit_time", format_duration(length), format_duration(step))
    views = hits.filter(is_page_view() & present("hit_time", "product_name"))
    aggregate = RowCount(["window", "product_name"], "product_views")
    counts = SnapshotTable(
        spark, f"{progress_path}/counts", partition_by=BATCH_ID_COLUMN
    )
    rankings = SnapshotTable(spark, table_path, partition_by="week")
    rankings.create_if_missing(StructType.fromDDL(_RANKING_SCHEMA))

    def update_rankings(changes: DataFrame) -> None:
        weeks = rankings.partitions_of(changes)
        changed_windows = broadcast_materialized_if_small(
            changes.select("window_start").distinct()
        )
        days = [row.day for row in changes.select("day").distinct().collect()]
        pruned_counts = counts.read().filter(col("day").isin(days))
        window_counts = aggregate.merged(
            look_up(pruned_counts, changed_windows, ["window_start"], "left_semi")
        )
        unchanged_rankings = look_up(
            rankings.read(weeks), changed_windows, ["window_start"], "left_anti"
        )
        updated_rankings = top_with_ties(
            window_counts, "product_views", size, ["window_start"]
        )
        rankings.replace(
            unchanged_rankings.unionByName(updated_rankings.drop("day")), weeks
        )

    def to_counts_schema(changes: DataFrame) -> DataFrame:
        window_counts = _with_window_start(changes, "window_start")
        return window_counts.select(
            unix_date(utc_date("window_start")).alias("day"), "*"
        )

    windowed_views = views.select(window.alias("window"), "product_name")
    return start_aggregation(
        windowed_views,
        aggregate,
        counts,
        progress_path,
        options,
        to_counts_schema,
        update_rankings,
    )


def _with_window_start(rows: DataFrame, name: str) -> DataFrame:
    window_start = col("window.start")
    other_columns = [column for column in rows.columns if column != "window"]
    return rows.select(
        window_start.alias(name),
        *other_columns,
        week_start(utc_date(window_start)).alias("week"),
    )


@query(sql="hourly_traffic")
def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic per channel from a stream, routing late hits to a side output."""
    lake = Dataset(spark, data_dir).lake()
    work_dir = new_work_folder(spark, "hourly-traffic")
    hits = lake.read_stream(spark)
    options = get_backlog_options(spark, lake.path)
    path = f"{work_dir}/hours"
    await_all(start_hourly_traffic(hits, path, f"{work_dir}/progress", options=options))
    return SnapshotTable(spark, path).read().drop("week")


@query(sql="trending_products")
def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five products in each sliding 24-hour window from a stream."""
    lake = Dataset(spark, data_dir).lake()
    work_dir = new_work_folder(spark, "trending")
    hits = lake.read_stream(spark)
    options = get_backlog_options(spark, lake.path)
    path = f"{work_dir}/rankings"
    start_trending_products(
        hits, path, f"{work_dir}/progress", options=options
    ).awaitTermination()
    return SnapshotTable(spark, path).read().drop("week")
