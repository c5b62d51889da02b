"""Streaming visitor aggregates: exact per-visitor profiles and approximate distinct counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when
from pyspark.sql.streaming import StreamingQuery

from shoptrail.catalog import query
from shoptrail.functions.hits import earliest, is_action, latest, present
from shoptrail.functions.sketches import union_distinct_estimate, visitor_sketch
from shoptrail.schema import Action
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.streaming.runner import RunOptions, get_backlog_options, start_query
from shoptrail.streaming.tallies import (
    BATCH_ID_COLUMN,
    RunningAggregate,
    start_aggregation,
)
from shoptrail.workspace import cached, new_work_folder

_PROFILE_COLUMNS = (
    "full_visitor_id",
    "hits",
    "visits",
    "orders",
    "first_seen",
    "last_seen",
    "first_channel",
    "last_country",
)


def start_visitor_profiles(
    hits: DataFrame,
    table_path: str,
    progress_path: str,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Upsert visitor profiles from each batch, with no limit on how late hits may arrive.

    Each batch writes only the profiles it changes. Read the table with :func:`read_profiles`.
    """
    table = SnapshotTable(hits.sparkSession, table_path, partition_by=BATCH_ID_COLUMN)
    valid_hits = hits.filter(present("full_visitor_id", "hit_time"))
    return start_aggregation(
        valid_hits, _build_profile_aggregate(), table, progress_path, options
    )


def read_profiles(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the current profiles maintained by :func:`start_visitor_profiles`."""
    versions = SnapshotTable(spark, table_path).read()
    return _build_profile_aggregate().merged(versions).select(*_PROFILE_COLUMNS)


def _build_profile_aggregate() -> RunningAggregate:
    return RunningAggregate(
        keys=["full_visitor_id"],
        totals={
            "hits": count("*"),
            "first_seen": F.min("hit_time"),
            "last_seen": F.max("hit_time"),
            "first_channel": earliest("channel_grouping"),
            "last_country": latest("country"),
        },
        distinct={
            "visits": col("visit_id"),
            "orders": when(is_action(Action.PURCHASE), col("transaction_id")),
        },
    )


def start_visitor_estimates(
    hits: DataFrame,
    table_path: str,
    progress_path: str,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Publish views and estimated visitors, per channel and in total, after every batch.

    The state holds one fixed-size sketch per channel. The total is estimated from their union.
    """

    def build_sketches(df: DataFrame) -> DataFrame:
        measures = count("*").alias("product_views"), visitor_sketch().alias("visitors")
        return df.groupBy("channel_grouping").agg(*measures)

    def publish_estimates(sketches: DataFrame, batch_id: int) -> None:
        with cached(sketches):
            table.replace(_estimate_visitors(sketches))

    spark = hits.sparkSession
    table = SnapshotTable(spark, table_path)
    if not table.exists():
        table.replace(
            _estimate_visitors(build_sketches(spark.read.schema(hits.schema).parquet()))
        )
    writer = (
        build_sketches(hits)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_estimates)
    )
    return start_query(spark, writer, progress_path, options)


def _estimate_visitors(sketches: DataFrame) -> DataFrame:
    measures = [
        coalesce(F.sum("product_views"), lit(0)).alias("product_views"),
        union_distinct_estimate("visitors").alias("approx_visitors"),
    ]
    by_channel = sketches.groupBy(
        lit("channel").alias("grain"), "channel_grouping"
    ).agg(*measures)
    total = sketches.agg(lit("total").alias("grain"), *measures)
    return by_channel.unionByName(total, allowMissingColumns=True)


@query(sql="visitor_profiles")
def stream_visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of visitor profiles by upserting each batch of hits."""
    lake = Dataset(spark, data_dir).lake()
    work_dir = new_work_folder(spark, "profiles")
    hits = lake.read_stream(spark)
    options = get_backlog_options(spark, lake.path)
    path = f"{work_dir}/profiles"
    start_visitor_profiles(
        hits, path, f"{work_dir}/progress", options
    ).awaitTermination()
    return read_profiles(spark, path)


@query()
def stream_approx_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique visitors from a stream, with state size independent of the visitor count."""
    lake = Dataset(spark, data_dir).lake()
    work_dir = new_work_folder(spark, "visitor-estimates")
    hits = lake.read_stream(spark)
    options = get_backlog_options(spark, lake.path)
    path = f"{work_dir}/estimates"
    start_visitor_estimates(
        hits, path, f"{work_dir}/progress", options
    ).awaitTermination()
    return SnapshotTable(spark, path).read()
