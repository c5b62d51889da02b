"""Audience reports: geography, channel engagement, channel overlap and bot detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import has_visit_and_time, present, visit_channel
from shoptrail.functions.times import MINUTE, time_bucket
from shoptrail.operators.cooccurrence import count_shared_groups
from shoptrail.operators.joins import look_up
from shoptrail.operators.ranking import compute_medians
from shoptrail.schema import VISIT_KEY
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize

# Bot detection threshold in clicks per minute; human visitors do not reach this rate.
HIGH_ACTIVITY_CLICKS = 20


def place_rollup(hits: DataFrame) -> DataFrame:
    """Count hits and distinct visitors per city, per country and overall, labelled by ``grain``.

    Hits are pre-aggregated to one row per location and visitor before the rollup.
    """
    visitors = hits.groupBy("country", "city", "full_visitor_id").agg(
        count("*").alias("hits")
    )
    measures = [
        coalesce(F.sum("hits"), lit(0)).alias("product_views"),
        count_distinct("full_visitor_id").alias("unique_visitors"),
    ]
    grain = when(grouping("city") == 0, "city").otherwise("country").alias("grain")
    grouping_sets = [["country", "city"], ["country"]]
    subtotals = visitors.groupingSets(grouping_sets, "country", "city").agg(
        grain, *measures
    )
    grand_total = visitors.agg(lit("total").alias("grain"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", "country", "city", "product_views", "unique_visitors"
    )


def engagement_by_channel(hits: DataFrame) -> DataFrame:
    """Compute visits, bounces and exact mean and median minutes on site per channel.

    Visit totals repeat on every hit and are revised upwards, so the maximum per visit is used.
    """
    visits = (
        hits.filter(has_visit_and_time())
        .groupBy(*VISIT_KEY)
        .agg(
            visit_channel(),
            (F.max("time_on_site") / 60).alias("minutes"),
            (F.max("pageviews") == 1).alias("bounced"),
        )
    )
    visits = materialize(visits.drop(*VISIT_KEY))
    channel_stats = visits.groupBy("channel_grouping").agg(
        count("*").alias("visits"),
        count_if("bounced").alias("bounces"),
        (count_if("bounced") / count("*")).alias("bounce_rate"),
        avg("minutes").alias("mean_minutes"),
    )
    medians = compute_medians(visits, "minutes", ["channel_grouping"])
    with_median = look_up(channel_stats, medians, ["channel_grouping"], "left")
    return with_median.withColumnRenamed("median", "median_minutes")


def audience_overlap(hits: DataFrame) -> DataFrame:
    """Compute the shared visitor count and Jaccard similarity for pairs of channels."""
    visitor_channels = materialize(
        hits.filter(present("full_visitor_id", "channel_grouping"))
        .select(
            col("full_visitor_id").alias("group"), col("channel_grouping").alias("item")
        )
        .distinct()
    )
    audience_sizes = visitor_channels.groupBy("item").count()
    pairs = count_shared_groups(visitor_channels).toDF(
        "channel_a", "channel_b", "shared_visitors"
    )
    pairs = look_up(
        pairs, audience_sizes.toDF("channel_a", "visitors_a"), ["channel_a"]
    )
    pairs = look_up(
        pairs, audience_sizes.toDF("channel_b", "visitors_b"), ["channel_b"]
    )
    union_size = col("visitors_a") + col("visitors_b") - col("shared_visitors")
    counts = pairs.select(
        "channel_a", "channel_b", "visitors_a", "visitors_b", "shared_visitors"
    )
    return counts.withColumn("overlap", col("shared_visitors") / union_size)


def fast_clickers(hits: DataFrame, min_clicks: int = HIGH_ACTIVITY_CLICKS) -> DataFrame:
    """Find visitors with at least ``min_clicks`` distinct hit timestamps in one clock minute."""
    timestamp_counts = (
        hits.filter(present("full_visitor_id"))
        .groupBy("full_visitor_id", "hit_time")
        .agg(count("*").alias("hits"))
    )
    per_minute = timestamp_counts.groupBy(
        "full_visitor_id", time_bucket("hit_time", MINUTE)
    ).agg(count("hit_time").alias("clicks"), F.sum("hits").alias("hits"))
    visitor_stats = per_minute.groupBy("full_visitor_id").agg(
        F.max("clicks").alias("peak_per_minute"),
        count_if(col("clicks") >= min_clicks).alias("busy_minutes"),
        F.sum("hits").alias("hits"),
    )
    hit_share = col("hits") / hits.agg(count("*")).scalar()
    return visitor_stats.filter(col("busy_minutes") > 0).withColumn(
        "hit_share", hit_share
    )


@query(sql="place_rollup")
def traffic_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views and exact unique visitors per city, per country and overall."""
    return place_rollup(Dataset(spark, data_dir).hits())


@query(sql="engagement_by_channel")
def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels by bounce rate and minutes on site, counting each visit once."""
    return engagement_by_channel(Dataset(spark, data_dir).hits())


@query(sql="audience_overlap")
def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visitor overlap, which explains why channel counts sum to more than the total."""
    return audience_overlap(Dataset(spark, data_dir).hits())


@query(sql="fast_clickers")
def robot_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify likely bots by click rate and report their share of traffic."""
    return fast_clickers(Dataset(spark, data_dir).hits())
