"""Time-to-first-purchase analysis for new visitors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, product

from shoptrail.catalog import query
from shoptrail.functions.hits import earliest, present, action_time
from shoptrail.functions.times import DAY, intervals_between
from shoptrail.schema import Action
from shoptrail.sources.dataset import Dataset


def first_purchase_curve(hits: DataFrame) -> DataFrame:
    """Estimate cumulative conversion by acquisition channel, ``day_no`` days after the first visit.

    Recent visitors have had less time to buy, so a raw rate would be biased low. This uses the
    Kaplan-Meier estimator: a visitor is at risk (``waiting``) until they buy or are censored at the
    end of the data. Only days with ``buyers`` are returned, and the window functions run on one
    aggregated row per channel and day.
    """
    last_loaded_at = hits.agg(F.max("loaded_at")).scalar()
    observed_until = coalesce("first_bought", greatest("first_seen", last_loaded_at))
    daily_counts = (
        hits.filter(present("full_visitor_id", "hit_time"))
        .groupBy("full_visitor_id")
        .agg(
            earliest("channel_grouping").alias("first_channel"),
            F.min("hit_time").alias("first_seen"),
            F.min(action_time(Action.PURCHASE)).alias("first_bought"),
        )
        .withColumn("day_no", intervals_between("first_seen", observed_until, DAY))
        .groupBy("first_channel", "day_no")
        .agg(count("*").alias("leaving"), count("first_bought").alias("buyers"))
    )
    channel_window = Window.partitionBy("first_channel")
    survival_prob = product(1 - col("buyers") / col("waiting"))
    return (
        daily_counts.withColumn(
            "waiting", F.sum("leaving").over(channel_window.orderBy(desc("day_no")))
        )
        .filter(col("buyers") > 0)
        .withColumn(
            "bought_share", 1 - survival_prob.over(channel_window.orderBy("day_no"))
        )
        .drop("leaving")
    )


@query(sql="first_purchase_curve")
def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare time to first purchase across acquisition channels."""
    return first_purchase_curve(Dataset(spark, data_dir).hits())
