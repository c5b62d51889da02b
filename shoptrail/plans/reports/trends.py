"""Traffic trend reports. Every window partition holds at most one row per calendar day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    median,
    sequence,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import present
from shoptrail.functions.times import (
    HOUR,
    WEEK,
    time_bucket_start,
    time_bucket,
    utc_date,
    week_start,
)
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize


def totals_by_load_day(hits: DataFrame) -> DataFrame:
    """Compute cumulative traffic totals as of the end of each day on which rows were loaded."""
    load_day = utc_date("loaded_at")
    daily_hits = hits.groupBy(load_day.alias("load_day")).agg(count("*").alias("rows"))
    new_visitors = (
        hits.filter(present("full_visitor_id"))
        .groupBy("full_visitor_id")
        .agg(F.min(load_day).alias("load_day"))
        .groupBy("load_day")
        .agg(count("*").alias("new_visitors"))
    )
    daily_counts = daily_hits.join(new_visitors, "load_day", "left").fillna(
        0, ["new_visitors"]
    )
    cumulative_window = Window.orderBy("load_day")
    return daily_counts.select(
        "load_day",
        F.sum("rows").over(cumulative_window).alias("product_views"),
        F.sum("new_visitors").over(cumulative_window).alias("unique_visitors"),
        "new_visitors",
    )


def active_visitors(hits: DataFrame, window_days: Sequence[int] = (7, 28)) -> DataFrame:
    """Count exact distinct visitors per day and over each trailing window in ``window_days``.

    Each visit date starts an activity interval that ends after the window length or at the
    visitor's next visit date, whichever is first. A visitor's intervals never overlap, so they can
    be pre-aggregated and summed without double counting.
    """
    visitor_window = Window.partitionBy("full_visitor_id").orderBy("visit_date")
    next_visit_date = lead("visit_date").over(visitor_window)
    max_days = max(window_days)
    intervals = (
        hits.filter(present("full_visitor_id", "visit_date"))
        .select("full_visitor_id", "visit_date")
        .distinct()
        .withColumn(
            "pause", least(datediff(next_visit_date, "visit_date"), lit(max_days))
        )
        .groupBy("visit_date", "pause")
        .agg(count("*").alias("visitors"))
    )
    active_days = intervals.withColumn(
        "age", explode(sequence(lit(0), col("pause") - 1))
    )
    visitor_counts = [
        F.sum(when(col("age") < days, col("visitors"))).alias(f"visitors_{days}d")
        for days in (1, *window_days)
    ]
    return (
        active_days.groupBy(date_add("visit_date", "age").alias("visit_date"))
        .agg(*visitor_counts)
        .filter(present("visitors_1d"))
        .withColumn("stickiness", col("visitors_1d") / col(f"visitors_{max_days}d"))
    )


def cohort_retention(hits: DataFrame) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by the week of their first visit."""
    visitor_weeks = (
        hits.filter(present("full_visitor_id", "visit_date"))
        .select("full_visitor_id", week_start("visit_date").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("full_visitor_id"))
        )
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    return (
        visitor_weeks.groupBy("cohort_week", week_offset)
        .agg(count("*").alias("active_visitors"))
        .withColumn(
            "cohort_size",
            F.max("active_visitors").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_visitors") / col("cohort_size"))
    )


def hourly_anomalies(
    hits: DataFrame, lookback_weeks: int = 4, factor: float = 2.0, margin: float = 3.0
) -> DataFrame:
    """Compare hourly visitors with the median for the same hour in the prior ``lookback_weeks``.

    An hour is evaluated if at least two baseline hours had visitors, even if it has none itself.
    It is a spike if ``visitors >= factor * baseline + margin``, and a drop if
    ``baseline >= factor * visitors + margin``.
    """
    hourly_counts = materialize(
        hits.filter(present("full_visitor_id", "hit_time"))
        .groupBy(time_bucket("hit_time", HOUR).alias("hour"))
        .agg(count_distinct("full_visitor_id").alias("seen"))
    )
    lagged = hourly_counts.withColumn(
        "age", explode(sequence(lit(0), lit(lookback_weeks)))
    )
    prior_visitors = when(col("age") > 0, col("seen"))
    stats = lagged.groupBy(
        (col("hour") + col("age") * (WEEK // HOUR)).alias("hour")
    ).agg(
        F.sum(when(col("age") == 0, col("seen")).otherwise(0)).alias("visitors"),
        median(prior_visitors).alias("baseline"),
        count(prior_visitors).alias("history_hours"),
    )
    last_hour = hourly_counts.agg(F.max("hour")).scalar()
    anomaly_label = (
        when(col("visitors") >= factor * col("baseline") + margin, "spike")
        .when(col("baseline") >= factor * col("visitors") + margin, "drop")
        .otherwise("normal")
    )
    return stats.filter(
        (col("history_hours") >= 2) & (col("hour") <= last_hour)
    ).select(
        time_bucket_start(col("hour"), HOUR).alias("hour_start"),
        "visitors",
        "baseline",
        anomaly_label.alias("verdict"),
    )


@query(sql="totals_by_load_day")
def report_history_by_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the running totals report as of the end of each load day."""
    return totals_by_load_day(Dataset(spark, data_dir).hits())


@query(sql="active_visitors")
def rolling_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact 1-day, 7-day and 28-day active visitors for each day with visits."""
    return active_visitors(Dataset(spark, data_dir).hits())


@query(sql="cohort_retention")
def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many visitors in each weekly cohort return in later weeks."""
    return cohort_retention(Dataset(spark, data_dir).hits())


@query(sql="hourly_anomalies")
def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes and outages against the same hour of earlier weeks."""
    return hourly_anomalies(Dataset(spark, data_dir).hits())
