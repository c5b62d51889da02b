"""Profile stored hits for ingestion latency, completeness and column statistics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    stack,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StringType, TimestampType

from shoptrail.catalog import query
from shoptrail.functions.hits import has_visit_and_time, is_page_view, present
from shoptrail.functions.times import (
    DAY,
    HOUR,
    SECOND,
    WEEK,
    micros,
    micros_between,
    utc_date,
    intervals_between,
)
from shoptrail.schema import HIT_COLUMNS, HIT_FIELDS, PLACEHOLDER, VISIT_KEY, HitField
from shoptrail.sources.dataset import Dataset


def load_delays(hits: DataFrame) -> DataFrame:
    """Count hits per load day, bucketed by the delay between event time and load time."""
    delay = col("delay")
    hit_delays = hits.select(
        utc_date("loaded_at").alias("load_day"),
        micros_between("hit_time", "loaded_at").alias("delay"),
    )
    max_delay = F.max(when(delay >= 0, delay))
    return hit_delays.groupBy("load_day").agg(
        count_if(delay.isNull()).alias("no_time"),
        count_if(delay < 0).alias("ahead"),
        count_if(delay.between(0, micros(HOUR))).alias("within_hour"),
        count_if(delay.between(micros(HOUR) + 1, micros(DAY))).alias("within_day"),
        count_if(delay.between(micros(DAY) + 1, micros(WEEK))).alias("within_week"),
        count_if(delay > micros(WEEK)).alias("older"),
        call_function("div", max_delay, lit(micros(SECOND))).alias("max_delay_seconds"),
    )


def wrong_clocks(hits: DataFrame, max_delay: timedelta = 90 * DAY) -> DataFrame:
    """Find visits with device clock skew, reported in whole hours as ``offset_hours``.

    Skew is estimated from the visit's hit with the lowest load delay. A clock is ``ahead`` if that
    hit was loaded at least an hour before its event time, and ``behind`` if it was loaded at least
    ``max_delay`` after.
    """
    clock_skew = col("offset_hours")
    return (
        hits.filter(has_visit_and_time())
        .groupBy(*VISIT_KEY)
        .agg(
            count("*").alias("hits"),
            F.max(intervals_between("loaded_at", "hit_time", HOUR)).alias(
                "offset_hours"
            ),
        )
        .filter((clock_skew > 0) | (clock_skew <= -(max_delay // HOUR)))
        .withColumn("verdict", when(clock_skew > 0, "ahead").otherwise("behind"))
    )


def page_shortfalls(hits: DataFrame) -> DataFrame:
    """Count visits per day with fewer or more stored page views than the tracker reported.

    This detects hits that never reached the topic, which topic reconciliation cannot do.
    """
    expected = col("reported")
    actual = col("found")
    visits = (
        hits.filter(has_visit_and_time())
        .groupBy(*VISIT_KEY)
        .agg(
            utc_date(F.min("hit_time")).alias("start_day"),
            F.max("pageviews").alias("reported"),
            count_distinct(when(is_page_view(), col("hit_time"))).alias("found"),
        )
        .filter(present("reported"))
    )
    return visits.groupBy("start_day").agg(
        count("*").alias("visits"),
        count_if(actual < expected).alias("short_visits"),
        F.sum(greatest(expected - actual, lit(0))).alias("missing_pages"),
        count_if(actual > expected).alias("overfull_visits"),
    )


def field_profile(hits: DataFrame) -> DataFrame:
    """Compute null, blank and placeholder counts, exact cardinality and skew per hit field.

    All fields are counted in one scan and one shuffle, which carries only distinct values.
    """
    exprs = [expr for entry in enumerate(HIT_FIELDS) for expr in _encode_field(*entry)]
    value_columns = ["text", "whole", "fraction"]
    value_counts = (
        hits.select(
            stack(lit(len(HIT_FIELDS)), *exprs).alias("field_no", *value_columns)
        )
        .groupBy("field_no", *value_columns)
        .agg(count("*").alias("rows"))
    )
    is_null = isnull("text") & isnull("whole") & isnull("fraction")
    counts = value_counts.groupBy("field_no").agg(
        F.sum(when(is_null, col("rows"))).alias("null_rows"),
        F.sum(when(col("text") == "", col("rows"))).alias("blank_rows"),
        F.sum(when(col("text") == PLACEHOLDER, col("rows"))).alias("placeholder_rows"),
        count_if(~is_null).alias("distinct_values"),
        F.max(when(~is_null, col("rows"))).alias("top_value_rows"),
    )
    fields = hits.sparkSession.tvf.posexplode(lit(list(HIT_COLUMNS)))
    field_stats = fields.toDF("field_no", "field_name").join(counts, "field_no", "left")
    return field_stats.drop("field_no").fillna(0)


def _encode_field(field_index: int, field: HitField) -> list[Column]:
    """Encode a field losslessly as ``[index, string, long, double]``, with unused columns null."""
    str_col, long_col, double_col = (
        lit(None).cast(name) for name in ("string", "long", "double")
    )
    match field.type:
        case StringType():
            str_col = col(field.name)
        case DoubleType():
            double_col = col(field.name)
        case TimestampType():
            long_col = unix_micros(field.name)
        case DateType():
            long_col = unix_date(field.name).cast("long")
        case _:
            long_col = col(field.name).cast("long")
    return [lit(field_index), str_col, long_col, double_col]


@query(sql="load_delays")
def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile daily ingestion latency to choose the allowed lateness for streaming jobs."""
    return load_delays(Dataset(spark, data_dir).hits())


@query(sql="wrong_clocks")
def device_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits with device clock skew, whose hits are dropped by jobs with a lateness limit."""
    return wrong_clocks(Dataset(spark, data_dir).hits())


@query(sql="page_shortfalls")
def visit_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each visit's stored page views with the tracker's total to detect missing hits."""
    return page_shortfalls(Dataset(spark, data_dir).hits())


@query(sql="field_profile")
def profile_hit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and skew for every field of the stored hits."""
    return field_profile(Dataset(spark, data_dir).hits(spread=True))
