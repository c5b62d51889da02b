"""Late-data filtering and watermarking to keep streaming state bounded."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from shoptrail.functions.times import (
    DAY,
    SECOND,
    format_duration,
    micros,
    micros_between,
)

LATENESS_LIMIT = DAY


def is_on_time(lateness: timedelta = LATENESS_LIMIT) -> Column:
    """Check that a hit's load delay is between zero and ``lateness``. The result is never null."""
    delay_micros = micros_between("hit_time", "loaded_at")
    return coalesce(delay_micros.between(0, micros(lateness)), lit(False))


def on_time_hits(hits: DataFrame, lateness: timedelta = LATENESS_LIMIT) -> DataFrame:
    """Filter a load-ordered stream to on-time hits and set a watermark that drops none of them.

    Lateness is measured against each row's own load time, so it is independent of batch
    boundaries. Future timestamps from device clock skew are filtered out before they can advance
    the watermark. The watermark delay has one extra second because Spark drops rows that fall
    exactly on the watermark.
    """
    return hits.filter(is_on_time(lateness)).withWatermark(
        "hit_time", format_duration(lateness + SECOND)
    )
