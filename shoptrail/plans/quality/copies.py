"""Profile duplicate hits to choose a dedup key and horizon and to measure their report impact."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from shoptrail.functions.hits import present
from shoptrail.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    WEEK,
    micros,
    micros_between,
)
from shoptrail.operators.cleaning import blanks_to_nulls, drop_empty_hits
from shoptrail.operators.joins import broadcast_if_small, look_up
from shoptrail.plans.maintenance.cleanup import first_versions
from shoptrail.plans.reports import traffic
from shoptrail.plans.reports.audience import fast_clickers
from shoptrail.schema import HIT_COLUMNS, HIT_KEY
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize, session_settings

HORIZONS = (SECOND, MINUTE, HOUR, DAY, WEEK)

# Bot detection groups by visitor and timestamp: millions of keys per task at the usual task size.
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


def retries_by_horizon(
    messages: DataFrame, horizons: Sequence[timedelta] = HORIZONS
) -> DataFrame:
    """Count byte-identical retries within and beyond each horizon from a payload's first send."""
    send_counts = (
        messages.filter(present("msg_value"))
        .groupBy(unhex(sha2("msg_value", 256)).alias("digest"), "msg_time")
        .agg(count("*").alias("copies"))
    )
    duplicates = (
        send_counts.groupBy("digest")
        .agg(F.min("msg_time").alias("first_sent"), F.sum("copies").alias("all_copies"))
        .filter(col("all_copies") > 1)
    )
    delay = micros_between("first_sent", "msg_time")
    retry_count = col("copies") - (delay == 0).cast("int")
    metrics = [
        struct(
            lit(horizon // SECOND).cast("long").alias("horizon_seconds"),
            F.sum(when(delay <= micros(horizon), retry_count)).alias("retries_within"),
            F.sum(when(delay > micros(horizon), retry_count)).alias("retries_later"),
        )
        for horizon in horizons
    ]
    counts = look_up(send_counts, duplicates, ["digest"]).agg(
        array(*metrics).alias("horizons")
    )
    return counts.select(inline("horizons")).fillna(0)


def revised_fields(hits: DataFrame, key_columns: Sequence[str] = HIT_KEY) -> DataFrame:
    """Count the keys with conflicting values in each non-key column.

    Deduplicating by ``key_columns`` discards these differences, so only visit totals should differ.
    Revised keys are detected by fingerprint, so only their rows are shuffled in full.
    """
    value_columns = [name for name in HIT_COLUMNS if name not in key_columns]
    high_diff, low_diff = (
        F.min(column) < F.max(column) for column in FINGERPRINT_COLUMNS
    )
    fingerprints = hits.select(*key_columns, *fingerprint(value_columns))
    key_diffs = fingerprints.groupBy(*key_columns).agg(
        (high_diff | low_diff).alias("differs")
    )
    revised_keys = broadcast_if_small(key_diffs.filter("differs").select(*key_columns))
    conflict_flags = [
        ((F.min(name) < F.max(name)) | count(name).between(1, count("*") - 1)).alias(
            name
        )
        for name in value_columns
    ]
    return (
        look_up(hits, revised_keys, key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(*conflict_flags)
        .agg(*(count_if(name).alias(name) for name in value_columns))
        .unpivot([], value_columns, "field_name", "revised_hits")
    )


def get_clean_hits(hits: DataFrame) -> DataFrame:
    """Remove empty hits, bot traffic, duplicates and later revisions."""
    cleaned = drop_empty_hits(blanks_to_nulls(hits))
    with session_settings(hits.sparkSession, _SMALL_PARTITION_CONF):
        bot_ids = broadcast_if_small(fast_clickers(cleaned).select("full_visitor_id"))
    return first_versions(look_up(cleaned, bot_ids, ["full_visitor_id"], "left_anti"))


@query(sql="retries_by_horizon")
def retry_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile producer retry delays to choose how long the retry filter must retain state."""
    return retries_by_horizon(Dataset(spark, data_dir).messages())


@query(sql="revised_fields")
def hit_revision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field changes between hit versions that deduplicating by hit key discards."""
    return revised_fields(Dataset(spark, data_dir).hits())


@query(sql="dashboard_of_human_hits")
def reports_without_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four headline reports, excluding empty hits, bots, duplicates and revisions."""
    hits = materialize(
        get_clean_hits(Dataset(spark, data_dir).hits()).select(*traffic.INPUT_COLUMNS)
    )
    return traffic.dashboard(
        traffic.traffic_totals(hits),
        traffic.visitors_by_channel(hits),
        traffic.top_products_by_views(hits),
        traffic.top_products_by_viewers(hits),
    )
