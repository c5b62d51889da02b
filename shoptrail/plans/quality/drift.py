"""Detect sudden drift in value distributions, such as from a broken tracker release or new bot."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    lit,
    struct,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import max_by_weight
from shoptrail.functions.times import utc_date, week_start
from shoptrail.operators.joins import look_up
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize

MONITORED_COLUMNS = (
    "channel_grouping",
    "country",
    "currency_code",
    "hit_type",
    "page_path_level1",
    "product_category",
)

_FIELD_WEEK_KEY = ("field_name", "load_week")


def weekly_drift(
    hits: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compute week-over-week distribution drift per string column and load week.

    ``drift`` is the total variation distance: the share of rows that would have to change value for
    the distributions to match. ``top_mover`` is the value whose share changed most. Null counts as
    a value, and a week is compared only if the previous week has rows.
    """

    def sum_hits_at_lag(weeks_ago: int) -> Column:
        return F.sum(when(col("weeks_ago") == weeks_ago, col("hits")).otherwise(0))

    weekly_counts = materialize(
        hits.withColumn("load_week", week_start(utc_date("loaded_at")))
        .unpivot("load_week", list(columns), "field_name", "value")
        .groupBy(*_FIELD_WEEK_KEY, "value")
        .agg(count("*").alias("hits"))
        .withColumn("weeks_ago", explode(lit([0, 1])))
        .withColumn("load_week", date_add("load_week", 7 * col("weeks_ago")))
        .groupBy(*_FIELD_WEEK_KEY, "value")
        .agg(sum_hits_at_lag(0).alias("now"), sum_hits_at_lag(1).alias("before"))
    )
    weekly_totals = (
        weekly_counts.groupBy(*_FIELD_WEEK_KEY)
        .agg(F.sum("now").alias("all_now"), F.sum("before").alias("all_before"))
        .filter((col("all_now") > 0) & (col("all_before") > 0))
    )
    share_change = F.abs(
        col("now") / col("all_now") - col("before") / col("all_before")
    )
    return (
        look_up(weekly_counts, weekly_totals, _FIELD_WEEK_KEY)
        .withColumn("change", share_change)
        .groupBy(*_FIELD_WEEK_KEY)
        .agg(
            count_if(col("before") == 0).alias("new_values"),
            count_if(col("now") == 0).alias("lost_values"),
            max_by_weight(struct("value"), "change")["value"].alias("top_mover"),
            (F.sum("change") / 2).alias("drift"),
        )
    )


@query(sql="weekly_drift")
def field_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weekly distribution drift in the monitored fields to detect tracker faults."""
    return weekly_drift(Dataset(spark, data_dir).hits())
