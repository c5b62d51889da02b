"""Approximate visitor counts, heavy hitters and quantiles using mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_estimate,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import is_page_view, present
from shoptrail.functions.sketches import (
    union_distinct_estimate,
    viewer_sketch,
    visitor_sketch,
)
from shoptrail.functions.times import week_start
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.schema import VISIT_KEY
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.workspace import new_work_folder

HEAVY_HITTER_COLUMNS = ("full_visitor_id", "product_sku", "search_keyword")

# The relative rank error of an estimated quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Pre-merge per-task frequent-items sketches in this many batches to avoid a single-task bottleneck.
_MERGE_BATCHES = 1024


def build_daily_sketches(hits: DataFrame) -> DataFrame:
    """Return the hit count and a distinct-visitor sketch per visit date and channel."""
    return (
        hits.filter(present("visit_date", "full_visitor_id"))
        .groupBy("visit_date", "channel_grouping")
        .agg(count("*").alias("hits"), visitor_sketch().alias("visitors"))
    )


def estimate_visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`build_daily_sketches` to hits and estimated visitors per day, week and month."""
    periods = map_from_arrays(
        lit(["day", "week", "month"]),
        array("visit_date", week_start("visit_date"), trunc("visit_date", "month")),
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "channel_grouping")
        .agg(
            F.sum("hits").alias("hits"),
            union_distinct_estimate("visitors").alias("approx_visitors"),
        )
    )


def estimate_top_products(hits: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` products by estimated viewers, shuffling one sketch per product and task."""
    products = (
        hits.filter(is_page_view())
        .groupBy("product_name")
        .agg(hll_sketch_estimate(viewer_sketch()).alias("approx_viewers"))
    )
    top_products = top_n_per_key(products, "approx_viewers", "product_name", top_n)
    return top_products.select("place", "product_name", "approx_viewers")


def find_heavy_hitters(
    hits: DataFrame,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_share: float = 0.005,
) -> DataFrame:
    """Return all values in at least ``min_share`` of a column's non-null rows, none below half that.

    A frequent-items sketch with ``k`` counters has a count error below ``3.5 / k`` of the rows. It
    is sized to keep the error within ``min_share / 8``, with the cutoff midway between the bounds.
    """
    num_counters = math.ceil(8 * 3.5 / min_share)
    num_candidates = math.ceil(2 / min_share)
    sketch = call_function("approx_top_k_accumulate", "field_value", lit(num_counters))
    merged_sketch = call_function("approx_top_k_combine", "sketch", lit(num_counters))
    top_values = call_function(
        "approx_top_k_estimate", merged_sketch, lit(num_candidates)
    )
    return (
        hits.unpivot([], list(columns), "field_name", "field_value")
        .filter(present("field_value"))
        .withColumn("batch", spark_partition_id() % _MERGE_BATCHES)
        .groupBy("field_name", "batch")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy("field_name")
        .agg(F.sum("rows").alias("rows"), top_values.alias("top"))
        .select("field_name", "rows", inline("top").alias("field_value", "approx_rows"))
        .filter(col("approx_rows") >= 0.75 * min_share * col("rows"))
        .drop("rows")
    )


def estimate_duration_quantiles(
    hits: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return the timed visit count and approximate duration percentiles in minutes per country."""
    visits = (
        hits.filter(present(*VISIT_KEY, "time_on_site"))
        .groupBy("country", *VISIT_KEY)
        .agg((F.max("time_on_site") / 60).alias("minutes"))
    )
    quantiles = [pct / 100 for pct in percentiles]
    estimates = percentile_approx("minutes", quantiles, _QUANTILE_ACCURACY)
    return visits.groupBy("country").agg(
        count("*").alias("visits"),
        *(
            estimates[index].alias(f"p{pct}_minutes")
            for index, pct in enumerate(percentiles)
        ),
    )


@query()
def approx_visitors_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily visitor sketches and roll them up to daily, weekly and monthly estimates."""
    table = SnapshotTable(spark, new_work_folder(spark, "visitor-sketches"))
    table.replace(build_daily_sketches(Dataset(spark, data_dir).hits()))
    return estimate_visitors_by_period(table.read())


@query()
def approx_top_products_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top five products by viewers without storing every visitor-product pair."""
    return estimate_top_products(Dataset(spark, data_dir).hits())


@query()
def approx_heavy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the visitors, products and search keywords that dominate traffic, in bounded memory."""
    return find_heavy_hitters(Dataset(spark, data_dir).hits())


@query()
def approx_minutes_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of minutes on site per country."""
    return estimate_duration_quantiles(Dataset(spark, data_dir).hits())
