"""The four headline reports: totals, channels, and top products by views and by viewers.

Each report has an aggregation step and a presentation step. The streaming reports in
:mod:`shoptrail.streaming.reports` aggregate differently but reuse the presentation functions.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc_nulls_last,
    lit,
    row_number,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import is_page_view
from shoptrail.operators.numbering import with_row_index
from shoptrail.operators.ranking import ranking_order, top_with_ties
from shoptrail.sources.dataset import Dataset

TOP_N = 5
INPUT_COLUMNS = ("full_visitor_id", "channel_grouping", "hit_type", "product_name")


def traffic_totals(hits: DataFrame) -> DataFrame:
    """Return one row with the counts of hits of any type and of distinct non-null visitor IDs."""
    return hits.agg(
        count("*").alias("product_views"),
        count_distinct("full_visitor_id").alias("unique_visitors"),
    )


def visitors_per_channel(hits: DataFrame) -> DataFrame:
    """Count distinct non-null visitor IDs per channel. A visitor counts in every channel used."""
    visitor_count = count_distinct("full_visitor_id").alias("unique_visitors")
    return hits.groupBy("channel_grouping").agg(visitor_count)


def views_per_product(hits: DataFrame) -> DataFrame:
    """Count page views per product name, including repeats. Null names form their own group."""
    view_count = count("*").alias("product_views")
    return hits.filter(is_page_view()).groupBy("product_name").agg(view_count)


def viewer_product_pairs(hits: DataFrame) -> DataFrame:
    """Return the distinct (visitor, product) pairs from page views."""
    return (
        hits.filter(is_page_view()).select("full_visitor_id", "product_name").distinct()
    )


def viewers_per_product(hits: DataFrame) -> DataFrame:
    """Count distinct viewers per product name, treating all anonymous views as one viewer."""
    viewer_count = count("*").alias("unique_view_count")
    return viewer_product_pairs(hits).groupBy("product_name").agg(viewer_count)


def by_channel_descending(channels: DataFrame) -> DataFrame:
    """Sort rows by channel name in descending order, with nulls last."""
    return channels.orderBy(desc_nulls_last("channel_grouping"))


def select_top_by_views(products: DataFrame, size: int = TOP_N) -> DataFrame:
    """Return the top ``size`` products by views. Ties can produce more than ``size`` rows."""
    ranked = top_with_ties(products, "product_views", size)
    return ranked.select("product_views", "product_name", "rank").orderBy(
        "rank", "product_name"
    )


def select_top_by_viewers(products: DataFrame, size: int = TOP_N) -> DataFrame:
    """Return the top ``size`` products by viewers, breaking ties by ascending name."""
    return products.orderBy(*ranking_order("unique_view_count", "product_name")).limit(
        size
    )


def visitors_by_channel(hits: DataFrame) -> DataFrame:
    """Build the report of distinct visitors per channel, sorted by descending channel name."""
    return by_channel_descending(visitors_per_channel(hits))


def top_products_by_views(hits: DataFrame, size: int = TOP_N) -> DataFrame:
    """Build the report of top products by page views."""
    return select_top_by_views(views_per_product(hits), size)


def top_products_by_viewers(hits: DataFrame, size: int = TOP_N) -> DataFrame:
    """Build the report of top products by distinct viewers."""
    return select_top_by_viewers(viewers_per_product(hits), size)


def dashboard(
    totals: DataFrame, channels: DataFrame, top_views: DataFrame, top_viewers: DataFrame
) -> DataFrame:
    """Union the four reports into one schema: ``report``, ``item``, ``amount`` and ``place``."""
    channels = with_row_index(channels, [desc_nulls_last("channel_grouping")], "number")
    channel_position = (col("number") + 1).cast("int")
    viewers_window = Window.orderBy(*ranking_order("unique_view_count", "product_name"))
    viewers_rank = row_number().over(viewers_window)
    total_metrics = totals.unpivot(
        [], ["product_views", "unique_visitors"], "item", "amount"
    )
    sections = {
        "totals": total_metrics.select("item", "amount", lit(None).cast("int")),
        "channels": channels.select(
            "channel_grouping", "unique_visitors", channel_position
        ),
        "top_views": top_views.select("product_name", "product_views", "rank"),
        "top_viewers": top_viewers.select(
            "product_name", "unique_view_count", viewers_rank
        ),
    }
    reports = [df.select(lit(name), "*") for name, df in sections.items()]
    return reduce(lambda acc, df: acc.union(df), reports).toDF(
        "report", "item", "amount", "place"
    )


@query(sql="traffic_totals")
def report_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total views and exact unique visitors over the stored history."""
    return traffic_totals(Dataset(spark, data_dir).hits())


@query(sql="visitors_per_channel")
def report_visitors_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact unique visitors per marketing channel over the stored history."""
    return visitors_by_channel(Dataset(spark, data_dir).hits())


@query(sql="top_products_by_views")
def report_top_products_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five products by page views over the stored history, including ties."""
    return top_products_by_views(Dataset(spark, data_dir).hits())


@query(sql="top_products_by_viewers")
def report_top_products_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five products by unique viewers over the stored history."""
    return top_products_by_viewers(Dataset(spark, data_dir).hits())
