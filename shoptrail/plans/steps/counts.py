"""Aggregation and ranking steps that make up the four main reports."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.catalog import query
from shoptrail.functions.hits import is_page_view
from shoptrail.operators.ranking import (
    ranking_order,
    rank_of,
    top_with_ties,
    with_rank_stats,
)
from shoptrail.plans.reports import traffic
from shoptrail.sources.dataset import Dataset


@query(sql="report_inputs")
def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the four columns used by the main reports."""
    return Dataset(spark, data_dir).hits().select(*traffic.INPUT_COLUMNS)


@query(sql="page_views")
def filter_page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter hits to the page views counted by the product reports."""
    return Dataset(spark, data_dir).hits().filter(is_page_view())


@query(sql="hit_count")
def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored hits."""
    return traffic.traffic_totals(Dataset(spark, data_dir).hits()).select(
        "product_views"
    )


@query(sql="visitor_count")
def count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of identified visitors."""
    return traffic.traffic_totals(Dataset(spark, data_dir).hits()).select(
        "unique_visitors"
    )


@query(sql="views_per_product")
def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per product."""
    return traffic.views_per_product(Dataset(spark, data_dir).hits())


@query(sql="visitors_per_channel")
def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct identified visitors per channel. The result is unordered."""
    return traffic.visitors_per_channel(Dataset(spark, data_dir).hits())


@query(sql="viewer_product_pairs")
def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (viewer, product) pairs."""
    return traffic.viewer_product_pairs(Dataset(spark, data_dir).hits())


@query(sql="viewers_per_product")
def regroup_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per product, treating its anonymous views as one viewer."""
    return traffic.viewers_per_product(Dataset(spark, data_dir).hits())


@query(sql="views_per_product")
def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort products by views in descending order."""
    return group_count(spark, data_dir).orderBy(
        *ranking_order("product_views", "product_name")
    )


@query(sql="products_ranked_by_views")
def rank_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by views; ties share a rank and leave gaps."""
    products = with_rank_stats(group_count(spark, data_dir), ["product_views"])
    return products.select(
        "product_name", "product_views", rank_of("product_views").alias("rank")
    )


@query(sql="top_viewers_with_ties")
def top_k_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by viewers, including the ties that the report excludes."""
    return top_with_ties(
        regroup_count(spark, data_dir), "unique_view_count", traffic.TOP_N
    )


@query(sql="top_views_without_ties")
def top_k_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the top five products by views, excluding the ties that the report keeps."""
    return sort_desc(spark, data_dir).limit(traffic.TOP_N)
