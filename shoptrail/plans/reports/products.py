"""Product popularity reports across the catalogue, by category and by country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, posexplode

from shoptrail.catalog import query
from shoptrail.functions.hits import is_page_view, present, viewer_id
from shoptrail.functions.text import category_ancestry
from shoptrail.operators.ranking import rank_of, top_with_ties, with_rank_stats
from shoptrail.sources.dataset import Dataset


def product_ranks(hits: DataFrame) -> DataFrame:
    """Count views and distinct viewers per product, and rank products by each metric.

    ``cumulative_share`` is the share of all views that go to products viewed at least as often.
    Ranks are derived from a histogram of the counts to avoid a single-partition catalogue sort.
    """
    product_counts = (
        hits.filter(is_page_view())
        .groupBy("product_name")
        .agg(
            count("*").alias("product_views"),
            count_distinct(viewer_id()).alias("unique_view_count"),
        )
    )
    stats = col("product_views_standing")
    return with_rank_stats(
        product_counts, ["product_views", "unique_view_count"]
    ).select(
        *product_counts.columns,
        rank_of("product_views").alias("views_rank"),
        rank_of("unique_view_count").alias("viewers_rank"),
        ((stats["sum_total"] - stats["sum_below"]) / stats["sum_total"]).alias(
            "cumulative_share"
        ),
    )


def category_rollup(hits: DataFrame) -> DataFrame:
    """Count page views, distinct visitors and distinct SKUs at every node of the category tree."""
    category_views = hits.filter(is_page_view()).select(
        posexplode(category_ancestry("product_category")).alias(
            "level", "category_path"
        ),
        "full_visitor_id",
        "product_sku",
    )
    return category_views.groupBy(
        "category_path", (col("level") + 1).alias("depth")
    ).agg(
        count("*").alias("product_views"),
        count_distinct("full_visitor_id").alias("unique_visitors"),
        count_distinct("product_sku").alias("products"),
    )


def country_favourites(hits: DataFrame, size: int = 5) -> DataFrame:
    """Return the top ``size`` products by distinct viewers per country, including ties."""
    viewer_counts = (
        hits.filter(is_page_view() & present("product_name"))
        .groupBy("country", "product_name")
        .agg(count_distinct(viewer_id()).alias("unique_view_count"))
    )
    return top_with_ties(viewer_counts, "unique_view_count", size, ["country"])


@query(sql="product_ranks")
def rank_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by views and by viewers, with their cumulative share of views."""
    return product_ranks(Dataset(spark, data_dir).hits())


@query(sql="category_rollup")
def category_tree_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, visitors and products at every level of the category tree."""
    return category_rollup(Dataset(spark, data_dir).hits(spread=True))


@query(sql="country_favourites")
def top_products_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five products by unique viewers per country, including ties."""
    return country_favourites(Dataset(spark, data_dir).hits())
