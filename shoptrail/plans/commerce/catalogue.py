"""Product catalogue reports derived from hits: price history, renames and related products."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    sqrt,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import max_by_weight, is_action, is_page_view, present
from shoptrail.functions.times import utc_date
from shoptrail.operators.cooccurrence import find_recurring_pairs
from shoptrail.operators.graphs import connected_components, page_rank
from shoptrail.operators.joins import broadcast_if_small, look_up
from shoptrail.plans.journeys.visits import count_visit_transitions, get_skus_per_visit
from shoptrail.schema import PLACEHOLDER, Action
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize, session_settings

# Integer pairs compress so well that a normal-sized partition would hold many millions of rows.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def price_periods(hits: DataFrame) -> DataFrame:
    """Return price validity periods per SKU and currency, using each day's most frequent price."""
    price_key = ["product_sku", "currency_code"]
    daily_prices = (
        hits.filter(present(*price_key, "hit_time") & (col("product_price") > 0))
        .groupBy(*price_key, utc_date("hit_time").alias("day"), "product_price")
        .agg(count("*").alias("rows"))
        .groupBy(*price_key, "day")
        .agg(max_by_weight("product_price", "rows").alias("product_price"))
    )
    day_window = Window.partitionBy(*price_key).orderBy("day")
    period_starts = daily_prices.withColumns(
        {
            "day_no": row_number().over(day_window),
            "all_days": count("*").over(Window.partitionBy(*price_key)),
            "old_price": lag("product_price").over(day_window),
        }
    ).filter(~col("old_price").eqNullSafe(col("product_price")))
    next_day_no = coalesce(lead("day_no").over(day_window), col("all_days") + 1)
    return period_starts.select(
        *price_key,
        col("day").alias("valid_from"),
        lead("day").over(day_window).alias("valid_to"),
        "product_price",
        (next_day_no - col("day_no")).alias("days_seen"),
    )


def viewed_together(hits: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` most co-viewed SKUs per SKU, requiring at least two shared visits."""
    views = materialize(get_skus_per_visit(hits, Action.PRODUCT_DETAIL))
    views = views.withColumnRenamed("item", "product_sku")
    visit_counts = views.groupBy("product_sku").agg(count("*").alias("item_visits"))
    # Pairs far outnumber SKUs, so encode SKUs as integer IDs that preserve their sort order.
    indexed_skus = visit_counts.orderBy("product_sku").withColumn(
        "item", monotonically_increasing_id()
    )
    sku_lookup = broadcast_if_small(indexed_skus)
    visit_items = look_up(views, sku_lookup, ["product_sku"]).select("group", "item")
    with session_settings(hits.sparkSession, _SMALL_PARTITION_CONF):
        top_pairs = materialize(find_recurring_pairs(visit_items, best=top_n))
    top_pairs = look_up(top_pairs, sku_lookup, ["item"])
    top_pairs = look_up(
        top_pairs, sku_lookup.toDF("other_sku", "other_visits", "other"), ["other"]
    )
    cosine_denominator = sqrt(col("item_visits").cast("double") * col("other_visits"))
    return top_pairs.select(
        "product_sku",
        "other_sku",
        "place",
        col("shared").alias("shared_visits"),
        (col("shared") / cosine_denominator).alias("similarity"),
    )


def browsing_centrality(hits: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each SKU's PageRank in the graph of transitions between product pages."""
    transitions = materialize(
        count_visit_transitions(
            hits.filter(is_action(Action.PRODUCT_DETAIL)), "product_sku"
        )
    )
    is_sku_change = col("source") != col("target")
    edges = transitions.filter(is_sku_change).withColumnRenamed("moves", "weight")
    nodes = transitions.groupBy(col("target").alias("node")).agg(
        F.sum(when(is_sku_change, col("moves")).otherwise(0)).alias("moves_in")
    )
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    ranked = (
        page_rank(nodes, edges, damping)
        .join(nodes, "node")
        .join(out_weights, "node", "left")
    )
    return ranked.select(
        col("node").alias("product_sku"),
        "moves_in",
        coalesce("moves_out", lit(0)).alias("moves_out"),
        col("rank").alias("importance"),
    )


def sku_families(hits: DataFrame) -> DataFrame:
    """Assign each SKU to a family: the connected component of SKUs linked by shared names."""
    missing_values = ("", PLACEHOLDER)
    sku_names = materialize(
        hits.filter(
            ~col("product_sku").isin(*missing_values)
            & ~col("product_name").isin(*missing_values)
        )
        .groupBy("product_sku", "product_name")
        .agg(count_if(is_page_view()).alias("views"))
    )
    # Link each SKU to the minimum SKU with the same name to avoid generating all pairs.
    min_skus = sku_names.groupBy("product_name").agg(F.min("product_sku").alias("b"))
    edges = look_up(sku_names, min_skus, ["product_name"]).select(
        col("product_sku").alias("a"), "b"
    )
    components = connected_components(edges).withColumnRenamed("node", "product_sku")
    skus = (
        sku_names.groupBy("product_sku")
        .agg(F.sum("views").alias("views"))
        .join(components, "product_sku", "left")
        .withColumn("family_sku", coalesce("root", "product_sku"))
    )
    families = skus.groupBy("family_sku").agg(
        count("*").alias("family_skus"), F.sum("views").alias("family_views")
    )
    return look_up(skus.select("product_sku", "family_sku"), families, ["family_sku"])


@query(sql="price_periods")
def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history as validity periods from the prices observed in hits."""
    return price_periods(Dataset(spark, data_dir).hits())


@query(sql="viewed_together")
def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, find the five products most often viewed in the same visit."""
    return viewed_together(Dataset(spark, data_dir).hits())


@query()
def product_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in visitors' browsing paths."""
    return browsing_centrality(Dataset(spark, data_dir).hits())


@query(sql="sku_families")
def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs linked through shared or changed names, to report renamed products as one."""
    return sku_families(Dataset(spark, data_dir).hits())
