"""Product recommendations based on the categories each visitor browses."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import max_by_weight, is_page_view, present
from shoptrail.operators.joins import broadcast_if_small, look_up
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.operators.sequences import with_running_totals
from shoptrail.plans.models.propensity import PREDICTION_CUTOFF
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize

_VISITOR_COLUMN = "full_visitor_id"
_TIE_BLOCKS = 64
_POSITIONS_PER_ROW = 4096


def recommendations(
    hits: DataFrame,
    cutoff: datetime = PREDICTION_CUTOFF,
    top_k: int = 5,
    global_weight: float = 2.0,
) -> DataFrame:
    """Recommend the ``top_k`` unseen SKUs for each visitor, based on views before ``cutoff``.

    Uses a mixture model: a visitor picks a product group, then a SKU in proportion to its viewer
    count. Each category is a group, weighted by the number of its SKUs the visitor has viewed. A
    global group contains all SKUs and has a weight equivalent to ``global_weight`` viewed SKUs.

    Visitors are not scored against the full catalog. If a visitor has viewed ``n`` SKUs in a group,
    its best unseen SKUs are among the top ``n + top_k``. The candidate set therefore grows only
    with views, and no SKU outside it can score higher.
    """
    views = hits.filter(
        is_page_view()
        & present(_VISITOR_COLUMN, "product_sku")
        & (col("hit_time") < cutoff)
    )
    interactions = materialize(views.select(_VISITOR_COLUMN, "product_sku").distinct())
    ranked_skus = broadcast_if_small(_rank_skus_by_group(views, interactions))

    # A null ``shelf`` is the global group. A SKU found only there has no category score.
    category_score = when(present("shelf"), col("seen") * col("shelf_share")).otherwise(
        0.0
    )
    score = category_score + global_weight * col("crowd_share")
    affinities = (
        look_up(
            interactions, ranked_skus.select("product_sku", "shelf"), ["product_sku"]
        )
        .groupBy(_VISITOR_COLUMN, "shelf")
        .agg(F.count("*").alias("seen"))
    )
    candidate_positions = _explode_positions(affinities, col("seen") + top_k)
    scores = (
        look_up(candidate_positions, ranked_skus, ["shelf", "position"])
        .select(_VISITOR_COLUMN, "product_sku", score.alias("score"))
        .unionByName(
            interactions.withColumn("is_seen", lit(True)), allowMissingColumns=True
        )
        .groupBy(_VISITOR_COLUMN, "product_sku")
        .agg(F.max("score").alias("score"), F.max("is_seen").alias("is_seen"))
        .filter(isnull("is_seen"))
    )
    top_skus = top_n_per_key(scores, "score", "product_sku", top_k, [_VISITOR_COLUMN])
    return top_skus.select(_VISITOR_COLUMN, "place", "product_sku", "score")


def _rank_skus_by_group(views: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each SKU's zero-based rank and viewer share, within its category and globally."""
    categories = (
        views.groupBy("product_sku", "product_category")
        .agg(F.count("*").alias("rows"))
        .groupBy("product_sku")
        .agg(max_by_weight("product_category", "rows").alias("category"))
    )
    sku_groups = array_distinct(array("category", lit(None)))
    viewer_counts = (
        interactions.groupBy("product_sku")
        .agg(F.count("*").alias("viewers"))
        .join(categories, "product_sku")
        .select("product_sku", "viewers", explode(sku_groups).alias("shelf"))
    )
    # Most SKUs tie at one or two viewers, so salt ties across several blocks to avoid skew.
    block = struct(-col("viewers"), pmod(xxhash64("product_sku"), lit(_TIE_BLOCKS)))
    sum_exprs = {"skus": lit(1), "viewers": col("viewers")}
    return with_running_totals(
        viewer_counts, ["shelf"], block, ["product_sku"], sum_exprs
    ).select(
        "shelf",
        col("skus_before").alias("position"),
        "product_sku",
        (col("viewers") / col("viewers_total")).alias("shelf_share"),
        (col("viewers") / interactions.agg(F.count("*")).scalar()).alias("crowd_share"),
    )


def _explode_positions(df: DataFrame, count: Column) -> DataFrame:
    """Repeat each row for every ``position`` below ``count``, in chunks to avoid large arrays."""
    chunk_starts = sequence(lit(0), count - 1, lit(_POSITIONS_PER_ROW))
    positions = sequence("start", least(col("start") + _POSITIONS_PER_ROW, count) - 1)
    return df.withColumn("start", explode(chunk_starts)).withColumn(
        "position", explode(positions)
    )


@query()
def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products to each visitor based on their view history."""
    return recommendations(Dataset(spark, data_dir).hits())
