"""Cart abandonment and market basket analysis."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    size,
    try_divide,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import has_visit_and_time, is_action, present, action_time
from shoptrail.functions.times import WEEK, micros, micros_between, time_bucket
from shoptrail.operators.itemsets import find_frequent_itemsets
from shoptrail.operators.joins import look_up
from shoptrail.plans.journeys.visits import get_skus_per_visit
from shoptrail.schema import VISIT_KEY, Action
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize


def abandoned_items(hits: DataFrame, grace_period: timedelta = WEEK) -> DataFrame:
    """Return cart items neither removed during their visit nor purchased within ``grace_period``.

    To avoid joining items to individual purchases, time is bucketed by ``grace_period``. Only the
    last purchase in an item's bucket and the first in the next bucket then need to be checked.
    """
    product_hits = hits.filter(has_visit_and_time() & present("product_sku"))
    added_at = F.max(action_time(Action.ADD_TO_CART))
    removed_at = F.max(action_time(Action.REMOVE_FROM_CART))
    cart_items = (
        product_hits.filter(is_action(Action.ADD_TO_CART, Action.REMOVE_FROM_CART))
        .groupBy(*VISIT_KEY, "product_sku")
        .agg(added_at.alias("last_added_at"), removed_at.alias("removed_at"))
        .filter(isnull("removed_at") | (col("removed_at") < col("last_added_at")))
        .withColumn("slot", time_bucket("last_added_at", grace_period))
    )

    join_keys = ["full_visitor_id", "product_sku", "slot"]
    purchases = (
        product_hits.filter(is_action(Action.PURCHASE))
        .withColumn("slots_back", explode(lit([0, 1])))
        .withColumn("slot", time_bucket("hit_time", grace_period) - col("slots_back"))
        .groupBy(*join_keys)
        .agg(
            F.max(when(col("slots_back") == 0, col("hit_time"))).alias("last_in_slot"),
            F.min(when(col("slots_back") == 1, col("hit_time"))).alias("first_in_next"),
        )
    )
    bought_in_same_bucket = col("last_in_slot") >= col("last_added_at")
    bought_in_next_bucket = micros_between("last_added_at", "first_in_next") <= micros(
        grace_period
    )
    elapsed_micros = micros_between(
        "last_added_at", hits.agg(F.max("loaded_at")).scalar()
    )
    return (
        look_up(cart_items, purchases, join_keys, "left")
        .filter(~coalesce(bought_in_same_bucket | bought_in_next_bucket, lit(False)))
        .select(*VISIT_KEY, "product_sku", "last_added_at")
        .withColumn("still_open", elapsed_micros < micros(grace_period))
    )


def cart_bundles(
    hits: DataFrame, min_support: Fraction = Fraction(1, 1000), min_carts: int = 2
) -> DataFrame:
    """Return itemsets of two or more SKUs that meet both ``min_carts`` and ``min_support``."""
    cart_items = materialize(get_skus_per_visit(hits, Action.ADD_TO_CART))
    total_carts = cart_items.select("group").distinct().count()
    return find_frequent_itemsets(
        cart_items, max(min_carts, math.ceil(total_carts * min_support))
    ).select(
        array_join("items", "|").alias("skus"),
        size("items").alias("set_size"),
        col("groups").alias("carts"),
        try_divide("groups", lit(total_carts)).alias("support"),
    )


@query(sql="abandoned_items")
def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products added to a cart and neither removed nor purchased within a week."""
    return abandoned_items(Dataset(spark, data_dir).hits())


@query(sql="cart_bundles")
def frequent_cart_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products frequently added to the same cart, as candidates for bundles."""
    return cart_bundles(Dataset(spark, data_dir).hits())
