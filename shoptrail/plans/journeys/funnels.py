"""Conversion funnels: product detail to purchase, and search to purchase."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from shoptrail.catalog import query
from shoptrail.functions.hits import (
    any_row,
    has_visit_and_time,
    is_action,
    present,
    action_time,
    visit_channel,
)
from shoptrail.functions.text import normalize_text
from shoptrail.operators.joins import look_up
from shoptrail.schema import VISIT_KEY, Action
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize


def purchase_funnel(hits: DataFrame) -> DataFrame:
    """Count visits per channel that reach product detail, cart, checkout and purchase in order.

    Stages are matched from both ends of the funnel to avoid collecting or sorting a visit's hits.
    A visit converts if its first add-to-cart after a product detail view is no later than its last
    checkout before a purchase.
    """
    valid_hits = hits.filter(has_visit_and_time())
    visits = materialize(
        valid_hits.groupBy(*VISIT_KEY).agg(
            visit_channel(),
            F.min(action_time(Action.PRODUCT_DETAIL)).alias("first_detail"),
            F.max(action_time(Action.PURCHASE)).alias("last_purchase"),
        )
    )
    middle_stages = valid_hits.filter(
        is_action(Action.ADD_TO_CART, Action.CHECKOUT)
    ).select(
        *VISIT_KEY,
        action_time(Action.ADD_TO_CART).alias("cart"),
        action_time(Action.CHECKOUT).alias("checkout"),
    )
    first_cart = F.min(when(col("cart") >= col("first_detail"), col("cart")))
    last_converted_checkout = F.max(
        when(col("checkout") <= col("last_purchase"), col("checkout"))
    )
    progress_flags = (
        look_up(
            middle_stages.distinct(), visits.filter(present("first_detail")), VISIT_KEY
        )
        .groupBy(*VISIT_KEY, "channel_grouping")
        .agg(
            first_cart.isNotNull().alias("carted"),
            (first_cart <= F.max("checkout")).alias("checked_out"),
            (first_cart <= last_converted_checkout).alias("purchased"),
        )
    )
    entry_flags = visits.select(
        "channel_grouping",
        lit(True).alias("visits"),
        present("first_detail").alias("viewed"),
    )
    stages = ["visits", "viewed", "carted", "checked_out", "purchased"]
    return (
        entry_flags.unionByName(progress_flags, allowMissingColumns=True)
        .groupBy("channel_grouping")
        .agg(*(count_if(stage).alias(stage) for stage in stages))
        .withColumn("conversion", col("purchased") / col("visits"))
    )


def checkout_steps(hits: DataFrame) -> DataFrame:
    """Count visits, converted visits and drop-offs for each checkout step.

    A visit without a purchase counts as a drop-off at the highest step it reached.
    """
    step = when(is_action(Action.CHECKOUT), col("action_step")).alias("action_step")
    stages = (
        hits.filter(has_visit_and_time() & is_action(Action.CHECKOUT, Action.PURCHASE))
        .select(*VISIT_KEY, "action_type", step)
        .distinct()
    )
    outcomes = stages.groupBy(*VISIT_KEY).agg(
        F.max("action_step").alias("last_step"),
        any_row(is_action(Action.PURCHASE)).alias("bought"),
    )
    is_dropoff = (col("action_step") == col("last_step")) & ~col("bought")
    return (
        look_up(stages.filter(present("action_step")), outcomes, VISIT_KEY)
        .groupBy("action_step")
        .agg(
            count("*").alias("visits"),
            count_if("bought").alias("buying_visits"),
            count_if(is_dropoff).alias("lost_visits"),
        )
        .withColumn("loss_rate", col("lost_visits") / col("visits"))
    )


def keyword_outcomes(hits: DataFrame) -> DataFrame:
    """Count searches, visits and visits with a subsequent purchase per normalized keyword."""
    valid_hits = hits.filter(has_visit_and_time())
    searches = (
        valid_hits.filter(present("search_keyword"))
        .groupBy(normalize_text("search_keyword").alias("keyword"), *VISIT_KEY)
        .agg(
            count_distinct("hit_time").alias("searches"),
            F.min("hit_time").alias("first_search"),
        )
        .filter(present("keyword"))
    )
    purchases = (
        valid_hits.filter(is_action(Action.PURCHASE))
        .groupBy(*VISIT_KEY)
        .agg(F.max("hit_time").alias("last_purchase"))
    )
    return (
        look_up(searches, purchases, VISIT_KEY, "left")
        .groupBy("keyword")
        .agg(
            F.sum("searches").alias("searches"),
            count("*").alias("visits"),
            count_if(col("last_purchase") >= col("first_search")).alias(
                "buying_visits"
            ),
        )
        .withColumn("conversion", col("buying_visits") / col("visits"))
    )


@query(sql="purchase_funnel")
def purchase_funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product detail, cart, checkout and purchase funnel for each channel."""
    return purchase_funnel(Dataset(spark, data_dir).hits())


@query(sql="checkout_steps")
def checkout_step_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drop-off per checkout step to identify the checkout pages that need improvement."""
    return checkout_steps(Dataset(spark, data_dir).hits())


@query(sql="keyword_outcomes")
def search_keyword_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search volume and conversion rate for each search keyword."""
    return keyword_outcomes(Dataset(spark, data_dir).hits())
