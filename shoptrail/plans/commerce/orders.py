"""Order, revenue and buyer reports. Orders are deduplicated by ID, as receipt pages get reloaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnull,
    lit,
    unix_date,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import any_row, is_action, present
from shoptrail.functions.times import utc_date
from shoptrail.operators.joins import look_up
from shoptrail.operators.ranking import with_rank_stats
from shoptrail.schema import Action
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize


def revenue_by_day(hits: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and refunds per day and currency. Refunds use the order date."""
    orders = (
        hits.filter(is_action(Action.PURCHASE) & present("transaction_id", "hit_time"))
        .groupBy("transaction_id")
        .agg(
            utc_date(F.min("hit_time")).alias("order_day"),
            F.min("currency_code").alias("currency_code"),
            F.max("transaction_revenue").alias("revenue"),
        )
    )
    refunds = (
        hits.filter(is_action(Action.REFUND) & present("transaction_id"))
        .groupBy("transaction_id", "product_sku")
        .agg(F.max("product_refund_amount").alias("refund"))
        .groupBy("transaction_id")
        .agg(F.sum("refund").alias("refund"))
    )
    return (
        orders.join(refunds, "transaction_id", "left")
        .fillna(0.0, ["revenue", "refund"])
        .groupBy("order_day", "currency_code")
        .agg(
            count("*").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("refund").alias("refunds"),
            avg("revenue").alias("mean_order_value"),
        )
    )


def unbalanced_orders(hits: DataFrame, min_fee_frequency: float = 0.05) -> DataFrame:
    """Return orders whose total is not the sum of their lines, with the difference in ``surplus``.

    Lines are deduplicated per order and SKU using the maximum amount; null amounts count as 0. The
    tracker does not send shipping fees, so a positive surplus that recurs in at least
    ``min_fee_frequency`` of a currency's orders is treated as a fee, and those orders are excluded.
    """
    order_total = coalesce(F.max("total"), lit(0.0))
    orders = materialize(
        hits.filter(is_action(Action.PURCHASE) & present("transaction_id"))
        .groupBy("transaction_id", "product_sku")
        .agg(
            F.min("currency_code").alias("currency_code"),
            F.max("product_revenue").alias("amount"),
            F.max("transaction_revenue").alias("total"),
        )
        .groupBy("transaction_id")
        .agg(
            F.min("currency_code").alias("currency_code"),
            count("*").alias("lines"),
            count_if(isnull("amount")).alias("unpriced_lines"),
            order_total.alias("order_total"),
            F.round(order_total - coalesce(F.sum("amount"), lit(0.0))).alias("surplus"),
        )
    )
    surplus_counts = orders.groupBy("currency_code", "surplus").agg(
        count("*").alias("orders")
    )
    currency_counts = surplus_counts.groupBy("currency_code").agg(
        F.sum("orders").alias("all_orders")
    )
    is_recurring = col("orders") >= greatest(
        min_fee_frequency * col("all_orders"), lit(2)
    )
    fees = look_up(surplus_counts, currency_counts, ["currency_code"]).filter(
        is_recurring & (col("surplus") > 0)
    )
    mismatched_orders = orders.filter(col("surplus") != 0)
    return look_up(mismatched_orders, fees, ["currency_code", "surplus"], "left_anti")


def conversion_by_product(hits: DataFrame) -> DataFrame:
    """Return visitors at each funnel stage, view-to-purchase rate, orders and units per SKU."""
    product_hits = hits.filter(present("product_sku"))

    def has_action(action: int) -> Column:
        return any_row(is_action(action) & present("full_visitor_id"))

    funnel = (
        product_hits.groupBy("product_sku", "full_visitor_id")
        .agg(
            has_action(Action.PRODUCT_DETAIL).alias("viewed"),
            has_action(Action.ADD_TO_CART).alias("carted"),
            has_action(Action.PURCHASE).alias("bought"),
        )
        .groupBy("product_sku")
        .agg(
            count_if("viewed").alias("viewers"),
            count_if("carted").alias("carters"),
            count_if("bought").alias("buyers"),
            avg(when(col("viewed"), col("bought").cast("int"))).alias("conversion"),
        )
    )
    sales = (
        product_hits.filter(is_action(Action.PURCHASE) & present("transaction_id"))
        .groupBy("product_sku", "transaction_id")
        .agg(F.max("product_quantity").alias("units"))
        .groupBy("product_sku")
        .agg(count("*").alias("orders"), F.sum("units").alias("units"))
    )
    return funnel.join(sales, "product_sku", "left").fillna(0, ["orders", "units"])


def buyer_scores(hits: DataFrame, max_score: int = 5) -> DataFrame:
    """Score recency, frequency and spend (RFM) from 1 to ``max_score`` per buyer and currency.

    Scores are based on the fraction of the currency's buyers who rank strictly lower, so ties get
    the same score. Ranks are computed from histograms because buyers are skewed toward one currency.
    """
    buyer_key = ["full_visitor_id", "currency_code"]
    buyers = (
        hits.filter(
            is_action(Action.PURCHASE)
            & present(*buyer_key, "transaction_id", "hit_time")
        )
        .groupBy(*buyer_key, "transaction_id")
        .agg(
            unix_date(utc_date(F.min("hit_time"))).alias("day"),
            coalesce(floor(F.max("transaction_revenue")), lit(0)).alias("amount"),
        )
        .groupBy(*buyer_key)
        .agg(
            F.max("day").alias("last_day"),
            count("*").alias("orders"),
            F.sum("amount").alias("spend"),
        )
    )

    def score_metric(metric: str) -> Column:
        rank_stats = col(f"{metric}_standing")
        return (1 + floor(max_score * rank_stats["below"] / rank_stats["total"])).cast(
            "int"
        )

    ranked = with_rank_stats(buyers, ["last_day", "orders", "spend"], ["currency_code"])
    return ranked.select(
        *buyer_key,
        (ranked.agg(F.max("last_day")).scalar() - col("last_day")).alias(
            "recency_days"
        ),
        "orders",
        "spend",
        score_metric("last_day").alias("recency_score"),
        score_metric("orders").alias("frequency_score"),
        score_metric("spend").alias("spend_score"),
    )


@query(sql="revenue_by_day")
def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplicated orders, revenue and refunds per day and currency."""
    return revenue_by_day(Dataset(spark, data_dir).hits())


@query(sql="unbalanced_orders")
def order_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines don't sum to their total, a sign of missing or corrupt hits."""
    return unbalanced_orders(Dataset(spark, data_dir).hits())


@query(sql="conversion_by_product")
def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the view-to-purchase conversion rate and units sold for each product."""
    return conversion_by_product(Dataset(spark, data_dir).hits())


@query(sql="buyer_scores")
def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend."""
    return buyer_scores(Dataset(spark, data_dir).hits())
