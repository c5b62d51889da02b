"""Classify new and uncategorized products into departments using product name tokens."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import max_by_weight, present
from shoptrail.functions.text import category_levels
from shoptrail.operators.joins import look_up
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize

TRAINING_CUTOFF = datetime(2025, 3, 1, tzinfo=UTC)


def predict_departments(
    hits: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a department for each SKU that has none or was first seen at or after ``cutoff``.

    The remaining SKUs form the training set. Each word in a name votes for the departments it
    occurs in, weighted by the cube of each department's share of the SKUs containing that word.
    Specific words like "mug" therefore dominate, while brands and adjectives common to many
    departments carry little weight. Names with no known words fall back to the largest department.
    """
    products = materialize(_summarize_products(hits))
    is_training = present("known_department") & (col("first_seen") < cutoff)
    training_set = products.filter(is_training)
    inference_set = products.filter(~is_training)

    predictions = (
        look_up(
            _tokenize_product_names(inference_set.select("product_name").distinct()),
            _compute_word_votes(training_set),
            ["word"],
        )
        .groupBy("product_name", "known_department")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("product_name")
        .agg(max_by_weight("known_department", "votes").alias("voted"))
    )
    department_counts = training_set.groupBy("known_department").count()
    largest_department = department_counts.agg(
        max_by_weight("known_department", "count")
    )
    return look_up(inference_set, predictions, ["product_name"], "left").select(
        "product_sku",
        "product_name",
        "known_department",
        coalesce("voted", largest_department.scalar()).alias("predicted_department"),
    )


def _summarize_products(hits: DataFrame) -> DataFrame:
    """Return each SKU's most frequent name and department, and the time of its first hit."""
    department = get(category_levels("product_category"), 0).alias("known_department")
    variants = materialize(
        hits.filter(present("product_sku", "product_name", "hit_time"))
        .groupBy("product_sku", "product_name", "product_category")
        .agg(
            count("*").alias("rows"), F.min("hit_time").alias("first_seen"), department
        )
    )
    products = variants.groupBy("product_sku").agg(
        F.min("first_seen").alias("first_seen")
    )
    for column in ("product_name", "known_department"):
        value_counts = variants.groupBy("product_sku", column).agg(
            F.sum("rows").alias("rows")
        )
        most_frequent = value_counts.groupBy("product_sku").agg(
            max_by_weight(column, "rows").alias(column)
        )
        products = products.join(most_frequent, "product_sku")
    return products


def _tokenize_product_names(products: DataFrame) -> DataFrame:
    words = regexp_extract_all(lower("product_name"), lit(r"[\p{L}\p{M}]{2,}"), 0)
    return products.withColumn("word", explode(array_distinct(words)))


def _compute_word_votes(training_set: DataFrame) -> DataFrame:
    word_counts = (
        _tokenize_product_names(training_set)
        .groupBy("word", "known_department")
        .agg(count("*").alias("skus"))
    )
    word_totals = word_counts.groupBy("word").agg(F.sum("skus").alias("all_skus"))
    # Adding 1 to the denominator down-weights rare words. Decimals keep the sums exact, so
    # tie-breaking is deterministic across runs.
    vote = F.pow(col("skus") / (col("all_skus") + 1), 3).cast("decimal(13, 12)")
    return look_up(word_counts, word_totals, ["word"]).select(
        "word", "known_department", vote.alias("vote")
    )


@query()
def predict_product_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the department of new and uncategorized products from their names."""
    return predict_departments(Dataset(spark, data_dir).hits())
