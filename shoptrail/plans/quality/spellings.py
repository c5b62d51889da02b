"""Detect misspelt values so that recode rules can be maintained without manual data inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    overlay,
    sequence,
    struct,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import max_by_weight, present
from shoptrail.functions.text import normalize_text
from shoptrail.operators.joins import look_up
from shoptrail.plans.maintenance.cleanup import RECODED_COLUMNS
from shoptrail.schema import PLACEHOLDER
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize

# Shorter names often differ by one character even when both are valid.
_MIN_TYPO_LENGTH = 5


def suggested_recodes(
    hits: DataFrame,
    columns: Sequence[str] = RECODED_COLUMNS,
    min_frequency_ratio: int = 10,
) -> DataFrame:
    """Suggest a ``new_value`` for each likely misspelt ``old_value`` in ``columns``.

    Values that differ only in case and whitespace share a normalized form, whose most frequent
    spelling is treated as canonical (``kind`` is ``format``). A form is a ``typo`` of one with at
    least ``min_frequency_ratio`` times as many rows if the two match after deleting at most one
    character from each.
    """
    value_counts = materialize(
        hits.unpivot([], list(columns), "field_name", "old_value")
        .filter(col("old_value") != PLACEHOLDER)
        .groupBy("field_name", "old_value")
        .agg(count("*").alias("hits"))
        .withColumn("form", normalize_text("old_value"))
    ).filter(present("form"))
    form_counts = value_counts.groupBy("field_name", "form").agg(
        max_by_weight("old_value", "hits").alias("spelling"),
        F.sum("hits").alias("form_hits"),
    )
    is_typo = col("best.form_hits") >= min_frequency_ratio * col("form_hits")
    return (
        look_up(value_counts, _with_best_neighbour(form_counts), ["field_name", "form"])
        .select(
            "field_name",
            "old_value",
            when(is_typo, col("best.spelling"))
            .otherwise(col("spelling"))
            .alias("new_value"),
            when(is_typo, "typo").otherwise("format").alias("kind"),
            "hits",
        )
        .filter(col("old_value") != col("new_value"))
    )


def _with_best_neighbour(form_counts: DataFrame) -> DataFrame:
    """Add ``best``, each normalized form's most frequent fuzzy match, which may be itself.

    Symmetric delete matching avoids pairwise comparison. Similar forms share a blocking key
    (``stem``, the form with at most one character deleted), and only the most frequent form per
    key is considered.
    """
    length = F.length("form")
    positions = sequence(
        when(length >= _MIN_TYPO_LENGTH, 1).otherwise(length + 1), length + 1
    )
    deletion_variants = form_counts.withColumn("gap", explode(positions)).withColumn(
        "stem", overlay("form", lit(""), "gap", 1)
    )
    candidate = struct("spelling", "form_hits")
    best_candidates = deletion_variants.groupBy("field_name", "stem").agg(
        max_by_weight(candidate, "form_hits").alias("best")
    )
    return (
        look_up(deletion_variants, best_candidates, ["field_name", "stem"])
        .groupBy(*form_counts.columns)
        .agg(max_by_weight("best", "best.form_hits").alias("best"))
    )


def with_rule_flag(suggestions: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``has_rule``, indicating whether a recode rule already exists for the value."""
    join_keys = ["field_name", "old_value"]
    existing_rules = rules.select(*join_keys, lit(True).alias("has_rule")).distinct()
    return look_up(suggestions, existing_rules, join_keys, "left").fillna(
        False, ["has_rule"]
    )


@query(sql="suggested_recodes")
def suggest_value_recodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose recode rules for misspelt countries, cities and channels, and show which are new."""
    dataset = Dataset(spark, data_dir)
    return with_rule_flag(suggested_recodes(dataset.hits()), dataset.recode_rules())
