"""Frequent itemset mining."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_append, col, count

from shoptrail.operators.cooccurrence import find_recurring_pairs
from shoptrail.operators.joins import broadcast_if_small, look_up
from shoptrail.workspace import IterationState, materialize


def find_frequent_itemsets(memberships: DataFrame, min_groups: int) -> DataFrame:
    """Find sorted sets of two or more ``items`` whose support (``groups``) is >= ``min_groups``.

    Itemsets grow by one item per pass, using frequent pairs only. Candidates are checked with a
    semi join, so groups are never collected and their subsets never enumerated. FP-growth would
    hold each group in memory as one tree path, and a very large group overflows its stack.
    """
    if min_groups < 2:
        raise ValueError("a frequent set must be in at least two groups")
    frequent_items = (
        memberships.groupBy("item").count().filter(col("count") >= min_groups)
    )
    memberships = materialize(
        look_up(memberships, frequent_items, ["item"], "left_semi")
    )
    is_frequent = (col("item") < col("other")) & (col("shared") >= min_groups)
    pairs = materialize(find_recurring_pairs(memberships).filter(is_frequent))
    next_items = broadcast_if_small(pairs)

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        candidates = look_up(occurrences, next_items, ["item"]).select(
            "group",
            array_append("items", col("other")).alias("items"),
            col("other").alias("item"),
        )
        return look_up(candidates, memberships, ["group", "item"], "left_semi")

    itemsets = pairs.select(
        array("item", "other").alias("items"), col("shared").alias("groups")
    )
    occurrences = extend_itemsets(memberships.withColumn("items", array("item")))
    checkpoints = IterationState(memberships.sparkSession)
    while True:
        occurrences = checkpoints.store(extend_itemsets(occurrences))
        support_counts = occurrences.groupBy("items").agg(count("*").alias("groups"))
        frequent = materialize(support_counts.filter(col("groups") >= min_groups))
        if frequent.isEmpty():
            return itemsets
        itemsets = itemsets.union(frequent)
        occurrences = look_up(occurrences, frequent, ["items"], "left_semi")
