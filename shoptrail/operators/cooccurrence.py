"""Exact co-occurrence counts for items in groups of any size."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.fingerprints import FINGERPRINT_COLUMNS
from shoptrail.operators.joins import (
    broadcast_if_small,
    look_up,
    broadcast_materialized_if_small,
)
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.workspace import materialize

# Groups with more items than this are large. Also the target number of items per chunk row.
CHUNK_ITEMS = 48

# An item is hot if it is in more large groups than this.
MAX_LARGE_GROUPS_PER_ITEM = 32

# An item gets one more salt bucket for each multiple of this that its co-occurrences exceed.
COOCCURRENCES_PER_ITEM = 1_000_000


def find_recurring_pairs(
    memberships: DataFrame,
    chunk_items: int = CHUNK_ITEMS,
    max_large_groups_per_item: int = MAX_LARGE_GROUPS_PER_ITEM,
    cooccurrences_per_item: int = COOCCURRENCES_PER_ITEM,
    best: int | None = None,
) -> DataFrame:
    """Return ``item``/``other`` pairs that share 2 or more groups, with the count in ``shared``.

    ``memberships`` must have distinct ``group``/``item`` rows. Large groups, such as a crawl of the
    catalogue, are never expanded into all item pairs. Instead, items in exactly the same large
    groups form a cluster (``kind``), and those groups are counted once per pair of clusters.

    If ``best`` is set, keep only that many pairs per item, ranked in ``place`` by descending
    ``shared``, with ties broken by the smallest ``other``.
    """
    numbered = materialize(_number_groups(memberships))
    is_large = col("size") > chunk_items
    small = numbered.filter(~is_large)
    large = numbered.filter(is_large)
    pairs = _count_cooccurrences(small, small, chunk_items, cooccurrences_per_item)
    if not large.isEmpty():
        clusters = materialize(_cluster_items_by_membership(large))
        representatives = clusters.filter(col("item") == col("kind")).select(
            "item", (col("groups") > max_large_groups_per_item).alias("is_hot")
        )
        cluster_groups = look_up(
            large.select(col("group_no").alias("group"), "item"),
            representatives,
            ["item"],
        )
        cluster_groups = materialize(_number_groups(cluster_groups))
        group_ids = sort_array(collect_list("group_no")).alias("large")
        group_lists = materialize(
            cluster_groups.filter("NOT is_hot").groupBy("item").agg(group_ids)
        )
        cluster_pairs = materialize(
            _find_pairs_in_overlaps(group_lists, chunk_items)
            .union(
                _find_hot_item_pairs(
                    cluster_groups, representatives, chunk_items, cooccurrences_per_item
                )
            )
            .union(
                clusters.filter(col("item") == col("kind")).select(
                    "item", "kind", "groups"
                )
            )
            .toDF("kind", "other_kind", "in_large")
        )
        pairs = (
            _with_large_group_counts(pairs, clusters, group_lists, cluster_pairs)
            .unionByName(_find_large_group_pairs(clusters, cluster_pairs, best))
            .filter(col("shared") >= 2)
            .groupBy("item", "other")
            .agg(F.max("shared").alias("shared"))
        )
    recurring = pairs.filter(col("shared") >= 2)
    return (
        recurring
        if best is None
        else top_n_per_key(recurring, "shared", "other", best, ["item"])
    )


def _cluster_items_by_membership(memberships: DataFrame) -> DataFrame:
    """Return each ``item``, its ``groups`` count and ``kind``, the min item with the same groups."""
    fingerprints = memberships.groupBy("item").agg(
        count("*").alias("groups"),
        *(
            bit_xor(xxhash64(lit(name), "group_no")).alias(name)
            for name in FINGERPRINT_COLUMNS
        ),
    )
    representatives = fingerprints.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min("item").alias("kind")
    )
    return look_up(fingerprints, representatives, FINGERPRINT_COLUMNS).select(
        "item", "groups", "kind"
    )


def _find_pairs_in_overlaps(group_lists: DataFrame, chunk_items: int) -> DataFrame:
    """Find item pairs that share two or more groups, using pairwise group intersections."""
    memberships = (
        group_lists.withColumn("first", explode("large"))
        .withColumn("second", explode("large"))
        .filter(col("first") < col("second"))
        .select(struct("first", "second").alias("group"), "item")
    )
    overlaps = materialize(_number_groups(memberships))
    # A pair that shares n groups appears in n(n - 1)/2 intersections; solve for n.
    shared_count = ceil(sqrt(2 * count("*"))).alias("shared")
    return _group_cooccurrences(overlaps, overlaps, chunk_items, ["item"]).agg(
        shared_count
    )


def _find_hot_item_pairs(
    memberships: DataFrame,
    items: DataFrame,
    chunk_items: int,
    cooccurrences_per_item: int,
) -> DataFrame:
    """Count hot-item pairs directly, in both directions: their intersections are too numerous."""
    pairs = _count_cooccurrences(
        memberships.filter("is_hot"), memberships, chunk_items, cooccurrences_per_item
    )
    forward = struct("item", "other")
    reverse = struct(col("other").alias("item"), col("item").alias("other"))
    directions = when(col("is_hot"), array(forward)).otherwise(array(forward, reverse))
    flagged_pairs = look_up(pairs, items.withColumnRenamed("item", "other"), ["other"])
    return flagged_pairs.select(inline(directions), "shared")


def _with_large_group_counts(
    pairs: DataFrame,
    clusters: DataFrame,
    group_lists: DataFrame,
    cluster_pairs: DataFrame,
) -> DataFrame:
    """Add large-group counts to ``shared``. Pairs not in ``cluster_pairs`` share at most one."""
    item_groups = look_up(clusters, group_lists.toDF("kind", "large"), ["kind"], "left")
    item_groups = broadcast_if_small(item_groups.select("item", "kind", "large"))
    pairs = look_up(pairs, item_groups, ["item"], "left")
    pairs = look_up(
        pairs, item_groups.toDF("other", "other_kind", "other_large"), ["other"], "left"
    )
    pairs = pairs.withColumn(
        "in_one", arrays_overlap("large", "other_large").cast("int")
    )
    # ``cluster_pairs`` is symmetric, so order the join key and shuffle or broadcast only one half.
    is_descending = col("kind") > col("other_kind")
    pairs = pairs.withColumns(
        {
            "kind": when(is_descending, col("other_kind")).otherwise(col("kind")),
            "other_kind": when(is_descending, col("kind")).otherwise(col("other_kind")),
        }
    )
    ascending_pairs = broadcast_materialized_if_small(
        cluster_pairs.filter(~is_descending)
    )
    pairs = look_up(pairs, ascending_pairs, ["kind", "other_kind"], "left")
    shared_count = col("shared") + coalesce("in_large", "in_one", lit(0))
    return pairs.select("item", "other", shared_count.alias("shared"))


def _find_large_group_pairs(
    clusters: DataFrame, cluster_pairs: DataFrame, best: int | None
) -> DataFrame:
    """Find pairs that recur in large groups, pruned to top-``best`` candidates if ``best`` is set.

    Items in a cluster have equal counts, and ties go to the smallest item. Each cluster keeps
    ``best + 1`` candidates because self-pairs are removed afterwards. A cluster's ID is its
    smallest item, so the top N items are in the top N clusters; the rest are pruned before any join.
    """

    def prune_candidates(df: DataFrame, metric: str, tiebreaker: str) -> DataFrame:
        return (
            df
            if best is None
            else top_n_per_key(df, metric, tiebreaker, best + 1, ["kind"])
        )

    top_items = (
        prune_candidates(clusters, "groups", "item")
        .select("item", "kind")
        .toDF("other", "other_kind")
    )
    top_clusters = prune_candidates(
        cluster_pairs.filter(col("in_large") >= 2), "in_large", "other_kind"
    )
    candidates = look_up(top_clusters, top_items, ["other_kind"])
    pairs = look_up(
        clusters, prune_candidates(candidates, "in_large", "other"), ["kind"]
    )
    return pairs.filter("item <> other").select(
        "item", "other", col("in_large").alias("shared")
    )


def _number_groups(memberships: DataFrame) -> DataFrame:
    """Replace ``group`` with a numeric ``group_no`` and its ``size``, dropping one-item groups."""
    sizes = (
        memberships.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    groups = materialize(sizes.withColumn("group_no", monotonically_increasing_id()))
    return look_up(memberships, groups, ["group"]).drop("group")


def _count_cooccurrences(
    probe_df: DataFrame,
    memberships: DataFrame,
    chunk_items: int,
    cooccurrences_per_item: int,
) -> DataFrame:
    """Count the groups ``shared`` between each item in ``probe_df`` and every ``other`` item."""
    num_salts = ceil(F.sum("size") / (cooccurrences_per_item + 1)).alias("tasks")
    skewed_items = broadcast_if_small(
        probe_df.groupBy("item").agg(num_salts).filter(col("tasks") > 1)
    )
    salt = pmod(xxhash64("group_no", "chunk"), "tasks")
    grouped = _group_cooccurrences(
        look_up(probe_df, skewed_items, ["item"], "left"),
        memberships,
        chunk_items,
        ["item", salt],
    )
    return grouped.agg(count("*").alias("shared"))


def _group_cooccurrences(
    probe_df: DataFrame,
    memberships: DataFrame,
    chunk_items: int,
    partition_by: list[Column | str],
) -> GroupedData:
    """Pair each item in ``probe_df`` with every ``other`` item in its groups, and group by pair."""
    chunk = pmod(xxhash64("item"), ceil(col("size") / chunk_items)).alias("chunk")
    chunks = memberships.groupBy("group_no", chunk).agg(
        collect_list("item").alias("others")
    )
    # Fix the partition count: there are few rows before the explode, so AQE would coalesce them.
    num_partitions = int(probe_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        look_up(probe_df, chunks, ["group_no"])
        .repartition(num_partitions, *partition_by)
        .select("item", "group_no", explode("others").alias("other"))
        .filter(col("item") != col("other"))
        .groupBy("item", "other")
    )


def count_shared_groups(
    memberships: DataFrame, chunk_items: int = CHUNK_ITEMS
) -> DataFrame:
    """Count the ``shared`` groups of every co-occurring pair with ``item`` < ``other``.

    Suited to few items and very many groups. Small groups with identical items are aggregated
    first, so pairs are generated once per itemset. A large group is never collected in one task.
    """
    sizes = memberships.groupBy("group").count()
    large_groups = broadcast_if_small(sizes.filter(col("count") > chunk_items))
    later_items = F.slice("items", col("position") + 2, size("items"))
    pairs = (
        look_up(memberships, large_groups, ["group"], "left_anti")
        .groupBy("group")
        .agg(sort_array(collect_list("item")).alias("items"))
        .groupBy("items")
        .count()
        .select("*", posexplode("items").alias("position", "item"))
        .select("item", explode(later_items).alias("other"), "count")
    )
    if not large_groups.isEmpty():
        large = _number_groups(
            look_up(memberships, large_groups, ["group"], "left_semi")
        )
        large_pairs = _group_cooccurrences(
            large, large, chunk_items, ["item", "group_no", "chunk"]
        ).count()
        pairs = pairs.union(large_pairs.filter(col("item") < col("other")))
    return pairs.groupBy("item", "other").agg(F.sum("count").alias("shared"))
