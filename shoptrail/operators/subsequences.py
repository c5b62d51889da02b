"""Sequential pattern mining: find ordered item sequences common to many groups, allowing gaps."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    when,
)

from shoptrail.operators.joins import look_up, broadcast_materialized_if_small
from shoptrail.operators.sequences import with_previous
from shoptrail.workspace import IterationState, stored


def find_frequent_sequences(events: DataFrame, min_groups: int) -> DataFrame:
    """Return sequences of two or more ``items`` with a ``groups`` count of at least ``min_groups``.

    ``events`` is read several times and needs four non-null columns: ``group``, ``item``,
    ``position`` (unique within the group) and ``block`` (non-decreasing with position).

    Each iteration extends the sequences by one item, tracking only the end position of the earliest
    match per sequence and group. This avoids double counting and, unlike PrefixSpan, does not
    require collecting a group's events into a single row.
    """
    events = stored(_with_next_occurrence_ranges(events, min_groups))
    matches = events.filter(isnull("since")).withColumn("items", array("item"))
    result = matches.select("items", lit(0).cast("long").alias("groups")).limit(0)
    state = IterationState(events.sparkSession)
    length = 1
    while True:
        length += 1
        matches = state.store(
            _extend_matches(matches, events.filter(col("route_length") >= length))
        )
        support_counts = matches.groupBy("items").agg(count("*").alias("groups"))
        frequent = stored(support_counts.filter(col("groups") >= min_groups))
        if frequent.isEmpty():
            return result
        result = result.union(frequent)
        extendable = matches.filter(col("route_length") > length)
        matches = extendable.join(
            broadcast_materialized_if_small(frequent.select("items")),
            "items",
            "left_semi",
        )


def _with_next_occurrence_ranges(events: DataFrame, min_groups: int) -> DataFrame:
    """Filter to frequent items and add the range over which each event is its item's next occurrence.

    The range starts at ``since``, the item's previous position. ``scope`` is the block containing
    the whole range, or null for an item's first event in a block, whose range extends further back.
    """
    item_support = events.groupBy("item").agg(count_distinct("group").alias("groups"))
    events = look_up(
        events, item_support.filter(col("groups") >= min_groups), ["item"], "left_semi"
    )
    lengths = events.groupBy("group").agg(count("*").alias("route_length"))
    block = col("block")
    lagged = with_previous(
        events, ["group", "item"], block, ["position"], ["position", "block"]
    )
    return look_up(lagged, lengths.filter("route_length > 1"), ["group"]).select(
        *events.columns,
        "route_length",
        col("previous.position").alias("since"),
        when(col("previous.block") == block, block).alias("scope"),
    )


def _extend_matches(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Extend each match with the next occurrence of each item.

    A match joins to all events in the block where it ends, and to one per item in every other block.
    """
    scopes = explode(array("block", lit(None))).alias("scope")
    scoped_matches = matches.select(
        "group", "items", col("position").alias("end"), scopes
    )
    end = col("end")
    is_next = (end < col("position")) & (isnull("since") | (col("since") <= end))
    extended_items = array_append("items", col("item")).alias("items")
    return (
        look_up(scoped_matches, events, ["group", "scope"])
        .filter(is_next)
        .select("group", extended_items, "position", "block", "route_length")
    )
