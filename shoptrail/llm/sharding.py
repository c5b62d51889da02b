"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents iteratively move to the shard that holds most of their neighbours. Quotas limit
the moves so that no shard ever exceeds its capacity. Unlinked documents then fill the remaining
capacity, and the final row counts of the shards differ by at most one.

Only counts are collected to the driver: one per shard, and one per pair of shards with moves.
"""

from collections import Counter, deque
from collections.abc import Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    inline,
    isnotnull,
    least,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shoptrail.operators.joins import look_up
from shoptrail.operators.numbering import long_array_literal, with_row_index
from shoptrail.workspace import Scratch, stored

DEFAULT_NUM_SHARDS = 40
MAX_ITERATIONS = 10

ShardPair = tuple[int, int]


def shard_documents(
    docs: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    group: Column | None = None,
    order: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its 0-based position in the shard by ``order``.

    Rows with the same ``group`` key (by default, identical text) are linked and co-located as far
    as shard capacity allows. Null group keys create no links. Every row gets a unique slot, even
    if its id is null or duplicated. Existing ``shard`` and ``slot`` columns are replaced. With
    fewer rows than shards, the last shards stay empty.
    """
    group = unhex(sha2("text", 256)) if group is None else group
    rows = docs.select(
        struct("*").alias("row"), struct(*order).alias("key"), group.alias("group")
    )
    rows = with_row_index(rows, ["key", "group"], "node")
    group_roots = rows.groupBy("group").agg(
        F.min("node").alias("b"), count("*").alias("members")
    )
    group_roots = group_roots.filter(isnotnull("group") & (col("members") > 1))
    links = look_up(
        rows.select("group", col("node").alias("a")), group_roots, ["group"]
    )

    sharded = rows.join(assign_shards(rows.select("node"), links, shards), "node")
    sharded = sharded.withColumn("row", col("row").dropFields("shard", "slot"))
    return sharded.select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with rows sorted by ``slot``."""
    range_partitioned = sharded.repartitionByRange(
        "shard", "slot"
    ).sortWithinPartitions("shard", "slot")
    range_partitioned.write.partitionBy("shard").parquet(path)


def assign_shards(
    nodes: DataFrame,
    links: DataFrame,
    shards: int = DEFAULT_NUM_SHARDS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Assign each ``node`` a ``shard``, and a ``slot`` within that shard in node order.

    ``nodes`` holds distinct ids. ``links`` holds the endpoints ``a`` and ``b`` of edges between
    them, such as citations or near-duplicates. Self-loops, duplicate edges and edges to unknown
    nodes are ignored.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    capacities = _even_sizes(nodes.count(), shards)
    with Scratch(nodes.sparkSession) as scratch:
        edges = scratch.store(_build_symmetric_edges(nodes, links))
        labels, loads = _assign_initial_shards(edges, shards, scratch)
        free_slots = [capacity - load for capacity, load in zip(capacities, loads)]
        idle_iterations = 0
        for iteration in range(max_iterations):
            proposals = _propose_moves(edges, labels, follow_lower=iteration % 2 == 0)
            moves, free_slots = _select_moves(proposals, free_slots, scratch)
            if moves is not None:
                shard = coalesce("to", "shard").alias("shard")
                labels = scratch.store(
                    labels.join(moves, "node", "left").select("node", shard)
                )
            idle_iterations = idle_iterations + 1 if moves is None else 0
            if idle_iterations == 2:
                break

        assignments = labels.unionByName(
            _assign_isolated_nodes(
                nodes.join(labels, "node", "anti"), free_slots, scratch
            )
        )
        slot = (
            col("rank")
            - long_array_literal(accumulate(capacities, initial=0))[col("shard")]
        )
        ranked = with_row_index(assignments, ["shard", "node"], "rank", scratch)
        return stored(ranked.select("node", "shard", slot.alias("slot")))


def compute_move_quotas(
    demand: Mapping[ShardPair, int], free_slots: Sequence[int]
) -> tuple[Counter[ShardPair], list[int]]:
    """Return the move quota for each shard pair, and each shard's free slots after the moves.

    All requested moves are allowed initially. While a shard is over capacity, quotas are reduced
    along a path to it from a shard with free slots. Swaps and cycles therefore need no free slots.
    """
    quotas = Counter(demand)
    free_slots = list(free_slots)
    for (source, target), num_requested in demand.items():
        free_slots[source] += num_requested
        free_slots[target] -= num_requested
    for shard in range(len(free_slots)):
        while free_slots[shard] < 0:
            origin, path = _find_rebalancing_path(shard, quotas, free_slots)
            net_flows = (quotas[a, b] - quotas[b, a] for a, b in path)
            num_rejected = min(-free_slots[shard], free_slots[origin], *net_flows)
            quotas.subtract(dict.fromkeys(path, num_rejected))
            free_slots[shard] += num_rejected
            free_slots[origin] -= num_rejected
    return +quotas, free_slots


def _find_rebalancing_path(
    shard: int, quotas: Counter[ShardPair], free_slots: Sequence[int]
) -> tuple[int, list[ShardPair]]:
    """Return the nearest shard with free slots and its path to the overloaded ``shard``.

    Searches breadth-first, backwards along shard pairs with a positive net flow of moves.
    """
    paths, queue = {shard: []}, deque([shard])
    while free_slots[target := queue.popleft()] <= 0:
        for source in range(len(free_slots)):
            if source not in paths and quotas[source, target] > quotas[target, source]:
                paths[source] = [(source, target), *paths[target]]
                queue.append(source)
    return target, paths[target]


def _even_sizes(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _range_index(value: Column, sizes: Sequence[int]) -> Column:
    """Binary-search consecutive ranges of these sizes, starting at 0, for the one with ``value``."""
    starts = long_array_literal(accumulate(sizes[:-1], initial=0))
    steps = lit([1 << bit for bit in reversed(range(len(sizes).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(starts, index + step) <= value, index + step
        ).otherwise(index),
    )


def _build_symmetric_edges(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the distinct edges between known nodes in both directions, without self-loops."""
    valid_links = links.filter(col("a") != col("b"))
    for endpoint in "ab":
        valid_links = look_up(
            valid_links, nodes.select(col("node").alias(endpoint)), [endpoint], "semi"
        )
    directed_edges = [
        struct(col(x).alias("node"), col(y).alias("neighbour")) for x, y in ("ab", "ba")
    ]
    return valid_links.select(inline(array(*directed_edges))).distinct()


def _assign_initial_shards(
    edges: DataFrame, shards: int, scratch: Scratch
) -> tuple[DataFrame, list[int]]:
    """Spread linked nodes evenly, keeping those with the same lowest neighbour id adjacent."""
    anchor = xxhash64(least("node", F.min("neighbour"))).alias("anchor")
    ranked = with_row_index(
        edges.groupBy("node").agg(anchor), ["anchor", "node"], "rank", scratch
    )
    loads = _even_sizes(ranked.count(), shards)
    return ranked.select("node", _range_index(col("rank"), loads).alias("shard")), loads


def _propose_moves(
    edges: DataFrame, labels: DataFrame, follow_lower: bool
) -> DataFrame:
    """Return the nodes whose move to shard ``to`` would reduce the edge cut, with the ``gain``.

    Two neighbours moving at once would only swap shards. To avoid this oscillation, iterations
    alternate between following only lower-id neighbours and only higher-id ones.
    """
    votes = look_up(
        edges, labels.withColumnRenamed("node", "neighbour"), ["neighbour"]
    ).select(
        "node",
        "shard",
        ((col("neighbour") < col("node")) == follow_lower).alias("leads"),
    )
    vote_counts = (
        votes.unionByName(
            labels.withColumn("is_own", lit(True)), allowMissingColumns=True
        )
        .groupBy("node", "shard")
        .agg(
            count("leads").alias("votes"),
            bool_or("leads").alias("leads"),
            bool_or("is_own").alias("is_own"),
        )
    )
    candidate = struct("votes", "shard")
    current = F.max(when(col("is_own"), candidate))
    best = F.max(when(col("leads"), candidate))
    return (
        vote_counts.groupBy("node")
        .agg(
            current.shard.alias("from"),
            best.shard.alias("to"),
            (best.votes - current.votes).alias("gain"),
        )
        .filter(col("gain") > 0)
    )


def _select_moves(
    proposals: DataFrame, free_slots: Sequence[int], scratch: Scratch
) -> tuple[DataFrame | None, list[int]]:
    """Return the highest-gain moves within each quota (or None), and the updated free slots."""
    proposals = scratch.store(proposals)
    demand = {
        (a, b): n
        for a, b, n in sorted(proposals.groupBy("from", "to").count().collect())
    }
    quotas, free_slots = compute_move_quotas(demand, free_slots)
    if not quotas:
        return None, free_slots
    offsets = dict(zip(demand, accumulate(demand.values(), initial=0)))
    limits = [
        {"from": a, "to": b, "limit": offsets[a, b] + n} for (a, b), n in quotas.items()
    ]
    limits = broadcast(
        proposals.sparkSession.createDataFrame(pa.Table.from_pylist(limits))
    )
    ranked = with_row_index(
        proposals, ["from", "to", desc("gain"), "node"], "rank", scratch
    )
    moves = ranked.join(limits, ["from", "to"]).filter(col("rank") < col("limit"))
    return moves.select("node", "to"), free_slots


def _assign_isolated_nodes(
    isolated_nodes: DataFrame, free_slots: Sequence[int], scratch: Scratch
) -> DataFrame:
    """Fill each shard's free slots with isolated nodes, taken in hash order."""
    ranked = with_row_index(isolated_nodes, [xxhash64("node"), "node"], "rank", scratch)
    return ranked.select("node", _range_index(col("rank"), free_slots).alias("shard"))
