"""Iterative join-based graph algorithms, checkpointed to shared storage after each iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shoptrail.operators.joins import look_up
from shoptrail.workspace import (
    Scratch,
    IterationState,
    cached,
    measure,
    get_shuffle_partitions,
)

# Number of PageRank steps run as one job between convergence checks.
_STEPS_PER_ITERATION = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``links`` holds edge endpoints in ``a`` and ``b``. Uses the alternating algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the iteration count is
    logarithmic in the longest path, and the number of edges never grows.
    """
    checkpoints = IterationState(links.sparkSession)
    edges = checkpoints.store(
        links.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("root"))
        .distinct()
    )
    while True:
        edges = checkpoints.store(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.drop("moved")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return look_up(edges, min_neighbours, ["root"], "left").select(
        "node",
        coalesce("least", "root").alias("root"),
        isnotnull("least").alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    is_non_min = col("root") != col("least")
    redirected = look_up(edges, min_neighbours, ["node"]).select(
        when(is_non_min, col("root")).otherwise(col("node")).alias("node"),
        col("least").alias("root"),
        (col("moved") | is_non_min).alias("moved"),
    )
    return redirected.groupBy("node", "root").agg(F.max("moved").alias("moved"))


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    edges_per_part: int = 100_000,
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` as ``rank``, normalized to sum to 1.

    With probability ``damping`` the random walk follows an edge from ``source`` to ``target``,
    chosen by ``weight``; otherwise, and at dangling nodes, it teleports to a random node. Iteration
    stops once the relative L1 change in ranks is within ``tolerance``.

    Edges are partitioned once, so each step shuffles only the ranks. High-degree nodes are salted
    across tasks, with about ``edges_per_part`` edges per salt bucket.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("leaving"),
        ceil(count("*") / edges_per_part).alias("parts"),
    )
    initial_state = look_up(nodes.select("node"), out_weights, ["node"], "left").fillna(
        {"parts": 1}
    )
    spark = nodes.sparkSession
    checkpoints = IterationState(spark)
    state = checkpoints.store(
        initial_state.withColumns({"rank": lit(1.0), "old_rank": lit(0.0)})
    )

    teleport_probability = when(isnull("leaving"), 1).otherwise(1 - damping)
    with Scratch(spark) as scratch, cached(
        _partition_weighted_edges(edges, state, damping, scratch)
    ) as links:
        while True:
            stats = measure(
                state,
                nodes=count("*"),
                total=F.sum("rank"),
                jumping=F.sum(col("rank") * teleport_probability),
                change=F.sum(F.abs(col("rank") - col("old_rank"))),
            )
            if not stats.nodes or stats.change <= tolerance * stats.total:
                return state.select("node", (col("rank") / stats.total).alias("rank"))
            state = checkpoints.store(
                _propagate_ranks(state, links, scale=stats.nodes / stats.jumping)
            )


def _partition_weighted_edges(
    edges: DataFrame, state: DataFrame, damping: float, scratch: Scratch
) -> DataFrame:
    """Compute each edge's ``share`` of its source's rank, partitioned and sorted by join key.

    The edges are written to storage first, so partitions can be rebuilt after executor loss.
    """
    weighted_edges = look_up(
        edges.withColumnRenamed("source", "node"), state, ["node"]
    ).select(
        "node",
        pmod(xxhash64("target"), col("parts")).alias("part"),
        "target",
        (damping * col("weight") / col("leaving")).alias("share"),
    )
    # Zero-weight self-loops keep every node and its salt bucket count in each step's output.
    self_loop_columns = {"part": lit(0), "target": col("node"), "share": lit(0.0)}
    self_loops = state.select("node", "parts").withColumns(self_loop_columns)
    links = scratch.store(
        weighted_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    num_partitions = get_shuffle_partitions(edges.sparkSession)
    return links.repartition(num_partitions, "node", "part").sortWithinPartitions(
        "node", "part"
    )


def _propagate_ranks(state: DataFrame, links: DataFrame, scale: float) -> DataFrame:
    """Run one iteration. ``scale`` makes the teleport term 1, so no step needs a global sum."""
    old_ranks = state.select("node", "leaving", (col("rank") * scale).alias("old_rank"))
    ranks = state.withColumn("rank", col("rank") * scale)
    salt = explode(sequence(lit(0), col("parts") - 1)).alias("part")
    new_rank = 1 + F.sum(col("share") * col("rank"))
    for _ in range(_STEPS_PER_ITERATION):
        ranks = (
            links.join(ranks.select("node", "rank", salt), ["node", "part"])
            .groupBy(col("target").alias("node"))
            .agg(new_rank.alias("rank"), F.max("parts").alias("parts"))
        )
    return ranks.join(old_ranks, "node")
