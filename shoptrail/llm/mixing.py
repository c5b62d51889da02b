"""Mix data sources according to target weights that can vary during training.

A source's schedule defines its weight at evenly spaced points from the start of training (position
0) to the end (position 1), with linear interpolation in between. The schedule's integral determines
the source's target word count, and its cumulative integral the words required by each position.

Each source's documents are shuffled once and read in the same order every epoch. A document is
sampled at the position where the source's cumulative demand reaches its midpoint, so documents are
never split and a source deviates from its target by at most half a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.text import let, words
from shoptrail.operators.numbering import with_row_index
from shoptrail.workspace import Scratch, measure, get_shuffle_partitions, stored

# Schedules that integrate to 1, 2 and 3: the first decays, and the last ramps up towards the end.
TIERS = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.0, 2.5, 5.0))

# Each source is split into at least this many blocks per shuffle task.
_BLOCKS_PER_TASK = 4


@dataclass(frozen=True)
class Curriculum:
    """Sampling config: ``budget`` times the corpus word count, in at most ``most_epochs`` epochs.

    If a source reaches the epoch limit, its shortfall is redistributed to the others by weight.
    ``seed`` determines the document order within each source.
    """

    budget: float = 1.0
    most_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.most_epochs < 1:
            raise ValueError(
                "the budget must not be negative, and one epoch must be allowed"
            )


def build_tiered_schedules(
    docs: DataFrame, tiers: Sequence[Sequence[float]] = TIERS
) -> DataFrame:
    """Assign ``tiers`` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_row_index(
        docs.select("source").distinct(), [asc_nulls_last("source")], "rank"
    )
    weights = array(*(lit([float(weight) for weight in tier]) for tier in tiers))
    return sources.select("source", weights[col("rank") % len(tiers)].alias("weights"))


def plan_draws(
    docs: DataFrame,
    schedules: DataFrame,
    curriculum: Curriculum = Curriculum(),
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each ``row`` as a struct, with its ``size`` in words and its sampling ``positions``.

    The struct holds the ``carry`` columns; omit the text to avoid shuffling it.
    ``source_size`` and ``target`` are the source's available and target word counts.
    ``schedules`` has a ``source`` and a ``weights`` array; null and negative weights count as 0.
    A source with no schedule is not sampled. If it has several, the maximum array is used.

    Null is treated as a regular source. Texts with no words are never sampled. Each row is a
    separate document, even with a null or duplicate id, and results are deterministic regardless
    of input partitioning. Empty input produces empty output.
    """
    sort_key = xxhash64(lit(curriculum.seed), "doc_id", "text")
    block_bits = (
        _BLOCKS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    ).bit_length()
    keyed_docs = docs.select(
        struct(*carry).alias("row"),
        struct("source").alias("queue"),
        shiftright(sort_key, 64 - block_bits).alias("block"),
        sort_key.alias("turn"),
        size(words(col("text"))).cast("long").alias("size"),
    )
    with Scratch(docs.sparkSession) as scratch:
        blocks = scratch.store(
            keyed_docs.groupBy("queue", "block").agg(F.sum("size").alias("size"))
        )
        sources = _with_targets(
            scratch.store(_compute_source_stats(blocks, schedules)), curriculum
        )
        block_offset = _preceding_word_count(
            Window.partitionBy("queue").orderBy("block")
        )
        plan = stored(
            blocks.select("queue", "block", block_offset.alias("ahead")).join(
                sources, "queue"
            )
        )

    offset_in_block = _preceding_word_count(
        Window.partitionBy("queue", "block").orderBy("turn")
    )
    epochs = sequence(lit(0), lit(curriculum.most_epochs - 1))
    offsets = transform(
        epochs, lambda epoch: epoch * col("source_size") + col("middle")
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets, lambda offset: _position(offset / col("target"))
    )
    return (
        keyed_docs.join(plan, ["queue", "block"])
        .withColumn("middle", col("ahead") + offset_in_block + col("size") / 2)
        .select("row", "size", "source_size", "target", positions.alias("positions"))
    )


def build_training_order(draws: DataFrame, undrawn: bool = False) -> DataFrame:
    """Explode :func:`plan_draws` output to one row per ``epoch``, range-sorted by ``position``.

    If ``undrawn`` is set, unsampled documents are included last, with null epoch and position.
    """
    explode_fn = posexplode_outer if undrawn else posexplode
    exploded = draws.select("*", explode_fn("positions").alias("epoch", "position"))
    return exploded.orderBy(asc_nulls_last("position"), "row.source", "row.doc_id")


def mix_sources(
    docs: DataFrame, schedules: DataFrame, curriculum: Curriculum = Curriculum()
) -> DataFrame:
    """Return one row per draw in training order, with the input columns unchanged."""
    return build_training_order(plan_draws(docs, schedules, curriculum)).select("row.*")


def _preceding_word_count(window: Window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("size").over(running_window) - col("size")


def _compute_source_stats(blocks: DataFrame, schedules: DataFrame) -> DataFrame:
    """Compute each source's size, ``weights``, and cumulative ``demand`` at each schedule point."""
    source_key = struct("source").alias("queue")
    deduplicated_schedules = schedules.groupBy(source_key).agg(
        F.max("weights").alias("given")
    )
    sizes = blocks.groupBy("queue").agg(F.sum("size").alias("source_size"))
    has_multiple_points = array_size("given") > 1
    points = when(has_multiple_points, col("given")).otherwise(
        array_repeat(get("given", 0), 2)
    )
    weights = col("weights")

    def integrate_up_to(weight: Column, index: Column) -> Column:
        total = aggregate(
            F.slice(weights, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (total - (weights[0] + weight) / 2) / (size(weights) - 1)

    return (
        sizes.join(deduplicated_schedules, "queue", "left")
        .withColumn(
            "weights", transform(points, lambda weight: greatest(weight, lit(0.0)))
        )
        .withColumn("demand", transform(weights, integrate_up_to))
        .withColumn("weight", element_at("demand", -1))
        .drop("given")
    )


def _with_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Allocate ``target`` word counts by weight until the budget or all sources are exhausted."""
    max_words = when(
        col("weight") > 0, curriculum.most_epochs * col("source_size")
    ).otherwise(0)
    words_per_weight = 0.0
    while True:
        is_exhausted = col("weight") * words_per_weight >= max_words
        totals = measure(
            sources,
            words=F.sum("source_size"),
            settled=F.sum(when(is_exhausted, max_words).otherwise(0)),
            open_weight=F.sum(
                when(~is_exhausted, col("weight").cast("decimal(38, 18)"))
            ),
        )
        if not totals.open_weight:
            break
        required_per_weight = (
            curriculum.budget * totals.words - totals.settled
        ) / float(totals.open_weight)
        if required_per_weight <= words_per_weight:
            break
        words_per_weight = required_per_weight
    return sources.withColumn(
        "target", least(col("weight") * words_per_weight, max_words.cast("double"))
    )


def _position(fraction: Column) -> Column:
    """Return the position where a source's cumulative demand reaches ``fraction`` of its total."""
    weights = col("weights")
    demand = col("demand")
    target_demand = fraction * col("weight")
    num_segments = size(weights) - 1

    def solve_in_segment(segment: Column) -> Column:
        # Solve w0 * x + (w1 - w0) * x**2 / 2 = area, in a form that also works when w0 == w1.
        w0 = weights[segment]
        w1 = weights[segment + 1]
        area = (target_demand - demand[segment]) * num_segments
        root = sqrt(greatest(w0 * w0 + 2 * (w1 - w0) * area, lit(0.0)))
        return (
            segment + coalesce(try_divide(2 * area, w0 + root), lit(0.0))
        ) / num_segments

    return let(
        least(size(F.filter(demand, lambda x: x <= target_demand)), num_segments) - 1,
        solve_in_segment,
    )
