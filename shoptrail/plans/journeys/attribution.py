"""Marketing channel attribution for orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import (
    any_row,
    has_visit_and_time,
    is_action,
    present,
    visit_channel,
)
from shoptrail.functions.times import DAY, HOUR, micros, time_bucket
from shoptrail.operators.joins import look_up
from shoptrail.operators.markov import compute_hitting_probabilities
from shoptrail.operators.sequences import with_previous, with_running_totals
from shoptrail.schema import VISIT_KEY, Action
from shoptrail.sources.dataset import Dataset
from shoptrail.workspace import materialize

_VISITOR_KEY = ["full_visitor_id"]
_VISITS_PER_BLOCK = 1_000_000

# Sort order for events with equal timestamps: lookback start, visit start, lookback end.
_OPENING, _VISIT, _CLOSING = 0, 1, 2

# Markov chain states. Channel states are prefixed so they cannot collide with START or BUY.
_START, _BUY, _CHANNEL_MARK = "START", "BUY", "="


def order_credit(hits: DataFrame, lookback: timedelta = 30 * DAY) -> DataFrame:
    """Attribute orders to channels using first-touch, last-touch and linear models.

    An order's touchpoints are its buyer's visits that start within ``lookback`` before it. Joining
    orders to touchpoints would fan out for very active buyers. Instead, visits are numbered, each
    order marks its first and last visit, and a running total spreads its credit over that range.
    """
    timeline = _build_indexed_timeline(hits.filter(has_visit_and_time()), lookback)
    is_visit = col("kind") == _VISIT
    visits = timeline.filter(is_visit).select(
        *_VISITOR_KEY, "visit_no", "channel_grouping"
    )
    visit_ranges = (
        timeline.filter(~is_visit)
        .groupBy(*_VISITOR_KEY, "transaction_id")
        .agg(F.min("visit_no").alias("first"), (F.max("visit_no") - 1).alias("last"))
        .filter(col("first") <= col("last"))
    )
    endpoints = visit_ranges.select(
        *_VISITOR_KEY,
        posexplode(array("first", "last")).alias("end", "visit_no"),
        (1 / (col("last") - col("first") + 1)).alias("share"),
    )
    is_first_touch = col("end") == 0
    is_last_touch = col("end") == 1
    visit_credits = (
        visits.unionByName(endpoints, allowMissingColumns=True)
        .groupBy(*_VISITOR_KEY, "visit_no")
        .agg(
            F.max("channel_grouping").alias("channel_grouping"),
            count_if(is_first_touch).alias("first_touch"),
            count_if(is_last_touch).alias("last_touch"),
            F.sum(when(is_first_touch, col("share")).otherwise(0)).alias("opened"),
            F.sum(when(is_last_touch, col("share")).otherwise(0)).alias("closed"),
        )
    )
    deltas = {
        "orders": col("first_touch") - col("last_touch"),
        "credit": col("opened") - col("closed"),
    }
    block = floor(col("visit_no") / _VISITS_PER_BLOCK)
    return (
        with_running_totals(visit_credits, _VISITOR_KEY, block, ["visit_no"], deltas)
        .filter(col("orders_before") + col("first_touch") > 0)
        .groupBy("channel_grouping")
        .agg(
            F.sum("first_touch").alias("first_touch"),
            F.sum("last_touch").alias("last_touch"),
            F.sum(col("credit_before") + col("opened")).alias("shared_credit"),
        )
    )


def _build_indexed_timeline(hits: DataFrame, lookback: timedelta) -> DataFrame:
    """Return buyers' visits and order lookback boundaries, each with its count of prior visits."""
    orders = materialize(
        hits.filter(is_action(Action.PURCHASE) & present("transaction_id"))
        .groupBy(*_VISITOR_KEY, "transaction_id")
        .agg(F.min("hit_time").alias("ordered_at"))
    )
    lookback_start = timestamp_micros(unix_micros("ordered_at") - micros(lookback))
    boundaries = create_map(lit(_OPENING), lookback_start, lit(_CLOSING), "ordered_at")
    boundary_events = orders.select(
        *_VISITOR_KEY, "transaction_id", explode(boundaries).alias("kind", "at")
    )

    visits = hits.groupBy(*VISIT_KEY).agg(
        F.min("hit_time").alias("at"), visit_channel()
    )
    buyers = orders.select(*_VISITOR_KEY).distinct()
    buyer_visits = look_up(visits, buyers, _VISITOR_KEY, "left_semi").withColumn(
        "kind", lit(_VISIT)
    )

    timeline = with_running_totals(
        buyer_visits.unionByName(boundary_events, allowMissingColumns=True),
        keys=_VISITOR_KEY,
        block=time_bucket("at", HOUR),
        order=["at", "kind", "visit_id"],
        amounts={"visits": (col("kind") == _VISIT).cast("int")},
    )
    return materialize(timeline.withColumnRenamed("visits_before", "visit_no"))


def compute_removal_effects(hits: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each channel.

    Journeys are modeled as a Markov chain over channels. Removing a channel subtracts the
    probability of reaching that channel and then converting.
    """
    touchpoints = materialize(_get_journey_touchpoints(hits))
    hitting_probs = compute_hitting_probabilities(
        _compute_transition_probabilities(touchpoints)
    )

    from_start = col("source") == _START
    to_buy = col("target") == _BUY
    reach_probs = (
        hitting_probs.filter(from_start)
        .select("target", "chance")
        .toDF("state", "reached")
    )
    conversion_probs = (
        hitting_probs.filter(to_buy).select("source", "chance").toDF("state", "buys")
    )
    baseline_prob = hitting_probs.filter(from_start & to_buy).agg(
        coalesce(F.max("chance"), lit(0.0))
    )
    remaining_prob = F.round(
        col("buy_chance") - coalesce(expr("reached * buys"), lit(0.0)), 14
    )
    return (
        touchpoints.groupBy("state", "channel_grouping")
        .agg(count_distinct(*_VISITOR_KEY).alias("journeys"))
        .join(reach_probs, "state", "left")
        .join(conversion_probs, "state", "left")
        .withColumn("buy_chance", baseline_prob.scalar())
        .withColumn(
            "buy_chance_without",
            least(greatest(remaining_prob, lit(0.0)), "buy_chance"),
        )
        .drop("state", "reached", "buys")
    )


def _get_journey_touchpoints(hits: DataFrame) -> DataFrame:
    """Return each visitor's visits, up to and including the first with a purchase."""
    visits = materialize(
        hits.filter(has_visit_and_time() & present("channel_grouping"))
        .groupBy(*VISIT_KEY)
        .agg(
            F.min("hit_time").alias("started_at"),
            visit_channel(),
            any_row(is_action(Action.PURCHASE)).alias("bought"),
        )
    )
    sort_key = struct("started_at", "visit_id")
    first_conversions = (
        visits.filter("bought").groupBy(*_VISITOR_KEY).agg(F.min(sort_key).alias("end"))
    )
    return (
        look_up(visits, first_conversions, _VISITOR_KEY, "left")
        .filter(isnull("end") | (sort_key <= col("end")))
        .drop("end")
        .withColumn("state", concat(lit(_CHANNEL_MARK), "channel_grouping"))
    )


def _compute_transition_probabilities(touchpoints: DataFrame) -> DataFrame:
    """Return transition probabilities. Drop-off is implicit: 1 minus a channel's outgoing total."""
    block = time_bucket("started_at", HOUR)
    lagged = with_previous(
        touchpoints, _VISITOR_KEY, block, ["started_at", "visit_id"], ["state"]
    )
    previous_state = coalesce("previous.state", lit(_START))
    channel_transitions = lagged.groupBy(
        previous_state.alias("source"), col("state").alias("target")
    ).count()
    purchase_transitions = (
        touchpoints.filter("bought").groupBy("state", lit(_BUY)).count()
    )

    journey_count = touchpoints.agg(lit(_START), count_distinct(*_VISITOR_KEY))
    outgoing_counts = (
        touchpoints.groupBy("state")
        .count()
        .union(journey_count)
        .toDF("source", "leaving")
    )
    probability = (col("count") / col("leaving")).alias("chance")
    transitions = look_up(
        channel_transitions.union(purchase_transitions), outgoing_counts, ["source"]
    )
    return transitions.select("source", "target", probability)


@query(sql="order_credit")
def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-touch, last-touch and linear channel attribution with a 30-day lookback."""
    return order_credit(Dataset(spark, data_dir).hits())


@query()
def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drop in conversion probability when each channel is removed."""
    return compute_removal_effects(Dataset(spark, data_dir).hits())
