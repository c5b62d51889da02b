"""Visit-level aggregation, sessionization and page transition analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    struct,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.fingerprints import fingerprint
from shoptrail.functions.hits import (
    any_row,
    earliest,
    has_visit_and_time,
    is_action,
    is_page_view,
    latest,
    present,
    visit_channel,
)
from shoptrail.functions.times import MINUTE, micros, micros_between, time_bucket
from shoptrail.operators.joins import look_up
from shoptrail.operators.sequences import with_previous
from shoptrail.schema import HIT_COLUMNS, VISIT_KEY, Action
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.workspace import materialize, new_work_folder

SESSION_GAP = 30 * MINUTE

# Time span of a single visit's hits that one task sorts.
_VISIT_BLOCK_DURATION = 10 * MINUTE

_VISIT_COLUMNS = (
    *VISIT_KEY,
    "started_at",
    "ended_at",
    "hits",
    "page_views",
    "products",
    "channel_grouping",
    "landing_path",
    "exit_path",
    "purchased",
)


def visit_facts(hits: DataFrame) -> DataFrame:
    """Return one row per visit with times, counts, channel, landing and exit section, and outcome.

    Exact duplicate hits count once. Duplicates affect only the counts, so only that aggregation
    shuffles one row per hit, and each row carries a fingerprint instead of all the hit's columns.
    """
    valid_hits = hits.filter(has_visit_and_time())
    counts = (
        valid_hits.select(
            *VISIT_KEY, "product_sku", "hit_type", *fingerprint(HIT_COLUMNS)
        )
        .distinct()
        .groupBy(*VISIT_KEY)
        .agg(
            count("*").alias("hits"),
            count_if(is_page_view()).alias("page_views"),
            count_distinct("product_sku").alias("products"),
        )
    )
    page_path = when(is_page_view(), col("page_path_level1"))
    visit_attributes = valid_hits.groupBy(*VISIT_KEY).agg(
        F.min("hit_time").alias("started_at"),
        F.max("hit_time").alias("ended_at"),
        visit_channel(),
        earliest(page_path).alias("landing_path"),
        latest(page_path).alias("exit_path"),
        any_row(is_action(Action.PURCHASE)).alias("purchased"),
    )
    return visit_attributes.join(counts, list(VISIT_KEY)).select(*_VISIT_COLUMNS)


def sessions(hits: DataFrame, timeout: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each visitor's hits, starting a new session after a gap longer than ``timeout``.

    A time bucket of length ``timeout`` cannot contain such a gap, so hits are pre-aggregated into
    those buckets. This limits the window input to one row per visitor and bucket, even for bots.
    """
    buckets = (
        hits.filter(present("full_visitor_id", "hit_time"))
        .groupBy("full_visitor_id", time_bucket("hit_time", timeout).alias("slot"))
        .agg(
            F.min("hit_time").alias("started_at"),
            F.max("hit_time").alias("ended_at"),
            count("*").alias("hits"),
            count_if(is_page_view()).alias("page_views"),
        )
    )
    visitor_window = Window.partitionBy("full_visitor_id").orderBy("slot")
    gap_micros = micros_between(lag("ended_at").over(visitor_window), "started_at")
    return (
        buckets.withColumn("opens", when(gap_micros <= micros(timeout), 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(visitor_window).cast("int"))
        .groupBy("full_visitor_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("hits").alias("hits"),
            F.sum("page_views").alias("page_views"),
        )
    )


def get_skus_per_visit(hits: DataFrame, action: int) -> DataFrame:
    """Return the distinct visit (``group``) and SKU (``item``) pairs for ``action``."""
    return (
        hits.filter(is_action(action) & present(*VISIT_KEY, "product_sku"))
        .select(*VISIT_KEY, "product_sku")
        .distinct()
        .select(struct(*VISIT_KEY).alias("group"), col("product_sku").alias("item"))
    )


def count_visit_transitions(hits: DataFrame, column: str) -> DataFrame:
    """Count in-visit transitions from one ``column`` value (``source``) to the next (``target``).

    A visit's steps are its distinct (time, value) pairs, ordered by time and then value. The first
    step has a null ``source``.
    """
    steps = hits.filter(has_visit_and_time() & present(column)).select(
        *VISIT_KEY, "hit_time", column
    )
    block = time_bucket("hit_time", _VISIT_BLOCK_DURATION)
    return (
        with_previous(
            steps.distinct(), VISIT_KEY, block, ["hit_time", column], [column]
        )
        .groupBy(col("previous")[column].alias("source"), col(column).alias("target"))
        .agg(count("*").alias("moves"))
    )


def section_moves(hits: DataFrame) -> DataFrame:
    """Count section transitions. ``from_path`` is null for entrances and ``to_path`` for exits."""
    inbound = materialize(
        count_visit_transitions(hits.filter(is_page_view()), "page_path_level1")
    )
    # A section's exit count is its inbound transitions minus its outbound transitions.
    exits = (
        inbound.select(col("target").alias("source"), "moves")
        .union(inbound.select("source", -col("moves")))
        .groupBy("source")
        .agg(F.sum("moves").alias("moves"))
        .filter(col("moves") > 0)
    )
    transitions = inbound.unionByName(exits, allowMissingColumns=True)
    outbound_totals = transitions.groupBy("source").agg(F.sum("moves").alias("leaving"))
    return look_up(transitions, outbound_totals, ["source"]).select(
        col("source").alias("from_path"),
        col("target").alias("to_path"),
        "moves",
        (col("moves") / col("leaving")).alias("share"),
    )


@query(sql="visit_facts")
def build_visit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a visit fact table with channel, landing and exit section, depth and outcome."""
    table = SnapshotTable(spark, new_work_folder(spark, "visits"))
    table.replace(visit_facts(Dataset(spark, data_dir).hits()))
    return table.read()


@query(sql="sessions")
def sessions_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits with a 30-minute inactivity timeout, ignoring the tracker's visit IDs."""
    return sessions(Dataset(spark, data_dir).hits())


@query(sql="section_moves")
def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between site sections, including entrances and exits."""
    return section_moves(Dataset(spark, data_dir).hits())
