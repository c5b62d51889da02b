"""Stream-stream join of add-to-cart events with subsequent purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from shoptrail.catalog import query
from shoptrail.functions.hits import is_action, present
from shoptrail.functions.times import HOUR, SECOND, micros, micros_between, time_bucket
from shoptrail.operators.dedup import deduplicate_stream
from shoptrail.schema import Action
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import LakeTable
from shoptrail.streaming.lateness import LATENESS_LIMIT, on_time_hits
from shoptrail.streaming.runner import (
    SKIP_NO_DATA_BATCHES_CONF,
    RunOptions,
    get_backlog_options,
    start_appending,
)
from shoptrail.workspace import new_work_folder

_VISITOR_PRODUCT_KEY = ("full_visitor_id", "product_sku")


def cart_matches(
    hits: DataFrame, within: timedelta = HOUR, lateness: timedelta = LATENESS_LIMIT
) -> DataFrame:
    """Join distinct cart additions to purchases up to ``within`` later, by visitor and SKU.

    The join key includes a time bucket of length ``within``. This reduces skew from very active
    visitors, and each addition is compared only with purchases in its own bucket and the next.
    """

    def get_distinct_events(action: int, time_column: str) -> DataFrame:
        on_time_events = on_time_hits(
            hits.filter(is_action(action) & present(*_VISITOR_PRODUCT_KEY)), lateness
        )
        deduplicated = deduplicate_stream(
            on_time_events.select(*_VISITOR_PRODUCT_KEY, "hit_time"),
            [*_VISITOR_PRODUCT_KEY, "hit_time"],
        )
        return deduplicated.withColumnRenamed("hit_time", time_column)

    addition_bucket = time_bucket("added_at", within)
    additions = get_distinct_events(Action.ADD_TO_CART, "added_at")
    additions = additions.withColumn(
        "slot", explode(array(addition_bucket, addition_bucket + 1))
    )
    purchases = get_distinct_events(Action.PURCHASE, "purchased_at")
    purchases = purchases.withColumn("slot", time_bucket("purchased_at", within))

    key_conditions = [
        col(f"added.{name}") == col(f"bought.{name}")
        for name in (*_VISITOR_PRODUCT_KEY, "slot")
    ]
    time_condition = col("purchased_at").between(
        col("added_at"), col("added_at") + within
    )
    wait_seconds = micros_between("added_at", "purchased_at") / micros(SECOND)
    matches = additions.alias("added").join(
        purchases.alias("bought"), [*key_conditions, time_condition]
    )
    return matches.select(
        *(f"added.{name}" for name in _VISITOR_PRODUCT_KEY),
        "added_at",
        "purchased_at",
        wait_seconds.alias("wait_seconds"),
    )


def start_cart_matching(
    hits: DataFrame,
    table_path: str,
    progress_path: str,
    within: timedelta = HOUR,
    lateness: timedelta = LATENESS_LIMIT,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Append each match exactly once. Rows that can no longer match are evicted from state."""
    matches = cart_matches(hits, within, lateness)
    return start_appending(
        matches, table_path, progress_path, options, SKIP_NO_DATA_BATCHES_CONF
    )


@query(sql="cart_matches")
def stream_cart_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming cart additions with purchases of the same product within an hour."""
    lake = Dataset(spark, data_dir).lake()
    work_dir = new_work_folder(spark, "cart-matches")
    hits = lake.read_stream(spark)
    options = get_backlog_options(spark, lake.path)
    table_path = f"{work_dir}/matches"
    start_cart_matching(
        hits, table_path, f"{work_dir}/progress", options=options
    ).awaitTermination()
    return LakeTable(table_path, cart_matches(hits).schema).read(spark)
