"""Sales mart for reporting tools: order line facts linked to products by stable surrogate keys.

Every stored value is a min or max aggregate, saved with any timestamp used to select it. New hits
can therefore be merged into existing rows, and incremental loads give the same result as a full load.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import is_action, present, action_time
from shoptrail.functions.times import utc_date, week_start
from shoptrail.operators.joins import look_up, broadcast_materialized_if_small
from shoptrail.operators.numbering import with_row_index
from shoptrail.schema import Action
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.workspace import Scratch, measure, new_work_folder

INITIAL_LOAD_CUTOFF = datetime(2025, 3, 4, tzinfo=UTC)

_LINE_KEY = ["transaction_id", "product_sku"]
_KEYS_PER_PARTITION = 100_000
_HIGH_WATERMARK = "read_up_to_micros"
_NEXT_KEY = "next_product_key"


class SalesMart:
    """The ``products`` and ``order_lines`` tables under ``path``. Supports one writer at a time.

    Each table is committed with its ``loaded_at`` high watermark. Products are committed first, so
    every order line references an existing product and a partially failed load is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.products = SnapshotTable(
            spark, f"{path}/products", partition_by="key_range"
        )
        self.order_lines = SnapshotTable(
            spark, f"{path}/order_lines", partition_by="order_week"
        )

    def load(self, hits: DataFrame, loaded_before: datetime | None = None) -> None:
        """Incrementally load hits past the high watermark. Write nothing if already up to date.

        New products and order lines are appended. Only partitions with updated rows are rewritten.
        """
        if loaded_before is not None:
            hits = hits.filter(col("loaded_at") < loaded_before)
        new_hits = _filter_new_hits(hits, self.order_lines)
        new_watermark = measure(new_hits, micros=F.max(unix_micros("loaded_at"))).micros
        if new_watermark is None and self.order_lines.exists():
            return
        within_watermark = col("loaded_at") <= timestamp_micros(
            lit(new_watermark).cast("long")
        )
        hits = hits.filter(within_watermark & present("product_sku", "hit_time"))
        with Scratch(hits.sparkSession) as scratch:
            products_watermark = self.products.notes().get(_HIGH_WATERMARK)
            if products_watermark is None or (
                new_watermark is not None and products_watermark < new_watermark
            ):
                self._load_products(
                    _filter_new_hits(hits, self.products), new_watermark, scratch
                )
            self._load_lines(
                _filter_new_hits(hits, self.order_lines), new_watermark, scratch
            )

    def sales(self) -> DataFrame:
        """Return one row per order line, with its product's current name and category."""
        lines = self.order_lines.read().filter(present("ordered_at"))
        return look_up(
            lines, self.products.read().drop("product_sku"), ["product_key"]
        ).select(
            *_LINE_KEY,
            "product_key",
            "product_name",
            "product_category",
            "ordered_at",
            "full_visitor_id",
            "currency_code",
            "units",
            "revenue",
            coalesce("refund", lit(0.0)).alias("refund"),
        )

    def _load_products(
        self, hits: DataFrame, watermark: int | None, scratch: Scratch
    ) -> None:
        updates = scratch.store(_merge_products(_extract_product_updates(hits)))
        first_key = self.products.notes().get(_NEXT_KEY, 1)
        existing = self.products.read() if self.products.exists() else updates.limit(0)
        new_skus = updates.join(existing, "product_sku", "left_anti").select(
            "product_sku"
        )
        new_keys = with_row_index(new_skus, ["product_sku"], "product_key", scratch)
        new_keys = new_keys.withColumn("product_key", col("product_key") + first_key)
        changes = updates.unionByName(new_keys, allowMissingColumns=True)
        metadata = {_HIGH_WATERMARK: watermark, _NEXT_KEY: first_key + new_keys.count()}
        _merge_into(self.products, changes, ["product_sku"], _merge_products, metadata)

    def _load_lines(
        self, hits: DataFrame, watermark: int | None, scratch: Scratch
    ) -> None:
        updates = _merge_order_lines(_extract_order_line_updates(hits)).drop(
            "product_key"
        )
        product_keys = self.products.read().select("product_sku", "product_key")
        changes = scratch.store(look_up(updates, product_keys, ["product_sku"]))
        _merge_into(
            self.order_lines,
            changes,
            _LINE_KEY,
            _merge_order_lines,
            {_HIGH_WATERMARK: watermark},
        )


def _filter_new_hits(hits: DataFrame, table: SnapshotTable) -> DataFrame:
    if (watermark := table.notes().get(_HIGH_WATERMARK)) is None:
        return hits
    return hits.filter(col("loaded_at") > timestamp_micros(lit(watermark)))


def _merge_into(
    table: SnapshotTable,
    changes: DataFrame,
    key_cols: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    metadata: dict,
) -> None:
    affected_partitions = []
    if table.exists():
        changed_keys = broadcast_materialized_if_small(changes.select(*key_cols))
        affected_partitions = table.partitions_of(
            table.read().join(changed_keys, list(key_cols), "left_semi")
        )
        changes = table.read(affected_partitions).unionByName(changes)
    table.replace(merge_fn(changes), affected_partitions, metadata)


def _extract_product_updates(hits: DataFrame) -> DataFrame:
    return hits.select(
        "product_sku",
        lit(None).cast("long").alias("product_key"),
        *_value_with_timestamp("product_name", col("hit_time")),
        *_value_with_timestamp("product_category", col("hit_time")),
    )


def _merge_products(facts: DataFrame) -> DataFrame:
    products = facts.groupBy("product_sku").agg(
        F.max("product_key").alias("product_key"),
        *_agg_by_timestamp("product_name", latest=True),
        *_agg_by_timestamp("product_category", latest=True),
    )
    return products.withColumn(
        "key_range", expr(f"product_key DIV {_KEYS_PER_PARTITION}")
    )


def _extract_order_line_updates(hits: DataFrame) -> DataFrame:
    is_purchase = is_action(Action.PURCHASE)
    purchased_at = action_time(Action.PURCHASE)
    return hits.filter(
        is_action(Action.PURCHASE, Action.REFUND) & present("transaction_id")
    ).select(
        *_LINE_KEY,
        lit(None).cast("long").alias("product_key"),
        purchased_at.alias("ordered_at"),
        *_value_with_timestamp("full_visitor_id", purchased_at),
        *_value_with_timestamp("currency_code", purchased_at),
        when(is_purchase, col("product_quantity")).alias("units"),
        when(is_purchase, col("product_revenue")).alias("revenue"),
        when(~is_purchase, col("product_refund_amount")).alias("refund"),
    )


def _merge_order_lines(facts: DataFrame) -> DataFrame:
    """Merge rows per order line. A refund has a null ``ordered_at`` until its purchase is loaded."""
    lines = facts.groupBy(*_LINE_KEY).agg(
        F.max("product_key").alias("product_key"),
        F.min("ordered_at").alias("ordered_at"),
        *_agg_by_timestamp("full_visitor_id"),
        *_agg_by_timestamp("currency_code"),
        *(F.max(column).alias(column) for column in ("units", "revenue", "refund")),
    )
    return lines.withColumn("order_week", week_start(utc_date("ordered_at")))


def _value_with_timestamp(column: str, timestamp: Column) -> list[Column]:
    return [col(column), timestamp.alias(f"{column}_at")]


def _agg_by_timestamp(column: str, latest: bool = False) -> list[Column]:
    """Aggregate to the earliest or latest non-null value and its timestamp; ties use the min value."""
    time_col = f"{column}_at"
    sort_key = -unix_micros(time_col) if latest else unix_micros(time_col)
    selected = F.min(
        when(
            present(column, time_col), struct(sort_key.alias("order"), column, time_col)
        )
    )
    return [selected[column].alias(column), selected[time_col].alias(time_col)]


@query(sql="order_lines_with_products")
def load_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mart of products and order lines with an initial load, then an incremental load."""
    hits = Dataset(spark, data_dir).hits()
    mart = SalesMart(spark, new_work_folder(spark, "sales-mart"))
    mart.load(hits, loaded_before=INITIAL_LOAD_CUTOFF)
    mart.load(hits)
    return mart.sales()
