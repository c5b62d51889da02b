"""Backfill a stored table directly from historical CSV exports, bypassing the topic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoptrail.catalog import query
from shoptrail.operators.cleaning import COUNTRY_RECODES, drop_empty_hits, enrich
from shoptrail.operators.dedup import first_per_key
from shoptrail.operators.exports import Exports, decode_records
from shoptrail.operators.merging import (
    with_merge_columns,
    align_to_schema,
    find_missing_rows,
)
from shoptrail.schema import HIT_COLUMNS, HIT_KEY
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import PARALLEL_WRITE_CONF, SnapshotTable
from shoptrail.workspace import materialize, new_work_folder, session_settings


def open_merge_target(hits: DataFrame, path: str) -> SnapshotTable:
    """Open the table at ``path`` for backfills and upserts, initializing it from ``hits`` if new.

    A table written by another maintenance job keeps its rows and is repartitioned by ``hit_day``.
    """
    table = SnapshotTable(hits.sparkSession, path)
    if table.partition_by != "hit_day":
        source_hits = table.read() if table.exists() else hits
        with session_settings(hits.sparkSession, PARALLEL_WRITE_CONF):
            table.lay_out(with_merge_columns(source_hits, "stored"), "hit_day")
    return table


def backfill(
    table: SnapshotTable,
    exports: Exports,
    country_recodes: Mapping[str, str | None] = COUNTRY_RECODES,
) -> None:
    """Insert the first exported record for each hit key that is missing from ``table``.

    Reads only the keys in the exported days' partitions and appends the new rows atomically,
    without rewriting existing files. The operation is idempotent.
    """
    order_columns = ["file_id", "line_no"]
    hits = enrich(
        drop_empty_hits(decode_records(exports, keep=order_columns)), country_recodes
    )
    deduplicated = with_merge_columns(
        first_per_key(hits, HIT_KEY, order_columns), "inserted"
    )
    staged = materialize(align_to_schema(table.read(()), deduplicated))
    table.append(find_missing_rows(table.read(table.partitions_of(staged)), staged))


@query(sql="backfilled_hits")
def backfill_exports_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the CSV exports into a copy of the lake table, inserting only missing hits."""
    dataset = Dataset(spark, data_dir)
    table = open_merge_target(dataset.hits(), new_work_folder(spark, "backfilled"))
    backfill(table, dataset.exports())
    return table.read().select(*HIT_COLUMNS, "origin")
