"""Streaming upserts from the topic into a table, keeping the latest version of each hit."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from shoptrail.catalog import query
from shoptrail.operators.cleaning import COUNTRY_RECODES
from shoptrail.operators.merging import (
    VERSION_COLUMNS,
    with_merge_columns,
    align_to_schema,
    find_rows_to_upsert,
    apply_upserts,
)
from shoptrail.plans.maintenance.backfill import open_merge_target
from shoptrail.schema import HIT_COLUMNS
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.streaming.ingest import parse_and_clean_hits
from shoptrail.streaming.runner import RunOptions, start_query
from shoptrail.workspace import cached, new_work_folder


def start_upsert(
    messages: DataFrame,
    table: SnapshotTable,
    progress_path: str,
    countries: Mapping[str, str | None] = COUNTRY_RECODES,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Upsert each batch of messages into a table returned by ``open_merge_target``.

    New keys are appended, and only day partitions with updated rows are rewritten. Each row stores
    the version of its source message, so older or replayed messages are ignored.
    """
    hits = parse_and_clean_hits(messages, countries, keep=VERSION_COLUMNS)
    versioned_hits = with_merge_columns(hits, "inserted", struct(*VERSION_COLUMNS))
    incoming_hits = align_to_schema(table.read(()), versioned_hits)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            existing_hits = table.read(table.partitions_of(batch))
            with cached(find_rows_to_upsert(existing_hits, batch)) as upserts:
                if not upserts.isEmpty():
                    days_to_rewrite = table.partitions_of(upserts.filter("replaces"))
                    table.replace(
                        apply_upserts(
                            table.read(days_to_rewrite), upserts.drop("replaces")
                        ),
                        days_to_rewrite,
                    )

    writer = incoming_hits.writeStream.foreachBatch(upsert_batch)
    return start_query(messages.sparkSession, writer, progress_path, options)


@query(sql="upserted_hits")
def upsert_revised_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into a copy of the lake table, keeping the latest version of each hit."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "upsert")
    table = open_merge_target(dataset.hits(), f"{work_dir}/hits")
    progress_path = f"{work_dir}/progress"
    start_upsert(
        dataset.topic().subscribe(spark, progress_path), table, progress_path
    ).awaitTermination()
    return table.read().select(*HIT_COLUMNS, "origin")
