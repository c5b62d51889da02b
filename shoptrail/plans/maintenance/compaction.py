"""Compact the small files written by streaming into a few large files per visit date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from shoptrail.catalog import query
from shoptrail.functions.fingerprints import fingerprint
from shoptrail.operators.joins import look_up
from shoptrail.schema import HIT_COLUMNS
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.placement import read_in_file_groups, collect_file_stats
from shoptrail.sources.snapshots import UNSORTED_WRITE_CONF, SnapshotTable
from shoptrail.workspace import new_work_folder, session_settings

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Approximate ratio of a row's shuffle size to its size in Parquet.
_SHUFFLE_EXPANSION_FACTOR = 3

# Maximum number of tasks to distribute dates across. Above this, Spark's shuffle sorts its input.
_MAX_DATE_TASKS = 200


class RowCountMismatch(RuntimeError):
    """The compacted row count differs from the source, so the output was not committed."""


def compact(
    hits: DataFrame, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> SnapshotTable:
    """Compact file-backed ``hits`` into files of about ``file_bytes``, partitioned by visit date.

    The source may be the table at ``path`` itself. An existing table keeps its partitioning.
    """
    table = SnapshotTable(hits.sparkSession, path)
    if not table.exists():
        table = SnapshotTable(hits.sparkSession, path, partition_by="visit_date")
    compact_into(table, hits, file_bytes)
    return table


def compact_into(
    table: SnapshotTable, hits: DataFrame, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Overwrite ``table`` with a compacted copy of file-backed ``hits``.

    Large date partitions are written by multiple tasks. The row count is validated before the
    commit. The shuffle is skipped if the source files already match the table's partitioning.
    """
    spark = hits.sparkSession
    file_stats = collect_file_stats(hits, table.partition_by)
    expected_rows = sum(file.rows for file in file_stats)
    total_bytes = sum(file.size for file in file_stats)
    rows = (
        read_in_file_groups(hits, file_stats, file_bytes)
        if table.partition_by
        else hits
    )

    def validate_row_count(written: DataFrame) -> None:
        if (actual_rows := written.count()) != expected_rows:
            raise RowCountMismatch(
                f"the source has {expected_rows} rows, its rewrite {actual_rows}"
            )

    max_date_count = sum(file.values for file in file_stats)
    sizing_conf = {
        "spark.sql.files.maxRecordsPerFile": max(
            file_bytes * expected_rows // (total_bytes or 1), 1
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": file_bytes
        * _SHUFFLE_EXPANSION_FACTOR,
        # Don't coalesce small date partitions: a task with few dates can write without sorting.
        "spark.sql.shuffle.partitions": min(max(max_date_count, 1), _MAX_DATE_TASKS),
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, sizing_conf | UNSORTED_WRITE_CONF):
        table.replace(rows, check=validate_row_count)


def contents_by_date(hits: DataFrame) -> DataFrame:
    """Summarize rows, visitors, load times and files per visit date for file-backed ``hits``."""
    distinct_counts = (
        hits.select("visit_date", "full_visitor_id", *fingerprint(HIT_COLUMNS))
        .distinct()
        .groupBy("visit_date")
        .agg(
            count("*").alias("distinct_hits"),
            count_distinct("full_visitor_id").alias("unique_visitors"),
        )
    )
    date_stats = hits.groupBy("visit_date").agg(
        count("*").alias("hits"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        count_distinct("_metadata.file_path").cast("int").alias("data_files"),
    )
    return look_up(date_stats, distinct_counts, ["visit_date"]).select(
        "visit_date",
        "hits",
        "distinct_hits",
        "unique_visitors",
        "first_loaded",
        "last_loaded",
        "data_files",
    )


@query(sql="contents_by_date")
def compact_lake_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake table by visit date and return statistics for each date."""
    table = compact(
        Dataset(spark, data_dir).hits(), new_work_folder(spark, "compacted")
    )
    return contents_by_date(table.read())
