"""Colocate each table partition's rows in its write tasks, with little or no shuffle.

A row takes several times more space in a shuffle than in a file, so rows that are already
clustered by file are best written by the tasks that read them.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, xxhash64

# Maximum concurrent partition writers per task. A task only sorts its rows above this limit.
MAX_OPEN_FILES = 32

# Minimum size for a run (one partition's rows in one source file) to get its own output file.
MIN_RUN_ROWS = 5_000

# Above these limits the query plan would grow too large, so rows are shuffled instead.
_MAX_RUNS = 50_000
_MAX_FILE_GROUPS = 500

_FILE_PATH_COLUMN = "_metadata.file_path"


@dataclass(frozen=True)
class ColocatedRows:
    """Rows that can be written without a shuffle because each partition spans few tasks."""

    rows: DataFrame


def repartition_scattered_rows(df: DataFrame, column: str) -> DataFrame | ColocatedRows:
    """Repartition by ``column``, leaving runs of at least ``MIN_RUN_ROWS`` rows unshuffled.

    Returns ``df`` unchanged if it has no such runs or no file metadata.
    """
    try:
        run_key = xxhash64(df.metadataColumn("_metadata")["file_path"], column)
    except AnalysisException:
        # The DataFrame is not read directly from files, so it has no file metadata.
        return df
    run_counts = (
        df.groupBy(run_key.alias("run")).count().filter(col("count") >= MIN_RUN_ROWS)
    )
    long_runs = run_counts.orderBy(desc("count")).limit(_MAX_RUNS).collect()
    if not long_runs:
        return df
    in_long_run = run_key.isin([row.run for row in long_runs])
    return ColocatedRows(
        df.filter(in_long_run).union(df.filter(~in_long_run).hint("rebalance", column))
    )


def collect_file_stats(df: DataFrame, column: str | None) -> list[Row]:
    """Collect each file's ``path``, ``size`` and row count (``rows``).

    Also includes the distinct count (``values``) and string minimum (``least``) of ``column``.
    """
    partition_value = col(column) if column else lit(None)
    run_counts = df.groupBy(
        _FILE_PATH_COLUMN, "_metadata.file_size", partition_value
    ).count()
    return (
        run_counts.toDF("path", "size", "value", "rows")
        .groupBy("path", "size")
        .agg(
            F.sum("rows").alias("rows"),
            count("*").alias("values"),
            F.min(col("value").cast("string")).alias("least"),
        )
        .collect()
    )


def read_in_file_groups(
    df: DataFrame, files: Sequence[Row], task_bytes: int
) -> DataFrame | ColocatedRows:
    """Bin-pack ``files`` so that a single task reads each partition, up to ``task_bytes``.

    Returns ``df`` unchanged if a file spans multiple partitions or too many tasks are needed.
    """
    if not files or any(file.values > 1 for file in files):
        return df
    files_by_partition = defaultdict(list)
    for file in files:
        files_by_partition[file.least].append(file)

    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_bytes = min(task_bytes, _total_bytes(files) / parallelism)
    file_groups: list[list[Row]] = []
    free_bytes, free_slots = 0, 0
    for partition_files in sorted(
        files_by_partition.values(), key=_total_bytes, reverse=True
    ):
        if _total_bytes(partition_files) > free_bytes or not free_slots:
            file_groups.append([])
            free_bytes = target_bytes
            free_slots = MAX_OPEN_FILES - 1
        file_groups[-1] += partition_files
        free_bytes = free_bytes - _total_bytes(partition_files)
        free_slots = free_slots - 1
    if len(file_groups) > _MAX_FILE_GROUPS:
        return df

    def read_group(file_group: list[Row]) -> DataFrame:
        group_df = df.filter(
            col(_FILE_PATH_COLUMN).isin([file.path for file in file_group])
        )
        return group_df.coalesce(math.ceil(_total_bytes(file_group) / task_bytes))

    return ColocatedRows(
        reduce(lambda left, right: left.union(right), map(read_group, file_groups))
    )


def _total_bytes(files: Sequence[Row]) -> int:
    return sum(file.size for file in files)
