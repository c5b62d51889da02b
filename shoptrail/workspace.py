"""Intermediate results, persisted to the cluster's shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession

from shoptrail.sources.files import Location, OwnFolder

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shoptrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for one run's tables and checkpoints."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, clean up shuffle files, and read the table back.

    ``path`` defaults to a new location in the shared folder. Unlike a checkpoint, the table is
    compressed and supports column pruning.
    """
    spark = rows.sparkSession
    path = path or new_work_folder(spark, "table")
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class Scratch:
    """Context manager for temporary tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = Location(spark, get_shared_folder(spark)).new_subfolder()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Like :func:`stored`, but the table is deleted when the context exits."""
        return stored(rows, self._folder.new_subfolder().path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for reuse across actions and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def measure(rows: DataFrame, /, **aggregates: Column) -> Row:
    """Collect the named aggregates over all ``rows`` for use in driver-side control flow."""
    return rows.agg(*(expr.alias(name) for name, expr in aggregates.items())).first()


class IterationState:
    """The state of an iterative job, written to a table after each iteration.

    A checkpoint would also truncate the lineage, but it inherits the planner's size estimate. Each
    join multiplies that estimate, making it too large to compute with after a dozen iterations.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Location(spark, new_work_folder(spark, "sweeps"))
        self._last: OwnFolder | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the new state and delete the previous one."""
        folder = self._folder.new_subfolder()
        state_df = stored(rows, folder.path)
        if self._last:
            self._last.remove()
        self._last = folder
        return state_df


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
