"""Versioned Parquet tables with atomic full-table and partition overwrites.

An in-place overwrite deletes before it writes: readers see a partial table, and a crash loses
data. Instead, Spark writes to a new folder, and a small versioned JSON manifest then lists the
folders that make up the table. A table supports only one writer at a time.
"""

import time
from collections import deque
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from shoptrail.sources.files import Location, OwnFolder
from shoptrail.sources.placement import (
    MAX_OPEN_FILES,
    ColocatedRows,
    repartition_scattered_rows,
)
from shoptrail.workspace import session_settings

# For writing few rows to many partitions; otherwise a single task writes all files sequentially.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}

# For tasks that write few partitions: keep one file open per partition instead of sorting all rows.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}

# Prevent Spark from running a union of single-partition DataFrames as one task.
_COLOCATED_WRITE_CONF = UNSORTED_WRITE_CONF | {
    "spark.sql.unionOutputPartitioning": False
}

# Smaller input splits mean each task writes to fewer partitions.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}

_CODEC_CONF_KEY = "spark.sql.parquet.compression.codec"
_DEFAULT_CODEC = "zstd"

_POLL_SECONDS = 0.2
_PARTITION_LABEL_COLUMN = "part"
_NULL_PARTITION_LABEL = "none"
_PARTITION_TYPES = ("date", "int", "bigint")


class SnapshotTable:
    """A handle to the versioned table at ``path``.

    ``partition_by`` names a low-cardinality date or integer column. An existing table is opened
    with the partition column it was written with. Files from the last ``keep_versions``
    superseded versions are retained for in-flight reads.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keep_versions: int = 10,
    ):
        self.spark = spark
        self.path = path
        self._versions = Location(spark, f"{path}/_versions")
        self._data = Location(spark, f"{path}/data")
        self._keep_versions = keep_versions
        self._own_folders: dict[str, OwnFolder] = {}
        self._replaced: deque[set[str]] = deque()
        self._number = 0
        self._version: dict[str, Any] = {
            "partition_by": partition_by,
            "folders": {},
            "notes": {},
        }
        self._current()
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{path} is laid out by {self.partition_by}, not by {partition_by}"
            )

    @property
    def partition_by(self) -> str | None:
        return self._version["partition_by"]

    def exists(self) -> bool:
        return "schema" in self._current()

    def await_first_version(self, timeout_seconds: float = 600) -> bool:
        """Wait for any in-progress initial write and return whether the table exists."""
        deadline = time.monotonic() + timeout_seconds
        while not self.exists() and self._data.names() and time.monotonic() < deadline:
            time.sleep(_POLL_SECONDS)
        return self.exists()

    def notes(self) -> Mapping[str, Any]:
        """Return the metadata that writers committed with their data, such as source offsets."""
        return self._current()["notes"]

    def generation(self) -> int:
        """Return the version that created the table or last replaced files, or 0 if there is none.

        The table is append-only within a generation, so it can be read as a stream.
        """
        return self._current().get("generation", 0)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current version, optionally pruned to the given partition values."""
        if not self.exists():
            raise FileNotFoundError(f"no table has been written at {self.path}")
        folders = self._version["folders"]
        labels = folders if partitions is None else _get_partition_labels(partitions)
        selected_folders = [
            folder for label in labels for folder in folders.get(label, ())
        ]
        return self._read_folders(
            selected_folders, StructType.fromJson(self._version["schema"])
        )

    def folders(self) -> list[str]:
        """List the folders in the current version, relative to the table path."""
        return sorted(
            f"data/{folder}" for folder in _get_version_folders(self._current())
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values in ``df`` as strings."""
        return [row[0] for row in df.select(self._label()).distinct().collect()]

    def create_if_missing(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before the first write."""
        if not self.exists():
            self._publish(schema, {}, None)

    def replace(
        self,
        df: DataFrame | ColocatedRows,
        partitions: Collection | None = None,
        notes: Mapping[str, Any] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        into: int | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``.

        Rows for any other partition are appended to it. ``check`` validates the written data
        before the commit and can abort it by raising an error. If ``into`` names the partition
        that all rows belong to, their order is preserved. :class:`ColocatedRows` are written by
        the tasks that hold them, without a shuffle.
        """
        if is_colocated := isinstance(df, ColocatedRows):
            df = df.rows
        folders = self._current()["folders"]
        replaced_labels = (
            folders if partitions is None else _get_partition_labels(partitions)
        )
        next_folders = {
            label: paths
            for label, paths in folders.items()
            if label not in replaced_labels
        }
        for label, folder in self._write(df, check, into, is_colocated).items():
            next_folders[label] = [*next_folders.get(label, ()), folder]
        self._publish(df.schema, next_folders, notes)

    def lay_out(self, df: DataFrame, partition_by: str) -> None:
        """Overwrite the whole table with ``df`` and make ``partition_by`` its partition column."""
        previous_version = self._current()
        previous_number = self._number
        self._version = {**previous_version, "partition_by": partition_by}
        try:
            with session_settings(df.sparkSession, _SMALL_SPLIT_CONF):
                self.replace(repartition_scattered_rows(df, partition_by))
        finally:
            if self._number == previous_number:
                self._version = previous_version

    def append(self, df: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append ``df`` without rewriting existing files."""
        self.replace(df, (), notes)

    def note(self, notes: Mapping[str, Any]) -> None:
        """Record ``notes`` in a metadata-only commit."""
        version = self._current()
        self._publish(StructType.fromJson(version["schema"]), version["folders"], notes)

    def discard_replaced(self, keep_versions: int = 0) -> None:
        """Delete the files that this instance wrote and later replaced."""
        while len(self._replaced) > keep_versions:
            for folder in self._replaced.popleft() & self._own_folders.keys():
                write_dir = self._own_folders.pop(folder)
                in_use = write_dir in self._own_folders.values()
                write_dir.remove(folder.partition("/")[2] if in_use else None)

    def unused_folders(self) -> list[str]:
        """List the paths not referenced by the current version, for the table owner to clean up.

        If a plain Parquet table was rewritten in place, this includes its files and folders.
        """
        referenced = _get_version_folders(self._current())
        unreferenced = []
        for write_id in self._data.names():
            folders = set(self._folders_of(write_id).values())
            unreferenced += (
                sorted(folders - referenced) if folders & referenced else [write_id]
            )
        root = Location(self.spark, self.path)
        unversioned = [
            name for name in root.names() if name.endswith(".parquet") or "=" in name
        ]
        superseded = (
            [f"{root.path}/{name}" for name in sorted(unversioned)]
            if self.exists()
            else []
        )
        return [f"{self._data.path}/{folder}" for folder in unreferenced] + superseded

    def _label(self) -> Column:
        value = col(self.partition_by) if self.partition_by else lit(None)
        return coalesce(value.cast("string"), lit(_NULL_PARTITION_LABEL))

    def _write(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None,
        into: int | None,
        is_colocated: bool,
    ) -> dict[str, str]:
        if (
            self.partition_by
            and dict(df.dtypes)[self.partition_by] not in _PARTITION_TYPES
        ):
            raise TypeError(f"{self.partition_by} must be a date or an integer")
        codec = df.sparkSession.conf.get(_CODEC_CONF_KEY, None) or _DEFAULT_CODEC
        write_dir = self._data.new_subfolder()
        try:
            if self.partition_by and into is None:
                labelled_df = df.withColumn(_PARTITION_LABEL_COLUMN, self._label())
                if not is_colocated:
                    # Rebalancing gives small partitions one file each and splits large ones.
                    labelled_df = labelled_df.hint("rebalance", _PARTITION_LABEL_COLUMN)
                with session_settings(
                    df.sparkSession, _COLOCATED_WRITE_CONF if is_colocated else {}
                ):
                    labelled_df.write.partitionBy(_PARTITION_LABEL_COLUMN).parquet(
                        write_dir.path, compression=codec
                    )
            else:
                (label,) = _get_partition_labels([into])
                df.write.parquet(
                    f"{write_dir.path}/{_PARTITION_LABEL_COLUMN}={label}",
                    compression=codec,
                )
            written_folders = self._folders_of(write_dir.name)
            if check:
                check(self._read_folders(written_folders.values(), df.schema))
        except Exception:
            write_dir.remove()
            raise
        if not written_folders:
            write_dir.remove()
        self._own_folders.update(dict.fromkeys(written_folders.values(), write_dir))
        return written_folders

    def _folders_of(self, write_id: str) -> dict[str, str]:
        prefix = f"{_PARTITION_LABEL_COLUMN}="
        names = [
            name for name in (self._data / write_id).names() if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): f"{write_id}/{name}" for name in names}

    def _read_folders(self, folders: Collection[str], schema: StructType) -> DataFrame:
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)

    def _publish(
        self,
        schema: StructType,
        folders: dict[str, list[str]],
        notes: Mapping[str, Any] | None,
    ) -> None:
        version = {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_by,
            "folders": folders,
            "notes": {**self._version["notes"], **(notes or {})},
        }
        replaced_folders = _get_version_folders(self._version) - _get_version_folders(
            version
        )
        version["generation"] = self._version.get("generation", 0)
        if replaced_folders or not self._number:
            version["generation"] = self._number + 1
        self._version_file(self._number + 1).create_json(version)
        self._replaced.append(replaced_folders)
        self._number, self._version = self._number + 1, version
        self.discard_replaced(self._keep_versions)

    def _current(self) -> dict[str, Any]:
        """Load the latest manifest, using exponential search as streams create many versions."""
        latest, step = self._number, 1
        while step:
            if self._version_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        if latest != self._number:
            self._number, self._version = latest, self._version_file(latest).read_json()
        return self._version

    def _version_file(self, version_number: int) -> Location:
        return self._versions / f"{version_number:012d}.json"


def _get_partition_labels(partitions: Collection) -> set[str]:
    return {
        _NULL_PARTITION_LABEL if value is None else str(value) for value in partitions
    }


def _get_version_folders(version: Mapping[str, Any]) -> set[str]:
    return {folder for folders in version["folders"].values() for folder in folders}
