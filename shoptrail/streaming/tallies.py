"""Running aggregates with exact distinct counts, which Structured Streaming lacks natively."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.streaming.runner import RunOptions, require_table_on_resume, start_query
from shoptrail.workspace import cached

# ID of the batch that wrote a version of a group. Also the partition column of tables stored as
# LSM-style sorted runs.
BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class RunningAggregate:
    """Specification of the running aggregates to compute, grouped by ``keys``.

    ``totals`` are aggregates that Spark can keep in its state store, such as counts and minima.
    ``distinct`` are expressions whose distinct non-null values are counted.

    A single streaming aggregation holds one state entry per group and one per (group, distinct
    value). Unlike deduplication, it partially aggregates before the shuffle, so hot keys don't
    cause skew. A value is new if no other batch has updated its entry, and the number of new
    values is added to the group's stored count.
    """

    keys: Sequence[str] = ()
    totals: Mapping[str, Column] = field(default_factory=dict)
    distinct: Mapping[str, Column] = field(default_factory=dict)

    def entries(self, stream: DataFrame) -> DataFrame:
        """Build the streaming aggregation. In update mode it emits each batch's updated entries."""
        entry_keys = [_member(name, value) for name, value in self.distinct.items()]
        if self.totals:
            entry_keys.append(_member(None, lit("")))
        # Without a totals entry, keep null entries so that all-null groups still appear.
        is_needed = isnotnull("_member") | lit(not self.totals)
        is_new = isnotnull("_member") & (F.min("_batch") == F.max("_batch"))
        return (
            stream.select(
                "*", inline(array(*entry_keys)), current_timestamp().alias("_batch")
            )
            .filter(is_needed)
            .groupBy(*self.keys, "_measure", "_member")
            .agg(
                is_new.alias("_is_new"),
                *(total.alias(name) for name, total in self.totals.items()),
            )
            .drop("_member")
        )

    def changes(self, entries: DataFrame) -> DataFrame:
        """Return the running totals and counts of new distinct values for each updated group."""
        measure = col("_measure")
        is_new = col("_is_new")
        aggregated = entries.groupBy(*self.keys).agg(
            *(
                F.max(when(measure.isNull(), col(name))).alias(name)
                for name in self.totals
            ),
            *(
                count_if(is_new & (measure == name)).alias(name)
                for name in self.distinct
            ),
            count("*").alias("_entries"),
        )
        # Drop the row of null totals that a global aggregation returns for an empty batch.
        return aggregated.filter(col("_entries") > 0).drop("_entries")

    def merged(self, versions: DataFrame) -> DataFrame:
        """Merge per-batch versions into one row per group.

        Takes the latest totals by ``BATCH_ID_COLUMN`` and sums the distinct counts. All other
        columns are grouping keys.
        """
        columns = versions.drop(BATCH_ID_COLUMN).columns
        merged = versions.groupBy(
            versions.drop(BATCH_ID_COLUMN, *self.totals, *self.distinct).columns
        ).agg(
            *(max_by(name, BATCH_ID_COLUMN).alias(name) for name in self.totals),
            *(F.sum(name).alias(name) for name in self.distinct),
        )
        return merged.select(*columns)


def _member(measure: str | None, value: Column) -> Column:
    measure_column = lit(measure).cast("string").alias("_measure")
    return struct(measure_column, value.cast("string").alias("_member"))


@dataclass(frozen=True)
class RowCount:
    """A running row count per group, stored in the column ``name``.

    Row counts are additive, so they need only the output table and no streaming state. This suits
    keys with unbounded cardinality, such as the time windows of a stream.
    """

    keys: Sequence[str]
    name: str

    def entries(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self.keys)

    def changes(self, entries: DataFrame) -> DataFrame:
        return entries.groupBy(*self.keys).agg(count("*").alias(self.name))

    def merged(self, versions: DataFrame) -> DataFrame:
        grouped = versions.groupBy(versions.drop(BATCH_ID_COLUMN, self.name).columns)
        return grouped.agg(F.sum(self.name).alias(self.name)).select(
            *versions.drop(BATCH_ID_COLUMN).columns
        )


def start_aggregation(
    stream: DataFrame,
    aggregate: RunningAggregate | RowCount,
    table: SnapshotTable,
    progress_path: str,
    options: RunOptions,
    transform: Callable[[DataFrame], DataFrame] = lambda changes: changes,
    after_batch: Callable[[DataFrame], None] = lambda changes: None,
) -> StreamingQuery:
    """Incrementally compute ``aggregate`` over the stream and write it to ``table``.

    If the table is partitioned by ``BATCH_ID_COLUMN``, each batch's changes are appended and must
    be read through ``aggregate.merged``. Otherwise each batch rewrites the affected partitions.

    ``transform`` maps changed groups to the table schema and must derive the partition column
    from the grouping keys. The table records its last committed batch, so replays are idempotent.
    ``after_batch`` is called with the changed groups after the write, including on replay.
    """
    require_table_on_resume(stream.sparkSession, table.path, progress_path)
    entries = aggregate.entries(stream)
    is_partitioned_by_batch = table.partition_by == BATCH_ID_COLUMN
    schema_template = transform(aggregate.changes(entries))
    table.create_if_missing(
        (
            _with_batch_id(schema_template, 0)
            if is_partitioned_by_batch
            else schema_template
        ).schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        committed_metadata = table.notes()
        if committed_metadata.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{table.path} was filled under other progress than {progress_path}"
            )
        with cached(transform(aggregate.changes(batch))) as changes:
            # Count on replay too, because the state store only advances if the batch is consumed.
            num_changes = changes.count()
            if num_changes and batch_id > committed_metadata.get("batch_id", -1):
                metadata = {"stream_id": stream_id, "batch_id": batch_id}
                if is_partitioned_by_batch:
                    _append_and_compact_run(
                        table, aggregate, changes, num_changes, metadata
                    )
                else:
                    _rewrite_partitions(table, aggregate, changes, metadata)
            after_batch(changes)

    writer = entries.writeStream.outputMode("update").foreachBatch(write_batch)
    return start_query(stream.sparkSession, writer, progress_path, options)


def _rewrite_partitions(
    table: SnapshotTable,
    aggregate: RunningAggregate | RowCount,
    changes: DataFrame,
    metadata: Mapping[str, Any],
) -> None:
    partitions = table.partitions_of(changes) if table.partition_by else None
    versions = _with_batch_id(table.read(partitions), 0).unionByName(
        _with_batch_id(changes, 1)
    )
    table.replace(aggregate.merged(versions), partitions, metadata)


def _append_and_compact_run(
    table: SnapshotTable,
    aggregate: RunningAggregate | RowCount,
    changes: DataFrame,
    run_size: int,
    metadata: Mapping[str, Any],
) -> None:
    """Write the changes as a sorted run, merging in recent runs by size-tiered compaction.

    Each run ends up more than twice as large as the next, so the number of runs and the write
    amplification grow logarithmically with table size. Files are sorted by their first column to
    enable data skipping.
    """
    batch_id = metadata["batch_id"]
    runs = list(table.notes().get("runs", ()))
    compacted_batch_ids = []
    while runs and runs[-1]["size"] <= 2 * run_size:
        run_size += runs[-1]["size"]
        compacted_batch_ids.append(runs.pop()[BATCH_ID_COLUMN])
    new_run = table.read(compacted_batch_ids).unionByName(
        _with_batch_id(changes, batch_id)
    )
    if compacted_batch_ids:
        new_run = _with_batch_id(aggregate.merged(new_run), batch_id)
    metadata = {
        **metadata,
        "runs": [*runs, {BATCH_ID_COLUMN: batch_id, "size": run_size}],
    }
    table.replace(
        new_run.sortWithinPartitions(new_run.columns[0]),
        compacted_batch_ids,
        metadata,
        into=batch_id,
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH_ID_COLUMN, lit(batch_id).cast("long"))
