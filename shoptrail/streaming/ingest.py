"""Ingest topic messages into a lake table as cleaned, typed hits."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    lit,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from shoptrail.catalog import query
from shoptrail.operators.added_fields import AddedField, with_added_fields
from shoptrail.operators.cleaning import (
    COUNTRY_RECODES,
    drop_empty_hits,
    enrich,
    has_content,
)
from shoptrail.operators.codec import decode_hits, cast_hit_fields, with_wire_texts
from shoptrail.operators.dedup import deduplicate_stream_by_digest
from shoptrail.operators.merging import with_merge_columns
from shoptrail.schema import (
    ENVELOPE_SCHEMA,
    HIT_COLUMNS,
    INGESTED_HIT_SCHEMA,
    MESSAGE_KEY,
    PLACEHOLDER,
    REJECTED_MESSAGE_SCHEMA,
    STORED_HIT_SCHEMA,
    fields_named,
)
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import DATE_COLUMN, LakeTable
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.sources.topics import StartPosition, Topic
from shoptrail.streaming.runner import (
    RunOptions,
    await_all,
    get_backlog_options,
    require_table_on_resume,
    start_appending,
    start_snapshot_append,
    stopped_on_failure,
)
from shoptrail.workspace import new_work_folder

_PROVENANCE_FIELDS = (
    *(ENVELOPE_SCHEMA[name] for name in MESSAGE_KEY),
    STORED_HIT_SCHEMA["loaded_at"],
)


def parse_and_clean_hits(
    messages: DataFrame,
    country_recodes: Mapping[str, str | None] = COUNTRY_RECODES,
    dedup_key: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse messages into hits, drop empty ones, recode countries and derive minutes on site.

    If ``dedup_key`` is set, only the first hit per key is kept. Keys are compared as typed values,
    so message formatting doesn't matter. ``keep`` lists the envelope columns to pass through.
    """
    hits = drop_empty_hits(decode_hits(messages, keep))
    if dedup_key:
        hits = deduplicate_stream_by_digest(hits, dedup_key)
    return enrich(hits, country_recodes)


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the raw messages :func:`parse_and_clean_hits` drops as empty, with a ``reason``."""
    # A hit with a visitor ID is never empty, so fully decode only the few messages without one.
    with_visitor_id = decode_hits(
        messages, messages.columns, fields_named(["full_visitor_id"])
    )
    missing_visitor_id = with_visitor_id.filter(
        coalesce("full_visitor_id", lit(PLACEHOLDER)) == PLACEHOLDER
    )
    parsed = with_wire_texts(missing_visitor_id).withColumn(
        "is_object", isnotnull("wire")
    )
    reason = (
        when(coalesce(octet_length("msg_value"), lit(0)) == 0, "no_value")
        .when(~col("is_object"), "not_json_object")
        .otherwise("empty_hit")
    )
    empty_hits = cast_hit_fields(parsed, keep=[*messages.columns, "is_object"]).filter(
        ~has_content()
    )
    return empty_hits.select(*messages.columns, reason.alias("reason"))


@dataclass(frozen=True)
class IngestJob:
    """Appends hits from ``topic`` to the lake table at ``table_path`` with exactly-once semantics.

    ``start_at`` applies only to the first run with a given ``progress_path``. If
    ``quarantine_path`` is set, rejected messages are written to a separate table. ``provenance``
    adds each hit's partition, offset and ``loaded_at``, which jobs with a lateness limit require.
    ``by_date`` partitions the table by visit date to enable partition pruning.

    ``added_fields`` are stored as extra columns and can be introduced between runs; they are null
    for rows from earlier runs. They are ignored when deciding whether a hit is empty.
    """

    topic: Topic
    table_path: str
    progress_path: str
    countries: Mapping[str, str | None] = field(default_factory=COUNTRY_RECODES.copy)
    dedup_key: Sequence[str] = ()
    start_at: StartPosition = "earliest"
    quarantine_path: str | None = None
    provenance: bool = False
    table_format: str = "parquet"
    by_date: bool = False
    added_fields: Sequence[AddedField] = ()

    @property
    def table(self) -> LakeTable:
        """The table of accepted hits."""
        provenance_fields = _PROVENANCE_FIELDS if self.provenance else ()
        schema = StructType(
            [*INGESTED_HIT_SCHEMA, *provenance_fields, *self._added_columns]
        )
        return LakeTable(self.table_path, schema, self.table_format)

    @property
    def quarantine(self) -> LakeTable:
        """The table of rejected messages, which retains their raw bytes for replay."""
        return LakeTable(
            self.quarantine_path, REJECTED_MESSAGE_SCHEMA, self.table_format
        )

    def start(
        self,
        spark: SparkSession,
        options: RunOptions = RunOptions(),
        handle: SnapshotTable | None = None,
    ) -> list[StreamingQuery]:
        """Start one query per table, so that each table commits together with its checkpoint.

        Once a maintenance job has written the table, batches are committed as new snapshot
        versions. Pass that job's table ``handle`` so that a later erasure in the same run can
        delete the ingested files.
        """
        checkpoint_path = f"{self.progress_path}/hits"
        require_table_on_resume(spark, self.table_path, checkpoint_path)
        messages = self.topic.subscribe(spark, self.progress_path, self.start_at)
        hits = self._rows_to_store(messages)
        self.table.widen(spark, self._added_columns)

        start_append = partial(
            start_appending, options=options, table_format=self.table_format
        )
        snapshot_table = handle or SnapshotTable(spark, self.table_path)
        if snapshot_table.exists():
            if snapshot_table.partition_by == "hit_day":
                hits = with_merge_columns(hits, "inserted")
            queries = [
                start_snapshot_append(hits, snapshot_table, checkpoint_path, options)
            ]
        else:
            partition_columns = [DATE_COLUMN] if self.by_date else []
            queries = [
                start_append(
                    hits,
                    self.table_path,
                    checkpoint_path,
                    partition_by=partition_columns,
                )
            ]
        if self.quarantine_path:
            with stopped_on_failure(queries):
                rejected, checkpoint_path = (
                    rejected_messages(messages),
                    f"{self.progress_path}/quarantine",
                )
                queries.append(
                    start_append(rejected, self.quarantine_path, checkpoint_path)
                )
        return queries

    def run(
        self,
        spark: SparkSession,
        options: RunOptions = RunOptions(),
        handle: SnapshotTable | None = None,
    ) -> None:
        """Start the job and wait for it to terminate."""
        await_all(self.start(spark, options, handle))

    @property
    def _added_columns(self) -> list[StructField]:
        return [
            StructField(added_field.name, added_field.type)
            for added_field in self.added_fields
        ]

    def _rows_to_store(self, messages: DataFrame) -> DataFrame:
        passthrough_columns = [
            *MESSAGE_KEY,
            *(added_field.name for added_field in self.added_fields),
        ]
        extended_messages = with_added_fields(messages, self.added_fields)
        hits = parse_and_clean_hits(
            extended_messages, self.countries, self.dedup_key, passthrough_columns
        )
        return hits.withColumn("loaded_at", current_timestamp()).select(
            self.table.schema.names
        )


def _run_ingest_job(
    spark: SparkSession, data_dir: str, work_dir: str, **job_kwargs
) -> IngestJob:
    topic = Dataset(spark, data_dir).topic()
    job = IngestJob(topic, f"{work_dir}/hits", f"{work_dir}/progress", **job_kwargs)
    job.run(spark, get_backlog_options(spark, topic.path))
    return job


@query(sql="ingested_hits")
def ingest_topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new lake table: parse, clean, recode and derive minutes on site."""
    return _run_ingest_job(
        spark, data_dir, new_work_folder(spark, "ingest")
    ).table.read(spark)


@query(sql="distinct_ingested_hits")
def ingest_dedup_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a new lake table, dropping duplicate hits."""
    work_dir = new_work_folder(spark, "ingest-dedup")
    return _run_ingest_job(spark, data_dir, work_dir, dedup_key=HIT_COLUMNS).table.read(
        spark
    )


@query(sql="rejected_messages")
def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and list quarantined messages with their reason, partition and offset."""
    work_dir = new_work_folder(spark, "quarantine")
    job = _run_ingest_job(
        spark, data_dir, work_dir, quarantine_path=f"{work_dir}/rejected"
    )
    value_bytes = octet_length("msg_value").alias("value_bytes")
    return job.quarantine.read(spark).select(
        *MESSAGE_KEY, "msg_time", "reason", value_bytes
    )
