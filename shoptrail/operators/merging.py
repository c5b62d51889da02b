"""Merging hits into a stored table by hit key, as insert-only or as a last-write-wins upsert.

Mergeable rows have three extra columns. ``hit_day`` is derived from the key, so a key never changes
partition. ``origin`` records how the row was written. ``version`` is the position of the source
message, or null for rows that did not come from a message.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    desc,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from shoptrail.functions.hits import any_row, hit_key_struct
from shoptrail.functions.times import utc_date
from shoptrail.operators.dedup import first_per_key
from shoptrail.operators.joins import look_up, broadcast_materialized_if_small
from shoptrail.schema import HIT_KEY

# Columns that determine which message is newer, in order of precedence.
VERSION_COLUMNS = ("msg_time", "msg_partition", "msg_offset")
_VERSION_TYPE = "struct<msg_time: timestamp, msg_partition: int, msg_offset: bigint>"


def with_merge_columns(
    hits: DataFrame, origin: str, version: Column | None = None
) -> DataFrame:
    """Add the three merge columns. A missing ``loaded_at`` column defaults to the current time."""
    loaded_at = col("loaded_at") if "loaded_at" in hits.columns else current_timestamp()
    return hits.withColumns(
        {
            "loaded_at": loaded_at,
            "hit_day": utc_date("hit_time"),
            "origin": lit(origin),
            "version": (lit(None) if version is None else version).cast(_VERSION_TYPE),
        }
    )


def align_to_schema(target: DataFrame, df: DataFrame) -> DataFrame:
    """Select the columns of ``target`` from ``df``, filling missing columns with nulls."""
    missing_fields = [field for field in target.schema if field.name not in df.columns]
    padded = df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )
    return padded.select(*target.columns)


def find_missing_rows(existing: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose hit key is not in ``existing``."""
    existing_keys = existing.select(hit_key_struct().alias("_key")).distinct()
    return look_up(_with_merge_key(df), existing_keys, ["_key"], "left_anti").drop(
        "_key"
    )


def find_rows_to_upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest ``incoming`` row per key, unless an ``existing`` row is at least as new.

    ``replaces`` is true if the key already exists. ``incoming`` is read several times, and only
    the existing rows that match its keys are aggregated.
    """
    key_hash = xxhash64(hit_key_struct())
    incoming_hashes = broadcast_materialized_if_small(
        incoming.select(key_hash.alias("_digest"))
    )
    latest = first_per_key(incoming, HIT_KEY, [desc("version")])
    existing_versions = (
        _with_merge_key(existing)
        .join(incoming_hashes, key_hash == col("_digest"), "left_semi")
        .groupBy("_key")
        .agg(
            F.max("version").alias("_stored_version"),
            any_row(col("origin") != "inserted").alias("_in_first_copy"),
        )
    )
    return (
        look_up(_with_merge_key(latest), existing_versions, ["_key"], "left")
        .filter(isnull("_stored_version") | (col("version") > col("_stored_version")))
        .withColumn(
            "origin", when(col("_in_first_copy"), "updated").otherwise("inserted")
        )
        .select(*incoming.columns, isnotnull("_in_first_copy").alias("replaces"))
    )


def apply_upserts(existing: DataFrame, upserts: DataFrame) -> DataFrame:
    """Merge ``upserts`` into ``existing``, replacing all rows with a matching key."""
    return find_missing_rows(upserts, existing).unionByName(upserts)


def _with_merge_key(hits: DataFrame) -> DataFrame:
    return hits.withColumn("_key", hit_key_struct())
