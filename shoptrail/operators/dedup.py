"""Deduplication by key for batch and streaming DataFrames."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    to_json,
    unhex,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shoptrail.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint

# Target number of uncompressed bytes sorted per task.
TASK_BYTES = 128 * 1024 * 1024

# Number of key hash buckets used to estimate data size and detect hot keys.
_NUM_BUCKETS = 4096
_FIELD_BYTES = 8

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order``, with all columns. Null keys compare equal.

    ``rows`` is sized eagerly and read again later, so it must be deterministic. It is then
    repartitioned by key according to its uncompressed size. Spark would size partitions by
    compressed bytes, leaving each task to sort many times the size of its input files.

    Buckets with a hot key are spread over partitions of the same target size, each of which emits
    one row per key. No task sorts all rows of a hot key, even if they come from one small file.
    """
    key_hash = xxhash64(lit(0), *keys)
    bucket = pmod(key_hash, lit(_NUM_BUCKETS))
    bucket_sizes = dict(
        rows.groupBy(bucket).agg(F.sum(_estimate_row_bytes(rows))).collect()
    )
    total_bytes = sum(bucket_sizes.values())
    if total_bytes <= TASK_BYTES:
        return _ranked_first(rows, keys, order)

    hot_buckets = {
        bucket_id: size
        for bucket_id, size in bucket_sizes.items()
        if size > total_bytes / _NUM_BUCKETS + TASK_BYTES
    }
    hot_bytes = sum(hot_buckets.values())
    num_partitions = _estimate_num_partitions(rows, total_bytes - hot_bytes)
    is_hot = bucket.isin(list(hot_buckets)) if hot_buckets else lit(False)
    partitioned = (
        rows.filter(~is_hot)
        .withColumn("_key_hash", key_hash)
        .repartition(num_partitions, "_key_hash")
    )
    deduplicated = _ranked_first(partitioned, [*keys, "_key_hash"], order).drop(
        "_key_hash"
    )
    if not hot_buckets:
        return deduplicated
    hot_rows = _repartition_by_content(
        rows.filter(is_hot), _estimate_num_partitions(rows, hot_bytes)
    )
    return deduplicated.union(_ranked_first(hot_rows, keys, order))


def _estimate_num_partitions(rows: DataFrame, size: int) -> int:
    """Return enough partitions to sort ``size`` bytes and use every core."""
    return max(
        math.ceil(size / TASK_BYTES), rows.sparkSession.sparkContext.defaultParallelism
    )


def _repartition_by_content(rows: DataFrame, tasks: int) -> DataFrame:
    """Repartition into ``tasks`` partitions by full-row hash, which is stable across task retries.

    Exact duplicates would all land in one partition, so most of them are dropped first.
    """
    hashed = rows.select(
        "*", *fingerprint([_to_hashable(field) for field in rows.schema])
    )
    return (
        _deduplicate_arrow_batches(hashed, FINGERPRINT_COLUMNS)
        .repartition(tasks, *FINGERPRINT_COLUMNS)
        .drop(*FINGERPRINT_COLUMNS)
    )


def _to_hashable(field: StructField) -> Column:
    """Encode nested values as lossless JSON: Spark's hash rejects maps and skips nested nulls."""
    value = col(f"`{field.name}`")
    is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
    return to_json(value, _TIMESTAMP_FORMAT_OPTIONS) if is_nested else value


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes. Nested values count as fixed-width fields."""
    var_length_fields = [
        field
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    lengths = (
        coalesce(octet_length(f"`{field.name}`"), lit(0)) for field in var_length_fields
    )
    return sum(lengths, lit(_FIELD_BYTES * len(rows.columns)).cast("long"))


def _ranked_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row per key. Spark also limits map-side, so a task shuffles one per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .filter(col("_position") == 1)
        .drop("_position")
    )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit one row per key, from the first micro-batch that contains the key.

    State is kept indefinitely unless one of the key columns has a watermark.
    """
    return _deduplicate_arrow_batches(stream, keys).dropDuplicates(list(keys))


def deduplicate_stream_by_digest(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`deduplicate_stream`, but keep only a 32-byte digest of each key in state."""
    schema = stream.schema
    values = [_to_canonical_string(col(key), schema[key].dataType) for key in keys]
    digest = unhex(sha2(to_json(array(*values)), 256))
    return deduplicate_stream(stream.withColumn("_digest", digest), ["_digest"]).drop(
        "_digest"
    )


def _deduplicate_arrow_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop duplicates within each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side step, so every duplicate of a hot key would reach the
    same task. This cuts them to one in thousands. Only the key columns are sent to Python.
    """
    key_names = [f"key_{i}" for i in range(len(keys))]

    @arrow_udf("boolean")
    def is_first(*columns: pa.Array) -> pa.Array:
        row_numbers = pa.array(np.arange(len(columns[0])))
        batch = pa.table([*columns, row_numbers], names=[*key_names, "row"])
        first_rows = batch.group_by(key_names, use_threads=False).aggregate(
            [("row", "min")]
        )
        return pc.is_in(row_numbers, first_rows["row_min"])

    return df.filter(is_first.asNondeterministic()(*keys))


def _to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Cast to a canonical string: timestamps as epoch microseconds, and -0.0 as 0.0."""
    if isinstance(data_type, TimestampType):
        value = unix_micros(value)
    elif isinstance(data_type, DoubleType):
        value = value + 0.0
    return value.cast("string")
