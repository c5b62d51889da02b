"""Audit the topic for data that ingestion would drop or ignore, and for gaps in the log."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    translate,
    try_element_at,
)

from shoptrail.catalog import query
from shoptrail.functions.hits import present
from shoptrail.functions.times import utc_date
from shoptrail.operators.cleaning import blanks_to_nulls
from shoptrail.operators.codec import (
    decode_hits,
    cast_hit_fields,
    with_wire_map,
    with_wire_texts,
)
from shoptrail.operators.sequences import with_previous
from shoptrail.schema import HIT_COLUMNS, HIT_KEY, PLACEHOLDER, WIRE_NAMES, fields_named
from shoptrail.sources.dataset import Dataset

_OFFSETS_PER_BLOCK = 1_000_000


def conversion_outcomes(messages: DataFrame) -> DataFrame:
    """Count parseable messages by type conversion outcome for each hit field."""
    parsed = with_wire_texts(messages).filter(present("wire"))
    raw_values = array(*(f"wire.{name}" for name in WIRE_NAMES))
    hits = cast_hit_fields(parsed.withColumn("texts", raw_values), keep=["texts"])
    cast_results = hits.select(
        "texts", array(*map(isnotnull, HIT_COLUMNS)).alias("fits")
    )

    raw_value = col("text")
    is_castable = get("fits", col("field_no"))
    has_value = ~raw_value.isin("", PLACEHOLDER)
    counts = (
        cast_results.select("fits", posexplode("texts").alias("field_no", "text"))
        .groupBy("field_no")
        .agg(
            count_if(raw_value.isNull()).alias("absent"),
            count_if(raw_value == "").alias("blank"),
            count_if(raw_value == PLACEHOLDER).alias("placeholder"),
            count_if(has_value & ~is_castable).alias("unfit"),
            count_if(has_value & is_castable).alias("usable"),
        )
    )
    fields = messages.sparkSession.tvf.posexplode(lit(list(HIT_COLUMNS)))
    field_stats = fields.toDF("field_no", "field_name").join(counts, "field_no", "left")
    return field_stats.drop("field_no").fillna(0)


def unknown_keys(messages: DataFrame) -> DataFrame:
    """Find top-level JSON keys outside the wire schema, with any case-insensitive match."""
    extra_keys = explode(array_except(map_keys("wire"), lit(list(WIRE_NAMES))))
    wire_name_lookup = map_from_arrays(
        lit([name.lower() for name in WIRE_NAMES]), lit(list(WIRE_NAMES))
    )
    lowercase_key = translate("json_key", ascii_uppercase, ascii_lowercase)
    return (
        with_wire_map(messages)
        .select(extra_keys.alias("json_key"), "msg_time")
        .groupBy("json_key")
        .agg(
            count("*").alias("messages"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("resembles", try_element_at(wire_name_lookup, lowercase_key))
    )


def offset_gaps(
    messages: DataFrame, offsets_per_block: int = _OFFSETS_PER_BLOCK
) -> DataFrame:
    """Summarise the offset range, offset gaps and out-of-order timestamps per topic partition."""
    lagged = with_previous(
        messages.select("msg_partition", "msg_offset", "msg_time"),
        keys=["msg_partition"],
        block=floor(col("msg_offset") / offsets_per_block),
        order=["msg_offset"],
        columns=["msg_offset", "msg_time"],
    )
    gap_size = greatest(col("msg_offset") - col("previous.msg_offset") - 1, lit(0))
    return lagged.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
        count_if(col("msg_time") < col("previous.msg_time")).alias("time_reversals"),
    )


def reconciliation(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Count the hit keys per day found in the topic only, the lake only, or both."""
    sent = decode_hits(messages, fields=fields_named(HIT_KEY)).withColumn(
        "is_sent", lit(True)
    )
    stored = blanks_to_nulls(hits.select(*HIT_KEY)).withColumn("is_sent", lit(False))
    key_presence = (
        sent.unionByName(stored)
        .filter(present("hit_time"))
        .groupBy(*HIT_KEY)
        .agg(F.max("is_sent").alias("sent"), F.max(~col("is_sent")).alias("stored"))
    )
    return key_presence.groupBy(utc_date("hit_time").alias("hit_day")).agg(
        count_if(col("sent") & col("stored")).alias("in_both"),
        count_if(~col("stored")).alias("topic_only"),
        count_if(~col("sent")).alias("lake_only"),
    )


@query(sql="conversion_outcomes")
def field_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank, placeholder, uncastable and valid message values per field."""
    return conversion_outcomes(Dataset(spark, data_dir).messages(spread=True))


@query(sql="unknown_keys")
def unknown_message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing keys that producers send but ingestion ignores."""
    return unknown_keys(Dataset(spark, data_dir).messages(spread=True))


@query(sql="offset_gaps")
def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the topic for missing offsets, partition skew and out-of-order timestamps."""
    return offset_gaps(Dataset(spark, data_dir).messages())


@query(sql="reconciliation")
def reconcile_topic_with_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the lake by day to find hits that were sent but never stored."""
    dataset = Dataset(spark, data_dir)
    return reconciliation(dataset.messages(spread=True), dataset.hits())
