"""Row-level transformations between a message and a stored hit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.catalog import query
from shoptrail.operators import cleaning, codec
from shoptrail.operators.dedup import first_per_key
from shoptrail.schema import HIT_COLUMNS, MESSAGE_KEY, WIRE_NAMES
from shoptrail.sources.dataset import Dataset


@query()
def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored hit to a JSON message payload."""
    return codec.encode_hits(Dataset(spark, data_dir).hits(spread=True))


@query(sql="message_text")
def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message payload to a string, or null if it is not valid UTF-8."""
    messages = Dataset(spark, data_dir).messages()
    return messages.select(*MESSAGE_KEY, codec.message_text().alias("text"))


@query(sql="texts_by_wire_name")
def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message's raw values into one column per wire name, without casting."""
    messages = codec.with_wire_texts(Dataset(spark, data_dir).messages(spread=True))
    return codec.flatten(messages, col("wire"), MESSAGE_KEY).select(
        *MESSAGE_KEY, *WIRE_NAMES
    )


@query(sql="typed_messages")
def parse_json_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed hit, without dropping empty hits."""
    return codec.decode_hits(
        Dataset(spark, data_dir).messages(spread=True), MESSAGE_KEY
    )


@query(sql="hits_without_null_text")
def fill_null_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hits with null strings replaced by empty strings."""
    return cleaning.nulls_to_blanks(
        Dataset(spark, data_dir).hits().select(*HIT_COLUMNS)
    )


@query(sql="hits_without_blanks")
def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hits with empty strings replaced by nulls."""
    return cleaning.blanks_to_nulls(
        Dataset(spark, data_dir).hits().select(*HIT_COLUMNS)
    )


@query(sql="hits_beyond_placeholders")
def drop_sentinel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out stored hits that contain only nulls and placeholders."""
    return cleaning.drop_empty_hits(Dataset(spark, data_dir).hits())


@query(sql="hits_with_recoded_country")
def recode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the country mapping used during ingestion to the stored hits."""
    return cleaning.recode(
        Dataset(spark, data_dir).hits(), "country", cleaning.COUNTRY_RECODES
    )


@query(sql="hits_with_minutes")
def seconds_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored hits with their time on site in minutes."""
    return cleaning.with_minutes_on_site(Dataset(spark, data_dir).hits())


@query(sql="first_copies")
def dedup_first_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical hits, keeping the earliest loaded. Revisions are preserved."""
    return first_per_key(Dataset(spark, data_dir).hits(), HIT_COLUMNS, ["loaded_at"])
