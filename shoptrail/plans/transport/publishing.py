"""Publish exports and stored hits to a topic."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, xxhash64

from shoptrail.catalog import query
from shoptrail.operators.codec import (
    decode_hits,
    encode_hits,
    message_text,
    with_wire_texts,
)
from shoptrail.operators.exports import Exports, encode_records
from shoptrail.schema import HIT_FIELDS, MESSAGE_KEY, HitField, fields_named
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.files import Location
from shoptrail.sources.topics import FolderTopic, Sent, Topic, is_at_or_after_offsets
from shoptrail.workspace import Scratch, new_work_folder, stored

_log = logging.getLogger(__name__)

_RECORD_KEY = ("file_id", "line_no")
_RECEIPT_FIELDS = fields_named(["full_visitor_id", "hit_time"])


class DeliveryError(RuntimeError):
    """Raised when the topic does not contain each sent message exactly once."""


def publish_exports(exports: Exports, topic: Topic, charset: str = "UTF-8") -> int:
    """Publish each CSV record's unmodified values as a keyless JSON message and return the count.

    Records are never skipped: a failed send or a value ``charset`` cannot encode fails the job.
    """
    return topic.publish(encode_records(exports, charset))


def publish_receipted(
    exports: Exports, topic: FolderTopic, receipts_path: str, charset: str = "UTF-8"
) -> Sent:
    """Publish like :func:`publish_exports` and write delivery receipts to a new table.

    The new messages are read back, and a record gets a receipt only if its message is found at
    the reported partition and offset. Raises :class:`DeliveryError` if any receipt is missing.
    """
    spark = exports.records.sparkSession
    if Location(spark, receipts_path).exists():
        raise FileExistsError(
            f"nothing was sent, because {receipts_path} exists already"
        )
    start_offsets = topic.end_offsets(spark)
    digest = xxhash64("msg_value").alias("digest")
    with Scratch(spark) as scratch:
        sent = topic.send(encode_records(exports, charset, keep=_RECORD_KEY), scratch)
        new_messages = topic.read(spark).filter(
            is_at_or_after_offsets(start_offsets) if start_offsets else lit(True)
        )
        actual_df = with_wire_texts(new_messages, _RECEIPT_FIELDS).select(
            *MESSAGE_KEY, digest, *map(_get_wire_text, _RECEIPT_FIELDS)
        )
        expected_df = sent.rows.select(*_RECORD_KEY, "topic", *MESSAGE_KEY, digest)
        confirmed_df = expected_df.join(actual_df, [*MESSAGE_KEY, "digest"]).select(
            *_RECORD_KEY,
            "topic",
            *MESSAGE_KEY,
            *(field.name for field in _RECEIPT_FIELDS),
        )
        receipts = stored(confirmed_df, receipts_path)
    if (receipt_count := receipts.count()) != sent.count:
        raise DeliveryError(
            f"{sent.count} messages were sent to {topic.name}, which holds {receipt_count}"
        )
    _log.info("Sent %d messages to %s", sent.count, topic.name)
    return Sent(sent.count, receipts)


def _get_wire_text(field: HitField) -> Column:
    return coalesce(f"wire.{field.wire_name}", lit("")).alias(field.name)


def publish_hits(hits: DataFrame, topic: Topic) -> int:
    """Publish each hit in the wire format that consumers deserialize, and return the count."""
    return topic.publish(encode_hits(hits))


@query(sql="published_cells")
def publish_csv_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports to a new topic and return each message with its fields as strings."""
    topic = FolderTopic(new_work_folder(spark, "topic"))
    publish_exports(Dataset(spark, data_dir).exports(), topic)
    messages = with_wire_texts(topic.read(spark))
    return messages.select(
        "topic", message_text().alias("message"), *map(_get_wire_text, HIT_FIELDS)
    )


@query(sql="receipted_records")
def publish_with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the CSV exports to a copy of the topic and return the delivery receipts."""
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "receipts")
    topic = FolderTopic(f"{work_dir}/topic", partitions=None)
    topic.mirror(dataset.messages())
    return publish_receipted(dataset.exports(), topic, f"{work_dir}/receipts").rows


@query(sql="hits_without_blanks")
def republish_lake_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored hits to a new topic and return each message with its decoded hit."""
    topic = FolderTopic(new_work_folder(spark, "topic"))
    publish_hits(Dataset(spark, data_dir).hits(spread=True), topic)
    return decode_hits(
        topic.read(spark).withColumn("message", message_text()), keep=["message"]
    )
