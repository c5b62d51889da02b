"""Delivery receipts for records published to a non-empty topic."""

import pytest

from shoptrail.operators.exports import Exports
from shoptrail.plans.transport.publishing import DeliveryError, publish_receipted
from shoptrail.schema import ENVELOPE_SCHEMA, MESSAGE_KEY
from shoptrail.sources.topics import FolderTopic
from tests.samples import append_file, message, table, collect_sorted_tuples


@pytest.fixture
def exports(spark) -> Exports:
    csv_lines = ["fullVisitorId,time", "007,soon", "", "007,soon", "8", '"9, 10",']
    rows = [(1, line_no, text) for line_no, text in enumerate(csv_lines)]
    return Exports.of_lines(
        table(spark, "file_id long, line_no long, line_text string", rows)
    )


@pytest.fixture
def topic(tmp_path) -> FolderTopic:
    existing_messages = [
        message("{}", 3, partition=2),
        message("{}", 9, 2),
        message(None, 40, 5),
    ]
    append_file(tmp_path / "topic", existing_messages, ENVELOPE_SCHEMA)
    return FolderTopic(f"{tmp_path}/topic", partitions=None)


def test_offsets_continue_in_existing_partitions(spark, exports, topic, tmp_path):
    first_receipts = publish_receipted(exports, topic, f"{tmp_path}/first")
    assert first_receipts.count == 4
    assert collect_sorted_tuples(first_receipts.rows, *MESSAGE_KEY) == [
        (2, 10),
        (2, 11),
        (5, 41),
        (5, 42),
    ]
    records = collect_sorted_tuples(
        first_receipts.rows, "line_no", "full_visitor_id", "hit_time"
    )
    assert records == [
        (1, "007", "soon"),
        (3, "007", "soon"),
        (4, "8", ""),
        (5, "9, 10", ""),
    ]

    second_receipts = publish_receipted(exports, topic, f"{tmp_path}/second")
    assert collect_sorted_tuples(second_receipts.rows, *MESSAGE_KEY) == [
        (2, 12),
        (2, 13),
        (5, 43),
        (5, 44),
    ]
    with pytest.raises(FileExistsError):
        publish_receipted(exports, topic, f"{tmp_path}/second")
    assert topic.read(spark).count() == 11


def test_lost_message_raises_and_gets_no_receipt(
    spark, exports, topic, tmp_path, monkeypatch
):
    original_mirror = FolderTopic.mirror
    monkeypatch.setattr(
        FolderTopic,
        "mirror",
        lambda self, df: original_mirror(self, df.filter("msg_offset != 42")),
    )
    with pytest.raises(DeliveryError, match="4 messages .* holds 3"):
        publish_receipted(exports, topic, f"{tmp_path}/got")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/got"), "msg_offset"
    ) == [(10,), (11,), (41,)]
