"""Tests for the CSV file and topic sources."""

import csv
import json
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shoptrail.functions.text import split_csv_record
from shoptrail.operators.exports import Exports, encode_records
from shoptrail.plans.quality.messages import offset_gaps
from shoptrail.plans.transport.publishing import publish_exports
from shoptrail.schema import ENVELOPE_SCHEMA
from shoptrail.sources.csv_files import read_export_files
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.topics import (
    FolderTopic,
    KafkaTopic,
    rename_kafka_columns,
    is_at_or_after_offsets,
)
from shoptrail.workspace import session_settings
from tests.samples import (
    NOON,
    csv_record,
    collect_dicts,
    make_df,
    message,
    table,
    collect_sorted_tuples,
)

LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": 40}
SINGLE_PARTITION_CONF = {"spark.sql.files.maxPartitionNum": 1}


def make_edge_case_records(count: int, seed: int) -> list[list[str]]:
    rng = random.Random(seed)
    fragments = ["", "007", ",", '"', '""', "\n", "\r\n", "\\", " ", "é", "\n\n"]
    return [
        [
            "".join(rng.choices(fragments, k=rng.randrange(4)))
            for _ in range(rng.randrange(6))
        ]
        for _ in range(count)
    ]


def make_export_df(spark, *lines: str):
    return table(
        spark, LINE_SCHEMA, [(1, line_no, text) for line_no, text in enumerate(lines)]
    )


def test_split_csv_record_round_trips_csv_module_output(spark):
    records = [
        *make_edge_case_records(300, seed=1),
        ['"x' * 50_000, "after a very long cell"],
    ]
    lines_df = make_export_df(spark, *map(csv_record, records))
    assert [
        row[0]
        for row in lines_df.select(split_csv_record(lines_df.line_text)).collect()
    ] == records


def read_published_objects(spark, directory, **read_options) -> list[list[tuple]]:
    encoded_df = encode_records(
        read_export_files(spark, str(directory), **read_options)
    )
    return sorted(
        list(json.loads(value).items())
        for (value,) in collect_sorted_tuples(encoded_df)
    )


def parse_with_csv_module(directory) -> list[list[tuple]]:
    records = []
    for path in directory.iterdir():
        with path.open(encoding="utf-8-sig") as file:
            reader = csv.DictReader(file, restval="")
            records += [
                [field for field in record.items() if field[0]] for record in reader
            ]
    return sorted(records)


@pytest.mark.parametrize("reading", [SMALL_SPLIT_CONF, SINGLE_PARTITION_CONF])
def test_csv_reader_uses_per_file_headers_and_line_endings(spark, tmp_path, reading):
    for header, line_ending in [("a,b,c,d", "\r\n"), ("\ufeffd,x,a", "\n")]:
        lines = [
            header,
            *map(csv_record, make_edge_case_records(60, seed=len(line_ending))),
        ]
        text = "".join(f"{line}\n" for line in lines).replace("\r", "")
        (tmp_path / f"{len(line_ending)}.csv").write_text(
            text, encoding="utf-8", newline=line_ending
        )
    (tmp_path / "header.csv").write_text("only,a,header\n")
    (tmp_path / "empty.csv").touch()

    with session_settings(spark, reading):
        assert read_published_objects(spark, tmp_path) == parse_with_csv_module(
            tmp_path
        )


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("strays", [{2}, {2, 700}])
def test_unescaped_quotes_do_not_drop_records(spark, tmp_path, strays, multi_line):
    lines = [
        f'{n},15" sleeve,x' if n in strays else f'{n},"a, b",' for n in range(1000)
    ]
    (tmp_path / "a.csv").write_text("\n".join(["id,name,rest", *lines]))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        actual = read_published_objects(spark, tmp_path, multi_line=multi_line)
    assert len(actual) == 1000
    assert actual == parse_with_csv_module(tmp_path)


def test_unterminated_quote_fails_job(spark, tmp_path):
    (tmp_path / "a.csv").write_text('name\n"open\n' + "more\n" * 100)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_export_files(spark, str(tmp_path), longest_cell=100).records.collect()


def test_csv_plan_has_no_python_rdd_or_shuffle_nodes(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("city\nPort\n")
    read_export_files(spark, str(tmp_path)).records.explain()
    plan = capsys.readouterr().out
    assert "FileScan csv" in plan
    assert not any(node in plan for node in ["Python", "ExistingRDD", "Exchange"])


def test_csv_reader_supports_non_default_charset(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes("población\nMálaga\n".encode("latin-1"))
    assert read_published_objects(spark, tmp_path, charset="ISO-8859-1") == [
        [("población", "Málaga")]
    ]


@pytest.mark.parametrize("charset", ["UTF-8", "UTF-16BE"])
def test_published_messages_preserve_field_values(spark, tmp_path, charset):
    topic = FolderTopic(str(tmp_path), "exports")
    lines_df = make_export_df(
        spark, "id,mood,id", '1," ""é"", \\",007', "", "2", "3,None,4,surplus"
    )
    assert publish_exports(Exports.of_lines(lines_df), topic, charset) == 3

    published = collect_dicts(topic.read(spark))
    assert {(row["topic"], row["msg_key"]) for row in published} == {("exports", None)}
    payloads = [json.loads(row["msg_value"].decode(charset)) for row in published]
    assert sorted(payloads, key=lambda payload: payload["id"]) == [
        {"id": "", "mood": ""},
        {"id": "007", "mood": ' "é", \\'},
        {"id": "4", "mood": "None"},
    ]


def test_encoding_error_fails_job_and_publishes_nothing(spark, tmp_path):
    topic = FolderTopic(str(tmp_path))
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED_CHARACTER_CODING"
    ):
        publish_exports(
            Exports.of_lines(make_export_df(spark, "city", "Port", "東京")),
            topic,
            "US-ASCII",
        )
    assert topic.read(spark).count() == 0


def test_later_messages_get_higher_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path), partitions=2)
    for payload in [b"first", b"second"]:
        topic.publish(
            table(spark, "msg_value binary", [(payload,)] * 20).repartition(5)
        )

    log = collect_sorted_tuples(
        topic.read(spark), "msg_partition", "msg_offset", "msg_value"
    )
    assert len({row[:2] for row in log}) == 40
    assert log == sorted(log, key=lambda row: (row[0], row[2]))


def test_publish_assigns_contiguous_offsets_without_scanning_log(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(f"{tmp_path}/topic", partitions=3)
    with monkeypatch.context() as patch:
        patch.delattr(LakeTable, "read")
        for count in (200, 0, 1, 7):
            messages_df = table(
                spark, "msg_value binary", [(b"{}",)] * count
            ).repartition(4)
            assert topic.publish(messages_df) == count
        assert topic.end_offsets(spark) == {0: 70, 1: 69, 2: 69}

    offset_stats = collect_sorted_tuples(
        offset_gaps(topic.read(spark)), "messages", "last_offset", "missing_offsets"
    )
    assert offset_stats == [(69, 68, 0), (69, 68, 0), (70, 69, 0)]
    topic.mirror(make_df(spark, [message("{}", offset=99)], ENVELOPE_SCHEMA))
    assert topic.end_offsets(spark) == {0: 100, 1: 69, 2: 69}


def test_starting_offset_filter_is_pushed_down(spark, tmp_path, capsys):
    topic = FolderTopic(str(tmp_path))
    topic.mirror(
        make_df(
            spark, [message("{}", n % 2, n // 2) for n in range(10)], ENVELOPE_SCHEMA
        )
    )
    filtered_df = topic.read(spark).filter(is_at_or_after_offsets({1: 1, 3: 2}))

    positions = collect_sorted_tuples(filtered_df, "msg_partition", "msg_offset")
    assert positions == [(0, 0), (0, 1), (1, 1), (2, 0), (2, 1), (4, 0), (4, 1)]
    filtered_df.explain("formatted")
    assert "GreaterThanOrEqual(msg_offset,2)" in capsys.readouterr().out


def test_kafka_reader_options_include_starting_offsets():
    topic = KafkaTopic(
        "broker:9092", min_tasks=64, client_options={"security.protocol": "SSL"}
    )
    assert topic.reader_options({0: 5, 1: 0}) == {
        "kafka.bootstrap.servers": "broker:9092",
        "kafka.security.protocol": "SSL",
        "subscribe": "sessions",
        "startingOffsets": '{"sessions": {"0": 5, "1": 0}}',
        "minPartitions": "64",
    }
    assert topic.reader_options("latest")["startingOffsets"] == "latest"


def test_kafka_records_map_to_envelope_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    envelopes_df = rename_kafka_columns(
        table(spark, kafka_schema, [(None, b"{}", "sessions", 3, 9, NOON, 0)])
    )
    assert envelopes_df.schema == ENVELOPE_SCHEMA
    assert collect_dicts(envelopes_df) == [
        {**message("{}", offset=9, partition=3), "msg_key": None}
    ]
