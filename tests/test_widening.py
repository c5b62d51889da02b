"""Tests for schema evolution: JSON types of added fields and ingestion across a schema change."""

from dataclasses import replace

import pytest
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from shoptrail.operators.added_fields import AddedField, with_added_fields
from shoptrail.schema import ENVELOPE_SCHEMA, HIT_COLUMNS
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.ingest import IngestJob
from shoptrail.streaming.runner import RunOptions, start_appending
from shoptrail.streaming.widening import TRACKER_ADDITIONS
from tests.samples import append_file, make_df, message, collect_sorted_tuples

ALL_NULLS = (None, None, None)
CASES = {
    '"deviceKind":"tv","consent":{"ads":false},"trial.arms":["a",""]': (
        "tv",
        False,
        ["a", ""],
    ),
    '"deviceKind":"","consent":{"ads":"true"},"trial.arms":[]': (None, None, []),
    '"deviceKind":7,"consent":{"ads":1},"trial.arms":["a",1]': ALL_NULLS,
    '"deviceKind":1.5,"consent":[{"ads":true}],"trial.arms":["a",null]': ALL_NULLS,
    r'"deviceKind":["tv"],"consent":"{\"ads\":true}","trial.arms":"[\"a\"]"': ALL_NULLS,
    '"DeviceKind":"tv","consent":{"Ads":true},"trial":{"arms":["a"]}': ALL_NULLS,
    '"x":{"deviceKind":"tv"},"consent.ads":true,"trial.arms":[["a"]]': ALL_NULLS,
    '"deviceKind":"tv","deviceKind":null,"consent":{"ads":true},"consent":5': ALL_NULLS,
    '"deviceKind":7,"deviceKind":"7","consent":{"ads":false,"ads":true}': (
        "7",
        True,
        None,
    ),
    r'"deviceKind":"=\"é\\","trial.arms":[ "\n" , "=" ]': ('="é\\', None, ["\n", "="]),
    f'"n":{"9" * 1100},"deviceKind":" ","consent":{{"ads":true}}': (" ", True, None),
}


def parse_added_fields(spark, json_members: list[str], fields) -> list[tuple]:
    messages_df = make_df(
        spark,
        [message(f"{{{text}}}", n) for n, text in enumerate(json_members)],
        ENVELOPE_SCHEMA,
    )
    parsed_df = with_added_fields(messages_df, fields)
    return [
        row[1:]
        for row in collect_sorted_tuples(
            parsed_df, "msg_offset", *(field.name for field in fields)
        )
    ]


def test_added_fields_accept_only_declared_json_type(spark):
    assert (
        dict(zip(CASES, parse_added_fields(spark, list(CASES), TRACKER_ADDITIONS)))
        == CASES
    )


def test_numeric_fields_use_strict_types_and_case_sensitive_names(spark):
    fields = [
        AddedField("whole", ("n",), IntegerType()),
        AddedField("real", ("N",), DoubleType()),
        AddedField("reals", ("N",), ArrayType(DoubleType())),
    ]
    json_members = [
        '"n":3,"N":1.50',
        '"n":"3","N":"1.5"',
        '"n":3.0,"N":1e999',
        '"n":-0,"N":[1,2.5]',
    ]
    expected = [(3, 1.5, None), ALL_NULLS, ALL_NULLS, (0, None, [1.0, 2.5])]
    assert parse_added_fields(spark, json_members, fields) == expected


def test_ingest_preserves_state_across_schema_change(spark, tmp_path):
    def publish_messages(*visitor_ids: str) -> None:
        messages = [
            message({"fullVisitorId": visitor_id, "deviceKind": "tv"})
            for visitor_id in visitor_ids
        ]
        append_file(tmp_path / "topic", messages, ENVELOPE_SCHEMA)

    lake_path = tmp_path / "lake"
    options = RunOptions(state_partitions=1)
    topic = FolderTopic(f"{tmp_path}/topic")
    job = IngestJob(
        topic, str(lake_path), f"{tmp_path}/progress", dedup_key=HIT_COLUMNS
    )
    publish_messages("a")
    job.run(spark, options)
    original_files = {path: path.read_bytes() for path in lake_path.glob("*.parquet")}
    publish_messages("a", "b", "")
    replace(job, added_fields=TRACKER_ADDITIONS).run(spark, options)
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )

    lake_table = LakeTable(str(lake_path))
    copy_path = f"{tmp_path}/copy"
    start_appending(
        lake_table.read_stream(spark), copy_path, f"{tmp_path}/p2", options
    ).awaitTermination()
    for df in (lake_table.read(spark), spark.read.parquet(copy_path)):
        assert collect_sorted_tuples(df, "full_visitor_id", "device_kind") == [
            ("a", None),
            ("b", "tv"),
        ]

    incompatible_fields = [AddedField("device_kind", ("deviceKind",), IntegerType())]
    with pytest.raises(ValueError, match="device_kind:string"):
        replace(job, added_fields=incompatible_fields).run(spark, options)
