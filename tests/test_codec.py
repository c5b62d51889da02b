"""Tests for encoding and decoding hit messages. The malformed payloads are synthetic."""

import json
import random
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.operators.cleaning import clean, recode
from shoptrail.operators.codec import (
    decode_hits,
    encode_hits,
    with_wire_map,
    with_wire_texts,
)
from shoptrail.operators.row_rules import filter_by_rule
from shoptrail.schema import ENVELOPE_SCHEMA, HIT_SCHEMA, HIT_FIELDS, WIRE_NAMES
from shoptrail.streaming.ingest import rejected_messages
from shoptrail.streaming.salvage import salvage_hits
from tests.samples import (
    NOON,
    collect_dicts,
    make_df,
    hit,
    message,
    collect_sorted_tuples,
)

VALUE_STRATEGIES = {
    "string": st.text(st.characters(codec="utf-8"), min_size=1),
    "double": st.floats(allow_nan=False, allow_infinity=False),
    "int": st.integers(-(2**31), 2**31 - 1),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "date": st.dates(),
    "timestamp": st.datetimes(timezones=st.just(UTC)),
}
HIT_STRATEGY = st.fixed_dictionaries(
    {
        field.name: st.none() | VALUE_STRATEGIES[field.type.simpleString()]
        for field in HIT_FIELDS
    }
)


def decode_column(spark, payloads: list, column: str) -> list:
    messages_df = make_df(
        spark, [message(payload) for payload in payloads], ENVELOPE_SCHEMA
    )
    return [row[column] for row in collect_dicts(decode_hits(messages_df))]


def assert_converts(spark, column: str, cases: dict) -> None:
    (wire_name,) = (field.wire_name for field in HIT_FIELDS if field.name == column)
    actual = decode_column(
        spark, [{wire_name: raw_value} for raw_value in cases], column
    )
    assert dict(zip(cases, actual)) == cases


def test_parses_integers(spark):
    valid = {"7": 7, 7: 7, " +007 ": 7, "-2147483648": -(2**31)}
    invalid = [
        "3.0",
        3.5,
        "1e2",
        "2147483648",
        "٣",
        "7\n",
        "- 7",
        "",
        "None",
        True,
        None,
    ]
    assert_converts(spark, "pageviews", valid | dict.fromkeys(invalid))


def test_parses_doubles(spark):
    valid = {"1.5e2": 150.0, 2.5: 2.5, ".5": 0.5, " -3. ": -3.0}
    invalid = ["NaN", "Infinity", "inf", "1e999", "12,50", "1d", "0x10", ".", "1_0"]
    assert_converts(spark, "time_on_site", valid | dict.fromkeys(invalid))


def test_parses_dates(spark):
    valid = {
        "20170801": date(2017, 8, 1),
        20170802: date(2017, 8, 2),
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "2025-02-29",
        "2017-8-1",
        "2017-0801",
        "2017",
        "2017-08-01 10:00:00",
        " 20170801",
    ]
    assert_converts(spark, "visit_date", valid | dict.fromkeys(invalid))


def test_parses_timestamps_as_utc_unless_offset_is_given(spark):
    valid = {
        "2025-03-03 12:00:00": NOON,
        "2025-03-03T12:00:00.000001": NOON.replace(microsecond=1),
        "2025-03-03T12:00:00.5Z": NOON.replace(microsecond=500_000),
        "2025-03-03T06:30:00-05:30": NOON,
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30, tzinfo=UTC),
    }
    invalid = [
        "2500",
        "2025-03-03",
        "2025-03-03 12:00",
        "2025-03-03 12:00:00Z",
        "2025-03-03 24:00:00",
        "2025-03-03 12:00:60",
        "2025-02-30 12:00:00",
        "2025-03-03 12:00:00.1234567",
    ]
    assert_converts(spark, "hit_time", valid | dict.fromkeys(invalid))


def test_string_fields_preserve_strings_and_read_other_types_as_json(spark):
    cases = {
        '{"city": " None "}': " None ",
        '{"city": ""}': None,
        '{"city": 9000000000000000001}': "9000000000000000001",
        '{"city": true}': "true",
        '{"city": {"a":[1]}}': '{"a":[1]}',
        '{"city": "first", "city": "last"}': "last",
        '{"city": "first", "city": null}': None,
        '{"City": "x", "outer": {"city": "x"}}': None,
    }
    assert decode_column(spark, list(cases), "city") == list(cases.values())


def test_payload_must_be_exactly_one_json_object(spark):
    valid = ["{}", ' \n{"city": "x"}\t', '{"_seal": "1"}']
    invalid = [
        None,
        "",
        "null",
        '"text"',
        '[{"city": "x"}]',
        '{"city": "x"',
        '{"city": "x"} and more',
        '{"city": "x"}{"city": "y"}',
        '{"city": "x"},{"city": "y"}',
        '{"city": "x"},{"_seal": "1"}]',
        "{'city': 'x'}",
        '{"city": "x",}',
        '{"city": "x", "timeOnSite": NaN}',
        b'{"city": "\xff"}',
        '{"city": "x"}'.encode("utf-16"),
    ]
    messages_df = make_df(
        spark, [message(payload) for payload in valid + invalid], ENVELOPE_SCHEMA
    )
    actual = [
        row["wire"] is not None for row in collect_dicts(with_wire_texts(messages_df))
    ]
    assert actual == [True] * len(valid) + [False] * len(invalid)


def is_one_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("parse", [with_wire_texts, with_wire_map])
def test_fuzzed_messages_parse_iff_valid_json_object(spark, parse):
    rng = random.Random(9)
    payloads = []
    for _ in range(20_000):
        chars = list('{"city":"a","x":{"y":[1]},"type":[true],"pageviews":-1.5}')
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.randint(0, 3)] = rng.choice(
                ["", *'"\\\n {}[],:0']
            )
        payloads.append("".join(chars))

    parsed = collect_dicts(
        parse(
            make_df(spark, [message(payload) for payload in payloads], ENVELOPE_SCHEMA)
        )
    )
    accepted = {
        payload for payload, row in zip(payloads, parsed) if row["wire"] is not None
    }
    assert accepted == set(filter(is_one_object, payloads))


def test_salvage_recovers_only_complete_members_at_every_truncation_point(spark):
    payload = {
        "city": 'é😀 "a", \\',
        "pageviews": 125,
        "country": "{x}",
        "type": "PAGE",
    }
    encoded = json.dumps(payload, ensure_ascii=False).encode()
    # A string is complete at its closing quote; an unquoted number also needs the following comma.
    member_ends = [encoded.index(b', "pageviews'), encoded.index(b' "country')]
    member_ends += [encoded.index(b', "type'), len(encoded) - 1]

    expected = []
    for length in range(member_ends[0], len(encoded)):
        num_members = sum(length >= end for end in member_ends)
        expected.append(
            (
                length,
                num_members,
                *list(payload.values())[:num_members],
                *[None] * (4 - num_members),
            )
        )
    truncated_df = make_df(
        spark,
        [message(encoded[:n], n) for n in range(len(encoded) + 1)],
        ENVELOPE_SCHEMA,
    )
    columns = ["msg_offset", "members_read", "city", "pageviews", "country", "hit_type"]
    assert (
        collect_sorted_tuples(salvage_hits(rejected_messages(truncated_df)), *columns)
        == expected
    )


def test_salvage_stops_at_invalid_utf8_and_handles_long_values(spark):
    payloads = [
        b'{"city": "a", "country": "\xff", "type": "x"}',
        '{"city": "' + '\\"' * 50_000 + '"',
    ]
    salvaged_df = salvage_hits(
        rejected_messages(make_df(spark, [*map(message, payloads)], ENVELOPE_SCHEMA))
    )
    assert collect_sorted_tuples(salvaged_df, "city", "members_read") == [
        ('"' * 50_000, 1),
        ("a", 1),
    ]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(HIT_STRATEGY, min_size=3, max_size=10))
def test_encode_decode_round_trip(spark, hits):
    messages_df = encode_hits(make_df(spark, hits, HIT_SCHEMA))
    assert collect_dicts(decode_hits(messages_df)) == hits
    for row in collect_dicts(messages_df):
        payload = json.loads(row["msg_value"])
        assert tuple(payload) == WIRE_NAMES
        assert all(isinstance(value, str) for value in payload.values())


def test_clean_drops_only_empty_hits_and_is_idempotent(spark):
    rows = [
        {},
        {"city": "None", "country": ""},
        {"city": " "},
        {"city": "None", "pageviews": 0},
    ]
    cleaned_df = clean(make_df(spark, rows))
    assert collect_sorted_tuples(cleaned_df, "city", "pageviews") == [
        (" ", None),
        ("None", 0),
    ]
    assert collect_dicts(clean(cleaned_df)) == collect_dicts(cleaned_df)


def test_recode_matches_exactly_and_does_not_chain(spark):
    hits_df = make_df(
        spark, [hit(country=name) for name in ["a", "A", "b", "gone", None]]
    )
    recoded_df = recode(hits_df, "country", {"a": "b", "b": "c", "gone": None})
    assert [row["country"] for row in collect_dicts(recoded_df)] == [
        "b",
        "A",
        "c",
        None,
        None,
    ]


def test_row_rule_receives_native_python_values(spark):
    expected = {
        "visit_id": 2**62 + 1,
        "hit_time": NOON,
        "visit_date": NOON.date(),
        "city": None,
    }
    hits_df = make_df(
        spark,
        [hit("kept", **expected), hit("near", visit_id=2**62), hit(visit_id=None)],
    )
    filtered_df = filter_by_rule(hits_df, lambda row: row == expected, list(expected))
    assert collect_sorted_tuples(filtered_df, "full_visitor_id") == [("kept",)]


def test_numeric_literals_are_preserved_without_affecting_other_fields(spark):
    numbers = ["9000000000000000001.0", "12345678.5", "1.50", "1e999", "-0", "7" * 1100]
    other_fields = r'"city": "a\": 1.50,", "x": [{"y": 2.50}, "]"], "z": null'
    payloads = [
        f'{{{other_fields}, "fullVisitorId" : {number}, "pageviews": 3}}'
        for number in numbers
    ]
    hits = collect_dicts(
        decode_hits(make_df(spark, list(map(message, payloads)), ENVELOPE_SCHEMA))
    )
    actual = [(row["full_visitor_id"], row["city"], row["pageviews"]) for row in hits]
    assert actual == [(number, 'a": 1.50,', 3) for number in numbers]


def test_quoting_numbers_does_not_make_malformed_json_valid(spark):
    malformed = [
        '{"city": 01.5}',
        '{"city": 1.}',
        '{"city": 1.5 2}',
        '{"city": 1.5',
        '{1.5: "city"}',
    ]
    assert decode_column(spark, malformed, "city") == [None] * len(malformed)
