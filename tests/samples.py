"""Test data builders. All visitors, products and corrupted messages are synthetic."""

import csv
import io
import json
import os
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail import schema
from shoptrail.schema import HIT_FIELDS, WIRE_NAMES

NOON = datetime(2025, 3, 3, 12, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


def at(**delta) -> datetime:
    """Return ``NOON`` shifted by the given ``timedelta`` arguments."""
    return NOON + timedelta(**delta)


def hit(visitor="v", **fields) -> dict:
    """Build a stored page view at noon with no load delay; ``fields`` override the defaults."""
    row = {
        "full_visitor_id": visitor,
        "visit_id": 1,
        "hit_type": "PAGE",
        "hit_time": NOON,
    }
    row.update(fields)
    return {"loaded_at": row["hit_time"] or NOON, **row}


def message(value: dict | str | bytes | None, offset=0, partition=0, sent=NOON) -> dict:
    """Build a message envelope from a dict keyed by wire name, a string or raw bytes."""
    if isinstance(value, dict):
        value = json.dumps(value)
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "sessions",
        "msg_time": sent,
        "msg_time_type": 0,
        "msg_value": value.encode() if isinstance(value, str) else value,
    }


def make_df(
    spark: SparkSession,
    rows: list[dict],
    table_schema: StructType = schema.STORED_HIT_SCHEMA,
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), table_schema
    )


def table(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    table_schema = StructType.fromDDL(ddl)
    return make_df(
        spark, [dict(zip(table_schema.names, row)) for row in rows], table_schema
    )


def append_file(
    directory: Path,
    rows: list[dict],
    table_schema: StructType = schema.STORED_HIT_SCHEMA,
) -> None:
    """Append a Parquet file with an increasing mtime so streams read files in write order."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / f"{file_index:03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table_schema)), path)
    os.utime(path, (NOON.timestamp() + file_index,) * 2)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_edge_case_hits(count: int = 1500, seed: int = 1) -> list[dict]:
    """Generate hits in load order, with low cardinality so ties and boundary values are common."""
    choice = random.Random(seed).choice
    cutoffs = [
        datetime(2025, month, day, tzinfo=UTC)
        for month, day in [(3, 1), (3, 31), (4, 14)]
    ]
    missing = [None, "", "None"]
    categories = ["Home/Cups/", "Home//Cups/Big", "/", " /x", "Hats"]
    rows = []
    for _ in range(count):
        day = choice([-28, -14, -7, 0, 0, 1, 7, 8])
        minutes = choice([0, 0, 30, 60, 90, 360])
        hit_time = (
            choice(cutoffs)
            + timedelta(days=day, minutes=minutes)
            + choice([-1, 0, 0, 0, 1]) * MICROSECOND
        )
        delay = (
            timedelta(hours=choice([0, 0, 1, 1, 24, 168]))
            + choice([-1, 0, 0, 1]) * MICROSECOND
        )
        row = {
            "full_visitor_id": choice(
                ["007", "007", "007", "7", "8", "9", "é", *missing]
            ),
            "channel_grouping": choice(
                ["Direct", "Direct ", "direct", "BUY", "😀", "￮", *missing]
            ),
            "hit_time": choice([hit_time] * 19 + [None]),
            "country": choice(
                ["Isareal", "Palestine", "Aland", "Alnad", " ", *missing]
            ),
            "city": choice(["Port", "Prot", 'a "b",\nc\\', *missing]),
            "time_on_site": choice([None, 0.0, 1.0, 90.0, 90.5, 3600.0, -5.0]),
            "pageviews": choice([None, 0, 1, 1, 1, 2]),
            "visit_date": choice([hit_time.date()] * 9 + [None]),
            "visit_id": choice([None, 1, *[hit_time.toordinal()] * 4, 2**40 + day]),
            "hit_type": choice(["PAGE"] * 5 + ["EVENT", "page", None]),
            "product_refund_amount": choice([None, 5.0, 7.5]),
            "product_quantity": choice([None, 1.0, 3.0]),
            "product_price": choice([None, 0, 100, 100, 200, 200]),
            "product_sku": choice(["A", "A", "B", "C", "a", "Mug", *missing]),
            "product_name": choice(
                ["Mug", "mug", "Cap", "Café", "Café", "Pen", *missing]
            ),
            "product_category": choice(categories + missing),
            "currency_code": choice(["AAA", "AAA", "BBB", None]),
            "transaction_revenue": choice([None, 10.0, 10.9, 25.0, -0.5]),
            "transaction_id": choice([None, "", *(f"T{day}-{n}" for n in range(4))]),
            "search_keyword": choice(
                [None, None, "  ", "Blue  Mug ", "blue mug", "ÉTÉ", "a\tb"]
            ),
            "page_path_level1": choice(["/", "/basket/", "/product/", *missing]),
            "action_type": choice([None, 0, 2, 2, 3, 3, 4, 5, 6, 6, 7]),
            "loaded_at": hit_time + delay,
        }
        if choice(range(25)) == 0:
            row = {
                "city": choice(missing),
                "country": choice(missing),
                "loaded_at": hit_time,
            }
        rows += [row, dict(row, loaded_at=row["loaded_at"] + delay)][
            : choice([1, 1, 1, 2])
        ]
    rows += [hit("robot", hit_time=at(seconds=2 * n)) for n in range(49)]
    return sorted(rows, key=lambda row: row["loaded_at"])


def make_multi_visitor_hits(count: int, visitors: int) -> list[dict]:
    """Distribute edge-case hits across more visitors so that some have no purchases."""
    rng = random.Random(visitors)
    return [
        {
            **row,
            "full_visitor_id": row.get("full_visitor_id")
            and str(rng.randrange(visitors)),
        }
        for row in make_edge_case_hits(count)
    ]


def to_wire_format(row: dict) -> dict[str, str]:
    """Convert a hit to the tracker's wire format."""

    def serialize(value) -> str:
        return value.isoformat() if isinstance(value, datetime) else str(value)

    values = {field.wire_name: row.get(field.name) for field in HIT_FIELDS}
    return {
        name: "" if value is None else serialize(value)
        for name, value in values.items()
    }


def make_edge_case_messages(seed: int = 2) -> list[dict]:
    """Generate stored and new hits, retries, updates and bad payloads, with offset gaps and timestamp ties."""
    rng = random.Random(seed)
    hits = [
        to_wire_format(row)
        for row in make_edge_case_hits()[::9] + make_edge_case_hits(120, seed)
    ]
    updates = [
        dict(wire_hit, pageviews=99, Country="x", extra={"a": 1})
        for wire_hit in hits[::4]
    ]
    invalid = [
        None,
        b"",
        b"\xff{}",
        "{oops",
        "[]",
        "7",
        "{} {}",
        {},
        {"pageviews": "3.0"},
    ] * 2
    payloads = hits + hits[::5] + updates + invalid
    rng.shuffle(payloads)
    start_time = datetime(2025, 5, 4, 12, tzinfo=UTC)
    return [
        message(
            payload,
            offset=999_900 + index,
            partition=rng.choice([0, 0, 0, 1, 2 + index // 300]),
            sent=start_time
            + timedelta(minutes=5 * (index + rng.choice([-2, 0, 0, 1]))),
        )
        for index, payload in enumerate(payloads)
    ]


def csv_record(cells: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def make_edge_case_exports(seed: int = 3) -> list[dict]:
    """Generate CSV export lines with varying headers and empty, short, long and duplicate records."""
    rng = random.Random(seed)
    hits = [
        to_wire_format(row)
        for row in make_edge_case_hits()[::11] + make_edge_case_hits(100, seed)
    ]
    headers = [WIRE_NAMES, WIRE_NAMES[::-1], (*WIRE_NAMES[:20], "mood, today", "city")]
    files = [[csv_record(WIRE_NAMES)], ["", "a,b"]]
    for header in headers:
        rows = [
            [wire_hit.get(name, "?") for name in header]
            for wire_hit in rng.sample(hits, 90)
        ]
        rows += [
            [],
            rows[0],
            rows[1][:5],
            [*rows[2], "more"],
            header,
            [""] * len(header),
        ]
        rng.shuffle(rows)
        files.append([csv_record(record) for record in [header, *rows]])
    return [
        {"file_id": file_id, "line_no": 5 + 2 * index, "line_text": text}
        for file_id, records in enumerate(files)
        for index, text in enumerate(records)
    ]


def write_edge_case_dataset(directory: Path) -> None:
    """Write all five tables, splitting hits and messages into several files in arrival order."""
    for name, rows, table_schema in [
        ("lake_hits", make_edge_case_hits(), schema.STORED_HIT_SCHEMA),
        ("topic_messages", make_edge_case_messages(), schema.ENVELOPE_SCHEMA),
    ]:
        for chunk in split_into_chunks(rows, 4):
            append_file(directory / f"{name}.parquet", chunk, table_schema)
    append_file(
        directory / "export_lines.parquet",
        make_edge_case_exports(),
        schema.EXPORT_LINE_SCHEMA,
    )

    requests = [
        {"request_id": request_id, "full_visitor_id": visitor, "requested_at": NOON}
        for request_id, visitor in enumerate(["7", "7", "8 ", None, "", "nobody"])
    ]
    append_file(
        directory / "erasure_requests.parquet", requests, schema.ERASURE_REQUEST_SCHEMA
    )
    rules = [
        (1, "country", "Alnad", "Elsewhere"),
        (2, "country", "Alnad", "Aland"),
        (3, "country", "Aland", "Åland"),
        (4, "city", "Prot", "Port"),
        (5, "city", "Prot", None),
        (6, "channel_grouping", "Direct", "Direct"),
        (7, "Country", " ", "ignored"),
    ]
    rule_rows = [dict(zip(schema.RECODE_RULE_SCHEMA.names, rule)) for rule in rules]
    append_file(
        directory / "value_recodes.parquet", rule_rows, schema.RECODE_RULE_SCHEMA
    )


def write_empty_dataset(directory: Path) -> None:
    """Write all five tables with no rows."""
    for name, table_schema in [
        ("lake_hits", schema.STORED_HIT_SCHEMA),
        ("topic_messages", schema.ENVELOPE_SCHEMA),
        ("export_lines", schema.EXPORT_LINE_SCHEMA),
        ("erasure_requests", schema.ERASURE_REQUEST_SCHEMA),
        ("value_recodes", schema.RECODE_RULE_SCHEMA),
    ]:
        append_file(directory / f"{name}.parquet", [], table_schema)


def split_into_chunks(rows: list, count: int) -> list[list]:
    """Split ``rows`` into ``count`` contiguous chunks of roughly equal size."""
    return [
        rows[len(rows) * n // count : len(rows) * (n + 1) // count]
        for n in range(count)
    ]
