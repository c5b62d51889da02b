"""Parsing of CSV export records using each file's own header.

A file's records may span any number of partitions; only its header has to be sent to all of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    expr,
    get,
    lit,
    map_from_arrays,
    reverse,
    size,
    struct,
    to_json,
    transform,
    when,
)

from shoptrail.functions.text import split_csv_record, encode_text
from shoptrail.operators.cleaning import nulls_to_blanks
from shoptrail.operators.codec import flatten, cast_hit_fields
from shoptrail.operators.joins import FILE_LIST_LIMIT_BYTES, broadcast_if_small, look_up
from shoptrail.schema import WIRE_NAMES


@dataclass(frozen=True)
class Exports:
    """Headers and records of CSV exports. ``headers`` has ``file_id`` and ``header_names``.
    ``records`` has ``file_id``, ``line_no`` (increasing within a file) and ``cells``.

    If ``records`` includes the header rows, ``header_no`` in ``headers`` gives their line numbers.
    """

    headers: DataFrame
    records: DataFrame

    @classmethod
    def of_lines(cls, lines: DataFrame) -> "Exports":
        """Build from one row per record or header: ``file_id``, ``line_no`` and ``line_text``."""
        cells = struct(split_csv_record(col("line_text")).alias("cells"))
        non_empty = lines.filter(col("line_text") != "")
        return cls(
            extract_file_headers(lines),
            flatten(non_empty, cells, ["file_id", "line_no"]),
        )

    def records_with(self, **header_exprs: Column) -> DataFrame:
        """Return the records with extra columns, each computed once per file from its header."""
        headers = self.headers.withColumns(header_exprs).drop(
            "header_names", "header_text"
        )
        return join_lines_to_headers(self.records, headers)


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first line as ``header_no``, ``header_text`` and ``header_names``."""
    first_lines = lines.groupBy("file_id").agg(
        F.min(struct("line_no", "line_text")).alias("first")
    )
    return first_lines.select(
        "file_id",
        col("first.line_no").alias("header_no"),
        col("first.line_text").alias("header_text"),
        split_csv_record(col("first.line_text")).alias("header_names"),
    )


def join_lines_to_headers(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each line to its file's header columns, dropping the header lines themselves."""
    joined = look_up(
        lines, broadcast_if_small(headers, FILE_LIST_LIMIT_BYTES), ["file_id"]
    )
    return (
        joined.filter("line_no > header_no")
        if "header_no" in headers.columns
        else joined
    )


def encode_records(
    exports: Exports, charset: str = "UTF-8", keep: Sequence[str] = ()
) -> DataFrame:
    """Encode each record as a JSON ``msg_value`` that maps header names to raw cell values."""
    names = array_distinct("header_names")
    records = exports.records_with(names=names, places=transform(names, _position))
    values = transform("places", lambda index: coalesce(get("cells", index), lit("")))
    message = to_json(map_from_arrays("names", values))
    return records.select(*keep, encode_text(message, charset).alias("msg_value"))


def parse_records_to_struct(exports: Exports) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``wire``, a struct of the record's cells by wire name."""
    records = exports.records_with(places=transform(lit(list(WIRE_NAMES)), _position))
    fields = [
        expr(f"get(cells, places[{n}])").alias(name)
        for n, name in enumerate(WIRE_NAMES)
    ]
    return flatten(
        records, struct(struct(*fields).alias("wire")), ["file_id", "line_no"]
    )


def parse_records_to_columns(exports: Exports) -> DataFrame:
    """Parse records into one string column per wire name; missing cells become empty strings."""
    return nulls_to_blanks(parse_records_to_struct(exports).select("wire.*"))


def decode_records(exports: Exports, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each record into the same typed hit that its message would decode to."""
    return cast_hit_fields(parse_records_to_struct(exports), keep)


def _position(name: Column) -> Column:
    """Return the zero-based index of the last ``name`` in the header, or null if it is absent."""
    from_end = array_position(reverse("header_names"), name)
    return when(from_end > 0, size("header_names") - from_end).cast("int")
