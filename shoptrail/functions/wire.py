"""Conversion between typed values and their text wire format in messages and exports.

A plain cast is too lenient: it parses ``2500`` as a year and ``NaN`` as a number. Strings are
therefore validated against the accepted formats for their type first, and invalid ones become null.

The rules are written as SQL because building them for 32 fields with the Column API takes thousands
of JVM round trips.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from shoptrail.functions.times import format_utc_timestamp

# Accepted formats for numbers, dates and timestamps.
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)? *+\z"
_DATE_PREFIX_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_ISO_DATE_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
_COMPACT_DATE_PATTERN = r"\A(?!0000)\d{8}\z"
_UTC_TIMESTAMP_PATTERN = _DATE_PREFIX_PATTERN + "[ T]" + _TIME_PATTERN + r"\z"
_ZONED_TIMESTAMP_PATTERN = (
    _DATE_PREFIX_PATTERN + "T" + _TIME_PATTERN + r"(?:Z|[+-]\d\d:\d\d)\z"
)


def normalize_wire_text(column: str, data_type: DataType) -> Column:
    """Normalize a string column for casting to ``data_type``; null if it is empty or malformed."""
    match data_type:
        case StringType():
            return F.expr(f"CASE WHEN {column} <> '' THEN {column} END")
        case IntegerType() | LongType():
            expr_by_pattern = {_INTEGER_PATTERN: column}
        case DoubleType():
            expr_by_pattern = {_DECIMAL_PATTERN: column}
        case DateType():
            date_parts = f"substr({column}, 1, 4), substr({column}, 5, 2), substr({column}, 7, 2)"
            expr_by_pattern = {
                _COMPACT_DATE_PATTERN: f"concat_ws('-', {date_parts})",
                _ISO_DATE_PATTERN: column,
            }
        case TimestampType():
            expr_by_pattern = {
                _UTC_TIMESTAMP_PATTERN: f"concat({column}, 'Z')",
                _ZONED_TIMESTAMP_PATTERN: column,
            }
        case _:
            raise TypeError(f"{data_type.simpleString()} has no wire spelling")
    when_clauses = [
        f"WHEN {column} RLIKE r'{pattern}' THEN {expr}"
        for pattern, expr in expr_by_pattern.items()
    ]
    # Most numeric fields arrive empty, and an equality check is cheaper than a regex match.
    return F.expr(f"CASE WHEN {column} = '' THEN NULL {' '.join(when_clauses)} END")


def cast_wire_text(column: str, data_type: DataType) -> Column:
    """Cast the output of :func:`normalize_wire_text`; null if out of range or an invalid date."""
    cast_expr = f"try_cast({column} AS {data_type.simpleString()})"
    if isinstance(data_type, DoubleType):
        return F.expr(
            f"CASE WHEN abs({cast_expr}) < double('Infinity') THEN {cast_expr} END"
        )
    return F.expr(cast_expr)


def to_wire_text(value: Column, data_type: DataType) -> Column:
    """Serialize ``value`` to wire text that round-trips exactly; null becomes an empty string."""
    text = (
        format_utc_timestamp(value)
        if isinstance(data_type, TimestampType)
        else value.cast("string")
    )
    return coalesce(text, lit(""))
