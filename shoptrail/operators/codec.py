"""Encode and decode hits as topic messages: one flat JSON object of string values per hit."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    inline,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from shoptrail.functions.text import encode_text
from shoptrail.functions.wire import cast_wire_text, to_wire_text, normalize_wire_text
from shoptrail.schema import HIT_FIELDS, HitField

_SENTINEL_FIELD = "_seal"
_CORRUPT_RECORD_COLUMN = "_damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Spark's JSON parser reformats decimals and rejects very long numbers. These patterns match such
# unquoted numbers in top-level fields, skipping values nested up to four levels deep.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NESTED_PATTERN = reduce(
    lambda inner, _: rf'[\[{{](?:[^"\[\]{{}}]++|{_JSON_STRING_PATTERN}|{inner})*+[\]}}]',
    range(4),
    "(?!)",
)
_JSON_KEY_PATTERN = rf"\s*+[{{,]\s*+{_JSON_STRING_PATTERN}\s*+:\s*+"
_JSON_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"
_NEXT_NUMBER_PATTERN = rf"\G((?:{_JSON_KEY_PATTERN}(?:{_JSON_STRING_PATTERN}|[a-z]++|{_JSON_NESTED_PATTERN}))*+{_JSON_KEY_PATTERN})({_JSON_NUMBER_PATTERN})(?=[\s,}}])"
_LOSSY_NUMBER_PATTERN = r'"\s*+:\s*+(?:-0|-?\d++[.eE]|-?\d{100})'


def hit_json() -> Column:
    """Serialize the current row's hit to JSON. Nulls are written as empty strings."""
    wire_columns = [
        to_wire_text(col(field.name), field.type).alias(field.wire_name)
        for field in HIT_FIELDS
    ]
    return to_json(struct(*wire_columns))


def encode_hits(hits: DataFrame, charset: str = "UTF-8") -> DataFrame:
    """Encode each hit as a ``msg_value``, ready to publish."""
    return hits.select(encode_text(hit_json(), charset).alias("msg_value"))


def message_text() -> Column:
    """Decode ``msg_value`` to a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def flatten(df: DataFrame, record: Column, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns, then expand the struct ``record`` into top-level columns.

    Unlike ``select("record.*")``, this evaluates ``record`` once per row: Catalyst inlines a
    projection into every downstream filter that uses it, but never inlines a generator.
    """
    return df.select(*keep, inline(array(record)))


def with_wire_texts(
    messages: DataFrame, fields: Sequence[HitField] = HIT_FIELDS
) -> DataFrame:
    """Add ``wire``, a struct of each field's raw string value under its wire name.

    Unquoted numbers and other non-strings are read as their JSON text. ``wire`` is null unless the
    message is exactly one JSON object in UTF-8.
    """
    names = [*(field.wire_name for field in fields), _SENTINEL_FIELD]
    return _with_parsed_json(
        messages, StructType([StructField(n, StringType()) for n in names])
    )


def with_wire_map(messages: DataFrame) -> DataFrame:
    """Like :func:`with_wire_texts`, but ``wire`` is a map of all top-level keys, known or not."""
    return _with_parsed_json(messages, MapType(StringType(), StringType()))


def _with_parsed_json(messages: DataFrame, schema: DataType) -> DataFrame:
    # from_json stops reading after the first value, so it would accept "{} and more". The message
    # is therefore parsed as the first of two array elements. The second is a sentinel holding the
    # message's hash, which ends up in second position only if exactly one value precedes it.
    sentinel = xxhash64("msg_value").cast("string")
    prefix = lit('{"_pair":[')
    suffix = lit('"}]}')
    text = quote_json_numbers(message_text())
    envelope = concat(prefix, text, lit(f',{{"{_SENTINEL_FIELD}":"'), sentinel, suffix)
    envelope_schema = (
        StructType()
        .add("_pair", ArrayType(schema))
        .add(_CORRUPT_RECORD_COLUMN, StringType())
    )
    parsed = flatten(
        messages,
        from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS),
        messages.columns,
    )

    pair = col("_pair")
    is_valid = (
        isnull(_CORRUPT_RECORD_COLUMN)
        & (size(pair) == 2)
        & (get(pair, 1)[_SENTINEL_FIELD] == sentinel)
    )
    wire = when(is_valid, get(pair, 0)).alias("wire")
    return flatten(parsed, struct(wire), messages.columns)


def quote_json_numbers(text: Column) -> Column:
    """Quote all top-level numbers in a JSON message if the parser would alter any number."""
    quoted = regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')
    return when(text.rlike(_LOSSY_NUMBER_PATTERN), quoted).otherwise(text)


def cast_hit_fields(
    df: DataFrame, keep: Sequence[str] = (), fields: Sequence[HitField] = HIT_FIELDS
) -> DataFrame:
    """Select the ``keep`` columns, then cast the strings in ``wire`` to typed hit columns."""
    # Use two steps, because a single generated method would be too large for the JVM to compile.
    normalized = [
        normalize_wire_text(f"wire.{field.wire_name}", field.type).alias(field.name)
        for field in fields
    ]
    typed_values = [
        cast_wire_text(field.name, field.type).alias(field.name) for field in fields
    ]
    return flatten(flatten(df, struct(*normalized), keep), struct(*typed_values), keep)


def decode_hits(
    messages: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[HitField] = HIT_FIELDS,
) -> DataFrame:
    """Decode each message into a typed hit. A malformed message yields an all-null hit."""
    return cast_hit_fields(with_wire_texts(messages, fields), keep, fields)
