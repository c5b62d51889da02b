"""Parse the extra fields that producers send beyond the hit schema, as typed JSON values."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    forall,
    from_json,
    lit,
    nullif,
    regexp_replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from shoptrail.operators.codec import flatten, message_text, quote_json_numbers

# Parsed as text, the string "true" and the boolean true are indistinguishable. To preserve the
# type, this prefix is added to every JSON string, including keys, before a message is parsed.
_KEY_PREFIX = "="
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'


class AddedField(NamedTuple):
    """An extra field's column name, JSON key path from the message root, and data type.

    The type is string, boolean, int, bigint, double or an array of such values.
    """

    name: str
    wire_path: tuple[str, ...]
    type: DataType


def with_added_fields(messages: DataFrame, fields: Sequence[AddedField]) -> DataFrame:
    """Add one column per field. Keys must match exactly; duplicate keys use the last value.

    A value of the wrong JSON type becomes null without affecting other fields: ``"true"`` is not
    a boolean, and ``7`` is not a string. An array is null unless all its elements match the
    element type. Empty strings become null, except inside arrays.
    """
    if not fields:
        return messages
    prefixed_json = regexp_replace(
        message_text(), _JSON_STRING_PATTERN, f'"{_KEY_PREFIX}$1"'
    )
    root_keys = dict.fromkeys(field.wire_path[0] for field in fields)
    column_by_key = {key: f"_member_{index}" for index, key in enumerate(root_keys)}
    members = _parse_json_fields(
        quote_json_numbers(prefixed_json), list(root_keys)
    ).cast(_string_schema(column_by_key.values()))

    def extract_field(field: AddedField) -> Column:
        text = col(column_by_key[field.wire_path[0]])
        for key in field.wire_path[1:]:
            text = _parse_json_fields(when(text.startswith("{"), text), [key])[
                _KEY_PREFIX + key
            ]
        return _cast_json_value(nullif(text, lit(_KEY_PREFIX)), field.type).alias(
            field.name
        )

    parsed = flatten(messages, members, messages.columns)
    return parsed.select(*messages.columns, *map(extract_field, fields))


def _parse_json_fields(json_object: Column, keys: Sequence[str]) -> Column:
    return from_json(json_object, _string_schema(_KEY_PREFIX + key for key in keys))


def _string_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_json_value(text: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return when(
                text.startswith(_KEY_PREFIX), substr(text, lit(len(_KEY_PREFIX) + 1))
            )
        case BooleanType():
            return when(text.isin("true", "false"), text == "true")
        case IntegerType() | LongType():
            return when(text.rlike(r"\A-?\d+\z"), text.try_cast(data_type))
        case DoubleType():
            number = text.try_cast(data_type)
            return when(F.abs(number) < float("inf"), number)
        case ArrayType():
            raw_elements = from_json(
                when(text.startswith("["), text), ArrayType(StringType())
            )
            values = transform(
                raw_elements,
                lambda element: _cast_json_value(element, data_type.elementType),
            )
            return when(forall(values, lambda element: element.isNotNull()), values)
    raise TypeError(f"an added field cannot be of type {data_type.simpleString()}")
