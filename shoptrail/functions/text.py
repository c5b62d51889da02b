"""String parsing and normalization for exports and hits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    concat,
    encode,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

# Matches one quoted or unquoted CSV cell and its trailing comma.
_CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into any number of unquoted cells. An empty record gives an empty array.

    ``from_csv`` needs the column count in advance, but it varies between exports.
    """
    quoted_cells = regexp_extract_all(concat(record, lit(",")), lit(_CSV_CELL_PATTERN))
    return (
        when(record == "", array().cast("array<string>"))
        .when(record.contains('"'), transform(quoted_cells, _unquote))
        .otherwise(split(record, ","))
    )


def _unquote(cell: Column) -> Column:
    content = substr(cell, lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def encode_text(text: Column, charset: str) -> Column:
    """Encode ``text`` as bytes. Spark stores strings as UTF-8, so that charset is a free cast."""
    return text.cast("binary") if charset.upper() == "UTF-8" else encode(text, charset)


def category_levels(category: Column | str) -> Column:
    """Split a path such as ``Kitchen/Drinkware/Mugs/`` into its non-empty levels, root first."""
    return array_remove(split(category, "/"), "")


def category_ancestry(category: Column | str) -> Column:
    """Return every prefix of a category path: ``Kitchen``, ``Kitchen/Drinkware`` and so on."""
    levels = category_levels(category)
    return transform(
        levels, lambda _, index: array_join(F.slice(levels, 1, index + 1), "/")
    )


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text``, collapse repeated spaces and trim; return null if the result is empty."""
    return nullif(trim(regexp_replace(lower(text), " +", " ")), lit(""))
