"""Column expressions shared by reports: page views, viewer ids, first and last values per group."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    named_struct,
    nullif,
    struct,
    unix_micros,
    when,
)

from shoptrail.schema import HIT_KEY, VISIT_KEY, fields_named


def present(*columns: str) -> Column:
    """True if all columns are non-null. Supports Parquet predicate pushdown."""
    return reduce(operator.and_, (isnotnull(column) for column in columns))


def has_visit_and_time() -> Column:
    """True for hits with a non-null visit key and ``hit_time``."""
    return present(*VISIT_KEY, "hit_time")


def is_page_view() -> Column:
    """True for hits whose type is exactly ``PAGE``."""
    return col("hit_type") == "PAGE"


def is_action(*actions: int) -> Column:
    """True for hits with one of the given :class:`~shoptrail.schema.Action` codes."""
    return col("action_type").isin(*actions)


def action_time(action: int) -> Column:
    """Return ``hit_time`` for hits with the given action, and null otherwise."""
    return when(is_action(action), col("hit_time"))


def viewer_id() -> Column:
    """Return a non-null, non-empty surrogate for the visitor id; all anonymous hits share one."""
    return coalesce(concat(lit("="), "full_visitor_id"), lit("?"))


def hit_key_struct() -> Column:
    """Return the hit key as a struct, mapping ``''`` to null so stored and published hits match."""
    key_columns = [
        (nullif(field.name, lit("")) if field.is_text else col(field.name)).alias(
            field.name
        )
        for field in fields_named(HIT_KEY)
    ]
    return struct(*key_columns)


def any_row(condition: Column) -> Column:
    """Aggregate: whether any row satisfies ``condition``; false if it is null for every row."""
    return count(when(condition, True)) > 0


def earliest(value: Column | str) -> Column:
    """Aggregate: the first non-null ``value`` by ``hit_time``; ties go to the smallest value."""
    return _min_by_non_null(unix_micros("hit_time"), value)


def latest(value: Column | str) -> Column:
    """Aggregate: the last non-null ``value`` by ``hit_time``; ties go to the smallest value."""
    return _min_by_non_null(-unix_micros("hit_time"), value)


def max_by_weight(value: Column | str, weight: str) -> Column:
    """Aggregate: the non-null ``value`` with the highest ``weight``; ties go to the smallest."""
    return _min_by_non_null(-col(weight), value)


def visit_channel() -> Column:
    """Aggregate: the visit's first non-null channel, aliased as ``channel_grouping``."""
    return earliest("channel_grouping").alias("channel_grouping")


def _min_by_non_null(sort_key: Column, value: Column | str) -> Column:
    candidate = named_struct(lit("order"), sort_key, lit("value"), value)
    return F.min(when(isnotnull(value), candidate))["value"]
