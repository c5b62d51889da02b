"""Row-level cleaning. These transformations never shuffle hits, and all support streaming."""

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType

from shoptrail.operators.joins import broadcast_if_small, look_up
from shoptrail.schema import HIT_FIELDS, PLACEHOLDER

# Default country replacements applied during ingestion.
COUNTRY_RECODES = MappingProxyType({"Isareal": "Palestine"})


def blanks_to_nulls(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, without trimming whitespace."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.replace("", None, subset=string_columns)


def nulls_to_blanks(df: DataFrame) -> DataFrame:
    """Replace nulls with empty strings in every string column, to match the export format."""
    return df.fillna("")


def has_content() -> Column:
    """Check whether any hit field is neither null nor the placeholder. Never evaluates to null."""
    # One check per data type rather than per field keeps the generated code short.
    columns_by_type = defaultdict(list)
    for field in HIT_FIELDS:
        columns_by_type[field.type].append(field.name)
    string_values = array_except(
        array(*columns_by_type.pop(StringType())), lit([PLACEHOLDER, None])
    )
    not_null_checks = [
        coalesce(*names).isNotNull() for names in columns_by_type.values()
    ]
    return reduce(operator.or_, not_null_checks) | (size(string_values) > 0)


def drop_empty_hits(hits: DataFrame) -> DataFrame:
    """Drop hits without content. Placeholder values in the remaining hits are left unchanged."""
    return hits.filter(has_content())


def recode(df: DataFrame, column: str, mapping: Mapping[str, str | None]) -> DataFrame:
    """Replace exact values of one column; other values and nulls pass through."""
    return df.replace(dict(mapping), subset=[column]) if mapping else df


def with_minutes_on_site(hits: DataFrame) -> DataFrame:
    """Add ``time_on_site_minute``, the visit duration in minutes, without rounding."""
    return hits.withColumn("time_on_site_minute", col("time_on_site") / 60)


def enrich(
    hits: DataFrame, country_recodes: Mapping[str, str | None] = COUNTRY_RECODES
) -> DataFrame:
    """Recode the country and derive minutes on site, the final steps before hits are stored."""
    return with_minutes_on_site(recode(hits, "country", country_recodes))


def clean(
    hits: DataFrame, country_recodes: Mapping[str, str | None] = COUNTRY_RECODES
) -> DataFrame:
    """Apply the same cleaning and enrichment as ingestion to hits that were stored raw."""
    return enrich(drop_empty_hits(blanks_to_nulls(hits)), country_recodes)


def recode_by_rules(
    df: DataFrame, rules: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Recode ``columns`` using a rules table, and count the changes in ``fields_changed``.

    If several rules match a value, the latest one applies. Replacements are not chained.
    """
    latest_rules = broadcast_if_small(
        rules.filter(col("field_name").isin(*columns) & isnotnull("old_value"))
        .groupBy("field_name", "old_value")
        .agg(max_by(struct("new_value"), "recode_id").alias("_rule"))
    )
    recoded = df.withColumn("fields_changed", lit(0))
    for column in columns:
        column_rules = latest_rules.filter(col("field_name") == column)
        rules_by_value = column_rules.select(col("old_value").alias(column), "_rule")
        value = when(isnull("_rule"), col(column)).otherwise(col("_rule.new_value"))
        change_count = col("fields_changed") + (~value.eqNullSafe(col(column))).cast(
            "int"
        )
        recoded = (
            look_up(recoded, rules_by_value, [column], "left")
            .withColumns({column: value, "fields_changed": change_count})
            .drop("_rule")
        )
    return recoded
