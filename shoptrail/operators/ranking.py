"""Top-N, rank and median operators that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    floor,
    isnotnull,
    log2,
    row_number,
    signum,
    struct,
    when,
)

from shoptrail.operators.joins import broadcast_if_small, look_up
from shoptrail.operators.sequences import with_running_totals
from shoptrail.workspace import materialize

_BLOCKS_PER_DOUBLING = 256


def top_with_ties(
    df: DataFrame, metric: str, n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of each key whose ``rank`` by descending ``metric`` is at most ``n``.

    Ties share a rank and leave gaps. Spark applies the rank limit map-side, so only candidate
    rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc(metric)))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def top_n_per_key(
    df: DataFrame, metric: str, tiebreaker: str, n: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows per key, numbered in ``place``; ties sort by ``tiebreaker``."""
    window = Window.partitionBy(*keys).orderBy(*ranking_order(metric, tiebreaker))
    return df.withColumn("place", row_number().over(window)).filter(col("place") <= n)


def ranking_order(metric: str, tiebreaker: str) -> list[Column]:
    """Return the top-N sort order: ``metric`` descending, then ``tiebreaker`` with nulls last."""
    return [desc(metric), asc_nulls_last(tiebreaker)]


def cumulative_histogram(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact cumulative histogram of a numeric column per key, ignoring nulls.

    Returns one row per key and distinct value. ``rows_at`` counts the rows with that value,
    ``rows_before`` and ``sum_before`` are the count and sum of smaller values, and ``rows_total``
    and ``sum_total`` are the count and sum of all values.
    """
    histogram = (
        df.filter(isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(count("*").alias("rows_at"))
    )
    log_bucket = floor(
        signum(value_col) * log2(F.abs(value_col) + 1.0) * _BLOCKS_PER_DOUBLING
    )
    amounts = {"rows": col("rows_at"), "sum": col("rows_at") * col(value_col)}
    return with_running_totals(histogram, keys, log_bucket, [value_col], amounts)


def with_rank_stats(
    df: DataFrame, metrics: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a ``<metric>_standing`` struct of per-key rank statistics for each integer metric.

    ``below``, ``above`` and ``total`` count the rows with a smaller, greater and any non-null value.
    ``sum_below`` and ``sum_total`` sum the metric over the ``below`` and ``total`` rows.
    """
    result = materialize(df)
    values = result.select(*keys, *(col(name).cast("long") for name in metrics))
    long_form = values.unpivot(list(keys), list(metrics), "_measure", "_value")
    stats_struct = struct(
        col("rows_before").alias("below"),
        (col("rows_total") - col("rows_before") - col("rows_at")).alias("above"),
        col("rows_total").alias("total"),
        col("sum_before").alias("sum_below"),
        "sum_total",
    )
    histogram = cumulative_histogram(long_form, "_value", [*keys, "_measure"])
    rank_stats = broadcast_if_small(
        histogram.select(*keys, "_measure", "_value", stats_struct.alias("_standing"))
    )
    for name in metrics:
        metric_stats = rank_stats.filter(col("_measure") == name).drop("_measure")
        stats_by_value = metric_stats.withColumnsRenamed(
            {"_value": name, "_standing": f"{name}_standing"}
        )
        result = look_up(result, stats_by_value, [*keys, name], "left")
    return result


def rank_of(metric: str) -> Column:
    """Return 1 plus the count of rows with a greater ``metric``. Requires :func:`with_rank_stats`."""
    return (col(f"{metric}_standing.above") + 1).cast("int")


def compute_medians(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``median`` per key, averaging the two middle values for an even count."""

    def value_at(index: Column) -> Column:
        offset = index - col("rows_before")
        return F.max(when((offset >= 0) & (offset < col("rows_at")), col(value_col)))

    total = col("rows_total")
    median = (value_at(floor((total - 1) / 2)) + value_at(floor(total / 2))) / 2
    return (
        cumulative_histogram(df, value_col, keys)
        .groupBy(*keys)
        .agg(median.alias("median"))
    )
