"""Scalable ordered window operations for large or skewed groups.

A window function sorts each group in a single task. These operators split each group into blocks,
process the blocks in parallel, and then run a second window over one or two summary rows per block.
The caller defines the blocks, e.g. time buckets; block values must be non-decreasing in row order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lag, lead, lit, struct

from shoptrail.operators.joins import look_up
from shoptrail.workspace import materialize


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``columns``; null for a key's first row."""
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    previous_row = lag(struct(*columns))

    lagged = df.withColumn("_block", block).select(
        *df.columns,
        previous_row.over(block_window).alias("_within"),
        lead(lit(True)).over(block_window).isNull().alias("_closes_block"),
    )
    is_block_start = isnull("_within")
    within_block = lagged.filter(~is_block_start).withColumn("previous", col("_within"))
    across_blocks = (
        lagged.filter(is_block_start | col("_closes_block"))
        .withColumn("previous", previous_row.over(group_window))
        .filter(is_block_start)
    )
    return within_block.unionByName(across_blocks).select(*df.columns, "previous")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` columns for each amount.

    The first is the running total per key, excluding the current row; the second is the key's total.
    """

    def sum_preceding(name: str, window: Window) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(f"_{name}").over(preceding_rows), lit(0))

    amount_cols = {f"_{name}": amount for name, amount in amounts.items()}
    blocked_df = materialize(df.withColumns({"_block": block, **amount_cols}))

    group_window = Window.partitionBy(*keys)
    block_sums = blocked_df.groupBy(*keys, "_block").agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    block_offsets = block_sums.select(
        *keys,
        "_block",
        *(
            sum_preceding(name, group_window.orderBy("_block")).alias(f"_{name}_carry")
            for name in amounts
        ),
        *(
            F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
            for name in amounts
        ),
    )

    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    return look_up(blocked_df, block_offsets, [*keys, "_block"]).select(
        *df.columns,
        *(
            (col(f"_{name}_carry") + sum_preceding(name, block_window)).alias(
                f"{name}_before"
            )
            for name in amounts
        ),
        *(f"{name}_total" for name in amounts),
    )
