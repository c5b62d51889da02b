"""Consecutive row numbering for DataFrames of any size."""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from shoptrail.workspace import Scratch, stored

# monotonically_increasing_id() stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def with_row_index(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Add a zero-based index column ``name`` by ``order``. An empty ``order`` skips the shuffle.

    Range partitions are sorted and numbered in parallel, then stored so that a task retry cannot
    change the numbering. Only the row count of each partition is collected.
    """
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    store = scratch.store if scratch else stored
    with_ids = store(df.withColumn(name, monotonically_increasing_id()))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(k, 0) for k in range(max(row_counts, default=0))), initial=0
    )
    return with_ids.withColumn(
        name, long_array_literal(offsets)[partition_id] + col(name) % (1 << _ROW_BITS)
    )


def long_array_literal(values: Iterable[int]) -> Column:
    """Build an ``array<long>`` literal in a single JVM call, regardless of its length."""
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<long>)")
