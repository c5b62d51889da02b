"""Skew-tolerant joins and broadcast helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from shoptrail.workspace import materialize, measure

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

# Tables with one row per file get a higher broadcast limit, to avoid shuffling the file contents.
FILE_LIST_LIMIT_BYTES = 256 * 1024 * 1024


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, using null-safe equality.

    Adaptive execution (AQE) splits a skewed key only if the join has its own shuffles, and a plain
    join shares them with any aggregation on the same keys before or after it. The null-safe
    comparison partitions on different expressions, so this join can always be split.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if its size is within ``limit_bytes``.

    Spark cannot predict the size of an aggregate, so it would start shuffling the large side of
    the join before finding that it can broadcast. Above the limit, the join shuffles as usual.
    """
    return broadcast_materialized_if_small(materialize(df), limit_bytes)


def broadcast_materialized_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a DataFrame that is already stored or cached."""
    return broadcast(df) if is_small(df, limit_bytes) else df


def is_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the JSON-serialized size of ``df`` is within the broadcast limit."""
    row_bytes = octet_length(to_json(struct(*df.columns)))
    return (measure(df, size=F.sum(row_bytes)).size or 0) <= limit_bytes
