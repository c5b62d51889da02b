"""Row filtering with a Python predicate, for conditions that Column expressions cannot express."""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

RowRule = Callable[[Mapping[str, Any]], bool]


def filter_by_rule(
    df: DataFrame, rule: RowRule, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep the rows for which ``rule`` is true. Also supports streaming DataFrames.

    The rule receives ``columns`` (all by default) as a mapping of Python values, with ``None``
    for null. Rows are sent to Python in Arrow batches, and only a boolean mask is returned.
    """
    column_names = list(columns or df.columns)

    def to_python_values(column: pa.Array) -> list:
        # Clickstream columns have low cardinality, so convert each distinct value once per batch.
        encoded = column.dictionary_encode(null_encoding="encode")
        values = encoded.dictionary.to_pylist()
        return [values[index] for index in encoded.indices.to_numpy().tolist()]

    @arrow_udf("boolean")
    def evaluate_rule(*batch: pa.Array) -> pa.Array:
        records = zip(*map(to_python_values, batch))
        return pa.array(
            [bool(rule(dict(zip(column_names, record)))) for record in records],
            pa.bool_(),
        )

    return df.filter(evaluate_rule(*column_names))
