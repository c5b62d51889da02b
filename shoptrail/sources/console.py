"""Print full reports to the console."""

import json

from pyspark.sql import DataFrame


def print_rows(df: DataFrame) -> None:
    """Print the column names and every row, one line each, fetching one partition at a time.

    Strings are quoted so that spaces, line breaks and empty strings stay visible.
    """
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(
            *(json.dumps(value, ensure_ascii=False, default=str) for value in row),
            sep="\t"
        )
