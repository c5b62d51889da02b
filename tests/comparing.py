"""Comparing a query's result with that of the plain SQL beside it."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process database in UTC, with a view on each table of the data folder."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_rows(statement: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def assert_equals_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """The result has the statement's rows, in any order, in the columns that the statement has."""
    with connect(data_dir) as connection:
        expected = connection.sql(statement).to_arrow_table()
    actual = result.toArrow().select(expected.column_names)
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in expected.column_names:
        if not actual[name].equals(expected[name]):
            pairs = enumerate(zip(actual[name].to_pylist(), expected[name].to_pylist()))
            for index, (found, wanted) in pairs:
                assert _is_close(found, wanted), (
                    actual.slice(index, 1),
                    expected.slice(index, 1),
                )


def _normalize_table(table: pa.Table) -> pa.Table:
    columns = {
        name: (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for name, column in zip(table.column_names, table.columns)
    }
    sortable = [
        name for name, column in columns.items() if not pa.types.is_nested(column.type)
    ]
    exact_first = sorted(
        sortable, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in exact_first])


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11)
    return found == wanted
