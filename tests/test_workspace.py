"""Test intermediate tables in the shared workspace and the row indexing that depends on them."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql.functions import desc

from shoptrail.operators.numbering import with_row_index
from shoptrail.workspace import Scratch, session_settings, stored
from tests.samples import collect_sorted_tuples


def test_scratch_tables_are_deleted_on_exit_and_stored_tables_persist(spark):
    with Scratch(spark) as scratch:
        scratch_df = scratch.store(spark.range(3))
        files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
        stored_df = stored(scratch_df)
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
    assert collect_sorted_tuples(stored_df) == [(0,), (1,), (2,)]


def test_row_index_follows_sort_order_across_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        actual = collect_sorted_tuples(
            with_row_index(spark.range(500), [desc("id")], "number")
        )
    assert actual == [(n, 499 - n) for n in range(500)]
    assert with_row_index(spark.range(0), ["id"], "number").count() == 0
