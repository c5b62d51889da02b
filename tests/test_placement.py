"""Tests for maintenance jobs that rewrite a table without a shuffle or sort, on synthetic hits."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from shoptrail.plans.maintenance.backfill import open_merge_target
from shoptrail.plans.maintenance.compaction import compact, compact_into
from shoptrail.plans.maintenance.erasure import erase
from shoptrail.schema import ERASURE_REQUEST_SCHEMA
from shoptrail.sources.placement import MIN_RUN_ROWS
from shoptrail.sources.snapshots import SnapshotTable
from tests.samples import NOON, append_file, at, make_df, hit, collect_sorted_tuples

DAYS = [None, *(NOON.date() + timedelta(days=n) for n in range(3))]


@pytest.fixture
def lake(spark, tmp_path) -> SnapshotTable:
    table = SnapshotTable(spark, f"{tmp_path}/a lake", "visit_date")
    for visitors in ("aab", "bc"):
        table.append(
            make_df(
                spark,
                [hit(visitor, visit_date=day) for visitor in visitors for day in DAYS],
            )
        )
    return table


def spy_on_writes(monkeypatch, observe) -> list:
    """Return a list that records ``observe(df)`` for each subsequent Parquet write of hits."""
    observations = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        if "hit_time" in writer._df.columns:
            observations.append(observe(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return observations


def is_shuffled(rows) -> bool:
    return (
        "Exchange hashpartitioning"
        in rows._jdf.queryExecution().executedPlan().toString()
    )


def test_partitioned_table_is_compacted_in_parallel_without_shuffle(lake, monkeypatch):
    expected = collect_sorted_tuples(lake.read())
    writes = spy_on_writes(
        monkeypatch,
        lambda rows: (
            is_shuffled(rows),
            rows.select(spark_partition_id()).distinct().count(),
        ),
    )
    compact_into(lake, lake.read())
    ((shuffled, num_tasks),) = writes
    assert not shuffled
    assert num_tasks >= min(len(DAYS), lake.spark.sparkContext.defaultParallelism)
    assert collect_sorted_tuples(lake.read()) == expected
    assert [len(lake.read([day]).inputFiles()) for day in DAYS] == [1, 1, 1, 1]


@pytest.mark.parametrize("few_requests", [True, False])
def test_erasure_shuffles_hits_only_for_large_request_sets(
    spark, lake, monkeypatch, few_requests
):
    if not few_requests:
        monkeypatch.setattr(
            "shoptrail.plans.maintenance.erasure.is_small", lambda table: False
        )
    expected = collect_sorted_tuples(lake.read().filter("full_visitor_id <> 'b'"))
    writes = spy_on_writes(monkeypatch, is_shuffled)
    requests = make_df(
        spark, [{"request_id": 1, "full_visitor_id": "b"}], ERASURE_REQUEST_SCHEMA
    )
    assert erase(lake, requests, SnapshotTable(spark, f"{lake.path}-audit")) == []
    assert writes == [not few_requests]
    assert collect_sorted_tuples(lake.read()) == expected


def test_copy_keeps_long_same_date_runs_in_place_and_consolidates_other_rows(
    spark, tmp_path
):
    for visitor in "ab":
        other_date_hits = [
            hit(visitor, hit_time=at(days=-3)),
            hit(visitor, hit_time=None),
        ]
        append_file(tmp_path / "plain", [hit(visitor)] * MIN_RUN_ROWS + other_date_hits)
    source_df = spark.read.parquet(f"{tmp_path}/plain")
    table = open_merge_target(source_df, f"{tmp_path}/copy")
    days = [NOON.date(), at(days=-3).date(), None]
    assert [len(table.read([day]).inputFiles()) for day in days] == [2, 1, 1]
    assert collect_sorted_tuples(
        table.read(), *source_df.columns
    ) == collect_sorted_tuples(source_df)


def test_compaction_allows_a_concurrent_writer_per_date_in_each_task(
    spark, tmp_path, monkeypatch
):
    def count_spare_writers(rows) -> int:
        task_dates = rows.select(
            spark_partition_id().alias("task"), "visit_date"
        ).distinct()
        max_dates_per_task = max(
            count for _, count in task_dates.groupBy("task").count().collect()
        )
        return (
            int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            - max_dates_per_task
        )

    append_file(
        tmp_path / "plain", [hit(visit_date=at(days=n).date()) for n in range(50)] * 2
    )
    source_df = spark.read.parquet(f"{tmp_path}/plain")
    writes = spy_on_writes(monkeypatch, count_spare_writers)
    compacted_df = compact(source_df, f"{tmp_path}/compacted").read()
    (spare_writers,) = writes
    assert spare_writers > 0
    assert len(compacted_df.inputFiles()) == 50
    assert collect_sorted_tuples(compacted_df) == collect_sorted_tuples(source_df)
