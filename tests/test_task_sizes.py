"""Tests that deduplication bounds task size without changing results. The input is synthetic."""

import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from shoptrail.catalog import load_sql
from shoptrail.operators import dedup
from shoptrail.plans.maintenance.cleanup import dedup_first_by_hit_key, first_versions
from shoptrail.plans.quality.copies import get_clean_hits, reports_without_noise
from shoptrail.plans.reports.audience import fast_clickers
from shoptrail.plans.steps.rows import dedup_first_by_key
from shoptrail.schema import ENVELOPE_SCHEMA
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.dedup import start_retry_filter
from shoptrail.streaming.runner import RunOptions
from shoptrail.workspace import session_settings
from tests.comparing import assert_equals_sql
from tests.samples import (
    append_file,
    at,
    make_df,
    hit,
    message,
    table,
    collect_sorted_tuples,
)

MAX_ROWS = 60


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the target task size to about 25 rows."""
    monkeypatch.setattr("shoptrail.operators.dedup.TASK_BYTES", 8_000, raising=False)


def get_max_group_size(df, group_col) -> int:
    return max(
        count
        for _, count in df.select(group_col.alias("by")).groupBy("by").count().collect()
    )


@pytest.fixture
def sorted_shares(monkeypatch) -> list[int]:
    """Record the row count of the largest input partition for each per-key ranking."""
    max_partition_sizes = []
    original_rank = dedup._ranked_first

    def rank_spy(df, keys, order):
        max_partition_sizes.append(get_max_group_size(df, spark_partition_id()))
        return original_rank(df, keys, order)

    monkeypatch.setattr(dedup, "_ranked_first", rank_spy)
    return max_partition_sizes


def test_retry_filter_splits_large_batch_across_tasks(spark, tmp_path):
    messages = [
        message(f"{n % 400:0250d}", offset=n, sent=at(seconds=n)) for n in range(500)
    ]
    append_file(tmp_path / "topic", messages, ENVELOPE_SCHEMA)
    messages_df = FolderTopic(f"{tmp_path}/topic").subscribe(
        spark, f"{tmp_path}/progress"
    )
    start_retry_filter(
        messages_df,
        f"{tmp_path}/kept",
        f"{tmp_path}/progress",
        options=RunOptions(state_partitions=1),
    ).awaitTermination()
    deduped_df = spark.read.parquet(f"{tmp_path}/kept")
    assert collect_sorted_tuples(deduped_df, "msg_offset") == [(n,) for n in range(400)]
    assert get_max_group_size(deduped_df, input_file_name()) <= MAX_ROWS


def test_dedup_by_hit_key_bounds_task_size(spark, awkward_shop):
    deduped_df = dedup_first_by_hit_key(spark, awkward_shop)
    assert get_max_group_size(deduped_df, spark_partition_id()) <= MAX_ROWS
    assert_equals_sql(deduped_df, load_sql("first_versions"), awkward_shop)


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, capsys):
    hot_key_hits = [hit(None, pageviews=n) for n in range(600, 0, -1)]
    other_hits = [
        hit(f"{n:03d}", pageviews=views) for n in range(200) for views in (3, 2)
    ]
    deduped_df = first_versions(make_df(spark, hot_key_hits + other_hits))
    expected = [(None, 1), *((f"{n:03d}", 2) for n in range(200))]
    assert collect_sorted_tuples(deduped_df, "full_visitor_id", "pageviews") == expected
    assert get_max_group_size(deduped_df, spark_partition_id()) <= MAX_ROWS
    deduped_df.explain()
    assert capsys.readouterr().out.count(", Partial") == 1


def test_exact_dedup_bounds_task_size_with_one_shuffle(spark, tmp_path, capsys):
    durations = (0.0, -0.0, None, None)
    hits = [
        hit(f"{n:03d}", time_on_site=duration)
        for n in range(200)
        for duration in durations
    ]
    append_file(tmp_path / "lake_hits.parquet", hits)
    deduped_df = dedup_first_by_key(spark, str(tmp_path))
    expected = [(f"{n:03d}", duration) for n in range(200) for duration in (None, 0.0)]
    assert (
        collect_sorted_tuples(deduped_df, "full_visitor_id", "time_on_site") == expected
    )
    assert get_max_group_size(deduped_df, spark_partition_id()) <= MAX_ROWS
    deduped_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Sort" not in pre_shuffle_plan


def test_duplicate_and_robot_filtering_bounds_task_size(spark, awkward_shop):
    clean_df = get_clean_hits(Dataset(spark, awkward_shop).hits())
    assert get_max_group_size(clean_df, spark_partition_id()) <= MAX_ROWS
    reports_df = reports_without_noise(spark, awkward_shop)
    assert_equals_sql(reports_df, load_sql("dashboard_of_human_hits"), awkward_shop)


def test_hot_key_versions_in_one_file_are_sorted_in_small_tasks(
    spark, tmp_path, sorted_shares
):
    hot_key_hits = [hit("flood", pageviews=n) for n in range(600, 0, -1)]
    append_file(
        tmp_path / "lake_hits.parquet", [*hot_key_hits, hit("other", pageviews=7)]
    )
    deduped_df = dedup_first_by_hit_key(spark, str(tmp_path))
    assert collect_sorted_tuples(deduped_df, "full_visitor_id", "pageviews") == [
        ("flood", 1),
        ("other", 7),
    ]
    assert max(sorted_shares) <= MAX_ROWS


def test_hot_key_duplicates_in_one_file_are_dropped_before_sort(
    spark, tmp_path, sorted_shares
):
    hot_key_hits = [
        hit("flood", loaded_at=at(seconds=n)) for n in (2, 1) for _ in range(300)
    ]
    append_file(
        tmp_path / "lake_hits.parquet",
        [*hot_key_hits, hit("other", loaded_at=at(seconds=3))],
    )
    deduped_df = dedup_first_by_key(spark, str(tmp_path))
    expected = [("flood", at(seconds=1)), ("other", at(seconds=3))]
    assert collect_sorted_tuples(deduped_df, "full_visitor_id", "loaded_at") == expected
    assert max(sorted_shares) <= MAX_ROWS


@pytest.mark.parametrize(
    ("detail", "order"),
    [
        ("if(n = 0, array(null, 1), array(1, null))", "detail"),
        ("struct(timestamp_micros(n))", "detail"),
        ("map('n', n)", "detail.n"),
    ],
)
def test_hot_key_rows_with_different_nested_values_are_not_duplicates(
    spark, detail, order
):
    numbers_df = table(spark, "n int", [(1,)] * 900 + [(0,)]).coalesce(1)
    select_exprs = ("'flood' AS key", f"{detail} AS detail")
    deduped_df = dedup.first_per_key(
        numbers_df.selectExpr(*select_exprs), ["key"], [order]
    )
    assert (
        deduped_df.collect()
        == numbers_df.filter("n = 0").selectExpr(*select_exprs).collect()
    )


def test_robot_detection_bounds_task_size(spark, tmp_path, monkeypatch):
    max_partition_sizes = []

    def fast_clickers_spy(hits_df):
        max_partition_sizes.append(get_max_group_size(hits_df, spark_partition_id()))
        return fast_clickers(hits_df)

    monkeypatch.setattr(
        "shoptrail.plans.quality.copies.fast_clickers", fast_clickers_spy
    )
    for n in range(20):
        clicks = [hit("robot", hit_time=at(seconds=3 * n + step)) for step in range(3)]
        append_file(tmp_path / "lake_hits.parquet", [*clicks, hit(f"{n:02d}")])
    # Mimic a large table, where Spark does not shrink partitions just to use every core.
    with session_settings(spark, {"spark.sql.files.minPartitionNum": 1}):
        clean_df = get_clean_hits(Dataset(spark, str(tmp_path)).hits())
    assert collect_sorted_tuples(clean_df, "full_visitor_id") == [
        (f"{n:02d}",) for n in range(20)
    ]
    assert max(max_partition_sizes) <= MAX_ROWS


def test_hot_key_is_counted_once_in_reports(spark, tmp_path, sorted_shares):
    hot_key_hits = [hit("flood", pageviews=max(n, 300)) for n in range(600)]
    append_file(tmp_path / "lake_hits.parquet", [*hot_key_hits, hit("other")])
    totals_df = reports_without_noise(spark, str(tmp_path)).filter("report = 'totals'")
    assert collect_sorted_tuples(totals_df, "amount") == [(2,), (2,)]
    assert max(sorted_shares) <= MAX_ROWS
