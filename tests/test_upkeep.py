"""Tests for ingestion and live reports on a table that maintenance jobs rewrite."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pytest

from shoptrail.plans.maintenance.backfill import open_merge_target
from shoptrail.plans.maintenance.compaction import compact, compact_into
from shoptrail.plans.maintenance.erasure import erase
from shoptrail.schema import ENVELOPE_SCHEMA, ERASURE_REQUEST_SCHEMA
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming.ingest import IngestJob
from shoptrail.streaming.reports import LiveReports
from shoptrail.streaming.runner import RunOptions
from shoptrail.streaming.upsert import start_upsert
from tests.samples import append_file, make_df, hit, message, collect_sorted_tuples


@pytest.fixture
def lake(spark, tmp_path) -> SnapshotTable:
    return open_merge_target(make_df(spark, [hit("a"), hit("b")]), f"{tmp_path}/lake")


@pytest.fixture
def job(lake, tmp_path) -> IngestJob:
    messages = [
        message({"fullVisitorId": visitor_id, "timeOnSite": "90"})
        for visitor_id in "ac"
    ]
    append_file(tmp_path / "topic", messages, ENVELOPE_SCHEMA)
    return IngestJob(FolderTopic(f"{tmp_path}/topic"), lake.path, f"{tmp_path}/ingest")


def erase_visitors(lake: SnapshotTable, *visitor_ids: str) -> list[str]:
    requests = [
        {"request_id": ord(visitor_id), "full_visitor_id": visitor_id}
        for visitor_id in visitor_ids
    ]
    audit_table = SnapshotTable(lake.spark, f"{lake.path}-audit")
    return erase(
        lake, make_df(lake.spark, requests, ERASURE_REQUEST_SCHEMA), audit_table
    )


def test_replayed_batch_does_not_restore_erased_rows(spark, lake, job, tmp_path):
    job.run(spark, handle=lake)
    for commit in (tmp_path / "ingest/hits/checkpoint/commits").iterdir():
        commit.unlink()
    compact_into(lake, lake.read())
    assert erase_visitors(lake, "a") == []
    job.run(spark, handle=lake)

    all_files_df = spark.read.parquet(*map(str, Path(lake.path).rglob("*.parquet")))
    for df in (all_files_df, lake.read()):
        assert collect_sorted_tuples(df, "full_visitor_id", "time_on_site_minute") == [
            ("b", None),
            ("c", 1.5),
        ]
    with pytest.raises(RuntimeError, match="other progress"):
        IngestJob(job.topic, lake.path, f"{tmp_path}/elsewhere").run(spark)


def test_ingested_rows_can_be_upserted_after_compaction(spark, lake, job, tmp_path):
    job.run(spark, handle=lake)
    compact_into(lake, lake.read())
    update_message = message({"fullVisitorId": "c", "timeOnSite": "120"})
    append_file(tmp_path / "revisions", [update_message], ENVELOPE_SCHEMA)
    updates_df = FolderTopic(f"{tmp_path}/revisions").subscribe(
        spark, f"{tmp_path}/upsert"
    )
    start_upsert(updates_df, lake, f"{tmp_path}/upsert").awaitTermination()
    actual = collect_sorted_tuples(
        lake.read(), "full_visitor_id", "time_on_site_minute"
    )
    assert actual == [("a", None), ("a", 1.5), ("b", None), ("c", 2.0)]


def test_compacted_table_layout_supports_in_place_merge(spark, tmp_path):
    append_file(tmp_path / "plain", [hit("a"), hit("b", hit_time=None)])
    path = f"{tmp_path}/plain"
    compact(spark.read.parquet(path), path)
    target = open_merge_target(make_df(spark, []), path)
    assert collect_sorted_tuples(target.read([None]), "full_visitor_id", "origin") == [
        ("b", "stored")
    ]
    assert SnapshotTable(spark, path, partition_by="hit_day").read().count() == 2


def test_live_reports_detect_first_rewrite_of_plain_parquet_table(
    spark, tmp_path, monkeypatch
):
    append_file(tmp_path / "plain", [hit("a"), hit("b")])
    source_table = LakeTable(f"{tmp_path}/plain")
    reports = LiveReports(
        spark, source_table, f"{tmp_path}/progress", f"{tmp_path}/out", ["totals"]
    )
    mock_time = Mock(sleep=Mock(side_effect=InterruptedError))
    monkeypatch.setattr("shoptrail.streaming.reports.time", mock_time)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            reports.run, RunOptions(every="1 second", state_partitions=1)
        )
        while not (
            future.done() or SnapshotTable(spark, f"{tmp_path}/out/totals").exists()
        ):
            time.sleep(0.1)
        SnapshotTable(spark, source_table.path).replace(make_df(spark, [hit("b")]))
        with pytest.raises(InterruptedError):
            future.result()
    assert collect_sorted_tuples(reports.current("totals")) == [(1, 1)]


def test_live_reports_recover_from_slow_first_rewrite(spark, tmp_path, monkeypatch):
    def wait_for_stream_failure(written) -> None:
        deadline = time.monotonic() + 60
        while spark.streams.active and time.monotonic() < deadline:
            time.sleep(0.1)

    append_file(tmp_path / "plain", [hit("a"), hit("b")])
    source_table = LakeTable(f"{tmp_path}/plain")
    reports = LiveReports(
        spark, source_table, f"{tmp_path}/progress", f"{tmp_path}/out", ["totals"]
    )
    mock_time = Mock(sleep=Mock(side_effect=InterruptedError))
    monkeypatch.setattr("shoptrail.streaming.reports.time", mock_time)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            reports.run, RunOptions(every="1 second", state_partitions=1)
        )
        while not (
            future.done() or SnapshotTable(spark, f"{tmp_path}/out/totals").exists()
        ):
            time.sleep(0.1)
        snapshot_table = SnapshotTable(spark, source_table.path)
        snapshot_table.replace(
            make_df(spark, [hit("b")]), check=wait_for_stream_failure
        )
        with pytest.raises(InterruptedError):
            future.result()
    assert collect_sorted_tuples(reports.current("totals")) == [(1, 1)]


def test_live_reports_keep_running_through_appends_and_rewrites(
    spark, lake, job, tmp_path, monkeypatch
):
    source_table = LakeTable(lake.path, files_per_batch=1)
    reports = LiveReports(
        spark, source_table, f"{tmp_path}/progress", f"{tmp_path}/out", ["totals"]
    )
    pending_changes = [
        lambda: job.run(spark, handle=lake),
        lambda: compact_into(lake, lake.read()),
        lambda: erase_visitors(lake, "a"),
        lambda: erase_visitors(lake, "b", "c"),
    ]
    observed_totals = []

    class FakeClock:
        """On each sleep, record the totals and apply the next change, or stop if none remain."""

        @staticmethod
        def sleep(seconds: float) -> None:
            assert seconds == 90
            observed_totals.extend(collect_sorted_tuples(reports.current("totals")))
            if not pending_changes:
                raise InterruptedError
            pending_changes.pop(0)()

    monkeypatch.setattr("shoptrail.streaming.reports.time", FakeClock)
    with pytest.raises(InterruptedError):
        reports.run(RunOptions(every="1 minute 30 seconds", state_partitions=1))
    assert observed_totals == [(2, 2), (4, 3), (4, 3), (2, 2), (0, 0)]
