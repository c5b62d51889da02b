"""Tests for streaming jobs across batches, restarts and crashes. Malformed payloads are synthetic."""

from collections import defaultdict
from datetime import timedelta
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.catalog import load_sql
from shoptrail.operators.exports import Exports
from shoptrail.plans.maintenance.backfill import open_merge_target
from shoptrail.schema import (
    ENVELOPE_SCHEMA,
    EXPORT_LINE_SCHEMA,
    HIT_COLUMNS,
    HIT_KEY,
    STORED_HIT_SCHEMA,
)
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.sources.topics import FolderTopic
from shoptrail.streaming import (
    dedup,
    purchases,
    robots,
    salvage,
    sessions,
    visitors,
    windows,
)
from shoptrail.streaming.chain import run_streaming_pipeline
from shoptrail.streaming.ingest import IngestJob, rejected_messages
from shoptrail.streaming.monitoring import logged_batches
from shoptrail.streaming.reports import LiveReports
from shoptrail.streaming.runner import (
    RunOptions,
    await_all,
    checkpoint_path,
    start_appending,
)
from shoptrail.streaming.upsert import start_upsert
from tests import samples
from tests.comparing import assert_equals_sql
from tests.samples import (
    MICROSECOND,
    append_file,
    at,
    collect_dicts,
    make_df,
    hit,
    message,
    split_into_chunks,
    collect_sorted_tuples,
)

RUN_OPTIONS = RunOptions(state_partitions=2)


def detect_schema(rows: list[dict]):
    return ENVELOPE_SCHEMA if "msg_value" in rows[0] else STORED_HIT_SCHEMA


class StreamHarness:
    """An appendable file source plus the output and checkpoint paths for a streaming job."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.source = folder / "source"
        self.out = f"{folder}/out"
        self.side = f"{folder}/side"
        self.progress = f"{folder}/progress"
        self.lake = LakeTable(str(self.source), STORED_HIT_SCHEMA, files_per_batch=1)
        self.topic = FolderTopic(str(self.source), files_per_batch=1)

    def hits(self):
        return self.lake.read_stream(self.spark)

    def messages(self):
        return self.topic.subscribe(self.spark, self.progress)

    def add(self, rows: list[dict]) -> None:
        append_file(self.source, rows, detect_schema(rows))

    def run_with_crash(self, batches: list[list[dict]], start_queries) -> None:
        """Process half of the batches, simulate a crash, then restart and process the rest.

        The crash is simulated by deleting each query's last checkpoint commit. An empty file
        is added between the two halves.
        """
        first_half, second_half = split_into_chunks(batches, 2)
        for rows in first_half:
            self.add(rows)
        await_all(start_queries())
        for commits_dir in Path(self.progress).rglob("commits"):
            for path in commits_dir.glob(f"*{len(first_half) - 1}*"):
                path.unlink()
        append_file(self.source, [], detect_schema(first_half[0]))
        for rows in second_half:
            self.add(rows)
        await_all(start_queries())

    def follow(self, batches: list[list[dict]], start_job, **job_kwargs) -> None:
        """Call :meth:`run_with_crash` for a job that streams the source into an output table."""
        read_source = self.messages if "msg_value" in batches[0][0] else self.hits

        def start_queries() -> list:
            queries = start_job(
                read_source(),
                self.out,
                self.progress,
                options=RUN_OPTIONS,
                **job_kwargs,
            )
            return queries if isinstance(queries, list) else [queries]

        self.run_with_crash(batches, start_queries)

    def state(self, query_name: str = "", **options):
        reader = self.spark.read.format("statestore").options(**options)
        return reader.load(checkpoint_path(f"{self.progress}/{query_name}"))


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def hit_files() -> list[list[dict]]:
    return split_into_chunks(samples.make_edge_case_hits(), 4)


@pytest.fixture
def message_files() -> list[list[dict]]:
    return split_into_chunks(samples.make_edge_case_messages(), 4)


def test_ingest_deduplicates_across_restarts(spark, rig, message_files, awkward_shop):
    job = IngestJob(rig.topic, rig.out, rig.progress, dedup_key=HIT_COLUMNS)
    rig.run_with_crash(message_files, lambda: job.start(spark, RUN_OPTIONS))
    assert_equals_sql(
        job.table.read(spark), load_sql("distinct_ingested_hits"), awkward_shop
    )


def test_dedup_compares_typed_values_not_raw_text(spark, rig):
    duplicates = [
        {"time": "2025-03-03 12:00:00", "timeOnSite": "0", "pageviews": "7"},
        {
            "pageviews": 7,
            "timeOnSite": "-0.0",
            "time": "2025-03-03T13:00:00+01:00",
            "city": "",
        },
    ]
    distinct = [{"city": "x"}, {"country": "x"}, {"city": "x", "country": "null"}]
    rig.add(
        [message(value, offset) for offset, value in enumerate(duplicates + distinct)]
    )
    job = IngestJob(rig.topic, rig.out, rig.progress, dedup_key=HIT_COLUMNS)
    job.run(spark, RUN_OPTIONS)
    assert job.table.read(spark).count() == 1 + len(distinct)


def test_ingest_rejects_table_written_with_different_checkpoint(spark, rig):
    rig.add([message({"city": "Port"})])
    IngestJob(rig.topic, rig.out, rig.progress).run(spark)
    with pytest.raises(RuntimeError, match="other progress"):
        IngestJob(rig.topic, rig.out, f"{rig.progress}-afresh").run(spark)


@pytest.mark.parametrize(
    "start_job", [dedup.start_hit_dedup, visitors.start_visitor_profiles]
)
def test_job_rejects_resuming_into_different_table(rig, start_job):
    rig.add([hit()])
    await_all([start_job(rig.hits(), rig.out, rig.progress, options=RUN_OPTIONS)])
    with pytest.raises(RuntimeError, match="another table"):
        start_job(rig.hits(), rig.side, rig.progress, options=RUN_OPTIONS)


def test_date_partitioned_table_can_be_streamed_before_first_partition_exists(
    spark, rig
):
    job = IngestJob(rig.topic, rig.out, rig.progress, by_date=True)
    Path(rig.out).mkdir()
    hits_df = job.table.read_stream(spark)
    payloads = [
        {"date": day, "visitId": 7, "city": "Port"}
        for day in ("20250303", "20250304", "")
    ]
    rig.add([message(value, offset) for offset, value in enumerate(payloads)])
    job.run(spark)
    start_appending(
        hits_df, rig.side, f"{rig.progress}/copy", RUN_OPTIONS
    ).awaitTermination()

    expected = [(day, 7, "Port") for day in (None, at().date(), at(days=1).date())]
    for stored_df in (job.table.read(spark), spark.read.parquet(rig.side)):
        assert stored_df.columns == job.table.schema.names
        assert (
            collect_sorted_tuples(stored_df, "visit_date", "visit_id", "city")
            == expected
        )
    assert spark.read.parquet(f"{rig.out}/visit_date=2025-03-04").count() == 1


def test_readers_skip_uncommitted_files(spark, rig):
    rig.add([message({"city": "Port"})])
    job = IngestJob(rig.topic, rig.out, rig.progress)
    job.run(spark)
    append_file(Path(rig.out), [hit(city="half written")])
    assert collect_sorted_tuples(job.table.read(spark), "city") == [("Port",)]


@pytest.mark.parametrize(
    ("start", "offsets"),
    [("earliest", [0, 4, 7, 9]), ("latest", [0, 9]), ({0: 5}, [0, 7, 9])],
)
def test_starting_offsets_apply_only_to_first_run(spark, rig, start, offsets):
    rig.add([message({"city": "x"}, offset) for offset in (4, 7)])
    IngestJob(rig.topic, rig.out, rig.progress, start_at=start, provenance=True).run(
        spark
    )

    rig.add([message({"city": "x"}, 9), message({"city": "x"}, 0, partition=1)])
    resumed_job = IngestJob(
        rig.topic, rig.out, rig.progress, start_at="latest", provenance=True
    )
    resumed_job.run(spark)
    assert collect_sorted_tuples(resumed_job.table.read(spark), "msg_offset") == [
        (offset,) for offset in offsets
    ]


def test_live_reports_match_batch_reports(spark, rig, hit_files, awkward_shop):
    def make_reports() -> LiveReports:
        return LiveReports(spark, rig.lake, rig.progress, rig.out)

    rig.run_with_crash(hit_files[::-1], lambda: make_reports().start(RUN_OPTIONS))
    assert_equals_sql(make_reports().dashboard(), load_sql("dashboard"), awkward_shop)


def test_empty_batch_leaves_reports_unchanged(spark, rig):
    rig.add([hit("a"), hit("a"), hit("b")])
    append_file(rig.source, [])
    reports = LiveReports(spark, rig.lake, rig.progress, rig.out)
    reports.run(RUN_OPTIONS)
    assert collect_sorted_tuples(reports.current("totals")) == [(3, 2)]
    assert collect_sorted_tuples(reports.current("channels")) == [(None, 2)]
    assert collect_sorted_tuples(reports.current("top_views")) == [(3, None, 1)]
    assert collect_sorted_tuples(reports.current("top_viewers")) == [(None, 2)]


def test_pipeline_rerun_processes_only_new_files(spark, rig, awkward_shop):
    lines = samples.make_edge_case_exports()
    for available_lines in ([line for line in lines if line["file_id"] < 3], lines):
        topic = FolderTopic(str(rig.source))
        exports = Exports.of_lines(make_df(spark, available_lines, EXPORT_LINE_SCHEMA))
        reports = run_streaming_pipeline(exports, topic, rig.out, options=RUN_OPTIONS)
    assert_equals_sql(
        reports.dashboard(), load_sql("dashboard_of_exports"), awkward_shop
    )


def test_dedup_emits_each_hit_key_once_from_its_first_batch(spark, rig, hit_files):
    output_table = LakeTable(rig.out, STORED_HIT_SCHEMA)
    rig.follow(hit_files, dedup.start_hit_dedup)

    candidates_by_key = {}
    for rows in reversed(hit_files):
        batch_rows_by_key = defaultdict(list)
        for row in collect_dicts(make_df(spark, rows)):
            batch_rows_by_key[tuple(row[name] for name in HIT_KEY)].append(row)
        candidates_by_key.update(batch_rows_by_key)
    for row in collect_dicts(output_table.read(spark)):
        assert row in candidates_by_key.pop(tuple(row[name] for name in HIT_KEY))
    assert not candidates_by_key


def test_stream_dedup_by_hit_key_emits_unmodified_input_rows(spark, awkward_shop):
    deduped_df = dedup.stream_dedup_by_hit_key(spark, awkward_shop)
    hits_df = Dataset(spark, awkward_shop).hits()
    assert deduped_df.exceptAll(hits_df).count() == 0
    assert collect_sorted_tuples(deduped_df, *HIT_KEY) == collect_sorted_tuples(
        hits_df.select(*HIT_KEY).distinct()
    )


def test_retry_filter_drops_retries_and_expires_old_payloads(spark, rig):
    minutes = [[0, 0, 1], [59], [61, 200], [260], [400], [401, 410]]
    batches = [
        [message(f"other {m}", m, sent=at(minutes=m)) for m in batch]
        for batch in minutes
    ]
    for batch_id, minute in [(0, 0), (0, 1), (1, 59), (5, 410)]:
        batches[batch_id].append(
            message("retried", minute, partition=1, sent=at(minutes=minute))
        )
    output_table = LakeTable(rig.out, ENVELOPE_SCHEMA)
    rig.follow(batches, dedup.start_retry_filter)

    output_rows = collect_sorted_tuples(
        output_table.read(spark), "msg_value", "msg_time"
    )
    assert len({value for value, _ in output_rows}) == 10
    retry_times = [time for value, time in output_rows if value == b"retried"]
    assert len(retry_times) == 2
    assert all(
        later - earlier >= timedelta(hours=1)
        for earlier, later in pairwise(retry_times)
    )

    # Corrupt the existing output to verify that a batch from a week later does not read it.
    for path in Path(rig.out).rglob("*.parquet"):
        path.write_bytes(b"unreadable")
    rig.add([message("retried", 999, sent=at(days=7))])
    await_all([dedup.start_retry_filter(rig.messages(), rig.out, rig.progress)])


def test_retry_filter_loses_no_payloads_when_partitions_arrive_sequentially(spark, rig):
    batches = [
        [message(f"{partition} {n}", n, partition, at(hours=3 * n)) for n in range(10)]
        for partition in range(4)
    ]
    batches[3].append(message("0 4", 10, 3, at(hours=11) + MICROSECOND))
    rig.follow(batches, dedup.start_retry_filter)
    output_rows = collect_sorted_tuples(
        LakeTable(rig.out, ENVELOPE_SCHEMA).read(spark), "msg_value"
    )
    assert len(output_rows) == len(set(output_rows)) == 40


def test_stream_dedup_within_hour_reports_counts_for_every_payload(spark, awkward_shop):
    times_by_hash = defaultdict(list)
    for msg in samples.make_edge_case_messages():
        if msg["msg_value"] is not None:
            times_by_hash[sha256(msg["msg_value"]).hexdigest()].append(msg["msg_time"])

    actual = collect_sorted_tuples(dedup.stream_dedup_within_hour(spark, awkward_shop))
    assert [row[:2] for row in actual] == sorted(
        (key, len(times)) for key, times in times_by_hash.items()
    )
    for key, _, retained_count in actual:
        assert (
            1
            <= retained_count
            <= 1
            + (max(times_by_hash[key]) - min(times_by_hash[key])) // timedelta(hours=1)
        )


def test_hourly_traffic_is_exact_and_evicts_closed_windows(
    spark, rig, hit_files, awkward_shop
):
    side_output = LakeTable(rig.side, STORED_HIT_SCHEMA)
    rig.follow(hit_files, windows.start_hourly_traffic, side_path=rig.side)

    hourly_df = SnapshotTable(spark, rig.out).read()
    assert_equals_sql(hourly_df, load_sql("hourly_traffic"), awkward_shop)
    excluded_hits_sql = f"FROM lake_hits EXCEPT ALL ({load_sql('on_time_hits')})"
    assert_equals_sql(side_output.read(spark), excluded_hits_sql, awkward_shop)
    window_starts = collect_sorted_tuples(rig.state("hours"), "key.window.start")
    assert window_starts[-1][0] - window_starts[0][0] <= timedelta(hours=25)


def test_late_hits_update_past_rankings(spark, rig, awkward_shop):
    hits = samples.make_edge_case_hits()
    out_of_order_batches = [hits[:900:2], hits[900:], hits[1:500:2], hits[501:900:2]]
    rig.follow(out_of_order_batches, windows.start_trending_products)
    rankings_df = SnapshotTable(spark, rig.out).read()
    assert_equals_sql(rankings_df, load_sql("trending_products"), awkward_shop)


def test_sessions_are_independent_of_batch_boundaries(
    spark, rig, hit_files, awkward_shop
):
    rig.follow(hit_files, sessions.start_sessions)
    sessions_df = sessions.read_all_sessions(spark, rig.out, rig.progress)
    assert_equals_sql(sessions_df, load_sql("on_time_sessions"), awkward_shop)


def test_hit_at_lateness_limit_merges_two_open_sessions(spark, rig):
    lateness_cutoff = at(hours=24, minutes=30)
    future_dated_hit = hit("ahead", hit_time=at(days=9), loaded_at=at(hours=1))
    batches = [
        [hit(), hit(hit_time=at(hours=1)), future_dated_hit],
        [hit("other", hit_time=lateness_cutoff)],
        [hit("other", hit_time=lateness_cutoff)],
        [hit(hit_time=at(minutes=30), loaded_at=lateness_cutoff, action_type=6)],
        [hit(hit_time=at(minutes=30), loaded_at=lateness_cutoff + MICROSECOND)],
        [hit("other", hit_time=at(hours=26))],
    ]
    rig.follow(batches, sessions.start_sessions)

    closed_df = sessions.read_closed_sessions(spark, rig.out)
    open_df = sessions.read_all_sessions(spark, rig.out, rig.progress).exceptAll(
        closed_df
    )
    assert collect_sorted_tuples(closed_df) == [("v", at(), at(hours=1), 3, True)]
    assert collect_sorted_tuples(open_df) == [
        ("other", lateness_cutoff, lateness_cutoff, 2, False),
        ("other", at(hours=26), at(hours=26), 1, False),
    ]


def test_cart_matches_are_appended_exactly_once(spark, rig, hit_files, awkward_shop):
    rig.follow(hit_files, purchases.start_cart_matching)
    assert_equals_sql(
        spark.read.parquet(rig.out), load_sql("cart_matches"), awkward_shop
    )


def test_cart_join_matches_in_either_arrival_order_and_evicts_state(spark, rig):
    def make_event(visitor_id, action_type, hit_time, loaded_at=None):
        timestamps = {"hit_time": hit_time, "loaded_at": loaded_at or hit_time}
        return hit(visitor_id, product_sku="A", action_type=action_type, **timestamps)

    def make_unmatched_events(hit_time):
        return [make_event("adds", 3, hit_time), make_event("buys", 6, hit_time)]

    batches = [
        [
            make_event("a", 3, at()),
            make_event("b", 6, at(hours=1)),
            make_event("b", 6, at(hours=1) + MICROSECOND),
        ],
        make_unmatched_events(at(hours=24)),
        [make_event("b", 3, at(), at(hours=24)), *make_unmatched_events(at(hours=25))],
        [
            make_event("a", 6, at(hours=1), at(hours=25)),
            *make_unmatched_events(at(days=5)),
        ],
        make_unmatched_events(at(days=5, minutes=1)),
    ]
    rig.follow(batches, purchases.start_cart_matching)
    matches_df = spark.read.parquet(rig.out)
    assert collect_sorted_tuples(matches_df, "full_visitor_id", "wait_seconds") == [
        ("a", 3600.0),
        ("b", 3600.0),
    ]
    for side, visitor_id in [("left", "adds"), ("right", "buys")]:
        assert set(
            collect_sorted_tuples(rig.state(joinSide=side), "value.full_visitor_id")
        ) == {(visitor_id,)}


def test_robot_alerts_count_across_batches_and_evict_state(spark, rig):
    def make_clicks(visitor_id, *seconds):
        return [
            hit(visitor_id, hit_time=at(seconds=n), loaded_at=at(hours=1))
            for n in seconds
        ]

    batches = [
        make_clicks("robot", 0, 1) + make_clicks("person", 58, 59),
        make_clicks("robot", 1, 2)
        + make_clicks("person", 59, 60)
        + make_clicks(None, 1, 2, 3),
        [*make_clicks("robot", 2, 3), hit("later", hit_time=at(days=2))],
        [hit("robot", hit_time=at(seconds=4), loaded_at=at(days=2))],
    ]
    rig.follow(batches, robots.start_robot_alerts, busy_from=3)
    assert collect_sorted_tuples(SnapshotTable(spark, rig.out).read().drop("week")) == [
        ("robot", at(), 4)
    ]
    for operator_id in (0, 1):
        assert collect_sorted_tuples(
            rig.state(operatorId=operator_id), "key.full_visitor_id"
        ) == [("later",)]


def test_malformed_messages_are_recovered_exactly_once(spark, rig):
    def start_job(messages_df, *paths, options):
        return salvage.start_salvage(
            rejected_messages(messages_df), *paths, options=options
        )

    payloads = [
        '{"city": "a", "ty',
        '{"city": "b"} and more',
        {"city": "whole"},
        '{"city": "c"',
    ]
    rig.follow(
        [[message(value, offset)] for offset, value in enumerate(payloads)], start_job
    )
    recovered_rows = collect_sorted_tuples(
        spark.read.parquet(rig.out), "msg_offset", "city"
    )
    assert recovered_rows == [(0, "a"), (1, "b"), (3, "c")]


def test_rows_dropped_by_watermark_are_logged(spark, rig, caplog):
    for days in (5, 6, 0):
        rig.add([hit(hit_time=at(days=days))])
    with logged_batches(spark):
        await_all(
            [
                robots.start_robot_alerts(
                    rig.hits(), rig.out, rig.progress, options=RUN_OPTIONS
                )
            ]
        )
    (warning,) = (
        record.message for record in caplog.records if record.levelname == "WARNING"
    )
    assert "batch 2 lost rows" in warning


def test_visitor_profiles_do_not_double_count(spark, rig, hit_files, awkward_shop):
    rig.follow(hit_files[::-1], visitors.start_visitor_profiles)
    profiles_df = visitors.read_profiles(spark, rig.out)
    assert_equals_sql(profiles_df, load_sql("visitor_profiles"), awkward_shop)


def count_rows_written(folder: Path, start_query) -> int:
    existing_files = set(folder.rglob("part-*.parquet"))
    await_all([start_query()])
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(folder.rglob("part-*.parquet")) - existing_files
    )


@pytest.mark.parametrize(
    ("start_job", "most_rows"),
    [
        (visitors.start_visitor_profiles, 1),
        (windows.start_trending_products, 4 + 4 * 5),
    ],
)
def test_small_batch_writes_few_rows_to_large_aggregate_table(
    rig, tmp_path, start_job, most_rows
):
    def start_query():
        return start_job(rig.hits(), rig.out, rig.progress, options=RUN_OPTIONS)

    rig.add([hit(str(n), product_name=str(n)) for n in [*range(3000), *range(5)]])
    assert count_rows_written(tmp_path, start_query) >= 3000
    rig.add([hit("1", product_name="1")])
    assert 0 < count_rows_written(tmp_path, start_query) <= most_rows


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, rig, tmp_path):
    def start_query():
        return start_upsert(rig.messages(), target, rig.progress)

    existing_hits = [hit(str(n)) for n in range(3000)] + [
        hit("late", hit_time=at(days=1))
    ]
    target = open_merge_target(make_df(spark, existing_hits), rig.out)
    insert_payload = {
        "fullVisitorId": "new",
        "visitId": "1",
        "time": "2025-03-03 12:00:00",
    }
    update_payload = {
        "fullVisitorId": "late",
        "visitId": "1",
        "time": "2025-03-04 12:00:00",
    }
    rig.add([message(insert_payload, 0), message(update_payload, 1)])
    assert count_rows_written(tmp_path, start_query) == 2
    origin_counts = collect_sorted_tuples(target.read().groupBy("origin").count())
    assert origin_counts == [("inserted", 1), ("stored", 3000), ("updated", 1)]


def test_aggregation_rejects_table_written_with_different_checkpoint(rig):
    def run_job(progress_path: str) -> None:
        await_all(
            [
                visitors.start_visitor_profiles(
                    rig.hits(), rig.out, progress_path, RUN_OPTIONS
                )
            ]
        )

    rig.add([hit()])
    run_job(rig.progress)
    with pytest.raises(StreamingQueryException, match="other progress"):
        run_job(f"{rig.progress}-afresh")


def test_visitor_estimates_keep_one_state_row_per_channel(
    spark, rig, hit_files, awkward_shop
):
    rig.follow(hit_files, visitors.start_visitor_estimates)
    # The sketch gives exact distinct counts at this low cardinality.
    exact_counts_sql = """
        SELECT if(grouping(channel_grouping) = 0, 'channel', 'total') AS grain, channel_grouping,
            count(*) AS product_views, count(DISTINCT full_visitor_id) AS approx_visitors
        FROM lake_hits GROUP BY ROLLUP (channel_grouping)
    """
    estimates_df = SnapshotTable(spark, rig.out).read()
    assert_equals_sql(estimates_df, exact_counts_sql, awkward_shop)
    assert rig.state().count() == estimates_df.count() - 1


def test_upserting_replayed_messages_writes_no_files(spark, rig):
    rig.add([message({"fullVisitorId": "v", "pageviews": "2"})])
    target = open_merge_target(make_df(spark, [hit()]), rig.out)
    start_upsert(rig.messages(), target, rig.progress).awaitTermination()
    existing_files = set(Path(rig.out).rglob("*"))
    start_upsert(rig.messages(), target, f"{rig.progress}-afresh").awaitTermination()
    assert set(Path(rig.out).rglob("*")) == existing_files


def test_older_message_never_overwrites_newer_one(
    spark, rig, message_files, awkward_shop
):
    def open_target() -> SnapshotTable:
        return open_merge_target(Dataset(spark, awkward_shop).hits(), rig.out)

    newest_first = message_files[::-1]
    rig.run_with_crash(
        newest_first,
        lambda: [start_upsert(rig.messages(), open_target(), rig.progress)],
    )
    assert_equals_sql(open_target().read(), load_sql("upserted_hits"), awkward_shop)
