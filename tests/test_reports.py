"""Ordering, ties and null handling in the four main reports, in batch and streaming modes."""

import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.plans.reports import traffic
from shoptrail.plans.steps.connectors import sink_console
from shoptrail.plans.steps.counts import sort_desc
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.streaming.reports import LiveReports, live_console_updates
from shoptrail.streaming.runner import RunOptions
from tests.samples import (
    append_file,
    at,
    collect_dicts,
    make_df,
    hit,
    split_into_chunks,
    collect_sorted_tuples,
)

RUN_OPTIONS = RunOptions(state_partitions=2)
BATCH_REPORTS = {
    "totals": traffic.traffic_totals,
    "channels": traffic.visitors_by_channel,
    "top_views": traffic.top_products_by_views,
    "top_viewers": traffic.top_products_by_viewers,
}


@pytest.fixture(params=["batch", "stream"])
def report(request, spark, tmp_path):
    """Return a function that runs a named report on a list of hits and preserves row order."""

    def run_report(name: str, hits: list[dict]) -> list[tuple]:
        if request.param == "batch":
            result_df = BATCH_REPORTS[name](make_df(spark, hits))
        else:
            (tmp_path / "lake").mkdir()
            for chunk in filter(None, split_into_chunks(hits, 2)):
                append_file(tmp_path / "lake", chunk)
            live_reports = make_live_reports(spark, tmp_path, names=[name])
            live_reports.run(RUN_OPTIONS)
            result_df = live_reports.current(name)
        return [tuple(row.values()) for row in collect_dicts(result_df)]

    return run_report


def make_live_reports(spark, base_dir, **kwargs) -> LiveReports:
    lake = LakeTable(f"{base_dir}/lake", files_per_batch=1)
    return LiveReports(spark, lake, f"{base_dir}/progress", f"{base_dir}/out", **kwargs)


def test_totals_are_zero_for_empty_input(report):
    assert report("totals", []) == [(0, 0)]


def test_totals_distinguish_consecutive_large_ids_and_count_late_hits(report):
    ids = [
        "9000000000000000001",
        "9000000000000000002",
        None,
        "",
        "9000000000000000001",
    ]
    late_hit = hit("late", hit_time=at(days=-365), loaded_at=at(days=1))
    assert report("totals", [*map(hit, ids), late_hit]) == [(6, 4)]


def test_channels_are_sorted_descending_with_nulls_last(report):
    pairs = [("A", "1"), (None, "1"), ("B", None), ("A", "1")]
    hits = [hit(visitor, channel_grouping=channel) for channel, visitor in pairs]
    assert report("channels", hits) == [("B", 0), ("A", 1), (None, 1)]


def test_top_views_keeps_ties(report):
    views = dict(zip("abcdefg", [9, 8, 7, 6, 5, 5, 4]))
    hits = [
        hit(product_name=name) for n in range(9) for name in views if n < views[name]
    ]
    hits += [
        hit(product_name="g", hit_type=hit_type) for hit_type in ["page", "EVENT", None]
    ]
    assert report("top_views", hits) == list(
        zip([9, 8, 7, 6, 5, 5], "abcdef", [1, 2, 3, 4, 5, 5])
    )


def test_top_viewers_truncates_ties_and_counts_anonymous_views_once(report):
    hits = [hit(visitor, product_name="z") for visitor in ["1", None]]
    hits += [hit(product_name=name) for name in [None, *"edcba"]] + hits
    assert report("top_viewers", hits) == [
        ("z", 2),
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]


def test_every_micro_batch_is_printed_and_published(spark, tmp_path, capsys):
    for name in ["Cap", "Mug"]:
        append_file(
            tmp_path / "lake", [hit(product_name=name), hit(product_name="Mug")]
        )
    make_live_reports(spark, tmp_path, top_size=1, console=True).run(RUN_OPTIONS)

    stdout = capsys.readouterr().out
    assert [stdout.count(f"Report: {name}\n") for name in BATCH_REPORTS] == [2, 2, 2, 2]
    assert collect_sorted_tuples(
        SnapshotTable(spark, f"{tmp_path}/out/top_views").read()
    ) == [(3, "Mug", 1)]


@pytest.mark.parametrize("job", [sink_console, live_console_updates])
def test_long_report_is_printed_in_order_without_truncation(
    spark, tmp_path, capsys, job
):
    channels = [f"channel {n:03d}" for n in range(150)]
    append_file(
        tmp_path / "lake_hits.parquet",
        [hit(channel_grouping=name) for name in channels],
    )
    job(spark, str(tmp_path))
    lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith('"channel')
    ]
    assert lines == [f'"{name}"\t1' for name in reversed(channels)]


def test_products_are_sorted_by_views_descending(spark, tmp_path):
    append_file(
        tmp_path / "lake_hits.parquet",
        [hit(product_name=name) for name in "abbbccdddd"],
    )
    assert [
        row["product_name"] for row in collect_dicts(sort_desc(spark, str(tmp_path)))
    ] == list("dbca")


def test_report_failure_stops_all_streaming_queries(spark, tmp_path):
    append_file(tmp_path / "lake", [hit()])
    (tmp_path / "out/channels").mkdir(parents=True)
    (tmp_path / "out/channels/data").write_text(
        "a file where the report needs a folder"
    )
    with pytest.raises(StreamingQueryException):
        make_live_reports(spark, tmp_path).run(
            RunOptions(every="1 second", state_partitions=1)
        )
    assert not spark.streams.active
