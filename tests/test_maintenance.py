"""Tests for table maintenance jobs: idempotency, failure recovery and which files are rewritten."""

from datetime import date
from pathlib import Path

import pytest

from shoptrail.catalog import load_sql
from shoptrail.plans.maintenance.backfill import backfill, open_merge_target
from shoptrail.plans.maintenance.cleanup import write_cleaned_hits
from shoptrail.plans.maintenance.compaction import (
    RowCountMismatch,
    compact,
    contents_by_date,
)
from shoptrail.plans.maintenance.erasure import erase
from shoptrail.plans.maintenance.summaries import refresh_summary
from shoptrail.schema import STORED_HIT_SCHEMA
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.snapshots import SnapshotTable
from tests.comparing import assert_equals_sql
from tests.samples import (
    append_file,
    at,
    make_edge_case_hits,
    make_df,
    hit,
    collect_sorted_tuples,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def shop(spark, awkward_shop) -> Dataset:
    return Dataset(spark, awkward_shop)


def read_visitor_ids(spark, directory: Path) -> set[str]:
    df = spark.read.parquet(*map(str, directory.rglob("*.parquet")))
    return {visitor for (visitor,) in collect_sorted_tuples(df, "full_visitor_id")}


def test_cleanup_rerun_overwrites_table(spark, shop, tmp_path):
    for _ in range(2):
        write_cleaned_hits(shop.hits(), SnapshotTable(spark, str(tmp_path)))
    cleaned_df = SnapshotTable(spark, str(tmp_path)).read()
    assert_equals_sql(cleaned_df, load_sql("cleaned_hits"), shop.folder)


def test_backfill_is_append_only_and_idempotent(shop, tmp_path):
    initial_files = set(
        open_merge_target(shop.hits(), str(tmp_path)).read().inputFiles()
    )
    for _ in range(2):
        table = open_merge_target(shop.hits(), str(tmp_path))
        backfill(table, shop.exports())
    assert initial_files < set(table.read().inputFiles())
    assert_equals_sql(table.read(), load_sql("backfilled_hits"), shop.folder)


def test_compaction_merges_small_files_and_splits_large_partitions(spark, tmp_path):
    for batch in range(6):
        rows = [hit(f"{batch}-{n}", visit_date=MONDAY) for n in range(50)] + [
            hit(visit_date=None)
        ]
        append_file(tmp_path / "lake", rows)
    lake = LakeTable(f"{tmp_path}/lake", STORED_HIT_SCHEMA)
    target = f"{tmp_path}/compacted"

    compacted_df = compact(lake.read(spark), target).read()
    assert collect_sorted_tuples(
        contents_by_date(compacted_df), "visit_date", "data_files"
    ) == [(None, 1), (MONDAY, 1)]
    small_file_table = compact(lake.read(spark), target, file_bytes=10_000)
    assert len(small_file_table.read([MONDAY]).inputFiles()) > 3
    assert collect_sorted_tuples(small_file_table.read()) == collect_sorted_tuples(
        lake.read(spark)
    )

    in_place_table = compact(small_file_table.read(), target)
    assert len(in_place_table.read([MONDAY]).inputFiles()) == 1
    assert collect_sorted_tuples(in_place_table.read()) == collect_sorted_tuples(
        lake.read(spark)
    )


def test_compaction_is_not_committed_on_row_count_mismatch(
    spark, shop, tmp_path, monkeypatch
):
    original_replace = SnapshotTable.replace

    def lossy_replace(table, df, check):
        original_replace(table, df.limit(1), check=check)

    monkeypatch.setattr(SnapshotTable, "replace", lossy_replace)
    with pytest.raises(RowCountMismatch):
        compact(shop.hits(), str(tmp_path))
    assert not SnapshotTable(spark, str(tmp_path)).exists()


def test_erasure_removes_matching_rows_from_all_files(spark, shop, tmp_path):
    table = SnapshotTable(spark, f"{tmp_path}/hits", "visit_date")
    audit = SnapshotTable(spark, f"{tmp_path}/audit")
    table.replace(shop.hits())

    for _ in range(2):
        assert erase(table, shop.erasure_requests(), audit) == []
    assert_equals_sql(table.read(), load_sql("hits_after_erasure"), shop.folder)
    assert not {"7", ""} & read_visitor_ids(spark, tmp_path / "hits")

    ids = [row.get("full_visitor_id") for row in make_edge_case_hits()]
    expected_counts = [ids.count("7"), ids.count("7"), 0, 0, ids.count(""), 0]
    assert audit.read().columns == ["request_id", "rows_matched"]
    assert collect_sorted_tuples(audit.read()) == list(enumerate(expected_counts))
    assert audit.notes()["finished"]


def test_erasure_retry_preserves_audit_and_reports_stale_files(
    spark, shop, tmp_path, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("the disk is gone")

    def open_tables() -> tuple[SnapshotTable, SnapshotTable]:
        hits_table = SnapshotTable(spark, f"{tmp_path}/hits", "visit_date")
        return hits_table, SnapshotTable(spark, f"{tmp_path}/audit")

    table, audit = open_tables()
    table.replace(
        make_df(spark, [hit("7", visit_date=MONDAY), hit("9", visit_date=TUESDAY)])
    )
    unaffected_files = table.read([TUESDAY]).inputFiles()
    monkeypatch.setattr(table, "replace", raise_os_error)
    with pytest.raises(OSError, match="disk"):
        erase(table, shop.erasure_requests(), audit)

    table, audit = open_tables()
    (stale_dir,) = erase(table, shop.erasure_requests(), audit)
    assert read_visitor_ids(spark, Path(stale_dir)) == {"7"}
    assert not audit.notes()["finished"]
    assert table.read().inputFiles() == unaffected_files
    assert collect_sorted_tuples(audit.read())[:3] == [(0, 1), (1, 1), (2, 0)]


def test_summary_refresh_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    initial_hits = [
        hit(visit_date=MONDAY),
        hit(visit_date=TUESDAY),
        hit(visit_date=None),
    ]
    late_hits = [hit(visit_date=day, loaded_at=at(days=9)) for day in (TUESDAY, None)]
    monday_files = (
        refresh_summary(make_df(spark, initial_hits), str(tmp_path))
        .read([MONDAY])
        .inputFiles()
    )

    summary = refresh_summary(make_df(spark, initial_hits + late_hits), str(tmp_path))
    rows = collect_sorted_tuples(
        summary.read(), "visit_date", "hits", "unique_visitors"
    )
    assert rows == [(None, 2, 1), (MONDAY, 1, 1), (TUESDAY, 2, 1)]
    assert summary.read([MONDAY]).inputFiles() == monday_files

    files = set(tmp_path.rglob("*"))
    refresh_summary(make_df(spark, initial_hits + late_hits), str(tmp_path))
    assert set(tmp_path.rglob("*")) == files
