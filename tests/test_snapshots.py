"""Atomic table replacement, snapshot isolation and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.workspace import session_settings, get_shared_folder
from tests.samples import table, collect_sorted_tuples

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def make_daily_df(spark, *rows):
    return table(spark, "day date, text string", list(rows))


def data_files(path: Path) -> set[Path]:
    return set(path.rglob("*.parquet"))


def test_partition_overwrite_preserves_files_of_other_partitions(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "day")
    snapshot_table.replace(
        make_daily_df(spark, (MONDAY, "kept"), (TUESDAY, "old"), (None, "gone"))
    )
    monday_files = snapshot_table.read([MONDAY]).inputFiles()

    snapshot_table.replace(
        make_daily_df(spark, (TUESDAY, "new")), [TUESDAY, None], {"step": 2}
    )
    snapshot_table.append(make_daily_df(spark, (TUESDAY, "more")))

    reopened = SnapshotTable(spark, str(tmp_path))
    assert collect_sorted_tuples(reopened.read()) == [
        (MONDAY, "kept"),
        (TUESDAY, "more"),
        (TUESDAY, "new"),
    ]
    assert reopened.read([MONDAY]).inputFiles() == monday_files
    assert reopened.notes() == {"step": 2}


def test_reader_keeps_snapshot_until_next_read(spark, tmp_path):
    writer = SnapshotTable(spark, str(tmp_path))
    reader = SnapshotTable(spark, str(tmp_path))
    writer.replace(make_daily_df(spark, (MONDAY, "before")))
    snapshot_df = reader.read()
    writer.replace(make_daily_df(spark, (MONDAY, "after")))
    assert collect_sorted_tuples(snapshot_df, "text") == [("before",)]
    assert collect_sorted_tuples(reader.read(), "text") == [("after",)]


def test_failed_write_is_rolled_back(spark, tmp_path):
    def fail_validation(written_df):
        raise ValueError(f"{written_df.count()} row is too few")

    snapshot_table = SnapshotTable(spark, str(tmp_path))
    snapshot_table.replace(make_daily_df(spark, (MONDAY, "good")))
    files_before = data_files(tmp_path)
    with pytest.raises(ValueError, match="1 row"):
        snapshot_table.replace(
            make_daily_df(spark, (MONDAY, "bad")), check=fail_validation
        )
    assert collect_sorted_tuples(snapshot_table.read(), "text") == [("good",)]
    assert data_files(tmp_path) == files_before


def test_cleanup_deletes_only_files_from_current_run(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "day").replace(
        make_daily_df(spark, (MONDAY, "earlier run"))
    )
    (previous_run_file,) = data_files(tmp_path)

    snapshot_table = SnapshotTable(spark, str(tmp_path), keep_versions=1)
    snapshot_table.replace(make_daily_df(spark, (MONDAY, "1"), (TUESDAY, "stays")))
    for text in "234":
        snapshot_table.replace(make_daily_df(spark, (MONDAY, text)), [MONDAY])
    assert len(data_files(tmp_path)) == 4

    snapshot_table.discard_replaced()
    assert previous_run_file.exists()
    assert snapshot_table.unused_folders() == [str(previous_run_file.parents[1])]
    assert collect_sorted_tuples(snapshot_table.read(), "text") == [("4",), ("stays",)]


def test_concurrent_write_is_rejected(spark, tmp_path):
    first = SnapshotTable(spark, str(tmp_path))
    second = SnapshotTable(spark, str(tmp_path))
    first_df = make_daily_df(spark, (MONDAY, "first"))
    with pytest.raises(FileExistsError):
        second.replace(
            make_daily_df(spark, (MONDAY, "second")),
            check=lambda _: first.replace(first_df),
        )
    assert collect_sorted_tuples(second.read(), "text") == [("first",)]


def test_partition_column_cannot_change_after_creation(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()
    SnapshotTable(spark, str(tmp_path), "day").create_if_missing(
        make_daily_df(spark).schema
    )
    assert SnapshotTable(spark, str(tmp_path)).read().count() == 0
    with pytest.raises(ValueError, match="laid out by day"):
        SnapshotTable(spark, str(tmp_path), "week")


def test_string_partition_column_is_rejected(spark, tmp_path):
    with pytest.raises(TypeError, match="date or an integer"):
        SnapshotTable(spark, str(tmp_path), "text").replace(
            make_daily_df(spark, (MONDAY, "a/b"))
        )


def test_orphan_files_from_crashed_write_are_reported_and_not_read(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path))
    snapshot_table.replace(make_daily_df(spark, (MONDAY, "whole")))
    make_daily_df(spark, (MONDAY, "half")).write.parquet(
        f"{tmp_path}/data/crashed/_temporary"
    )
    assert collect_sorted_tuples(snapshot_table.read(), "text") == [("whole",)]
    assert snapshot_table.unused_folders() == [f"{tmp_path}/data/crashed"]


def test_session_settings_are_restored_after_error(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with pytest.raises(KeyError), session_settings(spark, {set_key: 3, unset_key: 5}):
        assert spark.conf.get(set_key) == "3"
        raise KeyError
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == ("8", None)


def make_fake_cluster_session(settings: dict, checkpoint_dirs: list) -> SimpleNamespace:
    """Return a fake cluster session, since the tests cannot start a real one."""
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=sc)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    checkpoint_dirs = []
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert get_shared_folder(session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}, checkpoint_dirs))
    assert checkpoint_dirs == ["hdfs:///shared"]
