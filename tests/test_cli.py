"""End-to-end CLI tests that run typical operator workflows on a synthetic export."""

import shutil
from pathlib import Path

import pytest

from shoptrail.catalog import get_all_queries
from shoptrail.cli import main
from shoptrail.schema import ENVELOPE_SCHEMA, ERASURE_REQUEST_SCHEMA, RECODE_RULE_SCHEMA
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.sources.topics import FolderTopic
from tests.samples import NOON, append_file, hit, message, collect_sorted_tuples

EXPORT_CSV = """\
fullVisitorId,visitId,date,type,v2ProductName,country
007,1,20250303,PAGE,"Mug,
tall",Alnad
007,1,20250303,PAGE,"Mug,
tall",Alnad
8,1,20250304,EVENT,Cap,
None,,,,,
"""


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    (tmp_path / "march.csv").write_text(EXPORT_CSV)
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def stored(spark, tmp_path):
    def read_rows(table_name: str, *columns: str) -> list[tuple]:
        return collect_sorted_tuples(
            SnapshotTable(spark, f"{tmp_path}/{table_name}").read(), *columns
        )

    return read_rows


def test_publish_ingest_and_report(spark, run, stored, tmp_path, capsys):
    run("publish --exports @march.csv --topic-folder @topic")
    assert capsys.readouterr().out == "Sent 4 messages to sessions.\n"
    run(
        "ingest --topic-folder @topic --table @lake --progress @ingest --dedup "
        "--countries Alnad=Aland --quarantine @rejected"
    )
    run("reports --table @lake --progress @reports --output @out --state-partitions 1")
    run("republish --table @lake --topic-folder @replay")

    assert collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/lake"), "country") == [
        (None,),
        ("Aland",),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rejected"), "reason"
    ) == [("empty_hit",)]
    assert stored("out/totals") == [(2, 2)]
    assert stored("out/top_views") == [(1, "Mug,\ntall", 1)]
    assert FolderTopic(f"{tmp_path}/replay").read(spark).count() == 2


def test_maintenance_commands_on_ingested_table(run, stored, tmp_path):
    run("publish --exports @march.csv --topic-folder @topic")
    run("ingest --topic-folder @topic --table @lake --progress @ingest")
    (tmp_path / "older.csv").write_text(
        "fullVisitorId,visitId,timeOnSite\n8,1,\n9,1,90\n"
    )

    run("clean --table @lake --target @clean --countries Alnad=Aland")
    assert stored("clean", "country") == [(None,), ("Aland",), ("Aland",)]
    run("summarize --table @lake --target @summary")
    assert stored("summary", "hits", "unique_visitors") == [(1, 1), (2, 1)]

    run("backfill --table @lake --target @merged --exports @older.csv")
    run(
        "upsert --table @lake --target @merged --topic-folder @topic --progress @upsert"
    )
    origins = stored("merged", "full_visitor_id", "origin")
    assert origins == [("007", "updated"), ("8", "updated"), ("9", "inserted")]
    assert stored("merged", "time_on_site_minute") == [(None,), (None,), (1.5,)]


def test_reports_stay_in_sync_after_compaction_and_erasure(run, stored, tmp_path):
    append_file(
        tmp_path / "asked",
        [{"request_id": 1, "full_visitor_id": "007"}],
        ERASURE_REQUEST_SCHEMA,
    )
    report_cmd = (
        "reports --table @compacted --only totals --output @out --state-partitions 1"
    )
    follow_cmd = "follow first-hits --table @compacted --target @one --progress @p --state-partitions 1"
    erase_cmd = "erase --target @compacted --requests @asked --audit @audit"
    run("publish --exports @march.csv --topic-folder @topic")
    run("ingest --topic-folder @topic --table @lake --progress @ingest")
    run("compact --table @lake --target @compacted")
    run(f"{report_cmd} --progress @before")
    run(follow_cmd)
    assert stored("out/totals") == [(3, 2)]

    with pytest.raises(SystemExit, match="unfinished") as exc_info:
        run(erase_cmd)
    assert stored("compacted", "full_visitor_id") == [("8",)]
    run(f"{report_cmd} --progress @before")
    assert stored("out/totals") == [(1, 1)]
    with pytest.raises(RuntimeError, match="rewritten"):
        run(follow_cmd)

    (stale_dir,) = exc_info.value.code.splitlines()[1:]
    assert stale_dir.endswith("part=2025-03-03")
    shutil.rmtree(stale_dir)
    run(erase_cmd)
    assert stored("audit") == [(1, 2)]


def test_ingest_maintenance_and_reports_share_one_table(run, stored, tmp_path):
    append_file(
        tmp_path / "asked",
        [{"request_id": 1, "full_visitor_id": "007"}],
        ERASURE_REQUEST_SCHEMA,
    )
    (tmp_path / "older.csv").write_text("fullVisitorId,visitId,timeOnSite\n9,1,90\n")
    ingest_cmd = "ingest --topic-folder @topic --table @lake --progress @ingest"
    erase_cmd = "erase --target @lake --requests @asked --audit @audit"

    def run_totals_report() -> list[tuple]:
        run(
            "reports --table @lake --only totals --output @out --progress @r --state-partitions 1"
        )
        return stored("out/totals")

    run("publish --exports @march.csv --topic-folder @topic")
    run(ingest_cmd)
    assert run_totals_report() == [(3, 2)]
    with pytest.raises(SystemExit, match="unfinished") as exc_info:
        run(erase_cmd)
    assert run_totals_report() == [(1, 1)]
    for ingested_file in exc_info.value.code.splitlines()[1:]:
        Path(ingested_file).unlink()
    run(erase_cmd)

    run("publish --exports @older.csv --topic-folder @topic")
    run(ingest_cmd)
    assert run_totals_report() == [(2, 2)]
    run("compact --table @lake --target @lake")
    run(ingest_cmd)
    assert run_totals_report() == [(2, 2)]
    assert stored("lake", "full_visitor_id", "time_on_site_minute") == [
        ("8", None),
        ("9", 1.5),
    ]


def test_compaction_preserves_added_field(run, stored, tmp_path):
    ingest_cmd = "ingest --topic-folder @topic --table @lake --progress @ingest"
    payload = {"fullVisitorId": "v", "consent": {"ads": True}}
    for offset, command in enumerate(
        [ingest_cmd, f"{ingest_cmd} --add-field ads boolean consent ads"]
    ):
        append_file(tmp_path / "topic", [message(payload, offset)], ENVELOPE_SCHEMA)
        run(command)
    run("compact --table @lake --target @lake")
    assert stored("lake", "msg_offset", "ads") == [(0, None), (1, True)]


def test_publish_receipts_and_load_mart(spark, run, stored, tmp_path):
    run(
        "publish --exports @march.csv --topic-folder @topic --topic-partitions 0 --receipts @got"
    )
    receipts_df = spark.read.parquet(f"{tmp_path}/got")
    assert collect_sorted_tuples(receipts_df, "msg_partition", "msg_offset") == [
        (0, n) for n in range(4)
    ]

    append_file(
        tmp_path / "lake", [hit(product_sku="a", transaction_id="t", action_type=6)]
    )
    run("load-mart --table @lake --target @mart")
    assert stored("mart/order_lines", "transaction_id", "product_key") == [("t", 1)]


def test_streams_derived_tables_from_lake_and_topic(spark, run, stored, tmp_path):
    append_file(tmp_path / "lake", [hit(), hit(hit_time=None)])
    append_file(
        tmp_path / "topic", [message("{}", 0), message("{}", 1)], ENVELOPE_SCHEMA
    )
    run(
        "follow hourly-traffic --table @lake --target @hours --progress @p1 --state-partitions 1"
    )
    run(
        "drop-retries --topic-folder @topic --target @kept --progress @p2 --state-partitions 1"
    )

    assert stored("hours", "hour_start", "hits") == [(NOON, 1)]
    assert spark.read.parquet(f"{tmp_path}/hours-set-aside").count() == 1
    assert FolderTopic(f"{tmp_path}/kept").read(spark).count() == 1


def test_salvaged_hits_can_be_recoded(run, stored, tmp_path):
    append_file(
        tmp_path / "topic",
        [message('{"country": "Alnad", "city": "Po')],
        ENVELOPE_SCHEMA,
    )
    rule = {
        "recode_id": 1,
        "field_name": "country",
        "old_value": "Alnad",
        "new_value": "Aland",
    }
    append_file(tmp_path / "rules", [rule], RECODE_RULE_SCHEMA)
    run(
        "ingest --topic-folder @topic --min-tasks 2 --table @lake --progress @p1 --quarantine @bad"
    )
    run("salvage --quarantine @bad --target @salvaged --progress @p2")
    run("recode --table @salvaged --rules @rules --target @recoded")
    assert stored("recoded", "country", "city", "fields_changed") == [
        ("Aland", None, 1)
    ]


def test_chain_command_prints_reports(run, stored, capsys):
    run("chain --exports @march.csv --topic-folder @topic --folder @chain")
    assert stored("chain/reports/totals") == [(3, 2)]
    assert "top_viewers" in capsys.readouterr().out


def test_chain_command_prints_all_channels(run, tmp_path, capsys):
    lines = ["fullVisitorId,channelGrouping", *(f"{n},channel {n}" for n in range(150))]
    (tmp_path / "many.csv").write_text("\n".join(lines))
    run(
        "chain --exports @many.csv --topic-folder @topic --folder @chain --state-partitions 1"
    )
    stdout = capsys.readouterr().out
    assert stdout.count('"channel ') == 150
    assert '"totals"\t"unique_visitors"\t150' in stdout


def test_lists_and_runs_named_queries(spark, run, small_shop, tmp_path, capsys):
    run("list")
    assert len(capsys.readouterr().out.splitlines()) == len(get_all_queries())
    run(f"query report_top_products_by_viewers --data {small_shop} --output @top")
    assert spark.read.parquet(f"{tmp_path}/top").count() == 5


def test_all_named_queries_are_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    for name, query in get_all_queries().items():
        assert f"| `{name}` | {query.purpose} |" in docs
