"""Command-line interface for the jobs. Set up cluster, storage and connectors in Spark's config."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from shoptrail.catalog import get_all_queries
from shoptrail.operators.added_fields import AddedField
from shoptrail.operators.cleaning import COUNTRY_RECODES, recode_by_rules
from shoptrail.operators.exports import Exports
from shoptrail.plans.commerce.mart import SalesMart
from shoptrail.plans.maintenance.backfill import backfill, open_merge_target
from shoptrail.plans.maintenance.cleanup import RECODED_COLUMNS, write_cleaned_hits
from shoptrail.plans.maintenance.compaction import TARGET_FILE_BYTES, compact
from shoptrail.plans.maintenance.erasure import erase
from shoptrail.plans.maintenance.summaries import refresh_summary
from shoptrail.plans.reports.traffic import TOP_N
from shoptrail.plans.transport.publishing import (
    publish_exports,
    publish_hits,
    publish_receipted,
)
from shoptrail.schema import (
    ERASURE_REQUEST_SCHEMA,
    HIT_COLUMNS,
    RECODE_RULE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    STORED_HIT_SCHEMA,
)
from shoptrail.session import session_builder
from shoptrail.sources.console import print_rows
from shoptrail.sources.csv_files import read_export_files
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.sources.topics import (
    DEFAULT_TOPIC,
    FolderTopic,
    KafkaTopic,
    StartPosition,
    Topic,
)
from shoptrail.streaming import dedup, purchases, robots, sessions, visitors, windows
from shoptrail.streaming.chain import run_streaming_pipeline
from shoptrail.streaming.ingest import IngestJob
from shoptrail.streaming.monitoring import logged_batches
from shoptrail.streaming.reports import REPORT_NAMES, LiveReports
from shoptrail.streaming.runner import RunOptions, await_all
from shoptrail.streaming.salvage import start_salvage
from shoptrail.streaming.upsert import start_upsert

Parser = argparse.ArgumentParser
Arguments = argparse.Namespace

_PREVIEW_ROWS = 50
_STREAMING_JOBS = {
    "first-hits": dedup.start_hit_dedup,
    "hourly-traffic": windows.start_hourly_traffic,
    "trending-products": windows.start_trending_products,
    "sessions": sessions.start_sessions,
    "cart-matches": purchases.start_cart_matching,
    "robot-alerts": robots.start_robot_alerts,
    "visitor-profiles": visitors.start_visitor_profiles,
    "visitor-estimates": visitors.start_visitor_estimates,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name}: {query.purpose}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    builder = session_builder(f"shoptrail {args.command}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    with logged_batches(spark):
        args.run(spark, args)


def build_parser() -> Parser:
    """Build the argument parser with all subcommands."""
    parser = Parser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--spark-ui", action="store_true", help="serve Spark's web page"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *arg_groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            run=handler, files_per_batch=None, messages_per_batch=None
        )
        for add_arguments in arg_groups:
            add_arguments(subparser)
        return subparser

    subparser = add_command(
        "publish", _publish, _add_export_arguments, _add_topic_arguments
    )
    subparser.add_argument("--charset", default="UTF-8", help="charset of the messages")
    subparser.add_argument(
        "--receipts", help="new table that says where each record went"
    )
    add_command("republish", _run_republish, _add_lake_arguments, _add_topic_arguments)

    ingest_arg_groups = (
        _add_topic_arguments,
        _add_lake_arguments,
        _add_stream_arguments,
        _add_country_arguments,
    )
    subparser = add_command("ingest", _run_ingest, *ingest_arg_groups)
    subparser.add_argument(
        "--start",
        type=_parse_start_position,
        default="earliest",
        help="earliest, latest, or offsets such as 0=120,1=95; only for the first run",
    )
    subparser.add_argument(
        "--dedup",
        nargs="*",
        choices=HIT_COLUMNS,
        metavar="FIELD",
        help="store one hit per key; without fields the key is the whole hit",
    )
    subparser.add_argument("--quarantine", help="path of a table for rejected messages")
    subparser.add_argument(
        "--by-date", action="store_true", help="keep a folder per visit date"
    )
    subparser.add_argument(
        "--add-field",
        action="append",
        nargs="+",
        default=[],
        metavar=("COLUMN TYPE NAME", "NAME"),
        help="also store the value under these JSON names, as in: consent_ads boolean consent ads",
    )

    subparser = add_command(
        "salvage",
        _run_salvage,
        _add_target_arguments,
        _add_stream_arguments,
        _add_country_arguments,
    )
    subparser.add_argument(
        "--quarantine", required=True, help="path of the table of rejected messages"
    )
    subparser.add_argument(
        "--format", default="parquet", help="its format, such as parquet or delta"
    )

    subparser = add_command(
        "reports", _reports, _add_lake_arguments, _add_stream_arguments
    )
    subparser.add_argument(
        "--output", help="folder to publish to; without it reports are printed"
    )
    subparser.add_argument(
        "--only", nargs="+", choices=REPORT_NAMES, default=REPORT_NAMES
    )
    subparser.add_argument(
        "--top", type=int, default=TOP_N, help="size of the top lists"
    )

    subparser = add_command(
        "follow",
        _run_follow,
        _add_lake_arguments,
        _add_target_arguments,
        _add_stream_arguments,
    )
    subparser.add_argument("job", choices=_STREAMING_JOBS)
    add_command(
        "drop-retries",
        _run_drop_retries,
        _add_topic_arguments,
        _add_target_arguments,
        _add_stream_arguments,
    )

    subparser = add_command(
        "chain", _run_chain, _add_export_arguments, _add_topic_arguments
    )
    subparser.add_argument(
        "--folder", required=True, help="where tables, reports and progress go"
    )
    subparser.add_argument(
        "--state-partitions", type=int, help="fixed by the first run"
    )
    subparser.add_argument(
        "--top", type=int, default=TOP_N, help="size of the top lists"
    )

    table_arg_groups = (_add_lake_arguments, _add_target_arguments)
    add_command("clean", _run_clean, *table_arg_groups, _add_country_arguments)
    subparser = add_command("recode", _run_recode, *table_arg_groups)
    subparser.add_argument(
        "--rules", required=True, help="Parquet table of recode rules"
    )
    add_command(
        "backfill",
        _run_backfill,
        *table_arg_groups,
        _add_export_arguments,
        _add_country_arguments,
    )
    add_command(
        "upsert",
        _run_upsert,
        *table_arg_groups,
        _add_topic_arguments,
        _add_stream_arguments,
        _add_country_arguments,
    )
    add_command("summarize", _run_summarize, *table_arg_groups)
    add_command("load-mart", _run_load_mart, *table_arg_groups)
    subparser = add_command("compact", _run_compact, *table_arg_groups)
    subparser.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="target file size"
    )

    subparser = add_command("erase", _run_erase, _add_target_arguments)
    subparser.add_argument(
        "--requests", required=True, help="Parquet table of erasure requests"
    )
    subparser.add_argument("--audit", required=True, help="path of the audit table")

    subparsers.add_parser("list", help="List the named queries.")
    subparser = add_command("query", _run_query)
    subparser.add_argument(
        "name", choices=get_all_queries(), metavar="NAME", help="see the list command"
    )
    subparser.add_argument("--data", required=True, help="the shop's data folder")
    subparser.add_argument(
        "--output", help="new Parquet folder; without it the first rows are printed"
    )
    return parser


def _add_export_arguments(parser: Parser) -> None:
    parser.add_argument("--exports", required=True, help="CSV file, folder or pattern")
    parser.add_argument(
        "--exports-charset", default="UTF-8", help="charset of the CSV files"
    )
    parser.add_argument(
        "--one-line-records",
        action="store_true",
        help="no cell holds a line break, so large files can be split among tasks",
    )


def _add_topic_arguments(parser: Parser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--servers", help="Kafka bootstrap servers")
    backend_group.add_argument(
        "--topic-folder", help="folder of envelopes, where there is no broker"
    )
    parser.add_argument("--topic", default=DEFAULT_TOPIC, help="name of the topic")
    parser.add_argument(
        "--topic-partitions",
        type=int,
        default=FolderTopic.partitions,
        help="partitions of a topic folder to send to; 0 for those that it has",
    )
    parser.add_argument(
        "--min-tasks", type=int, help="read the topic with at least so many tasks"
    )
    parser.add_argument(
        "--kafka-option",
        action="append",
        type=_pair,
        default=[],
        metavar="NAME=VALUE",
        help="a setting for the Kafka client, such as security.protocol=SSL",
    )


def _add_lake_arguments(parser: Parser) -> None:
    parser.add_argument("--table", required=True, help="path of the lake table")
    parser.add_argument(
        "--format", default="parquet", help="its format, such as parquet or delta"
    )


def _add_target_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--target", required=True, help="path of the table that the job writes"
    )


def _add_stream_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--progress", required=True, help="folder for this job's saved progress"
    )
    parser.add_argument(
        "--every", help="keep running, with a batch at intervals like '1 minute'"
    )
    parser.add_argument("--state-partitions", type=int, help="fixed by the first run")
    parser.add_argument(
        "--files-per-batch", type=int, help="limit for folders and tables"
    )
    parser.add_argument("--messages-per-batch", type=int, help="limit for Kafka topics")


def _add_country_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--countries",
        nargs="*",
        type=_pair,
        default=COUNTRY_RECODES.items(),
        metavar="OLD=NEW",
        help="country values to replace, in place of the built-in mapping",
    )


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_start_position(text: str) -> StartPosition:
    if text in ("earliest", "latest"):
        return text
    return {
        int(partition): int(offset) for partition, offset in map(_pair, text.split(","))
    }


def _parse_added_field(tokens: Sequence[str]) -> AddedField:
    if len(tokens) < 3:
        raise SystemExit(
            "--add-field takes a column, its type and at least one JSON name."
        )
    return AddedField(tokens[0], tuple(tokens[2:]), DataType.fromDDL(tokens[1]))


def _read_exports(spark: SparkSession, args: Arguments) -> Exports:
    return read_export_files(
        spark, args.exports, args.exports_charset, not args.one_line_records
    )


def _build_topic(args: Arguments) -> Topic:
    if args.servers:
        client_options = dict(args.kafka_option)
        return KafkaTopic(
            args.servers,
            args.topic,
            args.min_tasks,
            args.messages_per_batch,
            client_options,
        )
    limits = {"min_tasks": args.min_tasks, "files_per_batch": args.files_per_batch}
    return FolderTopic(
        args.topic_folder, args.topic, args.topic_partitions or None, **limits
    )


def _lake(args: Arguments) -> LakeTable:
    return LakeTable(args.table, STORED_HIT_SCHEMA, args.format, args.files_per_batch)


def _read_stored_hits(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read all columns of a lake table, or of a snapshot table written by another command."""
    snapshot_table = SnapshotTable(spark, args.table)
    if snapshot_table.exists():
        return snapshot_table.read()
    schema = spark.read.load(args.table, args.format).schema
    return LakeTable(args.table, schema, args.format).read(spark)


def _build_run_options(args: Arguments) -> RunOptions:
    return RunOptions(args.every, args.state_partitions)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish CSV exports to the topic."""
    if args.receipts and args.servers:
        raise SystemExit(
            "Spark's Kafka sink tells no offsets; --receipts needs --topic-folder."
        )
    exports = _read_exports(spark, args)
    topic = _build_topic(args)
    if args.receipts:
        sent_count = publish_receipted(
            exports, topic, args.receipts, args.charset
        ).count
    else:
        sent_count = publish_exports(exports, topic, args.charset)
    print(f"Sent {sent_count} messages to {args.topic}.")


def _run_republish(spark: SparkSession, args: Arguments) -> None:
    """Replay the hits of a lake table to the topic."""
    sent_count = publish_hits(_read_stored_hits(spark, args), _build_topic(args))
    print(f"Sent {sent_count} messages to {args.topic}.")


def _run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Stream the topic into a lake table."""
    job = IngestJob(
        _build_topic(args),
        args.table,
        args.progress,
        countries=dict(args.countries),
        dedup_key=() if args.dedup is None else args.dedup or HIT_COLUMNS,
        start_at=args.start,
        quarantine_path=args.quarantine,
        provenance=True,
        table_format=args.format,
        by_date=args.by_date,
        added_fields=[_parse_added_field(tokens) for tokens in args.add_field],
    )
    job.run(spark, _build_run_options(args))


def _run_salvage(spark: SparkSession, args: Arguments) -> None:
    """Recover the parseable fields of truncated messages from the quarantine table."""
    quarantine = LakeTable(
        args.quarantine, REJECTED_MESSAGE_SCHEMA, args.format, args.files_per_batch
    )
    rejected = quarantine.read_stream(spark)
    countries = dict(args.countries)
    query = start_salvage(
        rejected, args.target, args.progress, countries, _build_run_options(args)
    )
    query.awaitTermination()


def _reports(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the traffic reports from a lake table."""
    to_console = args.output is None
    reports = LiveReports(
        spark, _lake(args), args.progress, args.output, args.only, args.top, to_console
    )
    reports.run(_build_run_options(args))


def _run_follow(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a derived table from a lake table."""
    hits = _lake(args).read_stream(spark, args.progress)
    queries = _STREAMING_JOBS[args.job](
        hits, args.target, args.progress, options=_build_run_options(args)
    )
    await_all(queries if isinstance(queries, list) else [queries])


def _run_drop_retries(spark: SparkSession, args: Arguments) -> None:
    """Copy the topic's messages to a table, deduplicating retries within a short window."""
    messages = _build_topic(args).subscribe(spark, args.progress)
    query = dedup.start_retry_filter(
        messages, args.target, args.progress, options=_build_run_options(args)
    )
    query.awaitTermination()


def _run_chain(spark: SparkSession, args: Arguments) -> None:
    """Run the publish, ingest and report steps end to end."""
    options = RunOptions(state_partitions=args.state_partitions)
    reports = run_streaming_pipeline(
        _read_exports(spark, args), _build_topic(args), args.folder, args.top, options
    )
    print_rows(reports.dashboard().orderBy("report", "place"))


def _run_clean(spark: SparkSession, args: Arguments) -> None:
    """Write a cleaned version of a raw lake table."""
    target = SnapshotTable(spark, args.target)
    write_cleaned_hits(_read_stored_hits(spark, args), target, dict(args.countries))


def _run_recode(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a lake table, recoding countries, cities and channels from a rules table."""
    rules = spark.read.schema(RECODE_RULE_SCHEMA).parquet(args.rules)
    recoded = recode_by_rules(_read_stored_hits(spark, args), rules, RECODED_COLUMNS)
    SnapshotTable(spark, args.target).replace(recoded)


def _run_backfill(spark: SparkSession, args: Arguments) -> None:
    """Insert missing hits from CSV exports into a copy of a lake table."""
    target = open_merge_target(_read_stored_hits(spark, args), args.target)
    backfill(target, _read_exports(spark, args), dict(args.countries))


def _run_upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert the topic into a copy of a lake table."""
    target = open_merge_target(_read_stored_hits(spark, args), args.target)
    messages = _build_topic(args).subscribe(spark, args.progress)
    query = start_upsert(
        messages, target, args.progress, dict(args.countries), _build_run_options(args)
    )
    query.awaitTermination()


def _run_summarize(spark: SparkSession, args: Arguments) -> None:
    """Build or refresh the daily channel summary of a lake table."""
    refresh_summary(_read_stored_hits(spark, args), args.target)


def _run_load_mart(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new rows from a lake table into the sales mart."""
    SalesMart(spark, args.target).load(_read_stored_hits(spark, args))


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a lake table into a small number of files per visit date."""
    compact(_read_stored_hits(spark, args), args.target, args.file_bytes)


def _run_erase(spark: SparkSession, args: Arguments) -> None:
    """Delete the requested visitors' hits. A table written only by ingest is compacted first."""
    requests = spark.read.schema(ERASURE_REQUEST_SCHEMA).parquet(args.requests)
    table = SnapshotTable(spark, args.target)
    audit = SnapshotTable(spark, args.audit)
    if not table.exists():
        schema = spark.read.parquet(args.target).schema
        table = compact(LakeTable(args.target, schema).read(spark), args.target)
    if stale_paths := erase(table, requests, audit):
        error_message = (
            "The erasure is unfinished. Remove these replaced paths, and run it again:"
        )
        raise SystemExit("\n".join([error_message, *stale_paths]))


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a data directory."""
    result = get_all_queries()[args.name].run(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)
