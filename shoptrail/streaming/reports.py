"""The four main traffic reports, updated incrementally as a lake table grows.

Results are exact over all history. There is no watermark, so late hits are always counted.
"""

import threading
import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from shoptrail.catalog import query
from shoptrail.functions.hits import is_page_view, viewer_id
from shoptrail.plans.reports import traffic
from shoptrail.sources.console import print_rows
from shoptrail.sources.dataset import Dataset
from shoptrail.sources.lake import LakeTable
from shoptrail.sources.snapshots import SnapshotTable
from shoptrail.streaming.runner import (
    RunOptions,
    await_all,
    get_backlog_options,
    parse_interval_seconds,
    stopped_on_failure,
)
from shoptrail.streaming.tallies import RowCount, RunningAggregate, start_aggregation
from shoptrail.workspace import new_work_folder

REPORT_NAMES = ("totals", "channels", "top_views", "top_viewers")

_GENERATION = "lake_generation"
_POLL_SECONDS = 0.5

_console_lock = threading.Lock()


@dataclass(frozen=True)
class _Report:
    counts_hit: Column
    tally: RunningAggregate | RowCount
    present: Callable[[DataFrame], DataFrame]


def _reports(top_size: int) -> dict[str, _Report]:
    views = {"product_views": count("*")}
    visitors = {"unique_visitors": col("full_visitor_id")}
    viewers = {"unique_view_count": viewer_id()}
    return {
        "totals": _Report(
            lit(True), RunningAggregate((), views, visitors), _sum_totals
        ),
        "channels": _Report(
            lit(True),
            RunningAggregate(["channel_grouping"], distinct=visitors),
            traffic.by_channel_descending,
        ),
        "top_views": _Report(
            is_page_view(),
            RowCount(["product_name"], "product_views"),
            lambda products: traffic.select_top_by_views(products, top_size),
        ),
        "top_viewers": _Report(
            is_page_view(),
            RunningAggregate(["product_name"], distinct=viewers),
            lambda products: traffic.select_top_by_viewers(products, top_size),
        ),
    }


def _sum_totals(totals: DataFrame) -> DataFrame:
    return totals.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in totals.columns)
    )


class LiveReports:
    """Streaming reports over ``lake``. Each runs as a separate query, so none blocks another.

    After every batch, the full report is written to the table ``<output_path>/<name>`` and, if
    ``console`` is set, printed. Without ``output_path``, no report tables are published.

    Appended rows are aggregated incrementally from the checkpoint. Running aggregates cannot
    retract rows, so after a maintenance job rewrites the table they are recomputed under
    ``<progress_path>/generation-<n>``. The previous results stay published until that completes.
    """

    def __init__(
        self,
        spark: SparkSession,
        lake: LakeTable,
        progress_path: str,
        output_path: str | None = None,
        names: Sequence[str] = REPORT_NAMES,
        top_size: int = traffic.TOP_N,
        console: bool = False,
    ):
        self._spark = spark
        self._lake = lake
        self._progress_path = progress_path
        self._console = console
        reports = _reports(top_size)
        self._reports = {name: reports[name] for name in names}
        self._published = {
            name: SnapshotTable(spark, f"{output_path}/{name}")
            for name in names
            if output_path
        }
        self._versions = SnapshotTable(spark, lake.path)
        self._generation: int | None = None
        self._enter_generation()

    def start(self, options: RunOptions = RunOptions()) -> list[StreamingQuery]:
        """Start all reports from their checkpoints. Only :meth:`run` handles table rewrites."""
        return self._start(options, held_back=())

    def run(self, options: RunOptions = RunOptions()) -> None:
        """Run all reports and wait for them to terminate. If one fails, all are stopped."""
        if not options.every:
            self._run_generation(options)
            return
        if not self._versions.exists():
            try:
                self._follow_until_rewritten(options)
            except StreamingQueryException:
                # A stream over a plain directory fails on the subdirectories a first rewrite adds.
                if not self._versions.await_first_version():
                    raise
        if self._versions.exists():
            self._follow_versions(options)

    def current(self, name: str) -> DataFrame:
        """Return a report's latest result, sorted. Safe to call while the reports are running."""
        # Use separate table handles, because the writer's handles belong to the report's thread.
        table = SnapshotTable(
            self._spark, self._published.get(name, self._counts[name]).path
        )
        if not table.exists():
            table = SnapshotTable(self._spark, self._counts[name].path)
        return self._reports[name].present(table.read())

    def dashboard(self) -> DataFrame:
        """Combine the latest results of all four reports into one DataFrame."""
        return traffic.dashboard(*map(self.current, REPORT_NAMES))

    def _follow_until_rewritten(self, options: RunOptions) -> None:
        with stopped_on_failure(self.start(options)) as active_queries:
            while active_queries and not self._versions.exists():
                active_queries[:] = [
                    stream
                    for stream in active_queries
                    if not stream.awaitTermination(_POLL_SECONDS)
                ]
        for stream in active_queries:
            stream.stop()

    def _follow_versions(self, options: RunOptions) -> None:
        """Poll for new table versions and resume the reports for each one.

        A stream reads only the version that was current when it started.
        """
        poll_seconds = parse_interval_seconds(self._spark, options.every)
        processed_folders = None
        while True:
            if (folders := self._versions.folders()) != processed_folders:
                try:
                    self._run_generation(replace(options, every=None))
                    processed_folders = folders
                except StreamingQueryException:
                    # An erasure can delete files while they are being read.
                    if self._versions.generation() == self._generation:
                        raise
            time.sleep(poll_seconds)

    def _enter_generation(self) -> None:
        if (generation := self._versions.generation()) != self._generation:
            self._generation = generation
            self._counts = {
                name: SnapshotTable(self._spark, f"{self._progress_of(name)}/counts")
                for name in self._reports
            }

    def _progress_of(self, name: str) -> str:
        generation_suffix = (
            f"/generation-{self._generation}" if self._generation else ""
        )
        return f"{self._progress_path}{generation_suffix}/{name}"

    def _run_generation(self, options: RunOptions) -> None:
        self._enter_generation()
        stale_reports = [
            name
            for name, table in self._published.items()
            if table.exists() and table.notes().get(_GENERATION, 0) != self._generation
        ]
        await_all(self._start(options, held_back=stale_reports))
        for name in stale_reports:
            self._publish(name)

    def _start(
        self, options: RunOptions, held_back: Collection[str]
    ) -> list[StreamingQuery]:
        with stopped_on_failure([]) as queries:
            for name in self._reports:
                queries.append(self._start_report(name, options, name not in held_back))
        return queries

    def _start_report(
        self, name: str, options: RunOptions, should_publish: bool
    ) -> StreamingQuery:
        report = self._reports[name]
        checkpoint_path = self._progress_of(name)
        return start_aggregation(
            self._lake.read_stream(self._spark, checkpoint_path).filter(
                report.counts_hit
            ),
            report.tally,
            self._counts[name],
            checkpoint_path,
            options,
            after_batch=lambda _: self._publish(name) if should_publish else None,
        )

    def _publish(self, name: str) -> None:
        if name in self._published:
            report_df = self._reports[name].present(self._counts[name].read())
            self._published[name].replace(
                report_df, notes={_GENERATION: self._generation}
            )
        if self._console:
            with _console_lock:
                print(f"Report: {name}")
                print_rows(self.current(name))


def run_reports_to_completion(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = REPORT_NAMES,
    console: bool = False,
) -> LiveReports:
    """Run the named reports on a dataset's lake table, writing to a new folder or the console."""
    lake = Dataset(spark, data_dir).lake()
    work_dir = new_work_folder(spark, "reports")
    output_path = None if console else f"{work_dir}/reports"
    reports = LiveReports(
        spark, lake, f"{work_dir}/progress", output_path, names, console=console
    )
    reports.run(get_backlog_options(spark, lake.path))
    return reports


@query(sql="traffic_totals")
def stream_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming report of total views and exact unique visitors."""
    return run_reports_to_completion(spark, data_dir, ["totals"]).current("totals")


@query(sql="visitors_per_channel")
def stream_visitors_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming report of exact unique visitors per marketing channel."""
    return run_reports_to_completion(spark, data_dir, ["channels"]).current("channels")


@query(sql="top_products_by_views")
def stream_top_products_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming report of the top five products by page views, including ties."""
    return run_reports_to_completion(spark, data_dir, ["top_views"]).current(
        "top_views"
    )


@query(sql="top_products_by_viewers")
def stream_top_products_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming report of the top five products by unique viewers."""
    return run_reports_to_completion(spark, data_dir, ["top_viewers"]).current(
        "top_viewers"
    )


@query(sql="dashboard")
def live_reports_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four streaming reports concurrently and return their final results."""
    return run_reports_to_completion(spark, data_dir).dashboard()


@query(sql="dashboard")
def live_console_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the four streaming reports after every batch and return their final results."""
    return run_reports_to_completion(spark, data_dir, console=True).dashboard()
