"""Jobs return the same results when an executor loses its shuffle and cached data mid-run."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from shoptrail.catalog import get_all_queries, load_sql
from tests.comparing import assert_equals_sql

# Spark aborts a stage after four consecutive failed attempts.
NUM_FAILURES = 3
SECONDS_BETWEEN_FAILURES = 0.3


@contextmanager
def losing_executor_data(spark) -> Iterator[None]:
    """Drop all shuffle outputs and cached blocks up to ``NUM_FAILURES`` times while stages run."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    spark_env = sc._jsc.sc().env()

    def inject_failures() -> None:
        failure_count = 0
        while failure_count < NUM_FAILURES and not stop_event.wait(
            SECONDS_BETWEEN_FAILURES
        ):
            if sc.statusTracker().getActiveStageIds():
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in list(sc._jsc.getPersistentRDDs()):
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                failure_count += 1

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "name",
    [
        "ingest_dedup_to_lake",
        "live_reports_together",
        "stream_visitor_profiles",
        "upsert_revised_hits",
        "product_families",
    ],
)
def test_job_recovers_from_executor_data_loss(spark, awkward_shop, name):
    query = get_all_queries()[name]
    with losing_executor_data(spark):
        assert_equals_sql(
            query.run(spark, awkward_shop), load_sql(query.sql_name), awkward_shop
        )
