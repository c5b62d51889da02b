"""Log micro-batch progress and warn when a watermark drops rows."""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
)

_log = logging.getLogger(__name__)

_LAST_EVENT_TIMEOUT_SECONDS = 10


@contextmanager
def logged_batches(spark: SparkSession) -> Iterator[None]:
    """Log each micro-batch of the session's streaming queries within a ``with`` block.

    Jobs with bounded state require input in load order. Spark drops rows that arrive behind the
    watermark and reports them only in its metrics, where they are easy to miss.
    """
    listener = _BatchLogListener()
    spark.streams.addListener(listener)
    try:
        yield
        listener.wait_for_open_streams()
    finally:
        spark.streams.removeListener(listener)


class _BatchLogListener(StreamingQueryListener):
    def __init__(self) -> None:
        self._running: set[UUID] = set()
        self._changed = threading.Condition()

    def wait_for_open_streams(self) -> None:
        """Wait until every query has reported termination or the timeout expires.

        Events are delivered on another thread, so those for the last batch may still be pending.
        """
        with self._changed:
            self._changed.wait_for(
                lambda: not self._running, _LAST_EVENT_TIMEOUT_SECONDS
            )

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _log.info("stream %s started", event.id)
        self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        batch_label = f"stream {progress.id}, batch {progress.batchId}"
        _log.info(
            "%s read %d rows in %d ms",
            batch_label,
            progress.numInputRows,
            progress.batchDuration,
        )
        if any(state.numRowsDroppedByWatermark for state in progress.stateOperators):
            _log.warning(
                "%s lost rows that came further out of order than its limit",
                batch_label,
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            _log.error("stream %s failed: %s", event.id, event.exception)
        else:
            _log.info("stream %s stopped", event.id)
        with self._changed:
            self._running.discard(event.runId)
            self._changed.notify_all()
