"""Log a warning when a watermark drops late rows, which Spark otherwise does silently."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Event
from uuid import UUID

from pyspark.sql import SparkSession
from pyspark.sql.streaming import listener

log = logging.getLogger(__name__)

_EVENT_WAIT_SECONDS = 10


class _DroppedRowLogger(listener.StreamingQueryListener):
    def __init__(self) -> None:
        self.ended: dict[UUID, Event] = {}

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        self.ended[event.runId] = Event()

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        # Rows are counted after aggregation by window, so this is a lower bound on dropped records.
        dropped_count = sum(
            operator.numRowsDroppedByWatermark
            for operator in event.progress.stateOperators
        )
        if dropped_count:
            log.warning(
                "at least %d records came after their window had closed", dropped_count
            )

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId in self.ended:
            self.ended[event.runId].set()


@contextmanager
def warning_of_late_records(spark: SparkSession) -> Iterator[None]:
    """Log a warning whenever a query running within this context drops late records."""
    query_listener = _DroppedRowLogger()
    spark.streams.addListener(query_listener)
    try:
        yield
        # Listener events are asynchronous, so wait for termination, which is a query's last event.
        for termination_event in list(query_listener.ended.values()):
            termination_event.wait(_EVENT_WAIT_SECONDS)
    finally:
        spark.streams.removeListener(query_listener)
