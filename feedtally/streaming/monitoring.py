"""Log one line per micro-batch to monitor throughput, late data and failures."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

logger = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs the progress of every query in a session. Register with `spark.streams.addListener`.

    A batch that takes longer than `trigger_seconds` logs a warning, as the job is falling behind.
    """

    def __init__(self, trigger_seconds: float | None = None) -> None:
        self.trigger_seconds = trigger_seconds

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        logger.info("%s started as %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        duration_seconds = event.progress.batchDuration / 1000
        is_lagging = (
            self.trigger_seconds is not None and duration_seconds > self.trigger_seconds
        )
        logger.log(
            logging.WARNING if is_lagging else logging.INFO,
            format_progress(event.progress),
        )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if event.exception:
            logger.error("%s failed: %s", event.id, event.exception)


def format_progress(progress: StreamingQueryProgress) -> str:
    """Format batch progress as one line. Late rows are counted after partial aggregation."""
    late_count = sum(
        state.numRowsDroppedByWatermark for state in progress.stateOperators
    )
    parts = [f"{progress.numInputRows} rows in {progress.batchDuration / 1000:.1f} s"]
    if "watermark" in progress.eventTime:
        parts += [
            f"watermark {progress.eventTime['watermark']}",
            f"{late_count} dropped as late",
        ]
    return f"{progress.name} batch {progress.batchId}: {', '.join(parts)}"
