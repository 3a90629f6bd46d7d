"""Progress logging that shows whether a streaming query keeps up with its topic."""

import logging
from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

log = logging.getLogger(__name__)

_POLL_SECONDS = 5


def monitor_query(
    query: StreamingQuery, trigger_interval: timedelta | None = None
) -> None:
    """Log each non-empty batch until ``query`` terminates, warning if a batch exceeds the trigger interval."""
    last_logged_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_POLL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_logged_id and progress.numInputRows:
                last_logged_id = progress.batchId
                _log_batch(progress, trigger_interval)


def _log_batch(
    progress: StreamingQueryProgress, trigger_interval: timedelta | None
) -> None:
    duration = timedelta(milliseconds=progress.batchDuration)
    log.info(
        "batch %d read %d rows in %.1f s",
        progress.batchId,
        progress.numInputRows,
        duration.total_seconds(),
    )
    if trigger_interval and duration > trigger_interval:
        log.warning(
            "the stream is falling behind: a batch is due every %g s",
            trigger_interval.total_seconds(),
        )
