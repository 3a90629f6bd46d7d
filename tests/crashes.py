"""Fault injection for testing crash recovery in streaming jobs."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from matchflow.storage.folders import Folder
from matchflow.storage.sinks import Batch
from matchflow.streaming.job import FinalizingJob, StreamJob
from matchflow.streaming.replay import Replay


def run_stream_with_crash[Job: StreamJob](
    make_job: Callable[[], Job], messages: DataFrame, folder: Folder
) -> Job:
    """Replay three batches, crash after the second is written but before it is committed, then restart the job."""
    replay = Replay.in_sending_order(messages, folder / "replay")
    failing_job = make_job()
    original_write = failing_job.write

    def write_then_fail(batch_df: DataFrame, batch: Batch) -> None:
        original_write(batch_df, batch)
        if batch.number == 1:
            raise InterruptedError("made-up crash")

    failing_job.write = write_then_fail
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        replay.play(failing_job)
    restarted_job = make_job()
    replay.play(restarted_job)
    if isinstance(restarted_job, FinalizingJob):
        restarted_job.finish()
    return restarted_job
