"""A crash recovery drill for the ingest stream, used to validate a new file system before it serves live matches."""

import logging

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from matchflow.sources.history import EventHistory
from matchflow.storage.folders import Folder
from matchflow.storage.sinks import Batch
from matchflow.streaming.ingest import LiveProcessor, Step
from matchflow.streaming.replay import Replay

log = logging.getLogger(__name__)


class _FailureInjector(Step):
    """Fails the first batch processed after ``armed`` is set."""

    armed = False
    fired = False

    def process(self, events: DataFrame, batch: Batch) -> None:
        if self.armed:
            self.fired = True
            raise InterruptedError(
                f"recovery drill: stopping with batch {batch.number} written but not recorded"
            )


def recovery_drill(
    replay: Replay,
    history: EventHistory,
    checkpoint: Folder,
    fail_at: int | None = None,
) -> None:
    """Ingest ``replay`` with an injected worst-case failure to verify that recovery works on this storage.

    The stream fails after delivery ``fail_at`` (the second to last by default) is written to the history but before it
    is committed to the checkpoint. A second stream then resumes from the checkpoint and runs to completion.
    """
    injector = _FailureInjector()
    if fail_at is None:
        fail_at = min(replay.waiting()[-2:], default=0)

    def arm_injector(delivery_number: int) -> None:
        injector.armed = delivery_number >= fail_at

    try:
        replay.play(LiveProcessor(history, checkpoint, [injector]), arm_injector)
    except StreamingQueryException:
        if not injector.fired:
            raise
        log.info(
            "the stream stopped as planned with %d deliveries unread",
            len(replay.waiting()),
        )
    replay.play(LiveProcessor(history, checkpoint))
