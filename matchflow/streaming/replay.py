"""Replay a recorded topic to a streaming job incrementally instead of as a single backlog."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from matchflow.sources.topics import MESSAGE_FILE_OPTIONS, ParquetTopic
from matchflow.storage.folders import Folder, write_partitioned
from matchflow.streaming.job import StreamJob


def get_sent_time_range(messages: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum ``sent_at`` in epoch microseconds."""
    min_sent_at, max_sent_at = messages.selectExpr(
        "unix_micros(min(sent_at))", "unix_micros(max(sent_at))"
    ).first()
    return min_sent_at or 0, max_sent_at or 0


class Replay:
    """Partitions recorded messages into numbered deliveries without a shuffle and publishes them one at a time."""

    def __init__(self, messages: DataFrame, delivery_id: Column, folder: Folder):
        self._waiting = folder / "waiting"
        self.topic = ParquetTopic((folder / "topic").create())
        tagged = messages.withColumn("delivery", delivery_id.cast("long"))
        write_partitioned(tagged, "delivery", self._waiting, **MESSAGE_FILE_OPTIONS)

    @classmethod
    def in_sending_order(
        cls, messages: DataFrame, folder: Folder, deliveries: int = 3
    ) -> "Replay":
        """Create a replay split into ``deliveries`` equal ranges of ``sent_at``, regardless of data or cluster size."""
        min_sent_at, max_sent_at = get_sent_time_range(messages)
        bucket_width = (max_sent_at - min_sent_at) // deliveries + 1
        return cls(
            messages,
            expr(f"(unix_micros(sent_at) - {min_sent_at}) div {bucket_width}"),
            folder,
        )

    def waiting(self) -> list[int]:
        """Return the sorted IDs of pending deliveries. Empty deliveries are omitted."""
        return sorted(
            int(name.removeprefix("delivery=")) for name in self._waiting.names()
        )

    def play(
        self,
        job: StreamJob,
        before_delivery: Callable[[int], None] = lambda delivery_id: None,
    ) -> None:
        """Run ``job`` and publish each pending delivery once the previous one has been processed."""
        with job.settings():
            query = job.start(self.topic.stream(), interval=timedelta(0))
            try:
                query.processAllAvailable()
                for delivery_id in self.waiting():
                    before_delivery(delivery_id)
                    (self._waiting / f"delivery={delivery_id}").move_to(
                        self.topic.folder / f"{delivery_id:010d}"
                    )
                    query.processAllAvailable()
            finally:
                query.stop()
        job.caught_up()
