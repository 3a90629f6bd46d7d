"""Base classes for streaming jobs: checkpoint recovery, batch identifiers and finalizing results at end of input."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from matchflow.functions.clock import format_duration
from matchflow.functions.mapping import IDENTITY_MAPPING, FieldMapping
from matchflow.operators.messages import decode_events
from matchflow.schema import MESSAGE
from matchflow.session import default_settings
from matchflow.sources.topics import create_empty_messages
from matchflow.storage.carryover import BatchStateStore
from matchflow.storage.folders import Folder
from matchflow.storage.sinks import Batch, staged_batches
from matchflow.storage.workspace import cached

# Sentinels outside the range of real timestamps in any unit, with headroom so that arithmetic does not overflow.
BEFORE_ALL_TIME, AFTER_ALL_TIME = -(2**63) + 2**58, 2**63 - 2**58

# Keep state on the executors' disks rather than on the heap, and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk, renames are atomic and Hadoop writes its own checksums. Spark's default checkpoint file manager
# spawns several processes per file there, which doubles the duration of a small batch.
_MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamJob(ABC):
    """Base class that pairs a streaming query over messages with the sink for its micro-batches."""

    output_mode = "append"

    def __init__(self, checkpoint: Folder):
        self.checkpoint = checkpoint
        self.mapping = IDENTITY_MAPPING

    def with_mapping(self, mapping: FieldMapping) -> Self:
        """Read event fields from the source keys given in ``mapping``."""
        self.mapping = mapping
        return self

    def decode(self, messages: DataFrame, *fields: str) -> DataFrame:
        """Decode the given event fields from ``messages``, or all fields by default."""
        return decode_events(messages, *fields, mapping=self.mapping)

    def prepare(self) -> None:
        """Called before the stream starts or resumes."""

    def caught_up(self) -> None:
        """Called after the stream has processed all available messages and stopped."""

    @abstractmethod
    def plan(self, messages: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write`."""

    @abstractmethod
    def write(self, df: DataFrame, batch: Batch) -> None:
        """Write one batch. Must be idempotent, because the same batch is retried after a crash."""

    def write_backlog(self, messages: DataFrame, batches: Iterable[Batch]) -> None:
        """Transform and write ``messages`` by ``batch_no``. Each batch must be written before the next is requested."""
        with staged_batches(messages, self.checkpoint) as get_folder:
            for batch in batches:
                self.write(
                    self.plan(
                        messages.sparkSession.read.schema(MESSAGE).parquet(
                            get_folder(batch).path
                        )
                    ),
                    batch,
                )

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval``. If None, process available messages and stop."""
        origin = self.claim_checkpoint()
        self.prepare()
        resuming_state = (self.checkpoint / "query" / "state").exists()

        def write_batch(df: DataFrame, batch_id: int) -> None:
            nonlocal resuming_state
            if not resuming_state:
                self.write(df, Batch(origin, batch_id))
                return
            # Force evaluation: the sink may skip a retried batch, but Spark saves state only if the batch is computed.
            resuming_state = False
            with cached(df):
                df.count()
                self.write(df, Batch(origin, batch_id))

        writer = (
            self.plan(messages)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger_every(interval))
        )
        with self.settings():
            return writer.foreachBatch(write_batch).start(
                checkpointLocation=(self.checkpoint / "query").path
            )

    def drain(self, messages: DataFrame) -> None:
        """Process all available messages and return."""
        with self.settings():
            self.start(messages).awaitTermination()
        self.caught_up()

    def settings(self) -> AbstractContextManager[None]:
        """Return a context manager that applies streaming defaults for settings the session leaves unset."""
        spark = self.checkpoint.spark
        # Adaptive query execution cannot coalesce the partitions of a stateful query, so default to one per core.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        storage_settings = (
            _MOUNTED_DISK_SETTINGS if self.checkpoint.is_on_mounted_disk() else {}
        )
        return default_settings(
            spark, _STATE_SETTINGS | shuffle_settings | storage_settings
        )

    def planned_batches(self) -> int:
        """Return the number of batches started, according to the offset log. The last is retried if uncommitted."""
        return (
            max(map(int, (self.checkpoint / "query" / "offsets").names()), default=-1)
            + 1
        )

    def claim_checkpoint(self, source_type: str = "stream") -> int:
        """Permanently bind the checkpoint to ``source_type`` and return its time of first use in epoch microseconds."""
        self.checkpoint.commit(
            "origin", lambda file: file.write_text(str(time.time_ns() // 1000))
        )
        self.checkpoint.commit("source", lambda file: file.write_text(source_type))
        if (self.checkpoint / "source").read_text() != source_type:
            raise RuntimeError(
                f"the checkpoint {self.checkpoint} cannot be used both with a rate limit and without"
            )
        return int((self.checkpoint / "origin").read_text())


class FinalizingJob(StreamJob):
    """A job that emits a result only once later messages, or the end of input, show that it is complete."""

    def __init__(self, checkpoint: Folder):
        super().__init__(checkpoint)
        self.carryover = BatchStateStore(checkpoint / "carryover")

    @abstractmethod
    def advance(self, df: DataFrame, batch: Batch, at_end: bool) -> None:
        """Process one batch, write completed results (all results if ``at_end``), and save state to ``carryover``."""

    def prepare(self) -> None:
        if (self.checkpoint / "finished").exists():
            raise RuntimeError(
                f"the stream at {self.checkpoint} was finished; resuming it would emit results twice"
            )

    def write(self, df: DataFrame, batch: Batch) -> None:
        self.advance(df, batch, at_end=False)

    def finish(self) -> None:
        """Mark the end of input for a stopped stream and flush all pending results."""
        self.checkpoint.commit(
            "finished",
            lambda file: file.write_text(str(self.carryover.last_number() + 1)),
        )
        batch = Batch(
            self.claim_checkpoint(), int((self.checkpoint / "finished").read_text())
        )
        with self.settings():
            self.advance(
                self.plan(create_empty_messages(self.checkpoint.spark)),
                batch,
                at_end=True,
            )


def trigger_every(interval: timedelta | None) -> dict[str, bool | str]:
    """Return the arguments for a processing-time trigger, or an available-now trigger if ``interval`` is None."""
    return (
        {"availableNow": True}
        if interval is None
        else {"processingTime": format_duration(interval)}
    )
