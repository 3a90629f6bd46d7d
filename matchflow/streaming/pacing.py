"""Per-partition rate limiting for jobs that consume a file-based topic."""

import logging
from collections.abc import Collection, Iterator
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct
from pyspark.sql.streaming import StreamingQuery

from matchflow.operators.running import with_row_number
from matchflow.operators.skew import lookup_join
from matchflow.settings import TASK_BATCH_ROWS
from matchflow.sources.topics import Topic
from matchflow.storage.carryover import BatchStateStore
from matchflow.storage.sinks import Batch
from matchflow.storage.workspace import materialize
from matchflow.streaming.job import StreamJob, trigger_every

log = logging.getLogger(__name__)

_MAX_OFFSET = 2**63 - 1

# Maps each partition to the first and last offset of a batch, inclusive.
type _Ranges = dict[int, tuple[int, int]]


class RateLimitedJob:
    """Runs a job without Spark-managed state on batches of the next ``max_per_partition`` messages of each partition.

    Spark can rate-limit a file stream only by whole files, so its trigger serves only as a timer here. Each batch
    inspects the current topic, advances every partition's position, and checkpoints the offsets before reading them.
    Offset filters are pushed down to the scan, so a batch reads only the relevant row groups. As on any topic, offsets
    must increase monotonically within a partition.

    Running without a trigger interval would rescan the backlog for each batch, so all batches are planned up front
    instead. They are still checkpointed and written sequentially, and a restart resumes from the last one.
    """

    def __init__(self, job: StreamJob, topic: Topic, max_per_partition: int):
        if max_per_partition < 1:
            raise ValueError("a batch takes at least one message per partition")
        self.job = job
        self._topic = topic
        self._per_partition = max_per_partition
        self._log = BatchStateStore(job.checkpoint / "positions")

    def start(self, interval: timedelta | None = None) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval``. If None, process available messages and stop."""
        origin, batch_id = (
            self.job.claim_checkpoint("rate-limited"),
            self._log.last_number(),
        )
        self.job.prepare()
        if batch_id >= 0:
            self._deliver(Batch(origin, batch_id))

        def process_batches(*_) -> None:
            nonlocal batch_id
            while interval is None and self._work_off_backlog(
                Batch(origin, batch_id + 1)
            ):
                batch_id = self._log.last_number()
            while self._plan(batch_id + 1):
                batch_id += 1
                self._deliver(Batch(origin, batch_id))
                if interval is not None:
                    return

        ticks = self.job.checkpoint.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        writer = ticks.writeStream.trigger(**trigger_every(interval)).foreachBatch(
            process_batches
        )
        with self.job.settings():
            return writer.start(checkpointLocation=(self.job.checkpoint / "timer").path)

    def drain(self) -> None:
        """Process all available messages and return."""
        with self.job.settings():
            self.start().awaitTermination()
        self.job.caught_up()

    def _work_off_backlog(self, first_batch: Batch) -> bool:
        """Process the backlog if it spans multiple batches that can be planned up front. Return whether it did so."""
        latest_ranges = _get_latest_offset_ranges(
            self._log.note(first_batch.number - 1)
        )
        backlog = self._topic.read().filter(
            _in_offset_ranges(_get_remaining_offset_ranges(latest_ranges))
            | _is_new_partition(latest_ranges)
        )
        sizes = [
            size for _, size in backlog.groupBy("topic_partition").count().collect()
        ]
        if max(sizes, default=0) <= self._per_partition:
            return False

        # An offset bucket as wide as the rate limit overlaps few batches, so an equi-join can replace a range join.
        bucketed = backlog.withColumn(
            "block", expr(f"topic_offset div {self._per_partition}")
        )
        bucket_ranges = self._batch_spans(bucketed, first_batch.number)
        batch_ranges = bucket_ranges.groupBy("batch_no", "topic_partition").agg(
            *_offset_range_aggregates("first_offset", "last_offset")
        )
        if not batch_ranges.filter(col("messages") > self._per_partition).isEmpty():
            # Duplicate offsets that push a batch over the limit shift the start of every later batch.
            log.warning(
                "the topic repeats an offset at the end of a batch, so its batches are cut one at a time"
            )
            return False

        batched = (
            lookup_join(bucketed, bucket_ranges, ["topic_partition", "block"])
            .filter("topic_offset BETWEEN first_offset AND last_offset")
            .select(*backlog.columns, "batch_no")
        )
        self.job.write_backlog(
            self._gathered(batched, sum(sizes)),
            self._recorded(batch_ranges, first_batch.origin, latest_ranges),
        )
        return True

    def _batch_spans(self, messages: DataFrame, first_batch_id: int) -> DataFrame:
        """Compute the offset range per batch, partition and bucket (``block``), sorting only the offset columns.

        The checkpoint cannot distinguish messages with the same offset, so duplicates go in the first one's batch.
        """
        offsets = messages.select("topic_partition", "block", "topic_offset")
        return materialize(
            with_row_number(offsets, "place", ["topic_partition"], ["topic_offset"])
            .groupBy(*offsets.columns)
            .agg(F.min("place").alias("place"), F.count("*").alias("messages"))
            .withColumn(
                "batch_no",
                expr(f"{first_batch_id} + (place - 1) div {self._per_partition}"),
            )
            .groupBy("batch_no", "topic_partition", "block")
            .agg(*_offset_range_aggregates("topic_offset", "topic_offset"))
        )

    def _gathered(self, messages: DataFrame, row_count: int) -> DataFrame:
        """Repartition to write one file per batch. A batch too large for one task is split by topic partition."""
        spark = messages.sparkSession
        rows_per_task = max(TASK_BATCH_ROWS.of(spark), self._per_partition)
        num_tasks = max(
            row_count // rows_per_task, spark.sparkContext.defaultParallelism
        )
        partition_group = expr(
            f"topic_partition div {rows_per_task // self._per_partition}"
        )
        return messages.repartition(num_tasks, "batch_no", partition_group)

    def _recorded(
        self, batch_ranges: DataFrame, origin: int, latest_ranges: _Ranges
    ) -> Iterator[Batch]:
        """Yield the batches in ``batch_ranges`` in order, checkpointing each one's offsets just before yielding it."""
        stats_agg = collect_list(
            struct("topic_partition", "first_offset", "last_offset", "messages")
        )
        for batch_id, stats in (
            batch_ranges.groupBy("batch_no")
            .agg(stats_agg)
            .orderBy("batch_no")
            .toLocalIterator()
        ):
            ranges, full_partitions = self._ranges(stats)
            latest_ranges = latest_ranges | ranges
            self._record(batch_id, ranges, latest_ranges, full_partitions)
            yield Batch(origin, batch_id)
            log.info("batch %d took messages from %d partitions", batch_id, len(ranges))

    def _plan(self, batch_id: int) -> bool:
        """Plan and checkpoint the offset ranges for ``batch_id``. Return False if there are no new messages."""
        prev_state = self._log.note(batch_id - 1)
        messages = self._topic.read()
        latest_ranges = _get_latest_offset_ranges(prev_state)
        remaining = _get_remaining_offset_ranges(latest_ranges)
        # Offsets have gaps, so messages must be counted. In a backlog, twice the last range is nearly always enough.
        lookahead = {
            partition: (last + 1, last + 2 * (last - first + 1))
            for partition, (first, last) in latest_ranges.items()
            if partition in prev_state["full"]
        }
        ranges, full_partitions = self._first_messages(
            messages.filter(
                _in_offset_ranges(remaining | lookahead)
                | _is_new_partition(latest_ranges)
            )
        )
        if to_rescan := {
            partition: remaining[partition]
            for partition in lookahead
            if partition not in full_partitions
        }:
            rescanned_ranges, rescanned_full = self._first_messages(
                messages.filter(_in_offset_ranges(to_rescan))
            )
            ranges, full_partitions = (
                ranges | rescanned_ranges,
                full_partitions | rescanned_full,
            )
        if ranges:
            self._record(batch_id, ranges, latest_ranges | ranges, full_partitions)
        return bool(ranges)

    def _record(
        self,
        batch_id: int,
        ranges: _Ranges,
        latest_ranges: _Ranges,
        full_partitions: set[int],
    ) -> None:
        self._log.leave(
            batch_id,
            {
                "taken": list(ranges.items()),
                "latest": list(latest_ranges.items()),
                "full": list(full_partitions),
            },
        )

    def _first_messages(self, messages: DataFrame) -> tuple[_Ranges, set[int]]:
        """Return the offset range of each partition's first messages up to the limit, and the partitions at it."""
        row_number = F.row_number().over(
            Window.partitionBy("topic_partition").orderBy("topic_offset")
        )
        stats = (
            messages.select(
                "topic_partition", "topic_offset", row_number.alias("place")
            )
            .filter(col("place") <= self._per_partition)
            .groupBy("topic_partition")
            .agg(F.min("topic_offset"), F.max("topic_offset"), F.count("*"))
            .collect()
        )
        return self._ranges(stats)

    def _ranges(self, stats: Collection[Row]) -> tuple[_Ranges, set[int]]:
        """Convert (partition, first offset, last offset, count) rows to offset ranges and partitions at the limit."""
        full_partitions = {
            partition
            for partition, _, _, count in stats
            if count == self._per_partition
        }
        return {
            partition: (first, last) for partition, first, last, _ in stats
        }, full_partitions

    def _deliver(self, batch: Batch) -> None:
        ranges = dict(self._log.note(batch.number)["taken"])
        self.job.write(
            self.job.plan(self._topic.read().filter(_in_offset_ranges(ranges))), batch
        )
        log.info("batch %d took messages from %d partitions", batch.number, len(ranges))


def _offset_range_aggregates(first_col: str, last_col: str) -> list[Column]:
    return [
        F.min(first_col).alias("first_offset"),
        F.max(last_col).alias("last_offset"),
        F.sum("messages").alias("messages"),
    ]


def _get_latest_offset_ranges(state: dict) -> _Ranges:
    return {partition: tuple(offsets) for partition, offsets in state.get("latest", [])}


def _get_remaining_offset_ranges(latest_ranges: _Ranges) -> _Ranges:
    return {
        partition: (last + 1, _MAX_OFFSET)
        for partition, (_, last) in latest_ranges.items()
    }


def _is_new_partition(latest_ranges: _Ranges) -> Column:
    return ~col("topic_partition").isin(list(latest_ranges))


def _in_offset_ranges(ranges: _Ranges) -> Column:
    conditions = (
        f"(topic_partition = {partition} AND topic_offset >= {first} AND topic_offset <= {last})"
        for partition, (first, last) in ranges.items()
    )
    return expr(" OR ".join(conditions) or "false")
