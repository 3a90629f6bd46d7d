"""Streaming jobs that each maintain a single aggregate table."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, unix_micros, when

from matchflow.functions.clock import WINDOW, format_duration, to_micros, window_end
from matchflow.functions.play import (
    coalesce_zero,
    sum_partial_aggregates,
    event_aggregates,
)
from matchflow.functions.sketches import distinct_estimate, distinct_sketch
from matchflow.operators.events import filter_timed_events
from matchflow.operators.messages import decode_shots
from matchflow.storage.folders import Folder
from matchflow.storage.sinks import AppendTable, Batch, UpsertTable
from matchflow.storage.workspace import cached, materialize
from matchflow.streaming.fixtures import Catalog, PendingEventBuffer
from matchflow.streaming.job import BEFORE_ALL_TIME, FinalizingJob, StreamJob
from matchflow.streaming.totals import GroupTotals

log = logging.getLogger(__name__)

_TIME_FIELDS = ("match_id", "period", "timestamp")
_WINDOW_KEY = ("match_id", "team", "window_start", "window_end")
_WINDOW_KEY_SCHEMA = (
    "match_id long, team string, window_start timestamp, window_end timestamp"
)


class UpsertedAggregate(StreamJob):
    """An aggregation whose changed rows are upserted after every batch. Late messages are always included."""

    output_mode = "update"
    schema: str
    keys: tuple[str, ...]

    def __init__(self, output: Folder, checkpoint: Folder):
        super().__init__(checkpoint)
        self._table = UpsertTable(output, self.schema, self.keys)

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        self._table.upsert(batch_df, batch.version)

    def read(self) -> DataFrame:
        return self._table.read()


class CumulativeStats(UpsertedAggregate):
    """Running event count, mean xG and latest message send time per match and team."""

    schema = "match_id long, team string, event_count long, avg_xg double, last_sent_at timestamp"
    keys = ("match_id", "team")

    def plan(self, messages: DataFrame) -> DataFrame:
        return (
            self.decode(messages, "match_id", "team", "shot_xg")
            .filter("match_id IS NOT NULL")
            .groupBy(*self.keys)
            .agg(
                *event_aggregates("event_count"),
                avg("shot_xg").alias("avg_xg"),
                F.max("sent_at").alias("last_sent_at"),
            )
        )


class FeedActivity(UpsertedAggregate):
    """Message count and approximate distinct counts of active matches and players per minute of send time.

    State is limited to two sketches per minute, regardless of message volume.
    """

    schema = "minute_start timestamp, messages long, active_matches long, active_players long"
    keys = ("minute_start",)

    def plan(self, messages: DataFrame) -> DataFrame:
        distinct_keys = {
            "active_matches": ["match_id"],
            "active_players": ["team", "player"],
        }
        return (
            self.decode(messages, "match_id", "team", "player")
            .groupBy(F.window("sent_at", "1 minute"))
            .agg(
                count("*").alias("messages"),
                *(
                    distinct_sketch(*cols).alias(name)
                    for name, cols in distinct_keys.items()
                ),
            )
            .withColumns(
                {
                    "minute_start": col("window.start"),
                    **{name: distinct_estimate(name) for name in distinct_keys},
                }
            )
        )


class RollingXg(StreamJob):
    """Attacking momentum: each team's shots and xG over ``window_duration`` of play, sliding every five minutes.

    Late shots are always included. Shots that arrive before their fixture are buffered until it is in the catalog.
    """

    _SCHEMA = f"{_WINDOW_KEY_SCHEMA}, shots_count long, total_xg double"

    def __init__(
        self,
        catalog: Catalog,
        output: Folder,
        checkpoint: Folder,
        window_duration: timedelta = 3 * WINDOW,
    ):
        super().__init__(checkpoint)
        self._waiting = PendingEventBuffer(catalog, checkpoint / "waiting")
        self._length = window_duration
        self._totals = GroupTotals(checkpoint / "totals", self._SCHEMA, _WINDOW_KEY)
        self._table = UpsertTable(output, self._SCHEMA, _WINDOW_KEY)

    def plan(self, messages: DataFrame) -> DataFrame:
        return decode_shots(
            messages, *_TIME_FIELDS, "team", "shot_xg", mapping=self.mapping
        ).filter("team IS NOT NULL")

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        window = F.window(
            "event_time", format_duration(self._length), format_duration(WINDOW)
        )
        with cached(batch_df):
            by_window = filter_timed_events(
                *self._waiting.admit(batch_df, batch)
            ).groupBy("match_id", "team", window)
            deltas = by_window.agg(*event_aggregates("shots", "xg")).select(
                "match_id", "team", "window.*", "shots", "xg"
            )
            totals = self._totals.add(
                deltas.toDF(*self._table.schema.names), batch.version
            )
        self._table.upsert(totals, batch.version)

    def read(self) -> DataFrame:
        return self._table.read()


class FinalWindowCounts(FinalizingJob):
    """Each team's event count per five-minute tumbling window, appended once and never updated.

    The watermark trails the maximum event time across all matches by ``allowed_delay``. Once it passes a window's end,
    the window is emitted and evicted from state. Late events for that window are dropped, and their count is logged and
    reported by :meth:`dropped`. Matches must therefore arrive roughly in kickoff order; use a batch job for backfills.
    Events that arrive before their fixture are buffered, and treated as arriving when it appears in the catalog.
    """

    _SCHEMA = f"{_WINDOW_KEY_SCHEMA}, event_count long"

    def __init__(
        self,
        catalog: Catalog,
        output: Folder,
        checkpoint: Folder,
        allowed_delay: timedelta = WINDOW,
    ):
        super().__init__(checkpoint)
        self._waiting = PendingEventBuffer(catalog, checkpoint / "waiting")
        self._allowed_delay = allowed_delay
        self._table = AppendTable(output, self._SCHEMA)

    def plan(self, messages: DataFrame) -> DataFrame:
        return self.decode(messages, *_TIME_FIELDS, "team").filter("team IS NOT NULL")

    def advance(self, batch_df: DataFrame, batch: Batch, at_end: bool) -> None:
        prev_metadata = {
            "watermark": BEFORE_ALL_TIME,
            "dropped": 0,
        } | self.carryover.note(batch.number - 1)
        end_micros = unix_micros("window_end")
        with cached(batch_df):
            events = filter_timed_events(
                *self._waiting.admit(batch_df, batch)
            ).withColumn("window_end", window_end())
            max_event_time = F.max(unix_micros("event_time")).alias("furthest")
            deltas = materialize(
                events.groupBy(*_WINDOW_KEY).agg(
                    *event_aggregates("event_count"), max_event_time
                )
            )
        watermark, dropped_count = deltas.select(
            greatest(
                F.max("furthest") - to_micros(self._allowed_delay),
                lit(prev_metadata["watermark"]),
            ),
            coalesce_zero(
                F.sum(
                    when(end_micros <= prev_metadata["watermark"], col("event_count"))
                )
            ),
        ).first()
        if dropped_count:
            log.warning(
                "batch %d dropped %d events whose windows were closed",
                batch.number,
                dropped_count,
            )

        open_windows = self.carryover.rows(batch.number - 1, self._SCHEMA)
        combined = open_windows.union(
            deltas.filter(end_micros > prev_metadata["watermark"]).select(
                *open_windows.columns
            )
        )
        counts = combined.groupBy(*_WINDOW_KEY).agg(
            *sum_partial_aggregates("event_count")
        )
        is_closed = lit(at_end) | (end_micros <= watermark)
        self._table.append(counts.filter(is_closed), batch)
        metadata = {
            "watermark": watermark,
            "dropped": prev_metadata["dropped"] + dropped_count,
        }
        self.carryover.leave(batch.number, metadata, counts.filter(~is_closed))

    def dropped(self) -> int:
        """Return the number of late events dropped because their window had already closed."""
        return self.carryover.note(self.carryover.last_number()).get("dropped", 0)

    def read(self) -> DataFrame:
        return self._table.read()
