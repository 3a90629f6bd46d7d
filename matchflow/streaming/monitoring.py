"""A live dashboard and live alerts over ten-second tumbling windows of ``sent_at``.

Both use totals that are merged across micro-batches, so late messages are never dropped. An interval is emitted once
a later one has started or the input has ended. If a message for it arrives after that, the interval is emitted again
with corrected metrics.
"""

from abc import abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    desc,
    from_json,
    inline,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from matchflow.functions.clock import BATCH_INTERVAL, timestamp_literal, window_start
from matchflow.functions.json_text import encode_json
from matchflow.functions.play import ratio, event_aggregates
from matchflow.operators.alerts import BIG_CHANCE_XG, MAX_SHOT_RATE, max_xg_event
from matchflow.operators.team_stats import dashboard, compute_player_totals
from matchflow.sources.topics import Topic, create_empty_messages
from matchflow.storage.folders import Folder, Snapshot
from matchflow.storage.sinks import Batch, UpsertTable
from matchflow.storage.workspace import cached
from matchflow.streaming.job import BEFORE_ALL_TIME, FinalizingJob
from matchflow.streaming.totals import GroupTotals


class IntervalJob(FinalizingJob):
    """Maintains totals per ``interval`` (its start in epoch microseconds) and emits closed intervals."""

    fields: Sequence[str]

    def __init__(
        self,
        checkpoint: Folder,
        keys: Sequence[str] = (),
        merged_by: Mapping[str, str] | None = None,
    ):
        super().__init__(checkpoint)
        schema = self.totals(
            self.plan(create_empty_messages(checkpoint.spark))
        ).schema.toNullable()
        self._totals = GroupTotals(
            checkpoint / "totals", schema, ["interval", *keys], merged_by
        )

    @abstractmethod
    def totals(self, events: DataFrame) -> DataFrame:
        """Aggregate ``events`` by ``interval`` and the job's grouping keys."""

    @abstractmethod
    def issue(
        self, totals: DataFrame, batch: Batch, latest_interval: int | None
    ) -> None:
        """Emit the full totals of closed intervals, which include ``batch_start`` and an ``is_correction`` flag.

        ``latest_interval`` is the most recent of them, or None if a later interval has already been emitted.
        """

    def plan(self, messages: DataFrame) -> DataFrame:
        interval = unix_micros(window_start("sent_at", BATCH_INTERVAL))
        return self.decode(messages, *self.fields).withColumn("interval", interval)

    def advance(self, df: DataFrame, batch: Batch, at_end: bool) -> None:
        prev_state = {
            "open": BEFORE_ALL_TIME,
            "issued": BEFORE_ALL_TIME,
        } | self.carryover.note(batch.number - 1)
        self._totals.add(self.totals(df), batch.version)
        table = self._totals.table
        interval = col("interval")
        affected = table.changes().filter(
            (col("_version") == batch.version) | (interval == prev_state["open"])
        )
        with cached(table.newest(affected)) as totals:
            last_two = [
                row.interval
                for row in totals.select(interval)
                .distinct()
                .orderBy(interval.desc())
                .take(2)
            ]
            open_interval = max([prev_state["open"], *last_two]) + at_end
            latest_closed = max(
                (start for start in last_two if start < open_interval),
                default=BEFORE_ALL_TIME,
            )
            if latest_closed > BEFORE_ALL_TIME:
                closed_totals = totals.filter(interval < open_interval).withColumns(
                    {
                        "batch_start": timestamp_micros(interval),
                        "is_correction": interval <= prev_state["issued"],
                    }
                )
                self.issue(
                    closed_totals,
                    batch,
                    latest_closed if latest_closed >= prev_state["issued"] else None,
                )
        self.carryover.leave(
            batch.number,
            {"open": open_interval, "issued": max(latest_closed, prev_state["issued"])},
        )


class LiveDashboard(IntervalJob):
    """Publishes each interval's team metrics as JSON messages, and keeps the latest interval as a JSON snapshot."""

    fields = ("team", "player", "type", "shot_xg", "pass_length")

    _SCHEMA = """batch_start timestamp, team string, touches long, players_active long, avg_pass_length double,
                 shots long, xg_avg double, xg_total double"""

    def __init__(self, topic: Topic, snapshot: Folder, checkpoint: Folder):
        super().__init__(checkpoint, ["team", "player"])
        self._topic = topic
        self._snapshot = Snapshot(snapshot)

    def totals(self, events: DataFrame) -> DataFrame:
        """Aggregate per player, because distinct player counts cannot be summed across batches."""
        return compute_player_totals(events, "interval")

    def issue(
        self, totals: DataFrame, batch: Batch, latest_interval: int | None
    ) -> None:
        metrics = dashboard(totals, "batch_start")
        messages = metrics.select(
            "batch_start",
            col("team").alias("key"),
            encode_json(metrics.schema).alias("value"),
        )
        self._topic.publish(messages, batch.name)
        if latest_interval is not None:
            snapshot_df = messages.filter(
                col("batch_start") == timestamp_literal(latest_interval)
            ).select("value")
            self._snapshot.replace(lambda folder: snapshot_df.write.text(folder.path))

    def read(self) -> DataFrame:
        """Return the latest published metrics for each interval and team, with an ``in_snapshot`` flag."""
        key = struct("batch_start", "team").alias("key")
        published = self._topic.read().select(
            "topic_offset", inline(array(from_json("value", self._SCHEMA)))
        )
        recency_rank = row_number().over(
            Window.partitionBy("key").orderBy(desc("topic_offset"))
        )
        folder = self._snapshot.current
        snapshot_df = folder.spark.read.schema(self._SCHEMA).json(
            [folder.path] if folder.exists() else []
        )
        return (
            published.select("*", key)
            .withColumn("age", recency_rank)
            .filter("age = 1")
            .join(snapshot_df.select(key, lit(True).alias("shown")), "key", "left")
            .selectExpr(*snapshot_df.columns, "shown IS NOT NULL AS in_snapshot")
        )


class AnomalyAlerts(IntervalJob):
    """Emits ``shot_rate`` for an interval with a high shot rate, and ``big_chance`` for its highest-xG big chance.

    The table has one row per interval and alert. A late message updates or retracts that row.
    """

    fields = ("match_id", "index", "type", "player", "shot_xg")

    _SCHEMA = "batch_start timestamp, alert string, metric double, match_id long, index int, player string"

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        max_shot_rate: float = MAX_SHOT_RATE,
        big_chance_xg: float = BIG_CHANCE_XG,
    ):
        self._table = UpsertTable(output, self._SCHEMA, ["batch_start", "alert"])
        self._max_shot_rate = max_shot_rate
        self._big_chance_xg = big_chance_xg
        super().__init__(checkpoint, merged_by={"best": "min"})

    def totals(self, events: DataFrame) -> DataFrame:
        best = max_xg_event(
            ["match_id", "index", "topic_partition", "topic_offset"],
            ["player"],
            self._big_chance_xg,
        )
        return events.groupBy("interval").agg(
            *event_aggregates("event_count", "shots"), best.alias("best")
        )

    def issue(
        self, totals: DataFrame, batch: Batch, latest_interval: int | None
    ) -> None:
        shot_rate = ratio("shots", "event_count")
        unpivot_expr = """stack(2, 'shot_rate', high_rate, NULL, NULL, NULL,
                           'big_chance', best.shot_xg, best.match_id, best.index, best.player)
                  AS (alert, metric, match_id, index, player)"""
        alerts = totals.withColumn(
            "high_rate", when(shot_rate > self._max_shot_rate, shot_rate)
        ).selectExpr("batch_start", "is_correction", unpivot_expr)
        self._table.upsert(
            alerts.filter("metric IS NOT NULL OR is_correction"), batch.version
        )

    def read(self) -> DataFrame:
        return self._table.read().filter("metric IS NOT NULL")
