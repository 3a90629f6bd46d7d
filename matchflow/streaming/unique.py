"""Streaming jobs that deduplicate events by id, no matter how often or how late they are redelivered."""

from abc import abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchflow.functions.play import SIDES, event_aggregates
from matchflow.operators.copies import deduplicate_keep_first
from matchflow.schema import EVENT, MESSAGE_POSITION, select_event_schema
from matchflow.sources.history import EventHistory
from matchflow.storage.folders import Folder
from matchflow.storage.sinks import AppendTable, Batch, UpsertTable
from matchflow.storage.workspace import cached
from matchflow.streaming.fixtures import Catalog, get_fixtures_for
from matchflow.streaming.job import StreamJob
from matchflow.streaming.totals import GroupTotals


class FirstSeenDeduplicator(StreamJob):
    """Emits the earliest message for each id, in the micro-batch where the id first appears.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, and would shuffle all duplicates of an id to
    one task. Instead, a stateful aggregation tracks only the first and latest batch time per id, which are equal only
    when the id is new. The events themselves bypass the state store, and the sink keeps the earliest one per id.
    """

    output_mode = "update"

    def __init__(self, checkpoint: Folder, fields: Sequence[str]):
        super().__init__(checkpoint)
        self.fields = list(dict.fromkeys(["id", *fields]))

    @abstractmethod
    def take(self, events: DataFrame, batch: Batch) -> None:
        """Write the events first seen in this batch."""

    def sightings(self, messages: DataFrame) -> DataFrame:
        """Return a stream of observed ids with their batch time, where 0 means seen before the stream started."""
        return self.decode(messages, "id").select(
            "id", unix_micros(current_timestamp()).alias("batch_time")
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        is_new = expr("min(batch_time) = max(batch_time) AND min(batch_time) > 0")
        ids = (
            self.sightings(messages)
            .filter("id IS NOT NULL")
            .groupBy("id")
            .agg(is_new.alias("is_new"))
        )
        return self.decode(messages, *self.fields).unionByName(
            ids.filter("is_new"), allowMissingColumns=True
        )

    def write(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            self.pass_on(
                batch_df.filter("is_new IS NULL").drop("is_new"),
                batch_df.filter("is_new").select("id"),
                batch,
            )

    def pass_on(self, events: DataFrame, new_ids: DataFrame, batch: Batch) -> None:
        """Write the batch's earliest event for each id in ``new_ids``, which must be distinct."""
        # Unlike isEmpty(), count() evaluates the whole batch, which Spark needs in order to commit its state.
        if new_ids.count():
            self.take(
                deduplicate_keep_first(events).join(new_ids, "id", "left_semi"), batch
            )


class UniqueEvents(FirstSeenDeduplicator):
    """Appends the first message for each event to a table, with its topic position and the given ``fields``."""

    def __init__(
        self,
        output: Folder,
        checkpoint: Folder,
        fields: Sequence[str] = tuple(EVENT.names),
    ):
        super().__init__(checkpoint, fields)
        self._table = AppendTable(
            output, StructType([*MESSAGE_POSITION, *select_event_schema(self.fields)])
        )

    def take(self, events: DataFrame, batch: Batch) -> None:
        self._table.append(events, batch)

    def read(self) -> DataFrame:
        return self._table.read()


class DeduplicatingIngest(FirstSeenDeduplicator):
    """Appends only events whose id is not in the history, so a topic can be replayed after losing the checkpoint.

    A one-off run that processes the backlog from a new checkpoint anti-joins directly against the history. Any other
    run loads the stored ids into streaming state: once, with the first new batch, and again only if another stream has
    since written to the history. Later batches look up only their own ids.
    """

    def __init__(self, history: EventHistory, checkpoint: Folder):
        super().__init__(checkpoint, EVENT.names)
        self.history = history
        self._stored_ids = checkpoint / "stored-ids"
        self._first_new_batch = 0
        self._backlog_only = False

    def start(
        self, messages: DataFrame, interval: timedelta | None = None
    ) -> StreamingQuery:
        self._first_new_batch = self.planned_batches()
        self._backlog_only = interval is None and self._first_new_batch == 0
        return super().start(messages, interval)

    def prepare(self) -> None:
        self.history.reopen()
        self._stored_ids.create()
        if self._backlog_only:
            return
        origin = self.claim_checkpoint()
        external_batch_count = sum(
            batch.origin != origin for batch in self.history.streamed.batches()
        )
        self._stored_ids.commit(
            str(external_batch_count),
            lambda ids_dir: ids_dir.write_parquet(self.history.read().select("id")),
        )

    def sightings(self, messages: DataFrame) -> DataFrame:
        reader = messages.sparkSession.readStream.schema("id string").option(
            "recursiveFileLookup", True
        )
        stored_ids = reader.parquet(self._stored_ids.path).withColumn(
            "batch_time", lit(0)
        )
        return super().sightings(messages).union(stored_ids)

    def pass_on(self, events: DataFrame, new_ids: DataFrame, batch: Batch) -> None:
        # A batch replayed after a crash reuses its original input, which may not include the stored ids.
        if self._backlog_only or batch.number < self._first_new_batch:
            # Force a sort-merge join: Spark underestimates one column of a wide table and might broadcast too many ids.
            stored_ids = self.history.read().select("id").distinct().hint("merge")
            with cached(new_ids.join(stored_ids, "id", "left_anti")) as missing_ids:
                super().pass_on(events, missing_ids, batch)
        else:
            super().pass_on(events, new_ids, batch)

    def take(self, events: DataFrame, batch: Batch) -> None:
        with cached(events):
            self.history.append(events, batch)


class Scoreboard(FirstSeenDeduplicator):
    """Maintains one row per catalog match with each team's goals and xG, and the clock of the highest-index event."""

    _TOTALS = """match_id long, team string, goals long, xg double,
                 furthest struct<index: int, id: string, period: int, minute: int>"""
    _BOARD = """match_id long, home_team string, away_team string, home_goals long, away_goals long, home_xg double,
                away_xg double, period int, minute int"""

    def __init__(self, catalog: Catalog, output: Folder, checkpoint: Folder):
        fields = [
            "match_id",
            "index",
            "period",
            "minute",
            "type",
            "team",
            "shot_xg",
            "shot_outcome",
        ]
        super().__init__(checkpoint, fields)
        self._catalog = catalog
        self._totals = GroupTotals(
            checkpoint / "totals",
            self._TOTALS,
            ["match_id", "team"],
            {"furthest": "max"},
        )
        self._board = UpsertTable(output, self._BOARD, ["match_id"])

    def take(self, events: DataFrame, batch: Batch) -> None:
        latest_event = expr(
            "max(if(index IS NOT NULL, struct(index, id, period, minute), NULL)) AS furthest"
        )
        team_totals = self._totals.add(
            events.groupBy("match_id", "team").agg(
                *event_aggregates("goals", "xg"), latest_event
            ),
            batch.version,
        )
        score_exprs = [
            f"sum(if(team = {side}_team, {metric}, 0)) AS {side}_{metric}"
            for metric in ("goals", "xg")
            for side in SIDES
        ]
        scoreboard = (
            team_totals.join(get_fixtures_for(team_totals, self._catalog), "match_id")
            .groupBy("match_id", "home_team", "away_team")
            .agg(*map(expr, score_exprs), F.max("furthest").alias("furthest"))
        )
        self._board.upsert(
            scoreboard.select("*", "furthest.period", "furthest.minute"), batch.version
        )

    def read(self) -> DataFrame:
        return self._board.read()
