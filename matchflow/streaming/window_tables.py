"""Windowed possession, xG and passing tables, maintained from the stream or from the event history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from matchflow.functions.clock import timestamp_literal
from matchflow.operators.skew import semi_join
from matchflow.operators.windows import (
    WINDOW_KEY,
    pass_stats,
    possession_stats,
    compute_window_totals,
    xg_stats,
)
from matchflow.session import run_concurrently
from matchflow.sources.history import EventHistory
from matchflow.storage.folders import Folder
from matchflow.storage.sinks import Batch, UpsertTable
from matchflow.storage.workspace import materialize
from matchflow.streaming.fixtures import Catalog, PendingMatches, filter_pending_events
from matchflow.streaming.ingest import Step
from matchflow.streaming.totals import GroupTotals

_KEY_SCHEMA = "match_id long, team_name string, window_start timestamp"
WINDOW_TOTALS_SCHEMA = f"""{_KEY_SCHEMA}, event_count long, shots long, xg double, shots_with_xg long, passes long,
                           completed_passes long"""
_DAY_MICROS = 86_400_000_000


class WindowTables:
    """``possession_stats``, ``xg_stats`` and ``pass_stats``, each keyed by match, team and five-minute window."""

    def __init__(self, folder: Folder):
        def make_table(name: str, metrics_schema: str) -> UpsertTable:
            return UpsertTable(
                folder / name,
                f"{_KEY_SCHEMA}, window_end timestamp, {metrics_schema}",
                WINDOW_KEY,
            )

        self.possession = make_table("possession_stats", "possession_percentage double")
        self.xg = make_table(
            "xg_stats", "shots_count long, total_xg double, avg_xg double"
        )
        self.passing = make_table(
            "pass_stats",
            "total_passes long, completed_passes long, pass_completion_pct double",
        )

    def upsert(self, totals: DataFrame, version: int | None = None) -> None:
        """Upsert the matches in ``totals``, which must hold the complete window totals for each of them."""
        run_concurrently(
            totals.sparkSession,
            lambda: self.possession.upsert(possession_stats(totals), version),
            lambda: self.xg.upsert(xg_stats(totals), version),
            lambda: self.passing.upsert(pass_stats(totals), version),
        )

    def build(self, history: DataFrame, catalog: DataFrame) -> None:
        """Compute the windows of all matches in ``history``, scanning it once for all three tables."""
        self.upsert(materialize(compute_window_totals(history, catalog)))

    def update(
        self, history: DataFrame, catalog: DataFrame, new_events: DataFrame
    ) -> None:
        """Recompute from ``history`` only the matches that have ``new_events``. This is idempotent."""
        self.build(semi_join(history, new_events, "match_id"), catalog)

    def backfill(self, history: DataFrame, catalog: DataFrame) -> None:
        """Build from the completed days of ``history``, then update with its latest UTC day, as a daily job would."""
        latest_micros = history.select(unix_micros(F.max("written_at"))).first()[0] or 0
        is_latest_day = col("written_at") >= timestamp_literal(
            latest_micros - latest_micros % _DAY_MICROS
        )
        self.build(history.filter(~is_latest_day), catalog)
        self.update(history, catalog, history.filter(is_latest_day))

    def read(self) -> DataFrame:
        """Join the three tables on the window key. xG or passing metrics are null without shots or passes."""
        tables = self.possession, self.xg, self.passing
        possession, xg, passing = (table.read().drop("window_end") for table in tables)
        return possession.join(xg, list(WINDOW_KEY), "left").join(
            passing, list(WINDOW_KEY), "left"
        )


class LiveWindows(Step):
    """Keeps :class:`WindowTables` up to date. There is no watermark: even a very late event updates its window.

    Events cannot be assigned to a window until the catalog has their match's kickoff time. Such a match stays pending,
    and the first batch after its fixture appears backfills its events from the history. No other batch reads the
    history.
    """

    def __init__(self, catalog: Catalog, folder: Folder):
        self.tables = WindowTables(folder)
        self._totals = GroupTotals(folder / "totals", WINDOW_TOTALS_SCHEMA, WINDOW_KEY)
        self._waitlist = PendingMatches(catalog, folder / "matches")
        self._history: EventHistory | None = None

    def prepare(self, history: EventHistory) -> None:
        self._history = history

    def process(self, events: DataFrame, batch: Batch) -> DataFrame:
        ready_matches = self._waitlist.update(events, batch).filter(
            "kickoff IS NOT NULL"
        )
        if not ready_matches.filter("has_waited").isEmpty():
            events = filter_pending_events(self._history.streamed.read(), ready_matches)
        updated_totals = self._totals.add(
            compute_window_totals(events, ready_matches), batch.version
        )
        self.tables.upsert(updated_totals, batch.version)
        return updated_totals
