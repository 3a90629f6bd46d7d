"""Forecasts of live matches for every five minutes of play."""

from pyspark.sql import DataFrame

from matchflow.functions.play import SIDES
from matchflow.models.forest import Model
from matchflow.models.match import FORECAST_SCHEMA, predict_results
from matchflow.models.store import ModelStore
from matchflow.operators.features import build_features_by_window
from matchflow.operators.windows import (
    WINDOW_KEY,
    compute_window_metrics,
    compute_window_totals,
)
from matchflow.storage.folders import Folder
from matchflow.storage.sinks import Batch, UpsertTable
from matchflow.storage.workspace import cached
from matchflow.streaming.fixtures import Catalog, PendingEventBuffer, get_fixtures_for
from matchflow.streaming.job import StreamJob
from matchflow.streaming.scoring import score_changes
from matchflow.streaming.totals import GroupTotals
from matchflow.streaming.window_tables import WINDOW_TOTALS_SCHEMA

_SIDE_METRIC_FIELDS = (
    *("possession_count double", "shots long", "xg double"),
    *("passes long", "completed_passes long", "pass_completion double"),
)


class InPlayPredictions(StreamJob):
    """Upserts a result forecast per match and five-minute window, using both teams' latest metrics as of that window.

    Each batch rescores the windows of its own matches, so a late event corrects all affected forecasts. If no usable
    model is available, the stream keeps running and backfills the missed matches as soon as there is one. Events that
    arrive before their fixture are buffered until it is known.
    """

    def __init__(
        self, catalog: Catalog, models: ModelStore, output: Folder, checkpoint: Folder
    ):
        super().__init__(checkpoint)
        self._catalog = catalog
        self._models = models
        self._waiting = PendingEventBuffer(catalog, checkpoint / "waiting")
        self._totals = GroupTotals(
            checkpoint / "totals", WINDOW_TOTALS_SCHEMA, WINDOW_KEY
        )
        metric_fields = ", ".join(
            f"{side}_{field}" for side in SIDES for field in _SIDE_METRIC_FIELDS
        )
        schema = (
            f"match_id long, window_start timestamp, {metric_fields}, {FORECAST_SCHEMA}"
        )
        self._forecasts = UpsertTable(output, schema, ["match_id", "window_start"])

    def prepare(self) -> None:
        score_changes(self._totals.table, self._forecasts, self._models, self._forecast)

    def plan(self, messages: DataFrame) -> DataFrame:
        return self.decode(
            messages,
            "match_id",
            "period",
            "timestamp",
            "team",
            "type",
            "shot_xg",
            "pass_outcome",
        )

    def write(self, df: DataFrame, batch: Batch) -> None:
        with cached(df):
            self._totals.add(
                compute_window_totals(*self._waiting.admit(df, batch)), batch.version
            )
        score_changes(self._totals.table, self._forecasts, self._models, self._forecast)

    def read(self) -> DataFrame:
        return self._forecasts.read()

    def _forecast(self, totals: DataFrame, model: Model) -> DataFrame:
        return predict_results(
            build_features_by_window(
                compute_window_metrics(totals), get_fixtures_for(totals, self._catalog)
            ),
            model,
        )
