"""Forecasts of live matches, made as soon as their first half is over."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from matchflow.functions.play import event_aggregates
from matchflow.models.match import FORECAST_SCHEMA, predict_results
from matchflow.models.store import ModelStore
from matchflow.operators.features import HALF_TOTALS, first_half_features
from matchflow.storage.folders import Folder
from matchflow.storage.sinks import Batch, UpsertTable
from matchflow.streaming.fixtures import Catalog, get_fixtures_for
from matchflow.streaming.job import StreamJob
from matchflow.streaming.totals import GroupTotals


class HalftimePredictions(StreamJob):
    """Upserts one forecast per match using the saved match model.

    A first half is over once any event of a later period has arrived. A late first-half event updates the forecast.
    """

    _TOTALS = """match_id long, team string, first_half boolean, event_count long, shots long, xg double, passes long,
                 completed_passes long, duels long, tackles long"""
    _SCHEMA = f"match_id long, home_shots long, away_shots long, home_xg double, away_xg double, {FORECAST_SCHEMA}"

    def __init__(
        self, catalog: Catalog, models: ModelStore, output: Folder, checkpoint: Folder
    ):
        super().__init__(checkpoint)
        self._catalog = catalog
        self._models = models
        self._totals = GroupTotals(
            checkpoint / "totals", self._TOTALS, ["match_id", "team", "first_half"]
        )
        self._forecasts = UpsertTable(output, self._SCHEMA, ["match_id"])

    def prepare(self) -> None:
        """Fail fast if no model can be loaded."""
        self._models.load()

    def plan(self, messages: DataFrame) -> DataFrame:
        events = self.decode(
            messages,
            "match_id",
            "team",
            "period",
            "type",
            "shot_xg",
            "pass_outcome",
            "duel_type",
        )
        return events.filter("period >= 1").withColumn("first_half", col("period") == 1)

    def write(self, df: DataFrame, batch: Batch) -> None:
        totals = self._totals.add(
            df.groupBy(*self._totals.table.keys).agg(*event_aggregates(*HALF_TOTALS)),
            batch.version,
        )
        finished_halves = totals.filter("first_half").join(
            totals.filter("NOT first_half"), "match_id", "left_semi"
        )
        features = first_half_features(
            finished_halves, get_fixtures_for(totals, self._catalog)
        )
        self._forecasts.upsert(
            predict_results(features, self._models.load()), batch.version
        )

    def read(self) -> DataFrame:
        return self._forecasts.read()
