"""Streaming half-time forecasts from a model that is trained online as matches end.

Time advances in fixed steps of ``sent_at``. A match's half-time and end, and thus the results available to its
forecast, are derived only from messages in completed steps. The forecasts are therefore the same whether messages
arrive one by one or as a single backlog. A message that arrives after its step has closed goes into the current step.
"""

from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, isnull, lead, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchflow.functions.clock import to_micros
from matchflow.functions.play import SIDES, match_result, side, event_aggregates
from matchflow.models.match import FORECAST_COLUMNS, FORECAST_SCHEMA
from matchflow.models.online import (
    PARAMETERS_SCHEMA,
    OnlineModel,
    aggregate_moments,
    with_forecast,
)
from matchflow.operators.skew import lookup_join
from matchflow.session import run_concurrently
from matchflow.storage.folders import Folder
from matchflow.storage.sinks import Batch, UpsertTable
from matchflow.storage.workspace import materialize
from matchflow.streaming.fixtures import Catalog, get_fixtures_for
from matchflow.streaming.job import AFTER_ALL_TIME, BEFORE_ALL_TIME, FinalizingJob
from matchflow.streaming.totals import GroupTotals

STEP_INTERVAL = timedelta(seconds=30)
# The feed has no end-of-match event. A match ends once it reaches this minute and is then inactive for the timeout.
MATCH_END_MINUTE = 85
MATCH_END_TIMEOUT = timedelta(minutes=5)
# A match that stops earlier ends after an inactivity timeout much longer than the half-time break.
ABANDONED_MATCH_TIMEOUT = timedelta(minutes=30)


class OnlineLearning(FinalizingJob):
    """Forecasts each match once, at half-time, and trains on it once, after the match or the input ends.

    The label comes from the catalogue's score. Live matches seldom have one yet, so it falls back to streamed goals.
    Each forecast uses only matches that ended before it, so the stored forecasts can be evaluated without data leakage.
    """

    # Each goal has its own row, keyed by id, so that redelivered goals are deduplicated.
    _COURSE = """match_id long, step long, team string, first_half boolean, goal_id string, event_count long,
                 shots long, xg double, minute int"""

    def __init__(self, catalog: Catalog, output: Folder, checkpoint: Folder):
        super().__init__(checkpoint)
        self._catalog = catalog
        keys = ["match_id", "step", "team", "first_half", "goal_id"]
        self._course = GroupTotals(
            checkpoint / "course", self._COURSE, keys, {"minute": "max"}
        )
        forecast_schema = f"match_id long, matches_learned long, {FORECAST_SCHEMA}"
        self._forecasts = UpsertTable(
            output / "forecasts", forecast_schema, ["match_id"]
        )
        self._results = UpsertTable(
            output / "results", "match_id long, label string", ["match_id"]
        )

    def model(self) -> OnlineModel:
        """Return the model as of the latest batch."""
        return OnlineModel(
            **self.carryover.note(self.carryover.last_number()).get("model", {})
        )

    def plan(self, messages: DataFrame) -> DataFrame:
        fields = (
            "id",
            "match_id",
            "team",
            "period",
            "minute",
            "type",
            "shot_xg",
            "shot_outcome",
        )
        derived_columns = (
            "period = 1 AS first_half",
            "if(shot_outcome = 'Goal', id, NULL) AS goal_id",
        )
        return (
            self.decode(messages, *fields)
            .where("period >= 1")
            .selectExpr("*", *derived_columns)
        )

    def advance(self, df: DataFrame, batch: Batch, at_end: bool) -> None:
        prev_state = {"now": BEFORE_ALL_TIME, "model": {}} | self.carryover.note(
            batch.number - 1
        )
        step = greatest(
            expr(f"unix_micros(sent_at) div {to_micros(STEP_INTERVAL)}"),
            lit(prev_state["now"]),
        )
        by_step = df.withColumn("step", step).groupBy(*self._course.table.keys)
        increments = by_step.agg(
            *event_aggregates("event_count", "shots", "xg"),
            F.max("minute").alias("minute"),
        )
        totals = self._course.add(increments, batch.version)
        current_step = (
            AFTER_ALL_TIME
            if at_end
            else totals.select(greatest(F.max("step"), lit(prev_state["now"]))).first()[
                0
            ]
        )

        def in_newly_closed_step(column: str) -> Column:
            return (col(column) >= prev_state["now"]) & (col(column) < current_step)

        active = totals.select("match_id").union(
            self.carryover.rows(batch.number - 1, "match_id long")
        )
        matches = materialize(
            _compute_match_milestones(
                self._course.of(active), get_fixtures_for(active, self._catalog)
            )
        )
        at_halftime = matches.where(in_newly_closed_step("halftime"))
        ended = matches.where(in_newly_closed_step("ended"))
        model, parameters = _train_incrementally(
            OnlineModel(**prev_state["model"]), ended, at_halftime
        )
        run_concurrently(
            df.sparkSession,
            lambda: self._forecasts.upsert(
                with_forecast(lookup_join(at_halftime, parameters, "halftime")),
                batch.version,
            ),
            lambda: self._results.upsert(ended, batch.version),
        )
        pending = matches.where(col("ended") >= current_step).select("match_id")
        self.carryover.leave(
            batch.number,
            {"now": current_step, "model": {"moments": model.moments}},
            pending,
        )

    def read(self) -> DataFrame:
        """Return each forecast with the actual result, if known, and the number of matches its model was trained on."""
        forecasts = self._forecasts.read().join(
            self._results.read(), "match_id", "left"
        )
        return forecasts.select(
            "match_id", "label", "matches_learned", *FORECAST_COLUMNS
        )


def _compute_match_milestones(step_totals: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return the ``halftime`` and ``ended`` steps, half-time totals and final result of each match past half-time.

    For a match still in progress, ``ended`` is the step in which it will time out if no more events arrive.
    """
    match_window = Window.partitionBy("match_id")
    ordered_window = match_window.orderBy("step")

    def first_step(condition: Column) -> Column:
        return coalesce(
            F.min(when(condition, col("step"))).over(match_window), lit(AFTER_ALL_TIME)
        )

    first_half = col("first_half")
    halftime = greatest(
        first_step(~first_half),
        *(first_step(first_half & (side() == name)) for name in SIDES),
    )
    is_near_end = F.max("minute").over(ordered_window) >= MATCH_END_MINUTE
    deadline = col("step") + when(
        is_near_end, MATCH_END_TIMEOUT // STEP_INTERVAL
    ).otherwise(ABANDONED_MATCH_TIMEOUT // STEP_INTERVAL)
    is_timed_out = expr("step >= halftime AND next_step > deadline")

    agg_exprs = []
    for name in SIDES:
        at_halftime = f"team = {name}_team AND first_half AND step <= halftime"
        agg_exprs += [
            f"sum(if({at_halftime}, {metric}, 0)) AS {name}_{metric}"
            for metric in ("xg", "shots", "event_count")
        ]
        agg_exprs += [
            f"size(collect_set(if({at_halftime}, goal_id, NULL))) AS {name}_goals"
        ]
        goal_count = f"size(collect_set(if(team = {name}_team AND step <= ended, goal_id, NULL)))"
        agg_exprs += [
            f"if(home_score IS NULL OR away_score IS NULL, {goal_count}, {name}_score) AS {name}_final"
        ]
    return (
        step_totals.join(fixtures, "match_id")
        .withColumns({"halftime": halftime, "deadline": deadline})
        .withColumn(
            "next_step", lead("step", default=AFTER_ALL_TIME).over(ordered_window)
        )
        .withColumn(
            "ended", F.min(when(is_timed_out, col("deadline"))).over(match_window)
        )
        .where("ended IS NOT NULL")
        .groupBy("match_id", "halftime", "ended", "home_score", "away_score")
        .agg(*map(expr, agg_exprs))
        .withColumn("margin", expr("bigint(home_final) - away_final"))
        .withColumn("label", match_result("home_final", "away_final"))
    )


def _train_incrementally(
    model: OnlineModel, ended: DataFrame, at_halftime: DataFrame
) -> tuple[OnlineModel, DataFrame]:
    """Train on the ``ended`` matches and return the updated model and its parameters as of each half-time step.

    Spark aggregates each step's matches into one row, so the driver loop scales with the time span, not data volume.
    """
    training_steps = ended.groupBy(col("ended").alias("step")).agg(
        aggregate_moments().alias("moments")
    )
    forecast_steps = at_halftime.select(col("halftime").alias("step")).distinct()
    steps = training_steps.unionByName(
        forecast_steps, allowMissingColumns=True
    ).orderBy("step", isnull("moments"))
    parameters = []
    for step, moments in steps.collect():
        if moments is None:
            parameters.append((step, *model.parameters()))
        else:
            model = model.learn(moments)
    schema = StructType.fromDDL(f"halftime long, {PARAMETERS_SCHEMA}")
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in parameters], to_arrow_schema(schema)
    )
    return model, ended.sparkSession.createDataFrame(table)
