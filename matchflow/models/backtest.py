"""Backtest the live model's in-play predictions against actual match results.

The model is trained on full-match totals but scores partial matches, and its label is an xG heuristic rather than the
actual result. Accuracy on its own training examples reveals neither mismatch.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matchflow.functions.play import sum_partial_aggregates, event_aggregates
from matchflow.models.forest import train
from matchflow.models.team import (
    LIVE_MODEL,
    TEAM_KEY,
    accuracy,
    live_examples,
    predict_wins,
)
from matchflow.operators.features import holdout_split, with_win_label
from matchflow.operators.team_stats import XG_TOTALS, build_xg_features
from matchflow.storage.workspace import materialize

STAGE_MINUTES = 15
FULL_TIME = 90


def stage_totals(history: DataFrame) -> DataFrame:
    """Aggregate totals per match, team and 15-minute stage, identified by its end minute.

    The last stage also includes stoppage time, extra time and events with a null minute.
    """
    stage_end_sql = f"(greatest(minute, 0) div {STAGE_MINUTES} + 1) * {STAGE_MINUTES}"
    stage = expr(
        f"int(if(minute < {FULL_TIME}, {stage_end_sql}, {FULL_TIME})) AS stage"
    )
    return (
        history.filter("match_id IS NOT NULL")
        .groupBy(*TEAM_KEY, stage)
        .agg(*event_aggregates(*XG_TOTALS))
    )


def cumulative_features(totals: DataFrame) -> DataFrame:
    """Compute cumulative live model features at each stage's end ``minute``, from the team's first event onward."""
    cumulative_totals = (
        totals.selectExpr(
            "*", f"explode(sequence(stage, {FULL_TIME}, {STAGE_MINUTES})) AS minute"
        )
        .groupBy(*TEAM_KEY, "minute")
        .agg(*sum_partial_aggregates(*XG_TOTALS))
    )
    return build_xg_features(cumulative_totals, "minute")


def backtest_live_model(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the live model's accuracy per 15-minute stage against the actual results of holdout matches."""
    totals = materialize(stage_totals(history))
    train_totals = (
        totals.filter(holdout_split() == "train")
        .groupBy(*TEAM_KEY)
        .agg(*sum_partial_aggregates(*XG_TOTALS))
    )
    model = train(live_examples(train_totals), LIVE_MODEL)
    test_examples = with_win_label(
        cumulative_features(totals.filter(holdout_split() == "test")), catalog
    )
    return accuracy(predict_wins(test_examples, model), "minute")
