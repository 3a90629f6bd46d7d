"""Jobs that train, apply and explain the match model. SQL can reproduce the input rows, but not the predictions."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.models import match
from matchflow.models.forest import train
from matchflow.models.match import FORECAST_COLUMNS, MATCH_MODEL_CONFIG
from matchflow.models.store import ModelStore
from matchflow.operators.features import holdout_split, build_latest_window_features
from matchflow.plans.features import FIRST_HALF_FEATURES_SQL
from matchflow.plans.windows import LATEST_TEAM_WINDOWS_SQL, latest_team_windows
from matchflow.sources.tables import Tables
from matchflow.storage.workspace import create_work_folder


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return match.match_examples(tables.events, tables.catalog)


def _train_and_store_model(examples_df: DataFrame) -> ModelStore:
    store = ModelStore(create_work_folder(examples_df.sparkSession, "match-model"))
    store.train(examples_df, MATCH_MODEL_CONFIG)
    return store


def train_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the match model, then reload it to score both labelled and unlabelled matches."""
    examples_df = _load_examples(spark, data_dir)
    store = _train_and_store_model(examples_df)
    model = store.load() if store.current_version() else None
    return match.predict_results(examples_df, model).select(
        "match_id", "label", *FORECAST_COLUMNS
    )


MATCH_EXAMPLES_SQL = f"""
    SELECT match_id,
           CASE sign(home_score - away_score) WHEN 1 THEN 'home_win' WHEN 0 THEN 'draw' WHEN -1 THEN 'away_win' END
               AS label
    FROM match_catalog SEMI JOIN ({FIRST_HALF_FEATURES_SQL}) USING (match_id)
"""


def predict_match_from_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate in-play match predictions by applying the saved model to each team's latest five-minute windows."""
    model = _train_and_store_model(_load_examples(spark, data_dir)).load()
    features_df = build_latest_window_features(
        latest_team_windows(spark, data_dir), Tables(spark, data_dir).catalog
    )
    return match.predict_results(features_df, model).select(
        "match_id",
        "home_team",
        "away_team",
        "home_window_start",
        "away_window_start",
        *FORECAST_COLUMNS,
    )


IN_PLAY_MATCHES_SQL = f"""
    WITH latest AS ({LATEST_TEAM_WINDOWS_SQL})
    SELECT match_id, home_team, away_team,
           home.possession_window AS home_window_start, away.possession_window AS away_window_start
    FROM match_catalog JOIN latest AS home USING (match_id) JOIN latest AS away USING (match_id)
    WHERE home.team_name = home_team AND away.team_name = away_team
"""


def prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each match's outcome probabilities for display, with names, bars and percentages."""
    examples_df = _load_examples(spark, data_dir)
    return match.prediction_report(
        match.predict_results(examples_df, train(examples_df, MATCH_MODEL_CONFIG))
    )


def match_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved match model's metadata and feature importances."""
    return match.feature_importance(
        spark, _train_and_store_model(_load_examples(spark, data_dir)).load()
    )


def _score_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled matches with a model fitted on the ``train`` split only."""
    examples_df = (
        _load_examples(spark, data_dir)
        .filter("label IS NOT NULL")
        .withColumn("split", holdout_split())
    )
    return match.predict_results(
        examples_df, train(examples_df.filter("split = 'train'"), MATCH_MODEL_CONFIG)
    )


def match_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the match model's confusion matrix on the holdout set."""
    return match.confusion_table(_score_with_holdout(spark, data_dir))


def match_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration of the match model's predicted probabilities on the holdout set."""
    return match.forecast_calibration(
        _score_with_holdout(spark, data_dir).filter("split = 'test'")
    )
