"""Tests for match model training, scoring, feature importance and evaluation."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from matchflow.functions.play import SIDES
from matchflow.models import match
from matchflow.models.forest import train
from matchflow.models.match import FORECAST_COLUMNS, MATCH_MODEL_CONFIG, OUTCOMES
from matchflow.models.online import OnlineModel, aggregate_moments, with_forecast
from matchflow.models.scaling import Scaling, scaled_values
from matchflow.operators.features import MATCH_FEATURES
from matchflow.plans import match_models
from matchflow.plans.features import MATCH_WINDOW_FEATURES_SQL
from matchflow.sources.tables import Tables
from tests.compare import (
    assert_columns_match_sql,
    assert_same_rows,
    assert_valid_forecasts,
    to_records,
    run_sql,
    compute_accuracy,
)
from tests.samples import make_dataframe


@pytest.fixture(scope="module")
def examples(spark, league_dir):
    tables = Tables(spark, league_dir)
    return match.match_examples(tables.events, tables.catalog)


@pytest.fixture(scope="module")
def model(examples):
    return train(examples, MATCH_MODEL_CONFIG)


def forecasts(matches_df, model):
    return match.predict_results(matches_df, model).select(
        "match_id", *FORECAST_COLUMNS
    )


def test_scores_every_match_with_first_half_events(spark, any_dir):
    predictions = match_models.train_match_model(spark, any_dir).toArrow()
    assert_columns_match_sql(predictions, any_dir, match_models.MATCH_EXAMPLES_SQL)
    assert_valid_forecasts(to_records(predictions))


def test_model_beats_majority_class_baseline(spark, large_data_dir):
    predictions = to_records(
        match_models.train_match_model(spark, large_data_dir).filter(
            "label IS NOT NULL"
        )
    )
    assert compute_accuracy(predictions) > max(
        Counter(row["label"] for row in predictions).values()
    ) / len(predictions)


def test_features_are_resolved_by_name_and_default_to_zero(examples, model):
    reordered_df = examples.select(
        *reversed(examples.columns), lit("extra").alias("referee")
    )
    assert_same_rows(forecasts(reordered_df, model), forecasts(examples, model))

    zero_filled_df = examples.withColumns({"home_xg": lit(0), "away_shots": lit(0)})
    missing_features_df = examples.drop("home_xg").withColumn(
        "away_shots", lit(None).cast("long")
    )
    assert_same_rows(
        forecasts(missing_features_df, model), forecasts(zero_filled_df, model)
    )


def test_class_unseen_in_training_has_zero_probability(examples):
    predictions = to_records(
        forecasts(
            examples, train(examples.filter("label <> 'draw'"), MATCH_MODEL_CONFIG)
        )
    )
    assert_valid_forecasts(predictions)
    assert {row["p_draw"] for row in predictions} == {0.0}


def test_scaling_handles_new_values_of_zero_variance_feature(spark):
    train_df = make_dataframe(
        spark,
        "id int, a double, b double",
        [{"id": 1, "a": 1.0, "b": 0.1}, {"id": 2, "a": 5.0, "b": 0.1}],
    )
    test_df = make_dataframe(
        spark, "id int, a double, b double", [{"id": 3, "a": 7.0, "b": 2.1}]
    )
    scaled = scaled_values(
        test_df, "id", ["a", "b"], Scaling.fit(train_df, ["a", "b"])
    ).collect()
    assert {row.feature: row.scaled_value for row in scaled} == pytest.approx(
        {"a": 2.0, "b": 2.0}
    )


def test_in_play_forecasts_use_latest_windows(spark, any_dir):
    predictions = match_models.predict_match_from_windows(spark, any_dir).toArrow()
    assert_columns_match_sql(predictions, any_dir, match_models.IN_PLAY_MATCHES_SQL)

    tables = Tables(spark, any_dir)
    model = train(
        match.match_examples(tables.events, tables.catalog), MATCH_MODEL_CONFIG
    )
    expected_df = forecasts(
        spark.createDataFrame(run_sql(any_dir, MATCH_WINDOW_FEATURES_SQL)), model
    )
    assert_same_rows(predictions.select(expected_df.columns), expected_df)


def test_report_rounds_half_to_even_and_does_not_truncate_names(spark):
    forecast_df = spark.sql(
        """SELECT 1L AS match_id, 'Borough and District Athletic' AS home_team, 'Away' AS away_team,
                  0.46875D AS p_away_win, 0.0625D AS p_draw, 0.46875D AS p_home_win"""
    ).withColumn("prediction", match.most_likely_outcome())
    report = (
        match.prediction_report(forecast_df)
        .select("display_name", "is_predicted", "bar", "percentage")
        .collect()
    )
    assert report == [
        ("Away Win", True, "█" * 18 + "░" * 22, "46.9%"),
        ("Draw", False, "█" * 2 + "░" * 38, "6.2%"),
        ("Borough and District Athletic Win", False, "█" * 18 + "░" * 22, "46.9%"),
    ]


def test_report_shows_saved_model_probabilities(spark, awkward_dir):
    forecasts_by_match = {
        row["match_id"]: row
        for row in to_records(match_models.train_match_model(spark, awkward_dir))
    }
    report = to_records(match_models.prediction_report(spark, awkward_dir))
    assert Counter(row["match_id"] for row in report) == dict.fromkeys(
        forecasts_by_match, 3
    )
    for row in report:
        forecast = forecasts_by_match[row["match_id"]]
        probability = row["probability"]
        assert probability == pytest.approx(forecast[f"p_{row['outcome']}"])
        assert row["is_predicted"] == (row["outcome"] == forecast["prediction"])
        assert row["bar"] == ("█" * int(40 * probability)).ljust(40, "░")
        assert row["percentage"] == f"{100 * probability:.1f}%"


def test_feature_importance_identifies_predictive_features(spark, league_dir, examples):
    ranked = to_records(
        match_models.match_feature_importance(spark, league_dir).orderBy(
            "importance_rank"
        )
    )
    importance = {row["feature"]: row["importance"] for row in ranked}
    assert list(importance) == sorted(
        MATCH_FEATURES, key=lambda name: (-importance[name], name)
    )
    assert sum(importance.values()) == pytest.approx(1)
    assert (
        importance["home_xg"] > 0
        and importance["home_passes"] == importance["away_duels"] == 0
    )
    labelled_count = examples.filter("label IS NOT NULL").count()
    assert {(row["classes"], row["training_matches"]) for row in ranked} == {
        ("away_win,draw,home_win", labelled_count)
    }


@pytest.mark.parametrize(
    ("tables", "least_accuracy"), [("league_dir", 0.95), ("awkward_dir", 0)]
)
def test_confusion_matrix_accounts_for_all_labelled_matches(
    spark, request, tables, least_accuracy
):
    data_dir = request.getfixturevalue(tables)
    example_rows = to_records(run_sql(data_dir, match_models.MATCH_EXAMPLES_SQL))
    split_sizes = Counter(
        (row["label"], row["match_id"] % 5 == 0) for row in example_rows
    )
    matrix = to_records(match_models.match_model_accuracy(spark, data_dir))
    assert [row["label"] for row in matrix] == list(OUTCOMES)
    accuracy = sum(row[f"predicted_{row['label']}"] for row in matrix) / sum(
        row["test_matches"] for row in matrix
    )
    assert accuracy >= least_accuracy
    for row in matrix:
        assert (row["train_matches"], row["test_matches"]) == (
            split_sizes[row["label"], False],
            split_sizes[row["label"], True],
        )
        assert (
            sum(row[f"predicted_{outcome}"] for outcome in OUTCOMES)
            == row["test_matches"]
        )
        assert row["accuracy"] == pytest.approx(accuracy)


def test_confusion_matrix_has_one_row_per_outcome_for_empty_input(spark, empty_dir):
    matrix = match_models.match_model_accuracy(spark, empty_dir).collect()
    assert matrix == [(outcome, 0, 0, 0, 0, 0, None) for outcome in OUTCOMES]


def test_calibration_aggregates_holdout_forecasts(spark, any_dir):
    tables = Tables(spark, any_dir)
    labelled_df = match.match_examples(tables.events, tables.catalog).filter(
        "label IS NOT NULL"
    )
    model = train(labelled_df.filter("match_id % 5 <> 0"), MATCH_MODEL_CONFIG)
    bins = {}
    for row in to_records(
        match.predict_results(labelled_df.filter("match_id % 5 = 0"), model)
    ):
        for outcome in OUTCOMES:
            probability = row[f"p_{outcome}"]
            observed = row["label"] == outcome
            bin_samples = bins.setdefault((outcome, min(int(10 * probability), 9)), [])
            bin_samples.append((probability, observed, (probability - observed) ** 2))

    calibration = match_models.match_model_calibration(spark, any_dir).collect()
    assert {row[:2] for row in calibration} == set(bins)
    for row in calibration:
        assert row[2:] == pytest.approx(
            (len(bins[row[:2]]), *np.mean(bins[row[:2]], axis=0))
        )


def test_online_model_starts_at_even_odds_and_learns_incrementally(spark, examples):
    # In this test league, every first-half shot is a goal and the second half never changes the result.
    goal_exprs = (f"{side}_shots AS {side}_goals" for side in SIDES)
    event_count_exprs = (
        f"{side}_shots + {side}_passes AS {side}_event_count" for side in SIDES
    )
    matches_df = examples.selectExpr(
        "*", "home_shots - away_shots AS margin", *goal_exprs, *event_count_exprs
    )
    labelled_rows = to_records(
        matches_df.filter("label IS NOT NULL").orderBy("match_id")
    )
    random.Random(1).shuffle(labelled_rows)
    holdout_df, *batches = (
        make_dataframe(spark, matches_df.schema, labelled_rows[start::5])
        for start in range(5)
    )

    def score_holdout(model: OnlineModel) -> list[dict]:
        weights, spread, _ = model.parameters()
        return to_records(
            with_forecast(
                holdout_df.withColumns({"weights": lit(weights), "spread": lit(spread)})
            )
        )

    model = OnlineModel()
    assert all(
        row["p_home_win"] == pytest.approx(row["p_away_win"])
        for row in score_holdout(model)
    )
    for batch_df in batches:
        model = model.learn(batch_df.select(aggregate_moments()).first()[0])

    predictions = score_holdout(model)
    assert_valid_forecasts(predictions)
    assert model.matches_learned == len(labelled_rows) - len(predictions)
    assert compute_accuracy(predictions) >= 0.9
