"""Test team model examples against reference SQL, and scores for validity, reproducibility and holdout accuracy."""

import pytest
from pyspark.sql.functions import expr
from matchflow.models.forest import train
from matchflow.operators.features import LIVE_FEATURES, TEAM_FEATURES
from matchflow.plans import team_models
from matchflow.sources.tables import Tables
from tests.compare import (
    assert_columns_match_sql,
    assert_same_rows,
    assert_valid_win_scores,
    to_records,
    run_sql,
    compute_accuracy,
)
from tests.samples import history, make_history_rows, write_tables


def test_live_model_learns_labeling_rule(spark, any_dir):
    scored = team_models.train_team_model(spark, any_dir).toArrow()
    assert_columns_match_sql(scored, any_dir, team_models.LIVE_EXAMPLES_SQL)
    assert_valid_win_scores(to_records(scored), LIVE_FEATURES)
    assert compute_accuracy(to_records(scored)) >= 0.9


def test_missing_history_logs_message_and_skips_training(spark, tmp_path, caplog):
    assert team_models.train_team_model(spark, str(tmp_path)).isEmpty()
    assert "no model was trained" in caplog.text


def test_accuracy_report_splits_train_and_test_by_match(spark, any_dir):
    examples = to_records(
        run_sql(
            any_dir,
            f"SELECT * FROM ({team_models.LIVE_EXAMPLES_SQL}) WHERE match_id IS NOT NULL",
        )
    )
    metrics = to_records(team_models.team_model_accuracy(spark, any_dir))
    assert {row["split"] for row in metrics} == {"train", "test"}
    for row in metrics:
        labels = [
            example["label"]
            for example in examples
            if (example["match_id"] % 5 == 0) == (row["split"] == "test")
        ]
        assert (row["examples"], row["positives"]) == (len(labels), sum(labels))
        assert row["accuracy"] == pytest.approx(row["correct"] / row["examples"])
        assert row["accuracy"] >= 0.9


def test_result_model_uses_labels_from_catalog(spark, awkward_dir):
    scored = team_models.train_team_model_on_results(spark, awkward_dir).toArrow()
    assert_columns_match_sql(scored, awkward_dir, team_models.RESULT_EXAMPLES_SQL)
    assert_valid_win_scores(to_records(scored), TEAM_FEATURES)


def test_result_model_beats_no_win_baseline_on_holdout(spark, league_dir):
    holdout_rows = to_records(
        team_models.train_team_model_on_results(spark, league_dir).filter(
            "split = 'test'"
        )
    )
    assert compute_accuracy(holdout_rows) > compute_accuracy(
        row | {"prediction": 0} for row in holdout_rows
    )


def test_holdout_labels_do_not_leak_into_result_model(spark, league_dir, tmp_path):
    league = Tables(spark, league_dir)
    league.events.write.parquet(str(tmp_path / "match_events.parquet"))
    sides = ("home", "away"), ("away", "home")
    swapped_scores = {
        f"{side}_score": expr(f"if(match_id % 5 = 0, {opponent}_score, {side}_score)")
        for side, opponent in sides
    }
    league.catalog.withColumns(swapped_scores).write.parquet(
        str(tmp_path / "match_catalog.parquet")
    )
    original_df, swapped_df = (
        team_models.train_team_model_on_results(spark, path)
        for path in (league_dir, str(tmp_path))
    )
    assert not original_df.exceptAll(swapped_df).isEmpty()
    assert_same_rows(swapped_df.drop("label"), original_df.drop("label"))


def test_model_trained_without_wins_predicts_no_wins_on_holdout(spark, tmp_path):
    events = make_history_rows(
        {"match_id": n, "team": "Home", "shot_xg": 0.01 if n % 5 else 0.5}
        for n in range(100)
    )
    metrics_df = team_models.team_model_accuracy(spark, write_tables(tmp_path, events))
    assert dict(metrics_df.select("split", "accuracy").collect()) == {
        "train": 1.0,
        "test": 0.0,
    }
