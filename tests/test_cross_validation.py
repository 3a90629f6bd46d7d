"""Check that models trained on actual results beat a constant baseline in five-fold cross-validation."""

import pytest
from pyspark.sql.functions import col

from matchflow.plans import match_models, team_models
from matchflow.sources.tables import Tables
from tests.compare import to_records, compute_accuracy


@pytest.fixture(scope="module")
def folds(spark, large_data_dir, tmp_path_factory) -> list[str]:
    """Write five copies of the tables. Jobs hold out every fifth id, so shifting ids gives each fold its own test set."""
    tables = Tables(spark, large_data_dir)
    fold_dirs = [str(tmp_path_factory.mktemp("fold")) for _ in range(5)]
    for shift, fold_dir in enumerate(fold_dirs):
        for name, df in {
            "match_events": tables.events,
            "match_catalog": tables.catalog,
        }.items():
            df.withColumn("match_id", col("match_id") + shift).write.parquet(
                f"{fold_dir}/{name}.parquet"
            )
    return fold_dirs


def test_match_model_beats_majority_class_baseline(spark, folds):
    confusion_matrices = [
        to_records(match_models.match_model_accuracy(spark, fold)) for fold in folds
    ]
    model_correct = sum(
        row[f"predicted_{row['label']}"] for rows in confusion_matrices for row in rows
    )
    baseline_correct = sum(
        max(rows, key=lambda row: row["train_matches"])["test_matches"]
        for rows in confusion_matrices
    )
    labeled_count = sum(
        row["train_matches"] + row["test_matches"] for row in confusion_matrices[0]
    )
    assert (
        sum(row["test_matches"] for rows in confusion_matrices for row in rows)
        == labeled_count
    )
    assert model_correct > baseline_correct


def test_team_model_beats_no_win_baseline(spark, folds):
    prediction_dfs = (
        team_models.train_team_model_on_results(spark, fold).filter("split = 'test'")
        for fold in folds
    )
    held_out = [row for df in prediction_dfs for row in to_records(df)]
    assert len(held_out) >= 1000
    assert compute_accuracy(held_out) > compute_accuracy(
        row | {"prediction": 0} for row in held_out
    )
