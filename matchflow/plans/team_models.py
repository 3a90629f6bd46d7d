"""Jobs that train and evaluate the team models. The reference SQL covers their examples, but not their predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matchflow.models import team
from matchflow.models.backtest import backtest_live_model
from matchflow.models.forest import (
    balanced_weights,
    lookup_by_label,
    class_sizes,
    train,
)
from matchflow.models.store import ModelStore
from matchflow.operators.features import holdout_split
from matchflow.operators.team_stats import compute_match_team_totals
from matchflow.plans.features import TEAM_TRAINING_FEATURES_SQL
from matchflow.schema import HISTORY
from matchflow.sources.tables import Tables
from matchflow.storage.workspace import materialize, create_work_folder


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(create_work_folder(spark, "team-model"))


def train_team_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the live model, then score its examples with the saved model. A missing history returns no rows."""
    history = Tables(spark, data_dir).location("match_events").read_parquet(HISTORY)
    return team.train_live_model(history, _create_model_store(spark))


LIVE_EXAMPLES_SQL = """
    SELECT match_id, team, coalesce(avg(shot_xg), 0) AS avg_xg, count(*) AS event_count,
           (avg_xg > 0.1)::INTEGER AS label
    FROM match_events
    GROUP BY match_id, team
"""


def retrain_if_enough(
    spark: SparkSession, data_dir: str, min_events: int = team.MIN_EVENTS_TO_RETRAIN
) -> DataFrame:
    """Run scheduled retraining if there are enough events. Return one row with the status and training metrics."""
    event_count, predictions = team.retrain_if_enough(
        Tables(spark, data_dir).events, _create_model_store(spark), min_events
    )
    if predictions is None:
        metrics = spark.sql(
            "SELECT bigint(NULL) AS examples, bigint(NULL) AS positives, double(NULL) AS accuracy"
        )
    else:
        metrics = team.accuracy(predictions)
    return metrics.select(
        lit(event_count).cast("long").alias("event_count"),
        lit(predictions is not None).alias("retrained"),
        col("examples").alias("training_rows"),
        col("positives").alias("positive_rows"),
        col("accuracy").alias("training_accuracy"),
    )


def train_balanced_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the three-feature model with balanced class weights. Scores are reproducible across runs."""
    examples = team.balanced_examples(Tables(spark, data_dir).events)
    model = _create_model_store(spark).train(examples, team.BALANCED_MODEL)
    weighted_examples = examples.withColumn(
        "class_weight", lookup_by_label(balanced_weights(class_sizes(examples)))
    )
    return team.predict_wins(weighted_examples, model)


BALANCED_EXAMPLES_SQL = f"""
    SELECT * EXCLUDE (features),
           count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS class_weight
    FROM ({TEAM_TRAINING_FEATURES_SQL})
"""


def team_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the live model's accuracy on the training and holdout matches."""
    totals = compute_match_team_totals(
        Tables(spark, data_dir).events.filter("match_id IS NOT NULL")
    )
    examples = materialize(
        team.live_examples(totals).withColumn("split", holdout_split())
    )
    model = train(examples.filter("split = 'train'"), team.LIVE_MODEL)
    return team.accuracy(team.predict_wins(examples, model), "split")


def train_team_model_on_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a team model on actual match results, then score the training and holdout matches."""
    tables = Tables(spark, data_dir)
    examples = team.result_examples(tables.events, tables.catalog)
    return team.predict_wins(
        examples,
        _create_model_store(spark).train(
            examples.filter("split = 'train'"), team.RESULT_MODEL
        ),
    )


RESULT_EXAMPLES_SQL = f"""
    SELECT teams.* EXCLUDE (features, label),
           if(team = home_team, home_score > away_score, away_score > home_score)::INTEGER AS label,
           if(match_id % 5 = 0, 'test', 'train') AS split
    FROM ({TEAM_TRAINING_FEATURES_SQL}) AS teams JOIN match_catalog USING (match_id)
    WHERE team IN (home_team, away_team) AND home_score IS NOT NULL AND away_score IS NOT NULL
"""


def live_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the live model on holdout matches, comparing in-play predictions with actual results every 15 minutes."""
    tables = Tables(spark, data_dir)
    return backtest_live_model(tables.events, tables.catalog)


IN_PLAY_EXAMPLES_SQL = """
    SELECT match_id, team, stage::INTEGER AS minute, coalesce(avg(shot_xg), 0) AS avg_xg, count(*) AS event_count,
           if(team = home_team, home_score > away_score, away_score > home_score)::INTEGER AS label
    FROM (SELECT *, unnest([15, 30, 45, 60, 75, 90]) AS stage FROM match_events) AS events
    JOIN match_catalog USING (match_id)
    WHERE (events.minute < stage OR stage = 90) AND team IN (home_team, away_team) AND label IS NOT NULL
    GROUP BY ALL
"""
