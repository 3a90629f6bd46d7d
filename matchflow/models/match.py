"""The match model: predicts a home win, draw or away win from both sides' first-half features."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    floor,
    greatest,
    inline,
    lit,
    repeat,
    struct,
    when,
)

from matchflow.models.forest import Model, TrainingConfig
from matchflow.operators.calibration import calibration
from matchflow.operators.features import (
    MATCH_FEATURES,
    first_half_features,
    compute_first_half_totals,
    with_result_label,
)
from matchflow.storage.workspace import materialize

OUTCOMES = ("away_win", "draw", "home_win")
PROBABILITY_COLUMNS = {outcome: f"p_{outcome}" for outcome in OUTCOMES}
FORECAST_COLUMNS = ("prediction", *PROBABILITY_COLUMNS.values())
FORECAST_SCHEMA = (
    "prediction string, p_away_win double, p_draw double, p_home_win double"
)

# Match results are noisy, so use more trees and larger leaves than the team models to limit overfitting.
MATCH_MODEL_CONFIG = TrainingConfig(
    MATCH_FEATURES, ["match_id"], trees=40, min_leaf_rows=3, standardised=True
)

# The width of a probability bar, and the characters it is drawn with.
_BAR_WIDTH = 40
_FULL_CELL, _EMPTY_CELL = "█", "░"


def match_examples(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Materialize first-half features for each match that has them, with the result as ``label`` where known."""
    return materialize(
        with_result_label(
            first_half_features(compute_first_half_totals(history), catalog), catalog
        )
    )


def most_likely_outcome() -> Column:
    """Return the outcome with the highest value in ``PROBABILITY_COLUMNS``, breaking ties alphabetically."""
    max_probability = greatest(*PROBABILITY_COLUMNS.values())
    return coalesce(
        *(
            when(col(name) == max_probability, outcome)
            for outcome, name in PROBABILITY_COLUMNS.items()
        )
    )


def predict_results(matches: DataFrame, model: Model | None) -> DataFrame:
    """Add ``FORECAST_COLUMNS`` to match feature rows. The columns are null if ``model`` is None."""
    if model is None:
        scored = matches.withColumns(
            dict.fromkeys(PROBABILITY_COLUMNS.values(), lit(None).cast("double"))
        )
    else:
        scored = model.with_probabilities(matches, PROBABILITY_COLUMNS)
    return scored.withColumn("prediction", most_likely_outcome())


def prediction_report(forecasts: DataFrame) -> DataFrame:
    """Unpivot forecasts to three display rows per match, with each outcome's name, probability, bar and percentage."""
    unpivot_sql = """stack(3, 'away_win', away_team || ' Win', p_away_win, 'draw', 'Draw', p_draw,
                           'home_win', home_team || ' Win', p_home_win) AS (outcome, display_name, probability)"""
    filled_width = floor(col("probability") * _BAR_WIDTH).cast("int")
    return forecasts.selectExpr("match_id", "prediction", unpivot_sql).select(
        "match_id",
        "outcome",
        "display_name",
        "probability",
        expr("outcome = prediction AS is_predicted"),
        concat(
            repeat(lit(_FULL_CELL), filled_width),
            repeat(lit(_EMPTY_CELL), _BAR_WIDTH - filled_width),
        ).alias("bar"),
        # format_number rounds half to even; format_string would round half up.
        expr("format_number(100 * probability, 1) || '%' AS percentage"),
    )


def feature_importance(spark: SparkSession, model: Model) -> DataFrame:
    """Rank features by impurity-based importance, including the model's metadata in each row."""
    ranked = sorted(
        zip(model.features, model.forest.featureImportances.toArray()),
        key=lambda f: (-f[1], f[0]),
    )
    structs = (
        struct(lit(name), lit(float(importance)), lit(rank))
        for rank, (name, importance) in enumerate(ranked, 1)
    )
    return spark.range(1, numPartitions=1).select(
        inline(array(*structs)).alias("feature", "importance", "importance_rank"),
        lit(model.model_type).alias("model_type"),
        lit(",".join(map(str, model.classes))).alias("classes"),
        lit(model.training_rows).cast("long").alias("training_matches"),
    )


def confusion_table(scored: DataFrame) -> DataFrame:
    """Build the test set confusion matrix, with train and test counts per label and the overall test accuracy.

    ``scored`` must have ``label``, ``split`` and ``prediction``. All three outcomes get a row, even with no matches.
    """

    def count_for_label(label: str) -> Column:
        def build_test_count_sql(condition: str) -> str:
            return f"count_if(label = '{label}' AND split = 'test' AND {condition})"

        return struct(
            lit(label).alias("label"),
            expr(f"count_if(label = '{label}' AND split = 'train') AS train_matches"),
            expr(build_test_count_sql("true")).alias("test_matches"),
            *(
                expr(build_test_count_sql(f"prediction = '{outcome}'")).alias(
                    f"predicted_{outcome}"
                )
                for outcome in OUTCOMES
            ),
        )

    return scored.agg(
        array(*map(count_for_label, OUTCOMES)).alias("counts"),
        expr("avg(if(split = 'test', int(prediction = label), NULL)) AS accuracy"),
    ).select(inline("counts"), "accuracy")


def forecast_calibration(scored: DataFrame) -> DataFrame:
    """Compute calibration metrics per outcome and probability bin from labelled, scored matches."""
    stack_args = ", ".join(
        f"'{outcome}', {column}" for outcome, column in PROBABILITY_COLUMNS.items()
    )
    forecasts = scored.selectExpr(
        "label", f"stack({len(OUTCOMES)}, {stack_args}) AS (outcome, probability)"
    )
    return calibration(
        forecasts.withColumn("happened", col("outcome") == col("label")), "outcome"
    )
