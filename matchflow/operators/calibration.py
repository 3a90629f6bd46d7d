"""Probability calibration metrics: outcomes predicted at 30% should occur 30% of the time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, least, lit

from matchflow.functions.play import SHOT
from matchflow.operators.copies import deduplicate_keep_latest


def calibration(forecasts: DataFrame, *group_keys: str, bands: int = 10) -> DataFrame:
    """Compute the mean ``probability``, observed rate of ``happened`` and Brier score per group and probability bin.

    Uses ``bands`` equal-width, zero-indexed bins, with 1 in the last bin. Probabilities outside [0, 1] are dropped.
    """
    bin_index = (
        least(floor(col("probability") * bands), lit(bands - 1))
        .cast("int")
        .alias("band")
    )
    return (
        forecasts.filter("probability BETWEEN 0 AND 1")
        .groupBy(*group_keys, bin_index)
        .agg(
            expr("count(*) AS forecasts"),
            expr("avg(probability) AS expected_rate"),
            expr("avg(int(happened)) AS observed_rate"),
            expr("avg(pow(probability - int(happened), 2)) AS brier_score"),
        )
    )


def xg_calibration(history: DataFrame) -> DataFrame:
    """Compute calibration metrics for the feed's xG against actual goals, using the latest record of each shot."""
    shots = deduplicate_keep_latest(history, ["shot_xg", "shot_outcome"], where=SHOT)
    return calibration(
        shots.selectExpr(
            "shot_xg AS probability", "shot_outcome <=> 'Goal' AS happened"
        )
    )
