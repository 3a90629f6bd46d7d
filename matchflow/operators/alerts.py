"""Alerts for unusual play within a group of events, such as a match period or an interval of the live feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from matchflow.functions.ordering import nulls_last
from matchflow.functions.play import ratio, event_aggregates

# Alert thresholds: shots as a fraction of all events, and the xG above which a shot is a big chance.
MAX_SHOT_RATE = 0.15
BIG_CHANCE_XG = 0.8


def max_xg_event(
    tie_breakers: Sequence[str], detail_columns: Sequence[str], threshold: float
) -> Column:
    """Build an aggregate that returns the event with the highest xG, or null if none exceeds ``threshold``.

    The result is a struct of ``shot_xg``, ``tie_breakers`` (compared ascending, nulls last) and ``detail_columns``.
    """
    candidate = struct(
        expr("-shot_xg AS rank"), *nulls_last(*tie_breakers), *detail_columns, "shot_xg"
    )
    return F.min(when(col("shot_xg") > threshold, candidate))


def shot_rate_alerts(
    events: DataFrame, group_keys: Sequence[str], threshold: float = MAX_SHOT_RATE
) -> DataFrame:
    """Return the groups whose ratio of shots to events exceeds ``threshold``."""
    return (
        events.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*event_aggregates("event_count", "shots"))
        .withColumn("shot_rate", ratio("shots", "event_count"))
        .filter(col("shot_rate") > threshold)
    )


def big_chance_alerts(
    events: DataFrame, group_keys: Sequence[str], threshold: float = BIG_CHANCE_XG
) -> DataFrame:
    """Return each group's highest-xG shot above ``threshold``, breaking ties by earliest event."""
    return (
        events.filter(col("shot_xg") > threshold)
        .dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            max_xg_event(["index", "arrival_no"], ["team", "player"], threshold).alias(
                "best"
            )
        )
        .select(*group_keys, "best.index", "best.team", "best.player", "best.shot_xg")
    )
