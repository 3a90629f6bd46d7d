"""Team statistics per batch, per match and over the whole history.

Streaming metrics are computed in two steps: additive totals, which can be merged across batches, and the rates
derived from them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from matchflow.functions.play import (
    coalesce_zero,
    percentage,
    ratio,
    sum_partial_aggregates,
    event_aggregates,
)
from matchflow.operators.running import running_sum, with_running_aggregates
from matchflow.operators.skew import lookup_join
from matchflow.storage.workspace import materialize

XG_TOTALS = ("event_count", "xg_sum", "xg_values")
LIVE_TOTALS = (*XG_TOTALS, "passes", "events_without_pass_outcome")
PLAYER_TOTALS = (*XG_TOTALS, "shots", "pass_length_sum", "pass_length_values")


def mean_xg() -> Column:
    """Return the mean xG from the ``XG_TOTALS`` columns, or null if no event has an xG value."""
    return ratio("xg_sum", "xg_values")


def live_pass_rate() -> Column:
    """Return the live view's approximate pass completion rate.

    The numerator counts events of any type that have no pass outcome, so the rate can exceed 1.
    """
    return ratio("events_without_pass_outcome", "passes")


def compute_match_team_totals(events: DataFrame) -> DataFrame:
    return events.groupBy("match_id", "team").agg(*event_aggregates(*XG_TOTALS))


def compute_match_team_stats(events: DataFrame) -> DataFrame:
    """Compute the event count and mean xG per match and team."""
    return compute_match_team_totals(events).select(
        "match_id", "team", "event_count", mean_xg().alias("avg_xg")
    )


def compute_live_totals(events: DataFrame, batch_col: Column | str) -> DataFrame:
    return events.groupBy(batch_col, "team").agg(*event_aggregates(*LIVE_TOTALS))


def compute_live_stats(totals: DataFrame, batch_col: str) -> DataFrame:
    """Derive the live processor's metrics from :func:`compute_live_totals` output with one row per batch and team."""
    return totals.select(
        batch_col,
        "team",
        "event_count",
        mean_xg().alias("avg_xg"),
        live_pass_rate().alias("pass_completion_rate"),
    )


def pass_completion(events: DataFrame) -> DataFrame:
    """Compute the pass completion rate and the live view's approximate rate per match and team."""
    return (
        events.groupBy("match_id", "team")
        .agg(
            *event_aggregates(
                "passes", "completed_passes", "events_without_pass_outcome"
            )
        )
        .withColumns(
            {
                "completion_rate": ratio("completed_passes", "passes"),
                "live_rate": live_pass_rate(),
            }
        )
        .drop("events_without_pass_outcome")
    )


def compute_player_totals(events: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Pre-aggregate events for :func:`dashboard`. Grouping by player spreads a large team's rows over many tasks."""
    return events.groupBy(*group_cols, "team", "player").agg(
        *event_aggregates(*PLAYER_TOTALS)
    )


def dashboard(totals: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute dashboard metrics per team from :func:`compute_player_totals` output with the same ``group_cols``."""
    return totals.groupBy(*group_cols, "team").agg(
        F.sum("event_count").alias("touches"),
        count("player").alias("players_active"),
        ratio(F.sum("pass_length_sum"), F.sum("pass_length_values")).alias(
            "avg_pass_length"
        ),
        F.sum("shots").alias("shots"),
        ratio(F.sum("xg_sum"), F.sum("xg_values")).alias("xg_avg"),
        coalesce_zero(F.sum("xg_sum")).alias("xg_total"),
    )


def possession_share(events: DataFrame) -> DataFrame:
    """Compute each team's share of a match's events as acting team (``event_*``) and in possession (``holding_*``)."""
    unpivot_expr = "stack(2, team, count, 0L, possession_team, 0L, count) AS (team, event_count, holding_count)"
    match_window = Window.partitionBy("match_id")
    return (
        events.filter("match_id IS NOT NULL")
        .groupBy("match_id", "team", "possession_team")
        .count()
        .selectExpr("match_id", unpivot_expr)
        .filter("team IS NOT NULL")
        .groupBy("match_id", "team")
        .agg(*sum_partial_aggregates("event_count", "holding_count"))
        .select(
            "match_id",
            "team",
            "event_count",
            percentage("event_count", F.sum("event_count").over(match_window)).alias(
                "event_share"
            ),
            "holding_count",
            percentage(
                "holding_count", F.sum("holding_count").over(match_window)
            ).alias("holding_share"),
        )
    )


def cumulative_stats_by_batch(history: DataFrame) -> DataFrame:
    """Compute each team's running match totals after every batch containing that match, as seen by the live scorer."""
    batch_totals = materialize(
        history.filter("match_id IS NOT NULL")
        .groupBy("batch_id", "match_id", "team")
        .agg(*event_aggregates(*XG_TOTALS))
    )
    match_batches = batch_totals.select("batch_id", "match_id").distinct()
    first_batches = batch_totals.groupBy("match_id", "team").agg(
        F.min("batch_id").alias("first_batch")
    )
    # Report each team from its first batch onwards, including batches that contain only its opponent's events.
    team_batches = (
        lookup_join(match_batches, first_batches, "match_id")
        .filter("batch_id >= first_batch")
        .drop("first_batch")
    )
    increments = (
        team_batches.unionByName(batch_totals, allowMissingColumns=True)
        .groupBy("batch_id", "match_id", "team")
        .agg(*sum_partial_aggregates(*XG_TOTALS))
        .withColumn("new_events", col("event_count"))
    )
    totals = {name: running_sum(name) for name in XG_TOTALS}
    return with_running_aggregates(
        increments,
        ["match_id", "team"],
        ["batch_id"],
        totals,
        sized_by=batch_totals.select("match_id"),
    ).select(
        "batch_id",
        "match_id",
        "team",
        "new_events",
        "event_count",
        mean_xg().alias("avg_xg"),
    )


def compute_team_quantiles(
    events: DataFrame, metrics: tuple[str, ...] = ("shot_xg", "pass_length", "duration")
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of each metric per team, with a rank error of at most 0.2%."""
    summary_exprs = [
        expr(
            f"struct(count({name}) AS n, percentile_approx({name}, array(0.5, 0.9, 0.99), 500) AS q) AS {name}"
        )
        for name in metrics
    ]
    return (
        events.filter("team IS NOT NULL")
        .groupBy("team")
        .agg(*summary_exprs)
        .unpivot("team", list(metrics), "metric", "summary")
        .select("team", "metric", "summary.*")
        .filter("n > 0")
        .selectExpr(
            "team",
            "metric",
            "n AS value_count",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
        )
    )


def build_xg_features(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Build the live model's two features from :func:`compute_match_team_totals` output.

    A null mean xG is filled with 0; null keys stay null.
    """
    return totals.select(
        "match_id",
        "team",
        *extra_keys,
        coalesce_zero(mean_xg()).alias("avg_xg"),
        "event_count",
    )
