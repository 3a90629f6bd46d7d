"""Possession, xG and passing metrics per team and five-minute window of play.

All three tables are derived from a single aggregation, :func:`compute_window_totals`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, when

from matchflow.functions.clock import window_end
from matchflow.functions.play import coalesce_zero, percentage, ratio, event_aggregates
from matchflow.operators.events import filter_timed_events
from matchflow.operators.running import with_row_number
from matchflow.storage.workspace import materialize

WINDOW_KEY = ("match_id", "team_name", "window_start")
WINDOW_TOTALS = (
    "event_count",
    "shots",
    "xg",
    "shots_with_xg",
    "passes",
    "completed_passes",
)


def compute_window_totals(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute additive totals per match, team and window, excluding events without a team or an event time."""
    return (
        filter_timed_events(events.filter("team IS NOT NULL"), catalog)
        .withColumnRenamed("team", "team_name")
        .groupBy(*WINDOW_KEY)
        .agg(*event_aggregates(*WINDOW_TOTALS))
    )


def compute_window_metrics(totals: DataFrame) -> DataFrame:
    """Compute possession, xG and passing metrics. Shot or pass metrics are null for windows without such events.

    Possession is a team's percentage of a window's events, so ``totals`` must hold all teams of the windows it covers.
    """
    total_events = F.sum("event_count").over(
        Window.partitionBy("match_id", "window_start")
    )
    has_shots = col("shots") > 0
    has_passes = col("passes") > 0
    return totals.select(
        *WINDOW_KEY,
        percentage("event_count", total_events).alias("possession_percentage"),
        when(has_shots, col("shots")).alias("shots_count"),
        when(has_shots, col("xg")).alias("total_xg"),
        ratio("xg", "shots_with_xg").alias("avg_xg"),
        when(has_passes, col("passes")).alias("total_passes"),
        when(has_passes, col("completed_passes")).alias("completed_passes"),
        percentage("completed_passes", "passes").alias("pass_completion_pct"),
    )


def possession_stats(totals: DataFrame) -> DataFrame:
    """Return each team's percentage of the events in each window."""
    return _table(totals, "possession_percentage")


def xg_stats(totals: DataFrame) -> DataFrame:
    """Return shot counts and xG for windows in which a team took at least one shot."""
    return _table(totals.filter("shots > 0"), "shots_count", "total_xg", "avg_xg")


def pass_stats(totals: DataFrame) -> DataFrame:
    """Return pass counts and completion percentage for windows in which a team attempted at least one pass."""
    return _table(
        totals.filter("passes > 0"),
        "total_passes",
        "completed_passes",
        "pass_completion_pct",
    )


def _table(totals: DataFrame, *metric_cols: str) -> DataFrame:
    return compute_window_metrics(totals).select(
        *WINDOW_KEY, window_end().alias("window_end"), *metric_cols
    )


def build_team_time_series(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each team's possession and pass completion per window, numbered chronologically across its matches."""
    metric_cols = ["possession_percentage", "pass_completion_pct"]
    window_metrics = materialize(
        compute_window_metrics(compute_window_totals(events, catalog)).select(
            *WINDOW_KEY, *metric_cols
        )
    )
    numbered = with_row_number(
        window_metrics, "point_no", ["team_name"], ["window_start", "match_id"]
    )
    return numbered.select(
        "team_name", "match_id", "window_start", "point_no", *metric_cols
    )


def get_latest_windows(window_metrics: DataFrame) -> DataFrame:
    """Return the latest possession, shot and pass metrics per match and team from :func:`compute_window_metrics`.

    The latest window with data is selected independently for each of the three. If there is none, its start is null
    and its metrics are 0.
    """

    def window_start_if_present(metric: str) -> Column:
        return when(col(metric).isNotNull(), col("window_start"))

    def latest_value(metric: str) -> Column:
        return coalesce_zero(max_by(metric, window_start_if_present(metric)))

    return window_metrics.groupBy("match_id", "team_name").agg(
        F.max("window_start").alias("possession_window"),
        latest_value("possession_percentage").alias("possession_percentage"),
        F.max(window_start_if_present("shots_count")).alias("xg_window"),
        latest_value("shots_count").alias("shots"),
        latest_value("total_xg").alias("xg"),
        F.max(window_start_if_present("total_passes")).alias("pass_window"),
        latest_value("total_passes").alias("passes"),
        latest_value("completed_passes").alias("completed_passes"),
        coalesce_zero(
            ratio(latest_value("completed_passes"), latest_value("total_passes"))
        ).alias("pass_completion"),
    )


def rank_teams_by_attack(xg_windows: DataFrame) -> DataFrame:
    """Rank teams by total xG and by total shots from :func:`xg_stats` output, breaking ties by team name."""
    team_totals = xg_windows.groupBy("team_name").agg(
        F.sum("total_xg").alias("total_xg"), F.sum("shots_count").alias("total_shots")
    )
    # Rank on xG rounded to six decimals so floating-point summation order does not affect the ranking.
    ranked_by_xg = with_row_number(
        team_totals, "xg_rank", [], [F.round("total_xg", 6).desc(), "team_name"]
    )
    return with_row_number(
        ranked_by_xg, "shots_rank", [], [desc("total_shots"), "team_name"]
    )
