"""Team statistics and alerts over the raw event history, including duplicates."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import alerts, team_stats
from matchflow.plans.common_sql import (
    COMPLETED_PASSES,
    DASHBOARD_METRICS,
    LIVE_METRICS,
    PASSES,
    SHOTS,
)
from matchflow.sources.tables import Tables

_MATCH_PERIOD = ["match_id", "period"]


def match_team_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and mean xG per match and team."""
    return team_stats.compute_match_team_stats(Tables(spark, data_dir).events)


MATCH_TEAM_STATS_SQL = """
    SELECT match_id, team, count(*) AS event_count, avg(shot_xg) AS avg_xg FROM match_events GROUP BY ALL
"""


def team_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the live processor's team statistics for each stored batch."""
    return team_stats.compute_live_stats(
        team_stats.compute_live_totals(Tables(spark, data_dir).events, "batch_id"),
        "batch_id",
    )


TEAM_BATCH_STATS_SQL = (
    f"SELECT batch_id, team, {LIVE_METRICS} FROM match_events GROUP BY ALL"
)


def pass_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the actual pass completion rate per match and team, alongside the live processor's less accurate rate."""
    return team_stats.pass_completion(Tables(spark, data_dir).events)


PASS_COMPLETION_SQL = f"""
    SELECT match_id, team, {PASSES} AS passes, {COMPLETED_PASSES} AS completed_passes,
           completed_passes / nullif(passes, 0) AS completion_rate,
           count(*) FILTER (pass_outcome IS NULL) / nullif(passes, 0) AS live_rate
    FROM match_events
    GROUP BY match_id, team
"""


def team_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's dashboard metrics over the full history."""
    return team_stats.dashboard(
        team_stats.compute_player_totals(Tables(spark, data_dir).events)
    )


TEAM_DASHBOARD_SQL = f"SELECT team, {DASHBOARD_METRICS} FROM match_events GROUP BY team"


def possession_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's share of a match's events, both as the acting team and as the team in possession."""
    return team_stats.possession_share(Tables(spark, data_dir).events)


POSSESSION_SHARE_SQL = """
    WITH acting AS (SELECT match_id, team, count(*) AS n FROM match_events GROUP BY 1, 2),
    holding AS (SELECT match_id, possession_team AS team, count(*) AS n FROM match_events GROUP BY 1, 2)
    SELECT match_id, team,
           coalesce(acting.n, 0) AS event_count,
           100 * event_count / sum(acting.n) OVER (PARTITION BY match_id) AS event_share,
           coalesce(holding.n, 0) AS holding_count,
           100 * holding_count / sum(holding.n) OVER (PARTITION BY match_id) AS holding_share
    FROM acting FULL JOIN holding USING (match_id, team)
    WHERE match_id IS NOT NULL AND team IS NOT NULL
"""


def cumulative_stats_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative match statistics as of each stored batch, for backtesting live predictions."""
    return team_stats.cumulative_stats_by_batch(Tables(spark, data_dir).events)


CUMULATIVE_STATS_BY_BATCH_SQL = """
    SELECT batch.batch_id, match_id, team, count(*) FILTER (events.batch_id = batch.batch_id) AS new_events,
           count(*) AS event_count, avg(shot_xg) AS avg_xg
    FROM (SELECT DISTINCT batch_id, match_id FROM match_events) AS batch JOIN match_events AS events USING (match_id)
    WHERE events.batch_id <= batch.batch_id
    GROUP BY batch.batch_id, match_id, team
"""


def approx_team_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of xG, pass length and event duration per team, for setting alert thresholds."""
    return team_stats.compute_team_quantiles(Tables(spark, data_dir).events)


# The sorted values from which approx_team_quantiles selects its quantiles.
TEAM_METRIC_VALUES_SQL = """
    SELECT team, metric, list(value ORDER BY value) AS sorted_values
    FROM (UNPIVOT match_events ON shot_xg, pass_length, duration INTO NAME metric VALUE value)
    WHERE team IS NOT NULL
    GROUP BY team, metric
"""


def shot_rate_alerts(
    spark: SparkSession, data_dir: str, threshold: float = alerts.MAX_SHOT_RATE
) -> DataFrame:
    """Return the match periods whose ratio of shots to events exceeds ``threshold``."""
    return alerts.shot_rate_alerts(
        Tables(spark, data_dir).events, _MATCH_PERIOD, threshold
    )


SHOT_RATE_ALERTS_SQL = f"""
    SELECT match_id, period, count(*) AS event_count, {SHOTS} AS shots, shots / event_count AS shot_rate
    FROM match_events
    WHERE match_id IS NOT NULL AND period IS NOT NULL
    GROUP BY match_id, period
    HAVING 100 * shots > 15 * event_count
"""


def big_chance_alerts(
    spark: SparkSession, data_dir: str, threshold: float = alerts.BIG_CHANCE_XG
) -> DataFrame:
    """Return the player with the highest-xG chance in each match period, if its xG exceeds ``threshold``."""
    return alerts.big_chance_alerts(
        Tables(spark, data_dir).events, _MATCH_PERIOD, threshold
    )


BIG_CHANCE_ALERTS_SQL = """
    SELECT match_id, period, index, team, player, shot_xg
    FROM match_events
    WHERE match_id IS NOT NULL AND period IS NOT NULL AND shot_xg > 0.8
    QUALIFY row_number() OVER (PARTITION BY match_id, period ORDER BY shot_xg DESC, index NULLS LAST, arrival_no) = 1
"""
