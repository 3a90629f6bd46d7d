"""Jobs that aggregate the event history over five-minute event-time windows."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.functions.play import PASS, SHOT
from matchflow.operators import windows
from matchflow.plans.common_sql import window_metrics_sql
from matchflow.sources.tables import Tables
from matchflow.storage.workspace import create_work_folder
from matchflow.streaming.window_tables import WindowTables

_WINDOW_METRICS = window_metrics_sql("match_events")
_WINDOW_COLUMNS = (
    "match_id, team_name, window_start, window_start + INTERVAL 5 MINUTE AS window_end"
)


def window_possession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's percentage of the events in each five-minute window."""
    tables = Tables(spark, data_dir)
    return windows.possession_stats(
        windows.compute_window_totals(tables.events, tables.catalog)
    )


WINDOW_POSSESSION_SQL = (
    f"SELECT {_WINDOW_COLUMNS}, possession_percentage FROM {_WINDOW_METRICS}"
)


def window_xg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's shot count and xG for each five-minute window in which it took a shot."""
    tables = Tables(spark, data_dir)
    return windows.xg_stats(
        windows.compute_window_totals(tables.events.filter(SHOT), tables.catalog)
    )


WINDOW_XG_SQL = f"SELECT {_WINDOW_COLUMNS}, shots_count, total_xg, avg_xg FROM {_WINDOW_METRICS} WHERE shots_count > 0"


def window_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's pass counts and completion rate for each five-minute window in which it attempted a pass."""
    tables = Tables(spark, data_dir)
    return windows.pass_stats(
        windows.compute_window_totals(tables.events.filter(PASS), tables.catalog)
    )


WINDOW_PASSES_SQL = f"""
    SELECT {_WINDOW_COLUMNS}, total_passes, completed_passes, pass_completion_pct FROM {_WINDOW_METRICS} WHERE total_passes > 0
"""


def backfill_window_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the three window tables from the history, update them with its latest day and read them back."""
    tables = Tables(spark, data_dir)
    window_tables = WindowTables(create_work_folder(spark, "window-tables"))
    window_tables.backfill(tables.events, tables.catalog)
    return window_tables.read()


BACKFILL_WINDOW_TABLES_SQL = f"SELECT * FROM {_WINDOW_METRICS}"


def team_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's time series of window metrics for the possession and pass accuracy charts."""
    tables = Tables(spark, data_dir)
    return windows.build_team_time_series(tables.events, tables.catalog)


TEAM_TIME_SERIES_SQL = f"""
    SELECT team_name, match_id, window_start,
           row_number() OVER (PARTITION BY team_name ORDER BY window_start, match_id) AS point_no,
           possession_percentage, pass_completion_pct
    FROM {_WINDOW_METRICS}
"""


def team_attack_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams by total xG and by total shots across all windows."""
    return windows.rank_teams_by_attack(window_xg(spark, data_dir))


TEAM_ATTACK_RANKING_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY round(total_xg, 6) DESC, team_name) AS xg_rank,
           row_number() OVER (ORDER BY total_shots DESC, team_name) AS shots_rank
    FROM (
        SELECT team_name, sum(total_xg) AS total_xg, sum(shots_count)::BIGINT AS total_shots
        FROM ({WINDOW_XG_SQL})
        GROUP BY team_name
    )
"""


def latest_team_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per match and team with its latest possession, xG and passing windows."""
    tables = Tables(spark, data_dir)
    return windows.get_latest_windows(
        windows.compute_window_metrics(
            windows.compute_window_totals(tables.events, tables.catalog)
        )
    )


_LATEST_WINDOW_FILTER = "QUALIFY row_number() OVER (PARTITION BY match_id, team_name ORDER BY window_start DESC) = 1"

LATEST_TEAM_WINDOWS_SQL = f"""
    WITH windows AS {_WINDOW_METRICS}
    SELECT match_id, team_name, holding.window_start AS possession_window, holding.possession_percentage,
           shooting.window_start AS xg_window, coalesce(shooting.shots_count, 0) AS shots,
           coalesce(shooting.total_xg, 0) AS xg,
           passing.window_start AS pass_window, coalesce(passing.total_passes, 0) AS passes,
           coalesce(passing.completed_passes, 0) AS completed_passes,
           coalesce(passing.completed_passes / passing.total_passes, 0) AS pass_completion
    FROM (SELECT * FROM windows {_LATEST_WINDOW_FILTER}) AS holding
    LEFT JOIN (SELECT * FROM windows WHERE shots_count > 0 {_LATEST_WINDOW_FILTER}) AS shooting USING (match_id, team_name)
    LEFT JOIN (SELECT * FROM windows WHERE total_passes > 0 {_LATEST_WINDOW_FILTER}) AS passing USING (match_id, team_name)
"""
