"""Jobs that filter or enrich stored events at row level."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import events
from matchflow.operators.seasons import matches_of_season
from matchflow.plans.common_sql import parse_location_sql, with_time_columns_sql
from matchflow.plans.feed import DEFAULT_COMPETITION, DEFAULT_SEASON
from matchflow.sources.tables import Tables


def team_shot_list(
    spark: SparkSession,
    data_dir: str,
    team: str = "Velmora Wanderers",
    event_type: str = "Shot",
) -> DataFrame:
    """Filter events by team and event type, and select the live view columns."""
    return events.filter_team_events(Tables(spark, data_dir).events, team, event_type)


TEAM_SHOT_LIST_SQL = """
    SELECT match_id, period, "timestamp", type, team, player, shot_xg
    FROM match_events
    WHERE team = 'Velmora Wanderers' AND type = 'Shot'
"""


def season_events_in_order(
    spark: SparkSession,
    data_dir: str,
    competition_id: int = DEFAULT_COMPETITION,
    season_id: int = DEFAULT_SEASON,
) -> DataFrame:
    """Return a season's events, numbered in play order per match, with kickoff time and home/away side."""
    tables = Tables(spark, data_dir)
    event_columns = ["arrival_no", "id", "index", "type", "team"]
    matches_df = matches_of_season(tables.catalog, competition_id, season_id)
    ordered_df = events.with_play_order(
        tables.events.select("match_id", *event_columns), matches_df
    )
    return ordered_df.select("match_id", "event_no", *event_columns, "side", "kickoff")


SEASON_EVENTS_IN_ORDER_SQL = """
    SELECT match_id, row_number() OVER (PARTITION BY match_id ORDER BY index NULLS LAST, arrival_no) AS event_no,
           arrival_no, id, index, type, team,
           CASE team WHEN home_team THEN 'home' WHEN away_team THEN 'away' END AS side, kickoff
    FROM match_events JOIN match_catalog USING (match_id)
    WHERE competition_id = 11 AND season_id = 90
"""


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute timestamp and five-minute window start of each stored event."""
    tables = Tables(spark, data_dir)
    event_times_df = events.with_event_time(tables.events, tables.catalog)
    return event_times_df.select(
        "arrival_no", "match_id", "clock_ms", "event_time", "window_start"
    )


EVENT_TIMES_SQL = f"SELECT arrival_no, match_id, clock_ms, event_time, window_start FROM {with_time_columns_sql('match_events')}"


def event_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored event's start and end locations into pitch coordinates."""
    coordinates_df = events.with_coordinates(Tables(spark, data_dir).events)
    return coordinates_df.select("arrival_no", "x", "y", "end_x", "end_y", "on_pitch")


EVENT_LOCATIONS_SQL = f"""
    SELECT arrival_no, origin[1] AS x, origin[2] AS y, ending[1] AS end_x, ending[2] AS end_y,
           x BETWEEN 0 AND 120 AND y BETWEEN 0 AND 80 AS on_pitch
    FROM (
        SELECT arrival_no, {parse_location_sql("location")} AS origin,
               {parse_location_sql("coalesce(pass_end_location, shot_end_location, end_location)")} AS ending
        FROM match_events
    )
"""


def active_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored events for the matches that appear in the latest batch."""
    active_events_df = events.get_active_match_events(Tables(spark, data_dir).events)
    return active_events_df.select(
        "arrival_no", "match_id", "index", "type", "team", "shot_xg", "in_latest_batch"
    )


ACTIVE_MATCH_HISTORY_SQL = """
    WITH marked AS (SELECT *, written_at = max(written_at) OVER () AS in_latest_batch FROM match_events)
    SELECT arrival_no, match_id, index, type, team, shot_xg, in_latest_batch
    FROM marked
    WHERE match_id IN (SELECT match_id FROM marked WHERE in_latest_batch)
"""
