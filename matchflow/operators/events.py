"""Filter stored events and enrich them with event time, pitch coordinates and play order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, unix_micros

from matchflow.functions.clock import (
    parse_clock_millis,
    event_time,
    timestamp_literal,
    window_start,
)
from matchflow.functions.pitch import Point
from matchflow.functions.play import side
from matchflow.operators.messages import evaluate_once
from matchflow.operators.running import with_row_number
from matchflow.operators.skew import lookup_join, semi_join

# Event columns shown in the live match view.
LIVE_VIEW_COLUMNS = ("period", "timestamp", "type", "team", "player", "shot_xg")


def filter_team_events(events: DataFrame, team: str, event_type: str) -> DataFrame:
    """Filter events by team and type, and select ``match_id`` and the live view columns."""
    return events.filter((col("team") == team) & (col("type") == event_type)).select(
        "match_id", *LIVE_VIEW_COLUMNS
    )


def with_event_time(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``clock_ms``, ``event_time`` and its five-minute ``window_start``, null where they cannot be derived."""
    return _with_time_columns(
        lookup_join(events, catalog.select("match_id", "kickoff"), "match_id", "left")
    )


def filter_timed_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the same columns as :func:`with_event_time`, dropping events whose time cannot be derived."""
    kickoffs = catalog.filter("kickoff IS NOT NULL").select("match_id", "kickoff")
    return _with_time_columns(
        lookup_join(events.filter("period IS NOT NULL"), kickoffs, "match_id")
    ).filter("clock_ms IS NOT NULL")


def _with_time_columns(events: DataFrame) -> DataFrame:
    return (
        events.withColumn("clock_ms", evaluate_once(parse_clock_millis()))
        .withColumn("event_time", event_time())
        .withColumn("window_start", window_start("event_time"))
        .drop("kickoff")
    )


def with_coordinates(events: DataFrame) -> DataFrame:
    """Add unclipped start (``x``, ``y``) and end (``end_x``, ``end_y``) coordinates, and ``on_pitch`` for the start."""
    start = Point.parse("location")
    end = Point.parse(
        coalesce("pass_end_location", "shot_end_location", "end_location")
    )
    return events.withColumns(
        {"x": start.x, "y": start.y, "end_x": end.x, "end_y": end.y}
    ).withColumn("on_pitch", Point(col("x"), col("y")).on_pitch())


def with_play_order(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Join events to ``matches``, adding ``kickoff``, the team's ``side`` and a sequential ``event_no`` per match."""
    fixtures = matches.select("match_id", "home_team", "away_team", "kickoff")
    events_with_side = (
        lookup_join(events, fixtures, "match_id")
        .withColumn("side", side())
        .drop("home_team", "away_team")
    )
    return with_row_number(
        events_with_side,
        "event_no",
        ["match_id"],
        [asc_nulls_last("index"), "arrival_no"],
    )


def get_active_match_events(history: DataFrame) -> DataFrame:
    """Return all stored events for matches in the latest batch, flagging that batch's rows with ``in_latest_batch``."""
    in_latest_batch = col("written_at") == timestamp_literal(
        history.select(F.max(unix_micros("written_at"))).first()[0]
    )
    return semi_join(history, history.filter(in_latest_batch), "match_id").withColumn(
        "in_latest_batch", in_latest_batch
    )
