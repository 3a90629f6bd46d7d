"""DuckDB subqueries and expressions shared by the jobs' SQL queries."""

from pyspark.sql.types import StructType

from matchflow.functions.play import SIDES
from matchflow.operators.features import SIDE_FEATURES
from matchflow.schema import EVENT

# Maps each Spark type to its DuckDB type and the JSON types that may be cast to it.
_TYPES = {
    "int": ("INTEGER", "'BIGINT', 'UBIGINT'"),
    "bigint": ("BIGINT", "'BIGINT', 'UBIGINT'"),
    "double": ("DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'"),
    "boolean": ("BOOLEAN", "'BOOLEAN'"),
    "string": (
        "VARCHAR",
        "'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'VARCHAR', 'ARRAY', 'OBJECT'",
    ),
}


def typed_fields_sql(json_expr: str, schema: StructType) -> str:
    """Build a select list extracting ``schema`` fields from a JSON object; NaN and mistyped values become null."""
    columns = []
    for field in schema:
        duckdb_type, json_types = _TYPES[field.dataType.simpleString()]
        value_expr = f"({json_expr} -> '{field.name}')"
        columns.append(
            f"""CASE WHEN json_type({value_expr}) IN ({json_types}) AND {value_expr}::VARCHAR <> 'NaN'
                     THEN TRY_CAST({json_expr} ->> '{field.name}' AS {duckdb_type}) END AS "{field.name}" """
        )
    return ", ".join(columns)


def floor_time_sql(timestamp_expr: str, seconds: int) -> str:
    return f"make_timestamptz(epoch_us({timestamp_expr}) // {seconds}000000 * {seconds}000000)"


def parse_location_sql(location: str) -> str:
    """Build an expression that parses a JSON location into a list of two or more numbers, or null if invalid."""
    return f"""CASE WHEN json_valid({location}) THEN
                   CASE WHEN json_array_length({location}) >= 2
                         AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type({location}, '$[*]'))
                        THEN TRY_CAST({location}::JSON AS DOUBLE[]) END END"""


def zone(coordinates: str) -> str:
    """Map a :func:`parse_location_sql` result to a pitch zone struct (``x``, ``y``), or null if out of bounds."""
    x, y = f"{coordinates}[1]", f"{coordinates}[2]"
    return f"""CASE WHEN {x} BETWEEN 0 AND 120 AND {y} BETWEEN 0 AND 80
                    THEN {{'x': least(floor({x} / 10), 11)::INTEGER, 'y': least(floor({y} / 10), 7)::INTEGER}} END"""


IS_COMPLETED_PASS = "type = 'Pass' AND coalesce(pass_outcome, 'Complete') = 'Complete'"
SHOTS = "count(*) FILTER (type = 'Shot')"
SHOT_XG = "coalesce(sum(shot_xg) FILTER (type = 'Shot'), 0)"
PASSES = "count(*) FILTER (type = 'Pass')"
COMPLETED_PASSES = f"count(*) FILTER ({IS_COMPLETED_PASS})"

LIVE_METRICS = f"""
    count(*) AS event_count, avg(shot_xg) AS avg_xg,
    count(*) FILTER (pass_outcome IS NULL) / nullif({PASSES}, 0) AS pass_completion_rate
"""

DASHBOARD_METRICS = f"""
    count(*) AS touches, count(DISTINCT player) AS players_active, avg(pass_length) AS avg_pass_length,
    {SHOTS} AS shots, avg(shot_xg) AS xg_avg, coalesce(sum(shot_xg), 0) AS xg_total
"""

TOPIC_EVENTS = f"""(
    SELECT *, {typed_fields_sql("document", EVENT)}
    FROM (
        SELECT topic_partition, topic_offset, sent_at, value,
               CASE WHEN json_type(TRY_CAST(value AS JSON)) = 'OBJECT' THEN TRY_CAST(value AS JSON) END AS document
        FROM topic_messages
    )
)"""

FEED_DOCUMENTS = """(
    SELECT file, document, row_number() OVER (PARTITION BY file ORDER BY place) AS file_position
    FROM (
        SELECT file, unnest(items) AS document, generate_subscripts(items, 1) AS place
        FROM (SELECT match_id AS file, json_extract(TRY_CAST(body AS JSON), '$[*]') AS items FROM feed_files)
    )
    WHERE json_type(document) = 'OBJECT'
)"""

DEDUPLICATED_EVENTS = """(
    SELECT * FROM match_events WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_no DESC) = 1
)"""

CLOCK_MS = r"""
    CASE WHEN regexp_full_match("timestamp", '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
         THEN epoch_ms(TRY_CAST("timestamp" AS TIME)) END
"""


def with_time_columns_sql(events: str) -> str:
    """Build a subquery that adds ``clock_ms``, ``event_time`` and ``window_start`` to every row of ``events``."""
    return f"""(
        SELECT events.*, {CLOCK_MS} AS clock_ms,
               make_timestamptz(epoch_us(kickoff) + (period::BIGINT - 1) * 3600000000 + clock_ms * 1000) AS event_time,
               {floor_time_sql("event_time", 300)} AS window_start
        FROM {events} AS events LEFT JOIN match_catalog USING (match_id)
    )"""


def window_metrics_sql(events: str) -> str:
    """Build a subquery aggregating possession, xG and passing metrics per match, team and five-minute window."""
    return f"""(
        SELECT match_id, team AS team_name, window_start,
               100 * count(*) / sum(count(*)) OVER (PARTITION BY match_id, window_start) AS possession_percentage,
               nullif({SHOTS}, 0) AS shots_count,
               CASE WHEN shots_count > 0 THEN {SHOT_XG} END AS total_xg,
               avg(shot_xg) FILTER (type = 'Shot') AS avg_xg,
               nullif({PASSES}, 0) AS total_passes,
               CASE WHEN total_passes > 0 THEN {COMPLETED_PASSES} END AS completed_passes,
               100 * completed_passes / total_passes AS pass_completion_pct
        FROM {with_time_columns_sql(events)}
        WHERE event_time IS NOT NULL AND team IS NOT NULL
        GROUP BY match_id, team, window_start
    )"""


def pivot_home_away_sql(team_features_sql: str) -> str:
    """Build a query pivoting team features to home and away columns for catalog matches with both teams present."""
    columns = ", ".join(
        f"{side}.{feature} AS {side}_{feature}"
        for side in SIDES
        for feature in SIDE_FEATURES
    )
    return f"""
        WITH teams AS ({team_features_sql})
        SELECT match_id, {columns}
        FROM match_catalog JOIN teams AS home USING (match_id) JOIN teams AS away USING (match_id)
        WHERE home.team = home_team AND away.team = away_team
    """


def first_half_features_sql(events: str) -> str:
    """Build a query that computes match features from the first-half rows of ``events``."""
    return pivot_home_away_sql(f"""
        SELECT match_id, team, 100 * count(*) / sum(count(*)) OVER (PARTITION BY match_id) AS possession_count,
               {SHOTS} AS shots, {SHOT_XG} AS xg, {PASSES} AS passes, {COMPLETED_PASSES} AS completed_passes,
               coalesce(completed_passes / nullif(passes, 0), 0) AS pass_completion,
               count(*) FILTER (type = 'Duel') AS duels,
               count(*) FILTER (type = 'Duel' AND duel_type = 'Tackle') AS tackles
        FROM {events} JOIN match_catalog USING (match_id)
        WHERE period = 1 AND team IN (home_team, away_team)
        GROUP BY match_id, team
    """)
