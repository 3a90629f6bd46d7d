"""Data profiling and data quality jobs for the event history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from matchflow.operators import inspection, quality
from matchflow.operators.running import get_first_rows
from matchflow.schema import EVENT
from matchflow.sources.tables import Tables


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which event columns are present in the history and the null count of each."""
    return inspection.profile_columns(
        Tables(spark, data_dir).events_as_stored, EVENT.names
    )


PROFILE_HISTORY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, true AS present, count(*) AS row_count,
               count(*) - count("{name}") AS null_count, null_count / nullif(row_count, 0) AS null_share
        FROM match_events""" for name in EVENT.names
)


def first_events(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first ``count`` events by match and play order, regardless of storage order."""
    preview_columns = [
        "arrival_no",
        "match_id",
        "index",
        "type",
        "team",
        "player",
        "shot_xg",
    ]
    events_df = Tables(spark, data_dir).events.select(*preview_columns)
    return get_first_rows(
        events_df,
        [asc_nulls_last("match_id"), asc_nulls_last("index"), "arrival_no"],
        count,
    )


FIRST_EVENTS_SQL = """
    SELECT row_number() OVER (ORDER BY match_id NULLS LAST, index NULLS LAST, arrival_no)::INTEGER AS row_no,
           arrival_no, match_id, index, type, team, player, shot_xg
    FROM match_events
    QUALIFY row_no <= 5
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the events, matches and teams in the history."""
    return inspection.summary(Tables(spark, data_dir).events)


DATASET_SUMMARY_SQL = """
    SELECT count(*) AS event_count, count(DISTINCT [match_id]) AS match_count, count(DISTINCT [team]) AS team_count
    FROM match_events
"""


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fast approximate distinct counts of events, matches, teams and players, per write date and overall."""
    return inspection.compute_approx_summary(Tables(spark, data_dir).events)


# The exact counts that approx_dataset_summary estimates.
EXACT_DAILY_SUMMARY_SQL = """
    SELECT write_date, count(*) AS row_count, count(DISTINCT id) AS event_ids, count(DISTINCT match_id) AS match_count,
           count(DISTINCT team) AS team_count, count(DISTINCT player) AS player_count
    FROM (SELECT *, make_timestamp(epoch_us(written_at))::DATE AS write_date FROM match_events)
    GROUP BY ROLLUP (write_date)
"""


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type and rank the types by descending frequency."""
    return inspection.count_events_by_type(Tables(spark, data_dir).events)


EVENT_TYPE_COUNTS_SQL = """
    SELECT type, count(*) AS event_count, row_number() OVER (ORDER BY count(*) DESC, type NULLS LAST) AS type_rank
    FROM match_events
    GROUP BY type
"""


def team_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per team and match to reveal sparse match data and misspelled team names before training."""
    return inspection.count_events_by(
        Tables(spark, data_dir).events, "team", "match_id"
    )


TEAM_MATCH_COUNTS_SQL = (
    "SELECT team, match_id, count(*) AS event_count FROM match_events GROUP BY ALL"
)


def distinct_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct matches in each stored batch, i.e. those the live scorer had to rescore."""
    return (
        Tables(spark, data_dir)
        .events.filter("match_id IS NOT NULL")
        .select("batch_id", "match_id")
        .distinct()
    )


DISTINCT_MATCHES_SQL = (
    "SELECT DISTINCT batch_id, match_id FROM match_events WHERE match_id IS NOT NULL"
)


def match_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the event history with the catalog, flagging missing or unknown matches, gaps and duplicates."""
    tables = Tables(spark, data_dir)
    return quality.audit_completeness(tables.events, tables.catalog)


MATCH_COMPLETENESS_AUDIT_SQL = """
    SELECT match_id, count(arrival_no) AS stored_rows, max(index) FILTER (index >= 1) AS last_index,
           coalesce(last_index, 0) - count(DISTINCT index) FILTER (index >= 1) AS missing_events,
           count(*) FILTER (index >= 1) - count(DISTINCT index) FILTER (index >= 1) AS surplus_rows,
           CASE WHEN count(home_team) = 0 THEN 'unknown_match' WHEN stored_rows = 0 THEN 'no_events'
                WHEN missing_events > 0 THEN 'gaps' WHEN surplus_rows > 0 THEN 'repeats' ELSE 'ok' END AS status
    FROM match_catalog FULL JOIN match_events USING (match_id)
    WHERE match_id IS NOT NULL
    GROUP BY match_id
"""


def team_name_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misspelled and unmatched team names, with the catalog spelling and the number of affected events."""
    tables = Tables(spark, data_dir)
    return quality.team_name_audit(tables.events, tables.catalog)


def _normalize_name_sql(name: str) -> str:
    return rf"lower(nfc_normalize(trim(regexp_replace({name}, '[\s\pZ]+', ' ', 'g'))))"


TEAM_NAME_AUDIT_SQL = f"""
    SELECT team,
           CASE {_normalize_name_sql("team")} WHEN {_normalize_name_sql("home_team")} THEN home_team
                                   WHEN {_normalize_name_sql("away_team")} THEN away_team END AS catalog_team,
           count(DISTINCT match_id) AS match_count, count(*) AS event_count
    FROM match_events JOIN match_catalog USING (match_id)
    WHERE team NOT IN (home_team, away_team)
    GROUP BY ALL
"""
