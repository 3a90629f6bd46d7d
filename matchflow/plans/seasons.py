"""Jobs that compare teams and players across seasons and competitions."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import networks, players, seasons
from matchflow.plans.common_sql import (
    COMPLETED_PASSES,
    DEDUPLICATED_EVENTS,
    PASSES,
    SHOT_XG,
    SHOTS,
)
from matchflow.sources.tables import Tables

# One row per catalog match and team. A team's xG is null if it has no events in the match.
_TEAM_MATCHES = f"""(
    WITH xg AS (SELECT match_id, team, {SHOT_XG} AS xg FROM {DEDUPLICATED_EVENTS} GROUP BY ALL)
    SELECT *, CASE WHEN scored > conceded THEN 3 WHEN scored = conceded THEN 1 WHEN scored < conceded THEN 0 END AS gain
    FROM (
        SELECT *, home_team AS team, away_team AS opponent, home_score AS scored, away_score AS conceded
        FROM match_catalog
        UNION ALL
        SELECT *, away_team, home_team, away_score, home_score FROM match_catalog
    )
    LEFT JOIN xg USING (match_id, team)
    LEFT JOIN (SELECT match_id, team AS opponent, xg AS opponent_xg FROM xg) USING (match_id, opponent)
)"""


def competition_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up match, event, shot and xG totals per season, per competition and overall."""
    tables = Tables(spark, data_dir)
    return seasons.competition_overview(tables.events, tables.catalog, tables.seasons)


COMPETITION_OVERVIEW_SQL = f"""
    SELECT level, competition_id, season_id, competition_name, season_name,
           match_count, matches_with_events, event_count, shots, total_xg
    FROM (
        SELECT CASE grouping(competition_id, season_id) WHEN 0 THEN 'season' WHEN 1 THEN 'competition' ELSE 'all' END
                   AS level,
               competition_id, season_id, count(DISTINCT match_catalog.match_id) AS match_count,
               count(DISTINCT match_events.match_id) AS matches_with_events, count(arrival_no) AS event_count,
               {SHOTS} AS shots, {SHOT_XG} AS total_xg
        FROM match_catalog LEFT JOIN match_events USING (match_id)
        GROUP BY ROLLUP (competition_id, season_id)
    ) LEFT JOIN competition_seasons USING (competition_id, season_id)
"""


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings per competition and season, with xG for and against alongside actual goals."""
    tables = Tables(spark, data_dir)
    return seasons.league_table(tables.events, tables.catalog)


LEAGUE_TABLE_SQL = f"""
    SELECT competition_id, season_id, team,
           row_number() OVER (
               PARTITION BY competition_id, season_id
               ORDER BY sum(gain) DESC, sum(scored - conceded) DESC, sum(scored) DESC, team
           ) AS table_rank,
           count(*) AS played, count(*) FILTER (gain = 3) AS won, count(*) FILTER (gain = 1) AS drawn,
           count(*) FILTER (gain = 0) AS lost, sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
           sum(gain)::BIGINT AS points, coalesce(sum(xg), 0) AS xg_for, coalesce(sum(opponent_xg), 0) AS xg_against
    FROM {_TEAM_MATCHES}
    WHERE gain IS NOT NULL
    GROUP BY competition_id, season_id, team
"""


def team_form(
    spark: SparkSession, data_dir: str, lookback_matches: int = 5
) -> DataFrame:
    """Compute each team's rolling points and mean xG over the ``lookback_matches`` matches before each match."""
    tables = Tables(spark, data_dir)
    return seasons.team_form(tables.events, tables.catalog, lookback_matches)


TEAM_FORM_SQL = f"""
    SELECT match_id, team, kickoff, count(*) OVER previous AS previous_matches,
           coalesce(sum(gain) OVER previous, 0)::BIGINT AS form_points, avg(coalesce(xg, 0)) OVER previous AS form_xg
    FROM {_TEAM_MATCHES}
    WHERE gain IS NOT NULL AND kickoff IS NOT NULL
    WINDOW previous AS (PARTITION BY team ORDER BY kickoff, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams across all competitions by xG margin, adjusted for opponent strength."""
    tables = Tables(spark, data_dir)
    return networks.compute_strength_ratings(tables.events, tables.catalog)


TEAM_STRENGTH_RATINGS_SQL = f"""
    WITH RECURSIVE played AS MATERIALIZED (
        SELECT team, opponent, xg - opponent_xg AS margin FROM {_TEAM_MATCHES} WHERE margin IS NOT NULL
    ),
    ratings AS (
        SELECT 0 AS step, team, count(*) AS match_count, avg(margin) AS avg_margin, 0::DOUBLE AS rating
        FROM played
        GROUP BY team
        UNION ALL
        SELECT step + 1, played.team, count(*), avg(margin), sum(margin + rating) / (count(*) + 1)
        FROM played JOIN ratings ON ratings.team = opponent
        WHERE step < 20
        GROUP BY step, played.team
    )
    SELECT * EXCLUDE (step) FROM ratings WHERE step = 20
"""


def player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's shooting, passing and duel statistics per season."""
    tables = Tables(spark, data_dir)
    return players.compute_season_stats(tables.events, tables.catalog)


PLAYER_SEASON_STATS_SQL = f"""
    SELECT competition_id, season_id, team, player, count(DISTINCT match_id) AS match_count, count(*) AS event_count,
           {SHOTS} AS shots, count(*) FILTER (type = 'Shot' AND shot_outcome = 'Goal') AS goals, {SHOT_XG} AS xg,
           {PASSES} AS passes, {COMPLETED_PASSES} / nullif(passes, 0) AS pass_completion,
           count(*) FILTER (type = 'Duel') AS duels, count(*) FILTER (type = 'Duel' AND duel_type = 'Tackle') AS tackles
    FROM {DEDUPLICATED_EVENTS} JOIN match_catalog USING (match_id)
    WHERE team IS NOT NULL AND player IS NOT NULL
    GROUP BY competition_id, season_id, team, player
"""


def top_players_by_xg(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` players by total xG in each competition and season."""
    tables = Tables(spark, data_dir)
    return players.get_top_players_by_xg(tables.events, tables.catalog, top_n)


TOP_PLAYERS_BY_XG_SQL = f"""
    SELECT competition_id, season_id,
           row_number() OVER (
               PARTITION BY competition_id, season_id ORDER BY round(sum(shot_xg), 6) DESC, team, player
           )::INTEGER AS xg_rank,
           team, player, count(*) AS shots, sum(shot_xg) AS total_xg
    FROM {DEDUPLICATED_EVENTS} JOIN match_catalog USING (match_id)
    WHERE type = 'Shot' AND team IS NOT NULL AND player IS NOT NULL AND shot_xg IS NOT NULL
    GROUP BY competition_id, season_id, team, player
    QUALIFY xg_rank <= 10
"""
