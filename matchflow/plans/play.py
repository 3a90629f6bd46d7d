"""Match analysis jobs covering shots, possession, passing and expected threat."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators import calibration, match_play, networks, players
from matchflow.plans.common_sql import (
    IS_COMPLETED_PASS,
    COMPLETED_PASSES,
    DEDUPLICATED_EVENTS,
    parse_location_sql,
    zone,
)
from matchflow.sources.tables import Tables


def xg_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative home and away xG and goals after each shot in each match."""
    tables = Tables(spark, data_dir)
    return match_play.xg_timeline(tables.events, tables.catalog)


XG_TIMELINE_SQL = f"""
    SELECT match_id, row_number() OVER so_far AS shot_no, id, minute, if(team = home_team, 'home', 'away') AS side,
           shot_xg,
           coalesce(sum(shot_xg) FILTER (team = home_team) OVER so_far, 0) AS home_xg,
           coalesce(sum(shot_xg) FILTER (team = away_team) OVER so_far, 0) AS away_xg,
           count(*) FILTER (team = home_team AND shot_outcome = 'Goal') OVER so_far AS home_goals,
           count(*) FILTER (team = away_team AND shot_outcome = 'Goal') OVER so_far AS away_goals
    FROM {DEDUPLICATED_EVENTS} JOIN match_catalog USING (match_id)
    WHERE type = 'Shot' AND index IS NOT NULL AND team IN (home_team, away_team)
    WINDOW so_far AS (PARTITION BY match_id ORDER BY index, arrival_no)
"""


def shot_assists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each shot to its assisting pass and passer, if any."""
    return match_play.shot_assists(Tables(spark, data_dir).events)


SHOT_ASSISTS_SQL = f"""
    WITH events AS {DEDUPLICATED_EVENTS}
    SELECT shot.id AS shot_id, shot.match_id, shot.team, shot.player, shot.shot_xg,
           pass.id AS pass_id, pass.player AS passer
    FROM (SELECT * FROM events WHERE type = 'Shot') AS shot
    LEFT JOIN (SELECT * FROM events WHERE {IS_COMPLETED_PASS}) AS pass
        ON pass.match_id = shot.match_id AND pass.possession = shot.possession AND pass.team = shot.team
        AND pass.pass_recipient = shot.player AND pass.index < shot.index
    QUALIFY row_number() OVER (PARTITION BY shot.id ORDER BY pass.index DESC, pass.arrival_no DESC) = 1
"""


def shot_zone_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shots, goals and xG per team and pitch zone."""
    return match_play.shot_zone_map(Tables(spark, data_dir).events)


SHOT_ZONE_MAP_SQL = f"""
    SELECT team, cell.x AS zone_x, cell.y AS zone_y, count(*) AS shots,
           count(*) FILTER (shot_outcome = 'Goal') AS goals,
           coalesce(sum(shot_xg), 0) AS total_xg, avg(shot_xg) AS avg_xg
    FROM (SELECT *, {zone("origin")} AS cell FROM (SELECT *, {parse_location_sql("location")} AS origin FROM {DEDUPLICATED_EVENTS}))
    WHERE type = 'Shot' AND team IS NOT NULL AND cell IS NOT NULL
    GROUP BY team, cell
"""


def xg_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calibration of the feed's xG, an input to every model, against observed goal rates."""
    return calibration.xg_calibration(Tables(spark, data_dir).events)


XG_CALIBRATION_SQL = f"""
    SELECT least(floor(shot_xg * 10), 9)::INTEGER AS band, count(*) AS forecasts, avg(shot_xg) AS expected_rate,
           avg(goal) AS observed_rate, avg((shot_xg - goal) ** 2) AS brier_score
    FROM (SELECT *, if(shot_outcome = 'Goal', 1, 0) AS goal FROM {DEDUPLICATED_EVENTS})
    WHERE type = 'Shot' AND shot_xg BETWEEN 0 AND 1
    GROUP BY band
"""


def possession_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each possession sequence with its team, event count and outcome."""
    return match_play.possession_sequences(Tables(spark, data_dir).events)


POSSESSION_SEQUENCES_SQL = f"""
    SELECT match_id, possession, holder AS possession_team,
           first(play_pattern ORDER BY index, arrival_no) FILTER (play_pattern IS NOT NULL) AS play_pattern,
           min(index) AS first_index, max(index) AS last_index, last(type ORDER BY index, arrival_no) AS last_type,
           count(*) AS event_count, count(*) FILTER (team = holder AND type = 'Pass') AS passes,
           count(*) FILTER (team = holder AND type = 'Shot') AS shots,
           coalesce(sum(shot_xg) FILTER (team = holder AND type = 'Shot'), 0) AS xg
    FROM (
        SELECT *, first_value(possession_team IGNORE NULLS) OVER (
                      PARTITION BY match_id, possession ORDER BY index, arrival_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                  ) AS holder
        FROM {DEDUPLICATED_EVENTS}
        WHERE match_id IS NOT NULL AND possession IS NOT NULL AND index IS NOT NULL
    )
    GROUP BY match_id, possession, holder
"""


def pressure_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute additional model features per match and team: under-pressure rates and pass and carry distances."""
    return match_play.compute_pressure_and_distance(Tables(spark, data_dir).events)


PRESSURE_DISTANCE_FEATURES_SQL = f"""
    SELECT match_id, team, count(*) FILTER (under_pressure) / count(*) AS pressure_rate,
           count(*) FILTER (under_pressure AND {IS_COMPLETED_PASS})
               / nullif(count(*) FILTER (under_pressure AND type = 'Pass'), 0) AS pressured_pass_completion,
           coalesce(sum(pass_length) FILTER (type = 'Pass'), 0) AS pass_distance,
           coalesce(sum(sqrt((b[1] - a[1]) ** 2 + (b[2] - a[2]) ** 2)) FILTER (type = 'Carry'), 0) AS carry_distance
    FROM (SELECT *, {parse_location_sql("location")} AS a, {parse_location_sql("end_location")} AS b FROM {DEDUPLICATED_EVENTS})
    WHERE match_id IS NOT NULL AND team IS NOT NULL
    GROUP BY match_id, team
"""


def pass_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pass volume and completion metrics per team, passer and recipient."""
    return players.pass_network(Tables(spark, data_dir).events)


PASS_NETWORK_SQL = f"""
    SELECT team, player AS passer, pass_recipient AS recipient, count(*) AS passes,
           {COMPLETED_PASSES} AS completed_passes, avg(pass_length) AS avg_pass_length,
           count(*) / sum(count(*)) OVER (PARTITION BY team, player) AS passer_share
    FROM {DEDUPLICATED_EVENTS}
    WHERE type = 'Pass' AND team IS NOT NULL AND player <> pass_recipient
    GROUP BY team, player, pass_recipient
"""


def pass_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's weighted PageRank centrality in the team's network of completed passes."""
    return networks.compute_player_pagerank(Tables(spark, data_dir).events)


PASS_NETWORK_RANK_SQL = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT team, passer, recipient, completed_passes AS n FROM ({PASS_NETWORK_SQL}) WHERE completed_passes > 0
    ),
    players AS MATERIALIZED (
        SELECT team, player, sum(made)::BIGINT AS passes_made, sum(received)::BIGINT AS passes_received,
               count(*) OVER (PARTITION BY team) AS squad
        FROM (
            SELECT team, passer AS player, n AS made, 0 AS received FROM links
            UNION ALL
            SELECT team, recipient, 0, n FROM links
        )
        GROUP BY team, player
    ),
    shares AS MATERIALIZED (
        SELECT giver.team, giver.player, taker.player AS recipient, giver.squad,
               if(giver.passes_made = 0, 1 / giver.squad, coalesce(n, 0) / giver.passes_made) AS share
        FROM players AS giver JOIN players AS taker USING (team)
        LEFT JOIN links ON links.team = giver.team AND passer = giver.player AND links.recipient = taker.player
    ),
    scores AS (
        SELECT 0 AS step, team, player, 1 / squad AS score FROM players
        UNION ALL
        SELECT step + 1, team, recipient, 0.15 / squad + 0.85 * sum(share * score)
        FROM scores JOIN shares USING (team, player)
        WHERE step < 20
        GROUP BY step, team, recipient, squad
    )
    SELECT team, player, passes_made, passes_received, score
    FROM players JOIN scores USING (team, player)
    WHERE step = 20
"""


def expected_threat_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected threat (xT) per team and pitch zone as the xG expected within the next ten actions."""
    return networks.compute_expected_threat(Tables(spark, data_dir).events)


_DESTINATION = f"CASE WHEN type = 'Carry' THEN end_location WHEN {IS_COMPLETED_PASS} THEN pass_end_location END"

EXPECTED_THREAT_GRID_SQL = f"""
    WITH RECURSIVE actions AS MATERIALIZED (
        SELECT team, {zone("a")} AS cell, {zone("b")} AS reached, if(type = 'Shot', shot_xg, NULL) AS xg
        FROM (SELECT *, {parse_location_sql("location")} AS a, {parse_location_sql(f"({_DESTINATION})")} AS b FROM {DEDUPLICATED_EVENTS})
        WHERE type IN ('Shot', 'Pass', 'Carry') AND team IS NOT NULL AND cell IS NOT NULL
    ),
    threats AS (
        SELECT 0 AS step, team, cell, count(*) AS n, 0::DOUBLE AS threat FROM actions GROUP BY team, cell
        UNION ALL
        SELECT (SELECT max(step) + 1 FROM threats), actions.team, actions.cell, count(*), avg(coalesce(xg, threat, 0))
        FROM actions LEFT JOIN threats ON threats.team = actions.team AND threats.cell = reached
        WHERE (SELECT max(step) FROM threats) < 10
        GROUP BY actions.team, actions.cell
    )
    SELECT team, cell.x AS zone_x, cell.y AS zone_y, n AS actions, threat FROM threats WHERE step = 10
"""
