"""Jobs that build features and labels for the outcome models."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.models.match import match_examples
from matchflow.models.scaling import Scaling, scaled_values
from matchflow.operators import features
from matchflow.operators.features import MATCH_FEATURES, TEAM_FEATURES
from matchflow.plans.common_sql import (
    COMPLETED_PASSES,
    PASSES,
    pivot_home_away_sql,
    first_half_features_sql,
)
from matchflow.plans.windows import LATEST_TEAM_WINDOWS_SQL, latest_team_windows
from matchflow.sources.tables import Tables
from matchflow.storage.workspace import create_work_folder


def team_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training set for the team models, with nulls filled and the feature vector assembled."""
    teams_df = features.compute_team_features(Tables(spark, data_dir).events)
    return teams_df.withColumns(
        {
            "label": features.xg_label("xg_avg"),
            "features": features.build_feature_array(teams_df, TEAM_FEATURES),
        }
    )


TEAM_TRAINING_FEATURES_SQL = f"""
    SELECT match_id, team, count(*) AS possession_count, coalesce(avg(shot_xg), 0) AS xg_avg,
           coalesce({COMPLETED_PASSES} / nullif({PASSES}, 0), 0) AS pass_completion_rate,
           (xg_avg > 0.1)::INTEGER AS label, [possession_count, xg_avg, pass_completion_rate] AS features
    FROM match_events
    GROUP BY match_id, team
"""


def match_result_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each match's result from the catalog score, falling back to counting goal events."""
    tables = Tables(spark, data_dir)
    return features.compute_match_results(tables.events, tables.catalog)


MATCH_RESULT_LABELS_SQL = """
    WITH matches AS (
        SELECT match_id, home_score, away_score, home_score + away_score IS NOT NULL AS scored, count(arrival_no) AS n,
               count(DISTINCT id) FILTER (shot_outcome = 'Goal' AND team = home_team) AS home_counted,
               count(DISTINCT id) FILTER (shot_outcome = 'Goal' AND team = away_team) AS away_counted
        FROM match_catalog LEFT JOIN match_events USING (match_id)
        GROUP BY match_id, home_score, away_score
    )
    SELECT match_id, if(scored, home_score, home_counted) AS home_goals,
           if(scored, away_score, away_counted) AS away_goals,
           CASE sign(home_goals - away_goals) WHEN 1 THEN 'home_win' WHEN 0 THEN 'draw' ELSE 'away_win' END AS result,
           if(scored, 'catalog', 'events') AS source
    FROM matches
    WHERE scored OR n > 0
"""


def first_half_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the match model's 16 first-half features, pivoted into home and away columns."""
    tables = Tables(spark, data_dir)
    features_df = features.first_half_features(
        features.compute_first_half_totals(tables.events), tables.catalog
    )
    return features_df.select("match_id", *MATCH_FEATURES)


FIRST_HALF_FEATURES_SQL = first_half_features_sql("match_events")


def match_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 16 in-play prediction features per match from each team's latest five-minute windows."""
    features_df = features.build_latest_window_features(
        latest_team_windows(spark, data_dir), Tables(spark, data_dir).catalog
    )
    return features_df.select("match_id", *MATCH_FEATURES)


MATCH_WINDOW_FEATURES_SQL = pivot_home_away_sql(f"""
    SELECT *, team_name AS team, possession_percentage AS possession_count, 0::BIGINT AS duels, 0::BIGINT AS tackles
    FROM ({LATEST_TEAM_WINDOWS_SQL})
""")


def scale_match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a standard scaler on the first-half features of labelled matches, save it and apply it to all matches."""
    tables = Tables(spark, data_dir)
    examples_df = match_examples(tables.events, tables.catalog)
    scaler = Scaling.fit(examples_df.filter("label IS NOT NULL"), MATCH_FEATURES)
    if scaler is not None:
        scaler_dir = create_work_folder(spark, "scaling")
        scaler.save(scaler_dir)
        scaler = Scaling.load(scaler_dir)
    return scaled_values(examples_df, "match_id", MATCH_FEATURES, scaler)


SCALE_MATCH_FEATURES_SQL = f"""
    WITH raw AS (
        UNPIVOT (SELECT match_id, COLUMNS('^(home|away)_')::DOUBLE FROM ({FIRST_HALF_FEATURES_SQL}))
        ON COLUMNS(* EXCLUDE (match_id)) INTO NAME feature VALUE raw_value
    ),
    fitted AS (
        SELECT feature, avg(raw_value) AS mean, if(count(DISTINCT raw_value) = 1, 1, stddev_pop(raw_value)) AS deviation
        FROM raw JOIN match_catalog USING (match_id)
        WHERE home_score IS NOT NULL AND away_score IS NOT NULL
        GROUP BY feature
    )
    SELECT match_id, feature, raw_value, (raw_value - mean) / deviation AS scaled_value
    FROM raw LEFT JOIN fitted USING (feature)
"""


def assign_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer home and away teams from their order of appearance and validate them against the catalog."""
    tables = Tables(spark, data_dir)
    return features.validate_inferred_sides(
        features.infer_sides(tables.events), tables.catalog
    )


ASSIGN_SIDES_SQL = """
    SELECT match_id, teams[1] AS home_team, teams[2] AS away_team, len(teams) AS teams_seen,
           teams[1] = listed.home_team AND teams[2] = listed.away_team AS agrees_with_catalog
    FROM (
        SELECT match_id, list(team ORDER BY first_seen) AS teams
        FROM (SELECT match_id, team, min(arrival_no) AS first_seen FROM match_events GROUP BY ALL)
        WHERE match_id IS NOT NULL AND team IS NOT NULL
        GROUP BY match_id
    ) LEFT JOIN match_catalog AS listed USING (match_id)
    WHERE len(teams) >= 2
"""
