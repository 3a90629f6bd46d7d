"""Features and labels for the outcome models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    last,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from matchflow.functions.play import (
    SIDES,
    match_result,
    coalesce_zero,
    percentage,
    ratio,
    side,
    event_aggregates,
)
from matchflow.operators.copies import arrival_order_columns
from matchflow.operators.team_stats import XG_TOTALS, mean_xg

# Features of the live team model and the three-feature team models, in vector order.
LIVE_FEATURES = ("avg_xg", "event_count")
TEAM_FEATURES = ("possession_count", "xg_avg", "pass_completion_rate")

# Per-side features of the match model. Despite its name, possession_count is a percentage here.
SIDE_FEATURES = (
    "possession_count",
    "shots",
    "xg",
    "passes",
    "completed_passes",
    "pass_completion",
    "duels",
    "tackles",
)
MATCH_FEATURES = tuple(
    f"{name}_{feature}" for name in SIDES for feature in SIDE_FEATURES
)
HALF_TOTALS = (
    "event_count",
    "shots",
    "xg",
    "passes",
    "completed_passes",
    "duels",
    "tackles",
)

# Mean xG above which a team is labelled as winning when the result is unknown.
WIN_LABEL_XG_THRESHOLD = 0.1


def compute_team_features(events: DataFrame) -> DataFrame:
    """Compute ``TEAM_FEATURES`` per match and team. Undefined features default to 0; null keys are preserved."""
    return (
        events.groupBy("match_id", "team")
        .agg(*event_aggregates(*XG_TOTALS, "passes", "completed_passes"))
        .select(
            "match_id",
            "team",
            col("event_count").alias("possession_count"),
            coalesce_zero(mean_xg()).alias("xg_avg"),
            coalesce_zero(ratio("completed_passes", "passes")).alias(
                "pass_completion_rate"
            ),
        )
    )


def xg_label(mean_xg_column: str, threshold: float = WIN_LABEL_XG_THRESHOLD) -> Column:
    """Return a proxy win label for unknown results: 1 if the team's mean xG exceeds ``threshold``, else 0."""
    return when(col(mean_xg_column) > threshold, 1).otherwise(0)


def with_win_label(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``label`` (1 for a win, else 0), keeping only home and away team rows of matches with a known score."""
    is_winner = when(side() == "home", expr("home_score > away_score")).when(
        side() == "away", expr("away_score > home_score")
    )
    labelled = features.join(catalog, "match_id").select(
        *features.columns, is_winner.cast("int").alias("label")
    )
    return labelled.filter("label IS NOT NULL")


def holdout_split(modulus: int = 5) -> Column:
    """Return ``test`` if ``match_id`` is divisible by ``modulus``, else ``train``, so no match spans both splits."""
    return when(pmod("match_id", lit(modulus)) == 0, "test").otherwise("train")


def build_feature_array(df: DataFrame, feature_names: Sequence[str]) -> Column:
    """Build an array in ``feature_names`` order, using 0 for features that are null, NaN or missing from ``df``."""
    values = [
        f"coalesce(nanvl(double(`{name}`), NULL), 0D)" if name in df.columns else "0D"
        for name in feature_names
    ]
    return expr(f"array({', '.join(values)})")


def pivot_home_away(
    team_stats: DataFrame, fixtures: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Pivot to one row per match, prefixing ``columns`` with home_ and away_. Matches missing a side are dropped."""
    pivot_exprs = [
        f"max(if(side = '{name}', {column}, NULL)) AS {name}_{column}"
        for name in SIDES
        for column in columns
    ]
    return (
        team_stats.join(
            fixtures.select("match_id", "home_team", "away_team"), "match_id"
        )
        .withColumn("side", side())
        .filter("side IS NOT NULL")
        .groupBy("match_id", "home_team", "away_team")
        .agg(count("*").alias("sides"), *map(expr, pivot_exprs))
        .filter("sides = 2")
        .drop("sides")
    )


def compute_first_half_totals(events: DataFrame) -> DataFrame:
    return (
        events.filter("period = 1")
        .groupBy("match_id", "team")
        .agg(*event_aggregates(*HALF_TOTALS))
    )


def first_half_features(totals: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return team names and ``MATCH_FEATURES`` per match from the output of :func:`compute_first_half_totals`.

    ``fixtures`` provides each match's ``home_team`` and ``away_team``; events of other teams are ignored.
    """
    total_events = expr("home_event_count + away_event_count")
    derived_columns = {}
    for name in SIDES:
        derived_columns[f"{name}_possession_count"] = percentage(
            f"{name}_event_count", total_events
        )
        derived_columns[f"{name}_pass_completion"] = coalesce_zero(
            ratio(f"{name}_completed_passes", f"{name}_passes")
        )
    pivoted = pivot_home_away(totals, fixtures, HALF_TOTALS).withColumns(
        derived_columns
    )
    return pivoted.select("match_id", "home_team", "away_team", *MATCH_FEATURES)


def build_latest_window_features(
    latest_windows: DataFrame, fixtures: DataFrame
) -> DataFrame:
    """Return team names, window starts and ``MATCH_FEATURES`` per match from each team's latest windows.

    The window tables do not count duels or tackles, so those features are 0.
    """
    team_stats = latest_windows.withColumnsRenamed(
        {
            "team_name": "team",
            "possession_percentage": "possession_count",
            "possession_window": "window_start",
        }
    ).selectExpr("*", "0L AS duels", "0L AS tackles")
    return pivot_home_away(team_stats, fixtures, ["window_start", *SIDE_FEATURES])


def build_features_by_window(window_stats: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Build point-in-time features for each match window, starting once both sides have events.

    This mirrors :func:`build_latest_window_features` as of each window. ``window_stats`` must contain all windows of
    its matches. Each side's possession, shot and passing metrics are forward-filled, so no row uses a later window.
    """
    source_columns = {
        "possession_count": "possession_percentage",
        "shots": "shots_count",
        "xg": "total_xg",
        "passes": "total_passes",
        "completed_passes": "completed_passes",
    }
    side_columns = {
        f"{name}_{target}": when(side() == name, col(source))
        for name in SIDES
        for target, source in source_columns.items()
    }
    running_window = Window.partitionBy("match_id").orderBy("window_start")
    completion_columns = {
        f"{name}_pass_completion": ratio(f"{name}_completed_passes", f"{name}_passes")
        for name in SIDES
    }
    return (
        window_stats.withColumnRenamed("team_name", "team")
        .join(fixtures, "match_id")
        .repartition("match_id")
        .groupBy("match_id", "window_start")
        .agg(*(F.max(value).alias(name) for name, value in side_columns.items()))
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(running_window)
                for name in side_columns
            }
        )
        .dropna(subset=[f"{name}_possession_count" for name in SIDES])
        .withColumns(completion_columns)
        .fillna(0, [*side_columns, *completion_columns])
    )


def with_result_label(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each match's final result as ``label``, null if either score is unknown."""
    results = catalog.select(
        "match_id", match_result("home_score", "away_score").alias("label")
    )
    return matches.join(results, "match_id", "left")


def compute_match_results(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each match's goals and result from the catalogue score, falling back to counting goal events.

    The fallback misses own goals. Goal events are deduplicated by ``id``.
    """
    has_score = expr("home_score IS NOT NULL AND away_score IS NOT NULL")
    catalog_scores = catalog.filter(has_score).selectExpr(
        "match_id",
        "bigint(home_score) AS home_goals",
        "bigint(away_score) AS away_goals",
        "'catalog' AS source",
    )
    event_scores = (
        events.groupBy("match_id", "team")
        .agg(expr("count(DISTINCT if(shot_outcome = 'Goal', id, NULL)) AS goals"))
        .join(catalog.filter(~has_score), "match_id")
        .groupBy("match_id")
        .agg(
            *(
                expr(f"sum(if(team = {name}_team, goals, 0)) AS {name}_goals")
                for name in SIDES
            )
        )
        .withColumn("source", lit("events"))
    )
    result = match_result("home_goals", "away_goals").alias("result")
    return catalog_scores.unionByName(event_scores).select(
        "match_id", "home_goals", "away_goals", result, "source"
    )


def infer_sides(events: DataFrame) -> DataFrame:
    """Infer fixtures without a catalogue: the first team in arrival order is home and the second is away."""
    arrival_columns = arrival_order_columns(events)
    team_rank = row_number().over(Window.partitionBy("match_id").orderBy("first_seen"))
    return (
        events.filter("match_id IS NOT NULL AND team IS NOT NULL")
        .groupBy("match_id", "team")
        .agg(
            F.min(
                arrival_columns[0]
                if len(arrival_columns) == 1
                else struct(*arrival_columns)
            ).alias("first_seen")
        )
        .withColumn("place", team_rank)
        .groupBy("match_id")
        .agg(
            expr("max(if(place = 1, team, NULL)) AS home_team"),
            expr("max(if(place = 2, team, NULL)) AS away_team"),
            count("*").alias("teams_seen"),
        )
        .filter("teams_seen >= 2")
    )


def validate_inferred_sides(inferred: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``agrees_with_catalog`` to the output of :func:`infer_sides`; null for matches missing from the catalogue."""
    fixture = struct("home_team", "away_team")
    catalog_fixtures = catalog.select("match_id", fixture.alias("listed"))
    return inferred.join(catalog_fixtures, "match_id", "left").select(
        *inferred.columns, (fixture == col("listed")).alias("agrees_with_catalog")
    )
