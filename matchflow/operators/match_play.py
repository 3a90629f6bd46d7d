"""Shot, possession, pressure and distance metrics, computed from the latest record of each event."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from matchflow.functions.pitch import Point, zone_coordinates
from matchflow.functions.play import (
    CARRY,
    COMPLETED_PASS,
    PASS,
    SHOT,
    SIDES,
    coalesce_zero,
    ratio,
    side,
    sum_partial_aggregates,
    event_aggregates,
)
from matchflow.operators.copies import deduplicate_keep_latest
from matchflow.operators.running import (
    running_count,
    running_max,
    running_sum,
    with_running_aggregates,
)
from matchflow.operators.skew import lookup_join


def xg_timeline(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return home and away shots numbered in play order, with both sides' running xG and goals including that shot."""
    columns = [
        "arrival_no",
        "match_id",
        "index",
        "minute",
        "team",
        "shot_xg",
        "shot_outcome",
    ]
    shots = deduplicate_keep_latest(
        history, columns, where=f"{SHOT} AND index IS NOT NULL"
    )
    shots_with_side = (
        lookup_join(
            shots, catalog.select("match_id", "home_team", "away_team"), "match_id"
        )
        .select("id", *columns, side().alias("side"))
        .filter("side IS NOT NULL")
    )
    metrics = {"xg": "shot_xg", "goals": "int(shot_outcome = 'Goal')"}
    running_totals = {
        f"{name}_{metric}": running_sum(expr(f"if(side = '{name}', {value}, NULL)"))
        for metric, value in metrics.items()
        for name in SIDES
    }
    return with_running_aggregates(
        shots_with_side,
        ["match_id"],
        ["index", "arrival_no"],
        {"shot_no": running_count(), **running_totals},
        history.filter(SHOT),
    ).select("match_id", "shot_no", "id", "minute", "side", "shot_xg", *running_totals)


def shot_assists(history: DataFrame) -> DataFrame:
    """Return each shot with the last completed pass the shooter received earlier in the same possession.

    Passes and shots are merged into one sequence per player, so each shot matches at most one pass.
    """
    valid_pass_sql = f"""{COMPLETED_PASS} AND match_id IS NOT NULL AND possession IS NOT NULL AND team IS NOT NULL
                      AND pass_recipient IS NOT NULL AND index IS NOT NULL"""
    columns = [
        "arrival_no",
        "match_id",
        "possession",
        "index",
        "type",
        "team",
        "player",
        "pass_recipient",
        "shot_xg",
    ]
    passes_and_shots = deduplicate_keep_latest(
        history, columns, where=f"{SHOT} OR {valid_pass_sql}"
    ).selectExpr(
        "*", f"{PASS} AS is_pass", f"if({PASS}, pass_recipient, player) AS on_the_ball"
    )
    last_pass = running_max(
        expr("if(is_pass, struct(index, arrival_no, id, player), NULL)")
    )
    # Shots sort before passes with the same index, and null indexes sort first, so neither case matches the pass.
    events_with_assist = with_running_aggregates(
        passes_and_shots,
        ["match_id", "possession", "team", "on_the_ball"],
        ["index", "is_pass"],
        {"assist": last_pass},
        history,
    )
    return events_with_assist.filter("NOT is_pass").selectExpr(
        "id AS shot_id",
        "match_id",
        "team",
        "player",
        "shot_xg",
        "assist.id AS pass_id",
        "assist.player AS passer",
    )


def with_zone(events: DataFrame, name: str, location_sql: str) -> DataFrame:
    """Add the pitch zone number of ``location_sql`` as column ``name``; null if unparseable or off the pitch."""
    x, y = Point.parse(expr(location_sql))
    zone = Point(col("_x"), col("_y")).zone()
    return (
        events.withColumns({"_x": x, "_y": y}).withColumn(name, zone).drop("_x", "_y")
    )


def shot_zone_map(history: DataFrame) -> DataFrame:
    """Aggregate shots, goals and xG per team and pitch zone."""
    events_with_zone = with_zone(
        history, "zone", f"if({SHOT} AND team IS NOT NULL, location, NULL)"
    )
    return (
        deduplicate_keep_latest(
            events_with_zone,
            ["team", "zone", "type", "shot_xg", "shot_outcome"],
            where="zone IS NOT NULL",
        )
        .groupBy("team", "zone")
        .agg(*event_aggregates("shots", "goals", "xg", "shots_with_xg"))
        .select(
            "team",
            *zone_coordinates("zone"),
            "shots",
            "goals",
            col("xg").alias("total_xg"),
            ratio("xg", "shots_with_xg").alias("avg_xg"),
        )
    )


def possession_sequences(history: DataFrame) -> DataFrame:
    """Return one row per possession: how it started and ended, the possession team, and its passes, shots and xG."""
    possession_keys = ["match_id", "possession"]
    columns = [
        *possession_keys,
        "arrival_no",
        "index",
        "type",
        "team",
        "possession_team",
        "play_pattern",
        "shot_xg",
    ]
    events = deduplicate_keep_latest(
        history,
        columns,
        where="match_id IS NOT NULL AND possession IS NOT NULL AND index IS NOT NULL",
    )

    def first_non_null(column: str) -> Column:
        return expr(
            f"min(if({column} IS NOT NULL, struct(index, arrival_no, {column}), NULL))"
        )

    def sum_for_possession_team(metric: str) -> Column:
        return expr(f"sum(if(team = holder.possession_team, {metric}, 0)) AS {metric}")

    # The possession team is only known after aggregating the whole possession, so pre-aggregate metrics for every team.
    team_totals = events.groupBy(*possession_keys, "team").agg(
        first_non_null("possession_team").alias("holder"),
        first_non_null("play_pattern").alias("opening"),
        F.min("index").alias("first_index"),
        expr("max(struct(index, arrival_no, type)) AS ending"),
        *event_aggregates("event_count", "passes", "shots", "xg"),
    )
    return (
        team_totals.withColumn(
            "holder", F.min("holder").over(Window.partitionBy(*possession_keys))
        )
        .groupBy(*possession_keys)
        .agg(
            expr("min(holder.possession_team) AS possession_team"),
            expr("min(opening).play_pattern AS play_pattern"),
            expr("min(first_index) AS first_index"),
            expr("max(ending).index AS last_index"),
            expr("max(ending).type AS last_type"),
            *sum_partial_aggregates("event_count"),
            *map(sum_for_possession_team, ["passes", "shots", "xg"]),
        )
    )


def compute_pressure_and_distance(history: DataFrame) -> DataFrame:
    """Compute the under-pressure rate, pressured pass completion, and pass and carry distances per match and team."""
    columns = [
        "match_id",
        "team",
        "type",
        "under_pressure",
        "pass_outcome",
        "pass_length",
        "location",
        "end_location",
    ]
    carry_distance = when(
        expr(CARRY), Point.parse("location").distance_to(Point.parse("end_location"))
    )
    return (
        deduplicate_keep_latest(
            history, columns, where="match_id IS NOT NULL AND team IS NOT NULL"
        )
        .groupBy("match_id", "team")
        .agg(
            expr("count_if(under_pressure) / count(*) AS pressure_rate"),
            ratio(
                expr(f"count_if(under_pressure AND {COMPLETED_PASS})"),
                expr(f"count_if(under_pressure AND {PASS})"),
            ).alias("pressured_pass_completion"),
            coalesce_zero(expr(f"sum(if({PASS}, pass_length, NULL))")).alias(
                "pass_distance"
            ),
            coalesce_zero(F.sum(carry_distance)).alias("carry_distance"),
        )
    )
