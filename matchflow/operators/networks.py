"""Iterative graph ratings: player PageRank, expected threat per zone and team strength.

Each deduplicates the events, aggregates them into a weighted graph and iterates on the graph instead of the events.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from matchflow.functions.pitch import ZONE_COUNT, zone_coordinates
from matchflow.functions.play import (
    CARRY,
    COMPLETED_PASS,
    PASS,
    SHOT,
    sum_partial_aggregates,
    event_aggregates,
)
from matchflow.operators.copies import deduplicate_keep_latest
from matchflow.operators.features import pivot_home_away
from matchflow.operators.match_play import with_zone
from matchflow.operators.players import HAS_TEAMMATE_RECIPIENT
from matchflow.operators.propagation import propagate, propagate_with_joins
from matchflow.storage.workspace import materialize


def compute_player_pagerank(
    history: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each player's weighted PageRank in the team's network of completed passes. A team's scores sum to 1.

    The score of a dangling node (a player with no completed passes) is redistributed evenly across the team.
    """
    passes = deduplicate_keep_latest(
        history,
        ["team", "player", "pass_recipient"],
        f"{COMPLETED_PASS} AND {HAS_TEAMMATE_RECIPIENT}",
    )
    pass_counts = materialize(
        passes.selectExpr(
            "team AS network", "player AS source", "pass_recipient AS target"
        )
        .groupBy("network", "source", "target")
        .count()
    )
    players = materialize(
        pass_counts.selectExpr(
            "network",
            "stack(2, source, count, 0L, target, 0L, count) AS (node, passes_made, passes_received)",
        )
        .groupBy("network", "node")
        .agg(*sum_partial_aggregates("passes_made", "passes_received"))
    )
    initial_scores = players.groupBy("network").agg(expr("1 / count(*) AS value"))
    nodes = players.join(initial_scores, "network").withColumns(
        {
            "base": (1 - damping) * col("value"),
            "spread": when(col("passes_made") == 0, damping * col("value")).otherwise(
                0.0
            ),
        }
    )
    links = pass_counts.join(
        players.withColumnRenamed("node", "source"), ["network", "source"]
    ).select(
        "network",
        "source",
        "target",
        (damping * expr("count / passes_made")).alias("weight"),
    )
    return propagate(nodes, links, iterations).selectExpr(
        "network AS team",
        "node AS player",
        "passes_made",
        "passes_received",
        "value AS score",
    )


def compute_expected_threat(history: DataFrame, actions_ahead: int = 10) -> DataFrame:
    """Compute the xG expected within the next ``actions_ahead`` shots, passes and carries, per team and pitch zone.

    A shot is valued at its xG, a carry or completed pass at the threat of its destination zone, and a turnover at 0.
    """
    origin = f"if(team IS NOT NULL AND ({SHOT} OR {PASS} OR {CARRY}), location, NULL)"
    destination = f"CASE WHEN {CARRY} THEN end_location WHEN {COMPLETED_PASS} THEN pass_end_location END"
    zoned_events = with_zone(with_zone(history, "zone", origin), "reached", destination)
    actions = deduplicate_keep_latest(
        zoned_events,
        ["team", "zone", "reached", "type", "shot_xg"],
        where="zone IS NOT NULL",
    )
    zone_value_expr = "aggregate(cell.moves, cell.xg, (worth, move) -> worth + move.event_count * threat[move.reached])"
    threat_expr = f"""aggregate(array_repeat(0, {actions_ahead}), array_repeat(0D, {ZONE_COUNT}),
                           (threat, step) -> transform(grid, cell -> coalesce({zone_value_expr} / cell.actions, 0D)))"""
    return (
        _build_action_grids(actions)
        .selectExpr("team", "grid.actions AS actions", f"{threat_expr} AS threat")
        .selectExpr("team", "posexplode(arrays_zip(actions, threat)) AS (zone, cell)")
        .select("team", *zone_coordinates("zone"), "cell.actions", "cell.threat")
        .filter("actions IS NOT NULL")
    )


def _build_action_grids(actions: DataFrame) -> DataFrame:
    """Build one row per team with a ``grid`` array holding each zone's ``actions``, ``xg`` and outgoing ``moves``.

    Actions are pre-aggregated by origin and destination, which leaves at most 96 * 97 rows per team.
    """
    moves_expr = "collect_list(if(reached IS NOT NULL, struct(reached, event_count), NULL)) AS moves"
    return (
        actions.groupBy("team", "zone", "reached")
        .agg(*event_aggregates("event_count", "xg"))
        .repartition("team")
        .groupBy("team", "zone")
        .agg(
            expr("sum(event_count) AS actions"), expr("sum(xg) AS xg"), expr(moves_expr)
        )
        .groupBy("team")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(zone, struct(actions, xg, moves)))) AS cells"
            )
        )
        .selectExpr(
            "team",
            f"transform(sequence(0, {ZONE_COUNT - 1}), zone -> try_element_at(cells, zone)) AS grid",
        )
    )


def compute_strength_ratings(
    history: DataFrame, catalog: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute each team's xG margin per match, adjusted for opponent strength across all competitions.

    Dividing by the match count plus one shrinks ratings based on few matches towards 0 and ensures convergence.
    All teams form one graph, which grows with the data and is therefore always iterated with joins.
    """
    events = deduplicate_keep_latest(history, ["match_id", "team", "type", "shot_xg"])
    team_xg = events.groupBy("match_id", "team").agg(*event_aggregates("xg"))
    unpivot_expr = """stack(2, home_team, away_team, home_xg - away_xg, away_team, home_team, away_xg - home_xg)
                    AS (node, opponent, margin)"""
    matchups = materialize(
        pivot_home_away(team_xg, catalog, ["xg"])
        .selectExpr(unpivot_expr)
        .groupBy("node", "opponent")
        .agg(count("*").alias("match_count"), *sum_partial_aggregates("margin"))
        .withColumn("network", lit(0))
    )
    teams = materialize(
        matchups.groupBy("network", "node")
        .agg(*sum_partial_aggregates("match_count", "margin"))
        .selectExpr("*", "margin / (match_count + 1) AS base", "0D AS value")
    )
    links = materialize(
        matchups.join(
            teams.selectExpr("node", "match_count + 1 AS divisor"), "node"
        ).selectExpr(
            "network",
            "opponent AS source",
            "node AS target",
            "match_count / divisor AS weight",
        )
    )
    return propagate_with_joins(teams, links, iterations).selectExpr(
        "node AS team",
        "match_count",
        "margin / match_count AS avg_margin",
        "value AS rating",
    )
