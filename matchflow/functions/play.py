"""Shared predicates and aggregates for match events such as shots, completed passes, goals and tackles.

String comparisons are exact and never match null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

SIDES = ("home", "away")

SHOT = "type = 'Shot'"
GOAL = f"{SHOT} AND shot_outcome = 'Goal'"
PASS = "type = 'Pass'"
# The feed leaves the outcome null for most completed passes.
COMPLETED_PASS = f"{PASS} AND (pass_outcome IS NULL OR pass_outcome = 'Complete')"
CARRY = "type = 'Carry'"
DUEL = "type = 'Duel'"
TACKLE = f"{DUEL} AND duel_type = 'Tackle'"

# All of these aggregates are additive, so streaming jobs and two-stage aggregations can merge partial results
# by summing them.
_EVENT_AGGREGATES = {
    "event_count": "count(*)",
    "shots": f"count_if({SHOT})",
    "goals": f"count_if({GOAL})",
    "xg": f"coalesce(sum(if({SHOT}, shot_xg, NULL)), 0D)",
    "shots_with_xg": f"count(if({SHOT}, shot_xg, NULL))",
    "passes": f"count_if({PASS})",
    "completed_passes": f"count_if({COMPLETED_PASS})",
    "duels": f"count_if({DUEL})",
    "tackles": f"count_if({TACKLE})",
    "events_without_pass_outcome": "count_if(pass_outcome IS NULL)",
    "xg_sum": "coalesce(sum(shot_xg), 0D)",
    "xg_values": "count(shot_xg)",
    "pass_length_sum": "coalesce(sum(pass_length), 0D)",
    "pass_length_values": "count(pass_length)",
}


def event_aggregates(*names: str) -> list[Column]:
    """Return the named aggregates. ``xg`` covers shots only; ``xg_sum`` and ``xg_values`` cover all event types."""
    return [expr(f"{_EVENT_AGGREGATES[name]} AS {name}") for name in names]


def sum_partial_aggregates(*names: str) -> list[Column]:
    """Return expressions that sum partial aggregates, keeping their column names and defaulting to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is 0."""
    return try_divide(numerator, denominator)


def percentage(numerator: str, denominator: Column | str) -> Column:
    """Return the ratio as a percentage (0 to 100)."""
    return ratio(col(numerator) * 100.0, denominator)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def side(team_col: str = "team") -> Column:
    """Return ``home`` or ``away`` if the team matches the row's ``home_team`` or ``away_team``, otherwise null."""
    return expr(
        f"CASE {team_col} WHEN home_team THEN 'home' WHEN away_team THEN 'away' END"
    )


def match_result(home_goals_col: str, away_goals_col: str) -> Column:
    """Return ``home_win``, ``away_win`` or ``draw``, or null if either goal count is null."""
    home = col(home_goals_col)
    away = col(away_goals_col)
    return (
        when(home > away, "home_win")
        .when(home < away, "away_win")
        .when(home == away, "draw")
    )
