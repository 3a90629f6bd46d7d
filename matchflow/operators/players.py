"""Player season totals, xG rankings and pass networks. Events are deduplicated, keeping the latest record.

Players are keyed by team and name, so players with the same name at different clubs are not merged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, row_number

from matchflow.functions.play import PASS, SHOT, ratio, event_aggregates
from matchflow.operators.copies import deduplicate_keep_latest
from matchflow.operators.seasons import SEASON_KEY
from matchflow.operators.skew import lookup_join

HAS_TEAM_AND_PLAYER = "team IS NOT NULL AND player IS NOT NULL"
HAS_TEAMMATE_RECIPIENT = "team IS NOT NULL AND player <> pass_recipient"


def _with_season(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return lookup_join(df, catalog.select("match_id", *SEASON_KEY), "match_id")


def compute_season_stats(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each player's match count and shooting, passing and duel statistics per competition and season."""
    fields = [
        "match_id",
        "team",
        "player",
        "type",
        "shot_xg",
        "shot_outcome",
        "pass_outcome",
        "duel_type",
    ]
    return (
        _with_season(
            deduplicate_keep_latest(history, fields, where=HAS_TEAM_AND_PLAYER), catalog
        )
        .groupBy(*SEASON_KEY, "team", "player")
        .agg(
            count_distinct("match_id").alias("match_count"),
            *event_aggregates(
                "event_count",
                "shots",
                "goals",
                "xg",
                "passes",
                "completed_passes",
                "duels",
                "tackles",
            ),
        )
        .select(
            *SEASON_KEY,
            *[
                "team",
                "player",
                "match_count",
                "event_count",
                "shots",
                "goals",
                "xg",
                "passes",
            ],
            ratio("completed_passes", "passes").alias("pass_completion"),
            "duels",
            "tackles",
        )
    )


def get_top_players_by_xg(
    history: DataFrame, catalog: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` players by total xG in each competition and season.

    Spark applies the limit within each task before the ranking shuffle, so no task sees a whole season's players.
    """
    shots = deduplicate_keep_latest(
        history,
        ["match_id", "team", "player", "shot_xg"],
        where=f"{SHOT} AND {HAS_TEAM_AND_PLAYER} AND shot_xg IS NOT NULL",
    )
    # Rank on xG rounded to six decimals so floating-point summation order does not affect the ranking.
    rank_window = Window.partitionBy(*SEASON_KEY).orderBy(
        desc("ranked_xg"), "team", "player"
    )
    return (
        _with_season(shots, catalog)
        .groupBy(*SEASON_KEY, "team", "player")
        .agg(count("*").alias("shots"), F.sum("shot_xg").alias("total_xg"))
        .withColumn("ranked_xg", F.round("total_xg", 6))
        .select(
            *SEASON_KEY,
            row_number().over(rank_window).alias("xg_rank"),
            "team",
            "player",
            "shots",
            "total_xg",
        )
        .filter(col("xg_rank") <= limit)
    )


def pass_network(history: DataFrame) -> DataFrame:
    """Compute pass counts, completions, mean length and share of the passer's passes per team, passer and recipient."""
    fields = ["team", "player", "pass_recipient", "type", "pass_outcome", "pass_length"]
    return (
        deduplicate_keep_latest(
            history, fields, where=f"{PASS} AND {HAS_TEAMMATE_RECIPIENT}"
        )
        .groupBy(
            "team",
            col("player").alias("passer"),
            col("pass_recipient").alias("recipient"),
        )
        .agg(
            *event_aggregates("passes", "completed_passes"),
            avg("pass_length").alias("avg_pass_length"),
        )
        .withColumn(
            "passer_share",
            ratio("passes", F.sum("passes").over(Window.partitionBy("team", "passer"))),
        )
    )
