"""Data profiling for the event history: counts, event types and column completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_distinct,
    desc,
    explode,
    hll_union_agg,
    struct,
)

from matchflow.functions.clock import utc_date
from matchflow.functions.play import sum_partial_aggregates, event_aggregates
from matchflow.functions.sketches import distinct_estimate, distinct_sketch
from matchflow.operators.running import with_row_number


def profile_columns(df: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    """Report the presence, null count and null rate of each expected column in a single pass."""
    actual_columns = set(df.columns)
    non_null_counts_sql = ", ".join(
        f"'{name}', "
        + (f"count(`{name}`)" if name in actual_columns else "bigint(NULL)")
        for name in expected_columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({non_null_counts_sql}) AS filled")
        .select("row_count", explode("filled").alias("column_name", "filled"))
        .selectExpr(
            "column_name",
            "filled IS NOT NULL AS present",
            "row_count",
            "row_count - coalesce(filled, 0) AS null_count",
            "try_divide(row_count - coalesce(filled, 0), row_count) AS null_share",
        )
    )


def count_events_by(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(*event_aggregates("event_count"))


def summary(events: DataFrame) -> DataFrame:
    """Return one row with exact event, match and team counts. A null match or team counts as a distinct value."""
    return count_events_by(events, "match_id", "team").agg(
        *sum_partial_aggregates("event_count"),
        count_distinct(struct("match_id")).alias("match_count"),
        count_distinct(struct("team")).alias("team_count"),
    )


def compute_approx_summary(history: DataFrame) -> DataFrame:
    """Estimate distinct event, match, team and player counts per write date and overall (null date).

    Only HLL sketches are shuffled, and the overall row merges the daily sketches, so the history is scanned once.
    """
    source_columns = {
        "event_ids": "id",
        "match_count": "match_id",
        "team_count": "team",
        "player_count": "player",
    }
    daily_sketches = history.groupBy(utc_date("written_at").alias("write_date")).agg(
        count("*").alias("row_count"),
        *(
            distinct_sketch(column).alias(name)
            for name, column in source_columns.items()
        ),
    )
    overall_sketches = daily_sketches.agg(
        *sum_partial_aggregates("row_count"),
        *(hll_union_agg(name).alias(name) for name in source_columns),
    )
    return daily_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    ).select(
        "write_date",
        "row_count",
        *(distinct_estimate(name).alias(name) for name in source_columns),
    )


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count events per type and rank by descending count, breaking ties by type name."""
    order_by = [desc("event_count"), asc_nulls_last("type")]
    return with_row_number(count_events_by(events, "type"), "type_rank", [], order_by)
