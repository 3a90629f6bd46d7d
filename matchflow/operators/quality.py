"""Data quality checks for stored and incoming events: validation rules, team names, completeness and lateness."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    regexp_replace,
    trim,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from matchflow.functions.clock import WINDOW, has_valid_clock, to_micros
from matchflow.functions.play import (
    SIDES,
    coalesce_zero,
    side,
    sum_partial_aggregates,
    event_aggregates,
)
from matchflow.operators.events import filter_timed_events
from matchflow.operators.running import running_max, with_running_aggregates
from matchflow.storage.workspace import materialize


def require_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return ``df`` if it has every column of ``schema``; otherwise raise a ``ValueError`` listing the missing ones."""
    missing_cols = [name for name in schema.names if name not in df.columns]
    if missing_cols:
        raise ValueError(
            f"the table lacks the declared columns: {', '.join(missing_cols)}"
        )
    return df


def with_validation_errors(events: DataFrame) -> DataFrame:
    """Add ``reasons``: a comma-separated list of failed validation rules, or null for a valid event."""
    rules = {
        "no_match": expr("match_id IS NULL"),
        "no_team": expr("team IS NULL"),
        "shot_without_xg": expr("type = 'Shot' AND shot_xg IS NULL"),
        "xg_out_of_range": expr("shot_xg NOT BETWEEN 0 AND 1"),
        "bad_clock": ~has_valid_clock().eqNullSafe(True),
    }
    reasons = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return events.withColumn("reasons", nullif(reasons, lit("")))


def audit_completeness(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report missing and duplicate events for each match in either table, based on the event ``index``.

    Observed indexes are aggregated into 64-bit bitmasks, so only a few rows per match are shuffled.
    """
    match_counts = (
        history.filter("match_id IS NOT NULL")
        .selectExpr("match_id", "if(index >= 1, index, NULL) AS index")
        .groupBy("match_id", expr("index div 64 AS block"))
        .agg(
            expr("count(*) AS stored_rows"),
            expr("count(index) AS indexed_rows"),
            expr("max(index) AS last_index"),
            expr("bit_count(bit_or(shiftleft(1L, index % 64))) AS indexes"),
        )
        .groupBy("match_id")
        .agg(
            expr("sum(stored_rows) AS stored_rows"),
            expr("max(last_index) AS last_index"),
            expr("max(last_index) - sum(indexes) AS missing_events"),
            expr("sum(indexed_rows) - sum(indexes) AS surplus_rows"),
        )
    )
    status = expr(
        """CASE WHEN listed IS NULL THEN 'unknown_match' WHEN stored_rows IS NULL THEN 'no_events'
                WHEN missing_events > 0 THEN 'gaps' WHEN surplus_rows > 0 THEN 'repeats' ELSE 'ok' END"""
    )
    return match_counts.join(
        catalog.selectExpr("match_id", "true AS listed"), "match_id", "full"
    ).select(
        "match_id",
        coalesce_zero("stored_rows").alias("stored_rows"),
        "last_index",
        coalesce_zero("missing_events").alias("missing_events"),
        coalesce_zero("surplus_rows").alias("surplus_rows"),
        status.alias("status"),
    )


def team_name_audit(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report event team names that match neither the home nor the away team of their match in the catalog.

    Such events are excluded from the match's metrics. ``catalog_team`` is the team that matches when case, whitespace
    and Unicode form are normalized, or null if neither does.
    """

    def normalize_name(col_name: str) -> Column:
        return collate(trim(regexp_replace(col_name, r"[\s\p{Z}]+", " ")), "UNICODE_CI")

    catalog_team = coalesce(
        *(
            when(
                normalize_name("team") == normalize_name(f"{prefix}_team"),
                col(f"{prefix}_team"),
            )
            for prefix in SIDES
        )
    )
    return (
        history.filter("team IS NOT NULL")
        .groupBy("match_id", "team")
        .agg(*event_aggregates("event_count"))
        .join(catalog, "match_id")
        .filter(side().isNull())
        .groupBy("team", catalog_team.alias("catalog_team"))
        .agg(count("*").alias("match_count"), *sum_partial_aggregates("event_count"))
    )


def audit_lateness(
    events: DataFrame, catalog: DataFrame, allowed_delay: timedelta = WINDOW
) -> DataFrame:
    """Report, per match, how far events lag behind the maximum event time sent so far for that match.

    ``late_events`` counts the events that a watermark of ``allowed_delay`` could drop.
    """
    timed_events = materialize(
        filter_timed_events(events, catalog).select(
            "match_id", "sent_at", unix_micros("event_time").alias("played_at")
        )
    )
    # Break ties in sent_at by event time, so events sent together never count as late relative to each other.
    with_max_event_time = with_running_aggregates(
        timed_events,
        ["match_id"],
        ["sent_at", "played_at"],
        {"front": running_max(col("played_at"))},
    )
    return (
        with_max_event_time.selectExpr("match_id", "front - played_at AS lag")
        .groupBy("match_id")
        .agg(
            expr("count(*) AS event_count"),
            expr("count_if(lag > 0) AS out_of_order"),
            expr(f"count_if(lag >= {to_micros(allowed_delay)}) AS late_events"),
            expr("max(lag) div 1000 AS max_lag_ms"),
        )
    )
