"""Event deduplication. Retries, replays and corrections store the same ``id`` multiple times.

Spark applies the ``row_number`` limit within each task before the shuffle, so a heavily duplicated event does not
cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, count_distinct, desc, expr, struct, when

from matchflow.schema import MESSAGE_POSITION


def arrival_order_columns(events: DataFrame) -> list[str]:
    """Return the arrival sort keys: ``sent_at`` (if present) and ``arrival_no``, or else the message position."""
    if "arrival_no" not in events.columns:
        return MESSAGE_POSITION.names
    return ["sent_at", "arrival_no"] if "sent_at" in events.columns else ["arrival_no"]


def deduplicate_keep_latest(
    events: DataFrame, columns: Sequence[str] | None = None, where: str | None = None
) -> DataFrame:
    """Deduplicate by ``id``, keeping the latest arrival so corrections take precedence. Null ids are dropped.

    Returns ``id`` and ``columns`` (all by default). The SQL predicate ``where`` applies after deduplication, because a
    correction can change an event's type. Rows that fail it have their payload nulled out before the shuffle.
    """
    value_columns = [name for name in columns or events.columns if name != "id"]
    if where is None:
        return _deduplicate_by_id(events, desc).select("id", *value_columns)
    masked = events.select(
        "id",
        *arrival_order_columns(events),
        when(expr(where), struct(*value_columns)).alias("wanted")
    )
    return (
        _deduplicate_by_id(masked, desc)
        .filter("wanted IS NOT NULL")
        .select("id", "wanted.*")
    )


def deduplicate_keep_first(events: DataFrame) -> DataFrame:
    """Deduplicate by ``id``, keeping the earliest arrival. Null ids are dropped."""
    return _deduplicate_by_id(events, asc)


def with_duplicate_counts(deduplicated: DataFrame, history: DataFrame) -> DataFrame:
    """Add each id's row count and distinct delivery count in ``history``. A retry stores the same delivery twice."""
    duplicate_counts = (
        history.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            count("*").alias("stored_copies"),
            count_distinct("arrival_no").alias("deliveries"),
        )
        .filter("stored_copies > 1")
    )
    return deduplicated.join(duplicate_counts, "id", "left").fillna(
        1, ["stored_copies", "deliveries"]
    )


def _deduplicate_by_id(
    events: DataFrame, sort_direction: Callable[[str], Column]
) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy(
            *map(sort_direction, arrival_order_columns(events))
        )
    )
    return (
        events.filter("id IS NOT NULL")
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )
