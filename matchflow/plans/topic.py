"""Batch jobs over the messages in the event topic."""

from pyspark.sql import DataFrame, SparkSession

from matchflow.operators.messages import (
    decode_events,
    encode_events,
    inspect_messages,
    preview_messages,
)
from matchflow.operators.quality import audit_lateness
from matchflow.plans.common_sql import TOPIC_EVENTS, with_time_columns_sql
from matchflow.schema import CORE_EVENT
from matchflow.sources.tables import Tables


def peek_topic(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Decode the first ``count`` messages in the topic without consuming them."""
    return preview_messages(Tables(spark, data_dir).topic.read(), count)


PEEK_TOPIC_SQL = f"""
    SELECT row_number() OVER (ORDER BY topic_partition, topic_offset)::INTEGER AS row_no,
           topic_partition, topic_offset, id, match_id, index, type, team
    FROM {TOPIC_EVENTS}
    QUALIFY row_no <= 10
"""


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message with the core event schema, flagging and retaining corrupt records."""
    return inspect_messages(Tables(spark, data_dir).topic.read(), CORE_EVENT).drop(
        "sent_at"
    )


_CORE_FIELDS = ", ".join(f'"{name}"' for name in CORE_EVENT.names)
_HAS_TYPE_MISMATCH = " OR ".join(
    f"""("{name}" IS NULL AND (document ->> '{name}') IS NOT NULL)"""
    for name in CORE_EVENT.names
)

PARSE_MESSAGES_SQL = f"""
    SELECT topic_partition, topic_offset, {_CORE_FIELDS},
           document IS NULL OR {_HAS_TYPE_MISMATCH} AS is_corrupt,
           CASE WHEN is_corrupt THEN value END AS corrupt_record
    FROM {TOPIC_EVENTS}
"""


def encode_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize every stored event back to the wire format, for replaying the history to other consumers."""
    return encode_events(Tables(spark, data_dir).events).select(
        "arrival_no", "match_id", "value"
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event lateness per match to check whether a five-minute watermark is sufficient."""
    tables = Tables(spark, data_dir)
    return audit_lateness(
        decode_events(tables.topic.read(), "match_id", "period", "timestamp"),
        tables.catalog,
    )


LATE_EVENT_AUDIT_SQL = f"""
    SELECT match_id, count(*) AS event_count, count(*) FILTER (lag > 0) AS out_of_order,
           count(*) FILTER (lag >= 300000) AS late_events, max(lag) AS max_lag_ms
    FROM (
        SELECT match_id, greatest(0, max(epoch_ms(event_time)) OVER sent_before - epoch_ms(event_time)) AS lag
        FROM {with_time_columns_sql(TOPIC_EVENTS)}
        WHERE event_time IS NOT NULL
        WINDOW sent_before AS (
            PARTITION BY match_id ORDER BY epoch_us(sent_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    )
    GROUP BY match_id
"""
