"""Decode raw messages into typed events and encode events back into messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    json_object_keys,
    struct,
    when,
)
from pyspark.sql.types import StructType

from matchflow.functions.json_text import (
    StrictJsonParser,
    encode_json,
    may_contain_word,
)
from matchflow.functions.mapping import IDENTITY_MAPPING, FieldMapping
from matchflow.functions.play import SHOT
from matchflow.operators.running import get_first_rows
from matchflow.schema import ARRIVAL, EVENT, MESSAGE_POSITION, select_event_schema


def evaluate_once(column: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into every filter on its result."""
    return explode_outer(array(column))


def parse_events(
    messages: DataFrame,
    schema: StructType = EVENT,
    mapping: FieldMapping = IDENTITY_MAPPING,
) -> DataFrame:
    """Parse batch or streaming messages, adding the fields of ``schema`` and two status flags. No row is dropped.

    A missing or mistyped field is null and leaves the other fields intact. ``is_readable`` is true if the message is
    one complete JSON object; otherwise all fields are null. ``is_corrupt`` is true if the message is unreadable or
    has a mistyped field.
    """
    parser = StrictJsonParser(mapping.wire_schema(schema))
    parsed = col("framed")
    event = col("event")
    # The parser recovers from some syntax errors as it does from type mismatches, so recheck flagged messages' syntax.
    is_well_formed = ~parser.has_flaw(parsed) | json_object_keys("value").isNotNull()
    return (
        messages.withColumn("framed", evaluate_once(parser.parse("value")))
        .withColumn("event", evaluate_once(when(is_well_formed, parser.value(parsed))))
        .withColumn("fields", mapping.event(parser.own_fields(event), schema))
        .select(
            *messages.columns,
            "fields.*",
            event.isNotNull().alias("is_readable"),
            (parser.has_flaw(parsed) | event.isNull()).alias("is_corrupt"),
        )
    )


def inspect_messages(messages: DataFrame, schema: StructType = EVENT) -> DataFrame:
    """Return each message's position and parsed fields, with the raw payload in ``corrupt_record`` if it is corrupt."""
    corrupt_record = when(col("is_corrupt"), col("value")).alias("corrupt_record")
    return parse_events(messages, schema).select(
        *MESSAGE_POSITION.names, *schema.names, "is_corrupt", corrupt_record
    )


def decode_events(
    messages: DataFrame, *fields: str, mapping: FieldMapping = IDENTITY_MAPPING
) -> DataFrame:
    """Replace each message's key and value with the given event fields (all fields by default)."""
    parsed = parse_events(
        messages, select_event_schema(fields) if fields else EVENT, mapping
    )
    return parsed.drop("key", "value", "is_readable", "is_corrupt")


def decode_shots(
    messages: DataFrame, *fields: str, mapping: FieldMapping = IDENTITY_MAPPING
) -> DataFrame:
    """Decode only shots, as in :func:`decode_events`. A prefilter on the raw payload avoids parsing most messages."""
    return decode_events(
        messages.filter(may_contain_word("value", "Shot")),
        "type",
        *fields,
        mapping=mapping,
    ).filter(SHOT)


def encode_events(history: DataFrame) -> DataFrame:
    """Add a message ``key`` and JSON ``value`` to each stored event for replay. The payload includes ``written_at``."""
    payload_schema = StructType([*EVENT, ARRIVAL["written_at"]])
    return history.withColumns(
        {"key": col("match_id").cast("string"), "value": encode_json(payload_schema)}
    )


def preview_messages(messages: DataFrame, limit: int = 10) -> DataFrame:
    """Decode only the first ``limit`` messages, ordered by partition and offset.

    The cutoff position is found first, without reading any payloads, and then used to filter out the rest of the topic.
    """
    position_cols = ["topic_partition", "topic_offset"]
    (cutoff,) = (
        messages.select(position_cols)
        .orderBy(position_cols)
        .limit(limit)
        .select(F.max(struct(position_cols)))
        .first()
    )
    partition, offset = cutoff or (0, 0)
    cutoff_filter = f"topic_partition < {partition} OR (topic_partition = {partition} AND topic_offset <= {offset})"
    events = decode_events(
        messages.filter(cutoff_filter), "id", "match_id", "index", "type", "team"
    ).drop("sent_at")
    return get_first_rows(events, position_cols, limit)
