"""Explicit schemas for the tables the library reads. Schema inference is never used."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _concat_schemas(*schemas: StructType) -> StructType:
    return StructType([field for schema in schemas for field in schema])


# The fields that every consumer of the event feed relies on.
CORE_EVENT = _build_schema(
    id=StringType(),
    index=IntegerType(),
    period=IntegerType(),
    timestamp=StringType(),
    minute=IntegerType(),
    second=IntegerType(),
    type=StringType(),
    possession=IntegerType(),
    possession_team=StringType(),
    play_pattern=StringType(),
    team=StringType(),
    player=StringType(),
    position=StringType(),
    location=StringType(),
    duration=DoubleType(),
    under_pressure=BooleanType(),
    match_id=LongType(),
    pass_outcome=StringType(),
    shot_xg=DoubleType(),
    shot_outcome=StringType(),
)

# The core fields followed by the fields specific to certain event types.
EVENT = _concat_schemas(
    CORE_EVENT,
    _build_schema(
        end_location=StringType(),
        pass_length=DoubleType(),
        pass_angle=DoubleType(),
        pass_height=StringType(),
        pass_end_location=StringType(),
        pass_recipient=StringType(),
        shot_technique=StringType(),
        shot_body_part=StringType(),
        shot_end_location=StringType(),
        duel_type=StringType(),
        duel_outcome=StringType(),
        interception_outcome=StringType(),
        clearance_body_part=StringType(),
        goalkeeper_type=StringType(),
    ),
)

# Fields that are JSON arrays in messages and strings in tables.
LOCATION_FIELDS = ("location", "end_location", "pass_end_location", "shot_end_location")

ARRIVAL = _build_schema(
    arrival_no=LongType(), batch_id=LongType(), written_at=TimestampType()
)

# A message's position in its topic. Sorting by these columns gives the send order.
MESSAGE_POSITION = _build_schema(
    sent_at=TimestampType(), topic_partition=LongType(), topic_offset=LongType()
)

MESSAGE = _concat_schemas(
    MESSAGE_POSITION, _build_schema(key=StringType(), value=StringType())
)

HISTORY = _concat_schemas(ARRIVAL, EVENT)

STREAMED_HISTORY = _concat_schemas(HISTORY, MESSAGE_POSITION)

# An event with its routing status. Only quarantined events retain the raw message value.
ROUTED_EVENT = _concat_schemas(
    MESSAGE_POSITION,
    _build_schema(
        status=StringType(),
        competition_id=LongType(),
        season_id=LongType(),
        value=StringType(),
    ),
    EVENT,
)

FEED_FILE = _build_schema(match_id=LongType(), body=StringType())

MATCH_CATALOG = _build_schema(
    match_id=LongType(),
    competition_id=LongType(),
    season_id=LongType(),
    home_team=StringType(),
    away_team=StringType(),
    kickoff=TimestampType(),
    home_score=IntegerType(),
    away_score=IntegerType(),
)

COMPETITION_SEASON = _build_schema(
    competition_id=LongType(),
    season_id=LongType(),
    competition_name=StringType(),
    country_name=StringType(),
    season_name=StringType(),
)


def select_event_schema(field_names: Iterable[str]) -> StructType:
    """Prune the event schema to the given fields, so that a job decodes only what it needs."""
    return StructType([EVENT[name] for name in field_names])
