"""Tests for message encoding, decoding and topic I/O. The malformed messages are synthetic."""

import json
import math
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchflow.operators.messages import (
    decode_events,
    decode_shots,
    encode_events,
    inspect_messages,
    preview_messages,
)
from matchflow.plans.topic import encode_event_messages
from matchflow.schema import EVENT, LOCATION_FIELDS, MESSAGE
from matchflow.sources.tables import Tables
from matchflow.sources.topics import (
    KafkaTopic,
    ParquetTopic,
    from_kafka_records,
    open_topic,
)
from tests.compare import assert_same_rows, to_records
from tests.samples import BASE_SENT_AT, make_dataframe, history, make_message


def inspect_payloads(spark, *payloads: dict | str | None) -> list[dict]:
    messages_df = make_dataframe(
        spark,
        MESSAGE,
        (make_message(offset, payload) for offset, payload in enumerate(payloads)),
    )
    return to_records(inspect_messages(messages_df).orderBy("topic_offset"))


def strict_json(text: str):
    def reject_constant(token: str):
        raise ValueError(f"{token} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def test_malformed_payload_is_marked_corrupt_with_all_fields_null(spark):
    malformed_payloads = [
        None,
        "",
        "nope",
        "null",
        '[{"id": "a"}]',
        '{"id": "a", "index": 1',
        '{"id": "a", "index": }',
        '{"id": "a"} trailing',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"}, {"id": "b"}',
        "{'id': 'a'}",
    ]
    for payload, row in zip(
        malformed_payloads, inspect_payloads(spark, *malformed_payloads), strict=True
    ):
        assert [row[name] for name in EVENT.names] == [None] * len(EVENT), payload
        assert (row["is_corrupt"], row["corrupt_record"]) == (True, payload)


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_fields = [
        {"index": 17.0},
        {"index": "17"},
        {"index": 2**40},
        {"index": [1]},
        {"under_pressure": "true"},
    ]
    for row in inspect_payloads(
        spark, *({"id": "a", **field, "team": "Home"} for field in invalid_fields)
    ):
        assert (row["id"], row["index"], row["under_pressure"], row["team"]) == (
            "a",
            None,
            None,
            "Home",
        )
        assert row["is_corrupt"]


def test_missing_unknown_and_coercible_fields_are_not_corrupt(spark):
    empty, mixed = inspect_payloads(
        spark,
        "{}",
        ' {"location": [60.0, 40.5], "team": 7, "shot_xg": 1, "Type": "Shot", "shot": {"id": "x"}}\n',
    )
    assert not empty["is_corrupt"] and not mixed["is_corrupt"]
    assert {name: mixed[name] for name in EVENT.names if mixed[name] is not None} == {
        "location": "[60.0,40.5]",
        "team": "7",
        "shot_xg": 1.0,
    }


def test_encoding_produces_valid_json_with_all_keys(spark):
    events_df = history(
        spark,
        {
            "shot_xg": math.nan,
            "duration": math.inf,
            "location": "[60.0, 40.5]",
            "end_location": "[60,",
        },
        {
            "pass_length": 0.1 + 0.2,
            "location": '[\n"a", [1]]',
            "end_location": "17",
            "pass_end_location": "[1] [2]",
        },
    )
    payloads = [
        row.value
        for row in encode_events(events_df)
        .orderBy("arrival_no")
        .select("value")
        .collect()
    ]
    first, second = map(strict_json, payloads)
    assert not any("\n" in payload for payload in payloads)
    assert set(first) == set(second) == {*EVENT.names, "written_at"}
    assert datetime.fromisoformat(first["written_at"]) == BASE_SENT_AT
    assert (first["shot_xg"], first["duration"], second["pass_length"]) == (
        None,
        None,
        0.1 + 0.2,
    )
    assert (first["location"], first["end_location"]) == ([60.0, 40.5], "[60,")
    assert (
        second["location"],
        second["end_location"],
        second["pass_end_location"],
    ) == (["a", [1]], "17", "[1] [2]")


def test_encoded_event_parses_to_original_row(spark, any_dir):
    events = to_records(Tables(spark, any_dir).events)
    events_by_arrival = {row["arrival_no"]: row for row in events}
    encoded = to_records(encode_event_messages(spark, any_dir))
    assert sorted(row["arrival_no"] for row in encoded) == sorted(
        row["arrival_no"] for row in events
    )
    for row in encoded:
        decoded = strict_json(row["value"])
        original = events_by_arrival[row["arrival_no"]]
        for name in EVENT.names:
            is_array = name in LOCATION_FIELDS and isinstance(decoded[name], list)
            assert decoded[name] == (
                json.loads(original[name]) if is_array else original[name]
            )


_EVENT_STRATEGY = st.fixed_dictionaries(
    {
        "player": st.none() | st.text(),
        "index": st.none() | st.integers(-(2**31), 2**31 - 1),
        "shot_xg": st.none() | st.floats(allow_nan=False, allow_infinity=False),
        "under_pressure": st.none() | st.booleans(),
    }
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(_EVENT_STRATEGY, min_size=30, max_size=60))
def test_encode_decode_round_trip_preserves_values(spark, events):
    events_df = history(spark, *events)
    metadata_exprs = [
        "written_at AS sent_at",
        "0L AS topic_partition",
        "0L AS topic_offset",
    ]
    messages_df = encode_events(events_df).selectExpr(*metadata_exprs, "value")
    assert_same_rows(
        decode_events(messages_df).select(*EVENT.names), events_df.select(*EVENT.names)
    )


def test_decode_shots_handles_unicode_escapes_in_type(spark):
    payloads = [
        '{"type":"Shot"}',
        r'{"type": "Sh\u006Ft"}',
        r'{"type": "\u0053hot"}',
        '{"id": "Shot"}',
        None,
    ]
    messages_df = make_dataframe(
        spark,
        MESSAGE,
        (make_message(offset, payload) for offset, payload in enumerate(payloads)),
    )
    assert sorted(row.topic_offset for row in decode_shots(messages_df).collect()) == [
        0,
        1,
        2,
    ]


def test_preview_orders_by_partition_then_offset(spark):
    messages_df = make_dataframe(
        spark,
        MESSAGE,
        [
            make_message(1, {"id": "c"}, partition=1),
            make_message(9, "cut"),
            make_message(5, {"id": "a"}),
        ],
    )
    assert [
        (row.row_no, row.id) for row in preview_messages(messages_df, 2).collect()
    ] == [(1, "a"), (2, None)]


def test_parquet_topic_assigns_consecutive_offsets_and_ignores_duplicate_batches(
    spark, folder
):
    topic = ParquetTopic(folder / "topic")

    def publish(batch_name: str, *values: str) -> None:
        topic.publish(
            make_dataframe(
                spark, "key string, value string", ({"value": v} for v in values)
            ).coalesce(1),
            batch_name,
        )

    publish("first", "a", "b")
    publish("empty")
    publish("first", "a", "b")
    publish("second", "c")
    messages = topic.read().orderBy("topic_offset").collect()
    assert [(row.topic_offset, row.value) for row in messages] == [
        (0, "a"),
        (1, "b"),
        (2, "c"),
    ]


def test_kafka_topic_reads_from_earliest_offset_and_tolerates_data_loss(spark):
    topic = open_topic(spark, "kafka://one:9092,two:9092/events")
    assert topic == KafkaTopic(spark, "one:9092,two:9092", "events")
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "events",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }
    assert json.loads(topic.read_options(partition=3)["assign"]) == {"events": [3]}
    assert topic.write_options()["topic"] == "events"
    with pytest.raises(ValueError, match="<topic>"):
        open_topic(spark, "kafka://one:9092")


def test_kafka_records_are_converted_to_message_schema(spark):
    record = {
        "value": '{"id": "é"}'.encode(),
        "partition": 2,
        "offset": 7,
        "timestamp": BASE_SENT_AT,
    }
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    expected = make_message(7, '{"id": "é"}', second=0, partition=2)
    assert_same_rows(
        from_kafka_records(make_dataframe(spark, schema, [record])),
        make_dataframe(spark, MESSAGE, [expected]),
    )
