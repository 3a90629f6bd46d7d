"""Fuzz tests that compare parsing of corrupted JSON with Python's ``json`` module. All inputs are synthetic."""

import json
import random

from matchflow.operators.events import with_coordinates
from matchflow.operators.messages import encode_events, inspect_messages
from matchflow.schema import MESSAGE, select_event_schema
from tests.compare import to_records
from tests.samples import make_dataframe, history, make_message

FIELD_TYPES = {
    "id": str,
    "index": int,
    "location": str,
    "shot_xg": float,
    "under_pressure": bool,
    "team": str,
}
JSON_VALUES = [
    "null",
    "true",
    "17",
    "-3",
    "17.0",
    "4000000000",
    '"17"',
    '""',
    '"NaN"',
    r'"a\"}"',
    "[6.5, 4]",
    '{"id": []}',
]
NOISE_TOKENS = [*'{}[],:" \\\n0x', "null", ""]
# Fragments that would form valid JSON if interpolated into an array inside an object.
INJECTION_PAYLOADS = [
    '],"x":[1',
    '],"closed":true}',
    ',null],"x":[1',
    ",{}]}",
    ',[]],"flaw":[1',
]


def random_event_json(rng: random.Random) -> str:
    keys = rng.sample([*FIELD_TYPES, "unknown"], rng.randrange(8))
    return "{" + ", ".join(f'"{key}": {rng.choice(JSON_VALUES)}' for key in keys) + "}"


def corrupt_text(rng: random.Random, text: str) -> str:
    pos = rng.randrange(len(text) + 1)
    return rng.choice(
        [
            text,
            text[:pos],
            *(
                text[:pos] + rng.choice(NOISE_TOKENS) + text[pos + skip :]
                for skip in (0, 1, 3)
            ),
        ]
    )


def try_parse_json(text: str):
    try:
        return json.loads(text, parse_constant=lambda token: None)
    except ValueError:
        return None


def filter_by_type(value, expected_type: type):
    if expected_type is str and value is not None and not isinstance(value, str):
        return json.dumps(value, separators=(",", ":"))
    if type(value) is int and expected_type is not bool:
        return value if expected_type is float or abs(value) < 2**31 else None
    return value if type(value) is expected_type else None


def extract_fields(event: dict) -> dict:
    return {
        name: filter_by_type(event.get(name), expected_type)
        for name, expected_type in FIELD_TYPES.items()
    }


def test_corrupted_message_parsing_matches_python_json(spark):
    rng = random.Random(1)
    texts = [corrupt_text(rng, random_event_json(rng)) for _ in range(20_000)]
    texts += ['{"id":"a"}' + suffix for suffix in INJECTION_PAYLOADS]
    messages = make_dataframe(
        spark,
        MESSAGE,
        (make_message(offset, text) for offset, text in enumerate(texts)),
    )
    mismatches = []
    for row in to_records(inspect_messages(messages, select_event_schema(FIELD_TYPES))):
        text = texts[row["topic_offset"]]
        event = try_parse_json(text)
        expected = extract_fields(event if isinstance(event, dict) else {})
        is_valid = isinstance(event, dict) and all(
            event.get(k) is None for k in FIELD_TYPES if expected[k] is None
        )
        if {name: row[name] for name in FIELD_TYPES} != expected or row[
            "is_corrupt"
        ] == is_valid:
            mismatches.append(text)
    assert not mismatches, repr(sorted(set(mismatches), key=len)[:20])


def test_corrupted_location_parsing_matches_python_json(spark):
    rng = random.Random(3)
    seed_inputs = [
        "[60.0,40.5]",
        "[ -1e2, 0 ,3.25 ]",
        '["60", 4]',
        "[[1], [2]]",
        '[{"x": 1, "x": 2}]',
        "[1, 2, null]",
    ]
    events = history(
        spark,
        *(
            {"location": corrupt_text(rng, rng.choice(seed_inputs))}
            for _ in range(5_000)
        ),
    )
    for row in to_records(
        encode_events(with_coordinates(events)).select("location", "x", "y", "value")
    ):
        items = try_parse_json(row["location"])
        is_array = isinstance(items, list)
        is_point = (
            is_array
            and len(items) >= 2
            and all(type(item) in (int, float) for item in items)
        )
        assert [row["x"], row["y"]] == (items[:2] if is_point else [None, None]), row[
            "location"
        ]
        assert json.loads(row["value"])["location"] == (
            items if is_array else row["location"]
        )
        assert "\n" not in row["value"]
