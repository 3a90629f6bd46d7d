"""Small test tables. All names, events and malformed messages are synthetic."""

import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchflow.schema import (
    COMPETITION_SEASON,
    EVENT,
    FEED_FILE,
    HISTORY,
    LOCATION_FIELDS,
    MATCH_CATALOG,
    MESSAGE,
)

KICKOFF = datetime(2025, 3, 1, 18, tzinfo=UTC)
BASE_SENT_AT = datetime(2025, 6, 1, 23, 59, tzinfo=UTC)


def table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from ``rows``, filling missing fields with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        table(StructType.fromDDL(schema) if isinstance(schema, str) else schema, rows)
    )


def make_history_rows(events: Iterable[dict]) -> list[dict]:
    """Build history rows from ``events`` in arrival order, generating a unique id for events without one."""
    return [
        {
            "arrival_no": arrival_no,
            "batch_id": 0,
            "written_at": BASE_SENT_AT,
            "id": f"e{arrival_no}",
            **event,
        }
        for arrival_no, event in enumerate(events, 1)
    ]


def history(spark: SparkSession, *events: dict) -> DataFrame:
    return make_dataframe(spark, HISTORY, make_history_rows(events))


def make_match(match_id: int, **fields) -> dict:
    """Build a match catalog row, defaulting to Home vs. Away in the default season."""
    season = {"competition_id": 11, "season_id": 90}
    return {
        "match_id": match_id,
        **season,
        "home_team": "Home",
        "away_team": "Away",
        "kickoff": KICKOFF,
        **fields,
    }


def catalog(spark: SparkSession, *matches: dict) -> DataFrame:
    return make_dataframe(spark, MATCH_CATALOG, matches)


def make_message(
    offset: int,
    payload: dict | str | None,
    second: float | None = None,
    partition: int = 0,
) -> dict:
    """Build a message from an event or raw text, sent ``second`` (default: ``offset``) seconds after ``BASE_SENT_AT``."""
    return {
        "sent_at": BASE_SENT_AT
        + timedelta(seconds=offset if second is None else second),
        "topic_partition": partition,
        "topic_offset": offset,
        "value": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def write_messages(topic: Path | str, messages: Sequence[dict]) -> None:
    """Append ``messages`` to a topic directory as one Parquet file."""
    topic_dir = Path(str(topic))
    topic_dir.mkdir(exist_ok=True)
    name = f"{len(list(topic_dir.iterdir())):04d}.parquet"
    pq.write_table(table(MESSAGE, messages), topic_dir / f"_{name}")
    (topic_dir / f"_{name}").rename(topic_dir / name)


def write_tables(
    output_dir: Path,
    events: Sequence[dict] = (),
    messages: Sequence[dict] = (),
    matches: Sequence[dict] = (),
    files: Sequence[dict] = (),
    seasons: Sequence[dict] = (),
) -> str:
    """Write the input tables to ``output_dir``. Large tables span multiple files so that multiple tasks read them."""
    tables = {
        "match_events": table(HISTORY, events),
        "topic_messages": table(MESSAGE, messages).drop_columns("key"),
        "match_catalog": table(MATCH_CATALOG, matches),
        "feed_files": table(FEED_FILE, files),
        "competition_seasons": table(COMPETITION_SEASON, seasons),
    }
    for name, arrow_table in tables.items():
        path = output_dir / f"{name}.parquet"
        if arrow_table.num_rows <= 200:
            pq.write_table(arrow_table, path)
            continue
        path.mkdir()
        for start in range(0, arrow_table.num_rows, 200):
            pq.write_table(arrow_table.slice(start, 200), path / f"{start}.parquet")
    return str(output_dir)


def write_predictable_league(output_dir: Path, match_count: int = 300) -> str:
    """Write matches to the history and topic tables. Each first-half shot is a goal and the second half is noise."""
    rng = random.Random(11)
    matches, events = [], []
    for match_id in range(match_count):
        home, away = rng.choice([(3, 0), (2, 0), (1, 1), (2, 2), (0, 2), (1, 3)])
        matches.append(
            make_match(
                match_id,
                home_score=home,
                away_score=None if match_id % 29 == 0 else away,
            )
        )
        for period, shots in {
            1: (home, away),
            2: (rng.randrange(2), rng.randrange(2)),
        }.items():
            for team, count in zip(("Home", "Away"), shots):
                common = {
                    "match_id": match_id,
                    "team": team,
                    "period": period,
                    "timestamp": "00:10:00.000",
                }
                common["minute"] = 45 * period
                events.append({**common, "type": "Pass"})
                events += [
                    {
                        **common,
                        "type": "Shot",
                        "shot_xg": 0.5 if period == 1 else 1 / 64,
                    }
                ] * count
    messages = [make_message(offset, event) for offset, event in enumerate(events)]
    return write_tables(output_dir, make_history_rows(events), messages, matches)


# Near-duplicate names, and names that sort differently by code point than by UTF-16 code unit.
_TEAM_NAMES = [
    "Velmora Wanderers",
    "velmora wanderers",
    "Velmora Wanderers ",
    'Rowing, "Social"',
    "",
    "ｚeta",
    "𝔘nited",
]
_PLAYER_NAMES = [
    "Ada",
    "ada",
    "Zoë",
    "Zoë",
    "",
    " Bo ",
    "line\nbreak",
    "back\\slash",
    "NaN",
    "null",
]
_BAD_CLOCKS = [
    "24:00:00.000",
    "00:60:00.000",
    "0:01:02.345",
    "00:01:02.3456",
    "00:01:02.345\n",
    "00:0١:02.345",
    "",
]
_BAD_LOCATIONS = [
    "[60.0]",
    "[]",
    "60,40",
    '["60", 40]',
    "[60,40",
    "[-1,40]",
    "[120.5,80]",
    "[60,null]",
    " [ 0 , 8e1 ]",
]
_INVALID_PAYLOADS = [
    None,
    "",
    "nope",
    "[]",
    "17",
    "null",
    '"text"',
    '{"id": "cut", "index": 1',
    '{"id": "a"} and more',
]
_FIRST_MATCH_ID = 5_000_000_000


def write_edge_case_tables(output_dir: Path) -> str:
    """Write random tables with nulls, ties, corrections, malformed text and hot keys that hold a third of the rows."""
    rng = random.Random(7)
    matches = [_random_match(rng, _FIRST_MATCH_ID + i) for i in range(30)]
    matches[0] |= make_match(
        _FIRST_MATCH_ID,
        home_team=_TEAM_NAMES[0],
        away_team=_TEAM_NAMES[3],
        home_score=2,
        away_score=1,
    )
    played = [*matches[:26], make_match(404)]

    events = make_history_rows(_random_event(rng, played) for _ in range(1200))
    for row in events:
        row["batch_id"] = row["arrival_no"] // 100
        row["written_at"] = BASE_SENT_AT + timedelta(hours=7 * row["batch_id"])
    events += events[250:300]

    messages = [
        make_message(
            3 * i + 1000,
            _random_payload(rng, played),
            i // 4 / 2,
            partition=rng.choice([0, 0, 1, 5]),
        )
        for i in range(600)
    ]
    rng.shuffle(messages)

    bodies = [
        "[\n" + ",\n".join(_random_payload(rng, played, 0) for _ in range(40)) + "\n]"
        for _ in range(8)
    ]
    bodies[1] = bodies[1].replace('"duration": null', '"duration": NaN')
    bodies += [
        bodies[0][:-20],
        "",
        "[]",
        "Service unavailable",
        '{"id": "a"}',
        '[1, null, {"id": "only"}, [2]]',
    ]
    files = [
        {"match_id": match["match_id"], "body": body}
        for match, body in zip(matches, bodies)
    ]

    seasons = [
        {
            "competition_id": 11,
            "season_id": 90,
            "competition_name": "League",
            "season_name": "2024/25",
        }
    ]
    return write_tables(output_dir, events, messages, matches, files, seasons)


def _random_match(rng: random.Random, match_id: int) -> dict:
    home, away = rng.sample(_TEAM_NAMES, 2)
    return make_match(
        match_id,
        competition_id=rng.choice([11, 11, 11, 2]),
        season_id=rng.choice([90, 90, 90, 89]),
        home_team=home,
        away_team=away,
        kickoff=rng.choice(
            [None, *(KICKOFF + timedelta(minutes=61 * step) for step in range(8))]
        ),
        home_score=rng.choice([None, 0, 0, 1, 1, 2, 3]),
        away_score=rng.choice([None, 0, 0, 1, 1, 2, 3]),
    )


def _random_event(rng: random.Random, matches: Sequence[dict]) -> dict:
    if rng.random() < 0.02:
        return dict.fromkeys(EVENT.names)
    is_hot_key = rng.random() < 1 / 3
    match = matches[0] if is_hot_key else rng.choice(matches)
    teams = [match["home_team"], match["away_team"]]
    event_type = rng.choice(
        ["Pass", "Pass", "Pass", "Shot", "Shot", "Carry", "Duel", "shot", "Pressure"]
    )

    def random_location() -> str:
        if rng.random() < 0.1:
            return rng.choice(_BAD_LOCATIONS)
        return (
            f"[{rng.choice([0.0, 95.5, 110.0, 120.0])},{rng.choice([9.5, 40.0, 80.0])}]"
        )

    def random_timestamp() -> str:
        if rng.random() < 0.1:
            return rng.choice(_BAD_CLOCKS)
        return f"00:{rng.randrange(0, 50, 5):02d}:{rng.choice(['00.000', '59.999'])}"

    event = {
        "id": "resent" if rng.random() < 0.1 else f"id-{rng.randrange(2500)}",
        "index": rng.randrange(-1, 40),
        "period": rng.choice([1, 1, 1, 1, 2, 2, 3, 0]),
        "timestamp": random_timestamp(),
        "minute": rng.randrange(90),
        "type": event_type,
        "possession": 1 if is_hot_key else rng.randrange(3),
        "possession_team": rng.choice(teams),
        "play_pattern": rng.choice(["Regular Play", "From Corner"]),
        "team": rng.choice(_TEAM_NAMES if rng.random() < 0.1 else teams),
        "player": rng.choice(_PLAYER_NAMES[:2] if is_hot_key else _PLAYER_NAMES),
        "duration": rng.random(),
        "under_pressure": rng.choice([True, False, None]),
        "match_id": match["match_id"],
        "pass_outcome": rng.choice([None, None, "Complete", "Out"]),
        # Multiples of 1/64 sum exactly in any order, which keeps ties and threshold comparisons deterministic.
        "shot_xg": (
            rng.choice([-1, 1, 2, 4, 8, 13, 56, 56, 70]) / 64
            if rng.random() < 0.4
            else None
        ),
        "shot_outcome": rng.choice(["Goal", "Saved", None, None]),
        "pass_length": rng.randrange(200) / 4,
        "pass_recipient": rng.choice(_PLAYER_NAMES[:6]),
        "duel_type": rng.choice(["Tackle", "Aerial Lost"]),
        **{name: random_location() for name in LOCATION_FIELDS},
    }
    return {
        name: None if rng.random() < 0.04 else value for name, value in event.items()
    }


def _random_payload(
    rng: random.Random, matches: Sequence[dict], invalid_rate: float = 0.05
) -> str | None:
    if rng.random() < invalid_rate:
        return rng.choice([*_INVALID_PAYLOADS, "{}"])
    event = _random_event(rng, matches) | {
        "location": [60.0, 40.5],
        "shot": {"shot_xg": 0.5, "team": "Nested"},
    }
    if rng.random() < 0.1:
        mistyped = {
            "index": 17.0,
            "period": "1",
            "match_id": 1.5,
            "shot_xg": "high",
            "under_pressure": 1,
            "team": 12,
        }
        name = rng.choice(list(mistyped))
        event[name] = mistyped[name]
    return json.dumps(event)
