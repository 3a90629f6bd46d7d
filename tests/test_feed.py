"""Tests for loading downloaded event files and for the producer. The malformed files are synthetic."""

import json
import logging

import pytest

from matchflow.functions.mapping import FieldMapping
from matchflow.schema import FEED_FILE
from matchflow.sources.feed import load_events, publish_matches, read_feed_folder
from matchflow.sources.tables import read_catalog
from matchflow.storage.folders import Snapshot
from tests.compare import to_records
from tests.samples import KICKOFF, make_match, make_dataframe, write_tables


def files(spark, *bodies: str):
    return make_dataframe(
        spark,
        FEED_FILE,
        ({"match_id": match_id, "body": body} for match_id, body in enumerate(bodies)),
    )


def listed(report_dir) -> list[int]:
    return sorted(
        row.match_id
        for row in Snapshot(report_dir).current.read_parquet("match_id long").collect()
    )


def test_reads_match_id_from_file_name_and_reports_unreadable_files(
    spark, tmp_path, folder, caplog
):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    (download_dir / "5000000001.json").write_text(
        '[\n {"id": "a"},\n {"id": "b", "player": "Zoë"}\n]', encoding="utf-8"
    )
    (download_dir / "2.json").write_text('[{"id": "c"')
    (download_dir / "index.json").write_text('[{"id": "not an event"}]')
    with caplog.at_level(logging.WARNING):
        events = load_events(
            read_feed_folder(spark, str(download_dir)), folder / "report"
        )
    actual = events.select("match_id", "file_position", "id", "player").collect()
    assert sorted(map(tuple, actual)) == [
        (5000000001, 1, "a", None),
        (5000000001, 2, "b", "Zoë"),
    ]
    assert "1 event files are unreadable" in caplog.text
    assert listed(folder / "report" / "unreadable") == [2]


def test_reads_json_catalog_with_declared_schema(spark, tmp_path):
    match = make_match(1, kickoff=KICKOFF.isoformat(), stadium="ignored")
    (tmp_path / "matches.json").write_text(json.dumps([match], indent=2))
    matches = to_records(read_catalog(spark, str(tmp_path / "matches.json")))
    assert matches == [make_match(1, home_score=None, away_score=None)]


def test_uses_first_valid_mapped_key_and_reports_files_without_xg(spark, folder):
    mapping = FieldMapping(
        {"shot_xg": ["XG", "shot.xg", ["xg.v2"]], "type": ["kind"], "team": ["xg"]}
    )
    shots = [
        {"XG": 0.1, "shot": {"xg": 0.9}, "xg": "Home"},
        {"XG": "0.5", "shot": {"other": [1], "xg": 0.2}},
        {"XG": float("nan"), "shot": {"xg": "0.5"}, "xg.v2": 0.3},
        {"shot": [{"xg": 0.9}], "shot_xg": 0.9, "type": "Pass"},
    ]
    bodies = [
        json.dumps([{**shot, "kind": "Shot"} for shot in subset])
        for subset in (shots, shots[-1:], [])
    ]
    events = (
        load_events(files(spark, *bodies), folder, mapping)
        .filter("match_id = 0")
        .orderBy("file_position")
    )
    expected = [
        (0.1, "Shot", "Home"),
        (0.2, "Shot", None),
        (0.3, "Shot", None),
        (None, "Shot", None),
    ]
    assert events.select("shot_xg", "type", "team").collect() == expected
    assert listed(folder / "without_xg") == [1] and listed(folder / "unreadable") == []


def test_publishes_mapped_keys_under_schema_field_names(spark, folder, topic):
    files_df = files(spark, '[{"no": 2, "shot": {"xg": 0.2}}, {"no": 1}]')
    mapping = FieldMapping({"index": ["no"], "shot_xg": ["shot.xg"]})
    publish_matches(files_df, files_df, topic, folder / "report", mapping=mapping)
    published = [
        json.loads(row.value) for row in topic.read().orderBy("topic_offset").collect()
    ]
    assert [(event["index"], event["shot_xg"]) for event in published] == [
        (1, None),
        (2, 0.2),
    ]


@pytest.mark.parametrize(
    "sources",
    [{"goals": ["x"]}, {"shot_xg": "xg"}, {"shot_xg": ["team"]}, {"id": ["type.name"]}],
)
def test_rejects_invalid_mapping(sources):
    with pytest.raises(ValueError, match="mapping"):
        FieldMapping(sources)
