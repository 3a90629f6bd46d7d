"""Tests that reprocessing a topic writes no duplicate events and avoids redundant history scans."""

import re

import pytest

from matchflow.plans import streams
from matchflow.sources.topics import ParquetTopic
from matchflow.streaming.unique import DeduplicatingIngest
from tests.samples import (
    write_messages,
    history,
    make_message,
    make_history_rows,
    write_tables,
)


def publish_events(topic: ParquetTopic, *event_ids: str | None) -> None:
    write_messages(
        topic.folder,
        [
            make_message(offset, {"id": event_id})
            for offset, event_id in enumerate(event_ids, topic.read().count())
        ],
    )


def test_counts_handle_duplicates_nulls_and_corrupt_messages_in_one_shuffle(
    spark, tmp_path, capsys
):
    existing_events = [
        {"id": "a", "match_id": 1},
        {"id": "a", "match_id": 2},
        {"id": None, "match_id": 3},
        {"id": ""},
    ]
    # The malformed JSON is synthetic test data.
    invalid_payloads = [None, {"match_id": 5}, '{"id": "b", "match_id": 6']
    valid_payloads = [
        {"id": "a", "match_id": 7},
        {"id": ""},
        {"id": "A"},
        {"id": "b", "match_id": 4},
        {"id": "b"},
    ]
    messages = [
        make_message(offset, payload)
        for offset, payload in enumerate(invalid_payloads + valid_payloads)
    ]
    counts_df = streams.stream_reprocess_topic(
        spark,
        write_tables(tmp_path, make_history_rows(existing_events) * 2, messages * 2),
    )
    counts_df.explain()
    assert set(counts_df.collect()) == {(1, 1, 1, 1), (None, 1, 2, 2), (4, 0, 1, 1)}
    assert len(re.findall(r"\bExchange ", capsys.readouterr().out)) == 1
