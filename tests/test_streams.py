"""Test that streaming results are independent of micro-batch boundaries and crash timing."""

import itertools
import os
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from matchflow.plans import streams
from matchflow.sources.tables import Tables
from matchflow.storage.sinks import UpsertTable
from matchflow.streaming.aggregates import (
    CumulativeStats,
    FeedActivity,
    FinalWindowCounts,
    RollingXg,
)
from matchflow.streaming.monitoring import AnomalyAlerts, LiveDashboard
from matchflow.streaming.replay import Replay
from matchflow.streaming.routing import LeagueRouter
from matchflow.streaming.unique import DeduplicatingIngest, Scoreboard, UniqueEvents
from tests.compare import assert_columns_match_sql, to_records, run_sql
from tests.crashes import run_stream_with_crash
from tests.samples import KICKOFF, catalog, write_messages, make_match, make_message


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (CumulativeStats, streams.STREAM_CUMULATIVE_STATS_SQL),
        (UniqueEvents, streams.STREAM_UNIQUE_EVENTS_SQL),
        (AnomalyAlerts, streams.STREAM_ANOMALY_ALERTS_SQL),
        (FeedActivity, streams.EXACT_FEED_ACTIVITY_SQL),
        (RollingXg, streams.STREAM_ROLLING_XG_SQL),
        (Scoreboard, streams.STREAM_LIVE_SCOREBOARD_SQL),
        (LiveDashboard, streams.STREAM_LIVE_DASHBOARD_SQL),
        (LeagueRouter, streams.STREAM_ROUTE_LEAGUES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_batch_redelivery_is_idempotent(spark, awkward_dir, folder, topic, kind, sql):
    tables = Tables(spark, awkward_dir)
    job_args = (
        [tables.catalog]
        if kind in (RollingXg, Scoreboard, LeagueRouter)
        else [topic] * (kind is LiveDashboard)
    )
    job = run_stream_with_crash(
        lambda: kind(*job_args, folder / "out", folder / "checkpoint"),
        tables.topic.read(),
        folder,
    )
    assert_columns_match_sql(job.read(), awkward_dir, sql)


def test_emits_each_window_once_and_drops_late_events(spark, folder, topic):
    job = FinalWindowCounts(
        catalog(spark, make_match(1)), folder / "counts", folder / "checkpoint"
    )

    def ingest_and_count(*minutes: int) -> dict[int, int]:
        event = {"match_id": 1, "period": 1, "team": "Home"}
        write_messages(
            topic.folder,
            [
                make_message(minute, {**event, "timestamp": f"00:{minute:02d}:00.000"})
                for minute in minutes
            ],
        )
        job.drain(topic.stream())
        return get_window_counts()

    def get_window_counts() -> dict[int, int]:
        return {
            (row["window_start"] - KICKOFF).seconds // 60: row["event_count"]
            for row in to_records(job.read())
        }

    assert ingest_and_count(1, 9) == {}
    assert ingest_and_count(2, 20) == {0: 2, 5: 1}
    assert ingest_and_count(3, 22) == {0: 2, 5: 1} and job.dropped() == 1
    job.finish()
    job.finish()
    assert get_window_counts() == {0: 2, 5: 1, 20: 2} and job.read().count() == 3
    with pytest.raises(RuntimeError, match="was finished"):
        job.drain(topic.stream())


def test_events_buffered_for_unknown_match_are_counted_or_reported_as_dropped(
    spark, folder, topic
):
    matches = [make_match(1)]
    job = FinalWindowCounts(
        lambda: catalog(spark, *matches), folder / "out", folder / "checkpoint"
    )
    events = [
        {
            "match_id": match_id,
            "team": "Home",
            "period": 1,
            "timestamp": f"00:{minute:02d}:00.000",
        }
        for match_id, minute in [(1, 21), (2, 1), (2, 22)]
    ]
    write_messages(
        topic.folder,
        [make_message(offset, event) for offset, event in enumerate(events)],
    )
    job.drain(topic.stream())
    matches.append(make_match(2))
    job.finish()
    assert (
        sorted(job.read().select("match_id", "event_count").collect())
        == [(1, 1), (2, 1)]
        and job.dropped() == 1
    )


def test_final_counts_exclude_only_late_events(spark, any_dir):
    def index_by_window(rows) -> dict[tuple, dict]:
        return {
            (row["match_id"], row["team"], row["window_start"]): row for row in rows
        }

    emitted = to_records(streams.stream_late_events(spark, any_dir))
    actual = index_by_window(emitted)
    bounds = index_by_window(
        to_records(run_sql(any_dir, streams.WINDOW_COUNT_BOUNDS_SQL))
    )
    assert len(actual) == len(emitted) and actual.keys() <= bounds.keys()
    for window, limits in bounds.items():
        count = actual[window]["event_count"] if window in actual else 0
        assert limits["timely_events"] <= count <= limits["all_events"]


def test_events_from_lagging_partition_are_counted(spark, awkward_dir, folder, topic):
    messages = Tables(spark, awkward_dir).topic.read()
    jobs = {
        streams.STREAM_LIVE_DASHBOARD_SQL: LiveDashboard(
            topic, folder / "snapshot", folder / "dashboard"
        ),
        streams.STREAM_ANOMALY_ALERTS_SQL: AnomalyAlerts(
            folder / "out", folder / "alerts"
        ),
    }
    for sql, job in jobs.items():
        Replay(messages, messages.topic_partition > 0, job.checkpoint / "replay").play(
            job
        )
        job.finish()
        assert_columns_match_sql(job.read(), awkward_dir, sql)


def test_deduplication_state_stores_ids_without_payloads(spark, folder, topic):
    job = UniqueEvents(folder / "events", folder / "checkpoint")
    write_messages(
        topic.folder, [make_message(0, {"id": "a", "player": "Late"}, second=9)]
    )
    write_messages(
        topic.folder,
        [make_message(7, {"id": "a", "player": "Early"}, second=1, partition=1)],
    )
    job.drain(topic.stream())
    assert job.read().select("id", "player").collect() == [("a", "Early")]
    (state,) = spark.read.load(
        (job.checkpoint / "query").path, format="statestore"
    ).collect()
    assert state.key.id == "a" and "Early" not in str(state)


def test_rolling_xg_counts_shots_buffered_for_unknown_match_exactly_once(
    spark, folder, topic, monkeypatch
):
    matches = {1: make_match(1), 3: make_match(3, kickoff=None)}
    offsets = itertools.count()
    shot = {"team": "Home", "type": "Shot", "period": 1, "timestamp": "00:00:01.000"}

    def publish_shots(*match_ids: int) -> None:
        write_messages(
            topic.folder,
            [
                make_message(next(offsets), {"match_id": match_id, **shot})
                for match_id in match_ids
            ],
        )

    def run_and_count_shots() -> dict[int, int]:
        job = RollingXg(
            catalog(spark, *matches.values()), folder / "out", folder / "checkpoint"
        )
        job.drain(topic.stream())
        return dict(job.read().select("match_id", "shots_count").collect())

    publish_shots(1, 2, 2, 3)
    assert run_and_count_shots() == {1: 1}
    matches[2] = make_match(2)
    publish_shots(1, 2, 3)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", lambda *args: 1 / 0)
        run_and_count_shots()
    matches[3] = make_match(3)
    assert run_and_count_shots() == {1: 2, 2: 3}
    del matches[2]
    publish_shots(2)
    assert run_and_count_shots() == {1: 2, 2: 3, 3: 2}
    matches[2] = make_match(2)
    publish_shots(1)
    assert run_and_count_shots() == {1: 3, 2: 4, 3: 2}


def test_buffered_events_are_routed_once_match_is_in_catalog(spark, folder, topic):
    matches = [make_match(1)]
    job = LeagueRouter(
        lambda: catalog(spark, *matches), folder / "out", folder / "checkpoint"
    )

    def get_routes() -> list[tuple]:
        return sorted(
            job.read().select("topic_offset", "status", "competition_id").collect()
        )

    payloads = [
        "made-up unreadable text",
        {},
        {"match_id": 1},
        {"match_id": 2},
        {"match_id": 3},
    ]
    write_messages(
        topic.folder,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    query = job.start(topic.stream(), timedelta(0))
    try:
        query.processAllAvailable()
        matches.append(make_match(2, competition_id=7))
        write_messages(topic.folder, [make_message(5, {"match_id": 2})])
        query.processAllAvailable()
    finally:
        query.stop()
    resolved_routes = [
        (0, "unreadable", None),
        (1, "no_match", None),
        (2, "routed", 11),
        (3, "routed", 7),
    ]
    assert get_routes() == [*resolved_routes, (4, "waiting", None), (5, "routed", 7)]
    matches.append(make_match(3, competition_id=7))
    job.caught_up()
    assert (
        get_routes() == [*resolved_routes, (4, "routed", 7), (5, "routed", 7)]
        and job.league(7).count() == 3
    )
    assert sorted(row.value for row in job.quarantined().collect()) == [
        "made-up unreadable text",
        "{}",
    ]


def test_alert_thresholds_are_configurable(folder, topic):
    write_messages(
        topic.folder,
        [
            make_message(0, {"type": "Shot", "shot_xg": 0.5}),
            make_message(1, "made-up unreadable text"),
        ],
    )
    job = AnomalyAlerts(
        folder / "alerts", folder / "checkpoint", max_shot_rate=0.5, big_chance_xg=0.4
    )
    job.drain(topic.stream())
    job.finish()
    assert job.read().select("alert", "metric").collect() == [("big_chance", 0.5)]
