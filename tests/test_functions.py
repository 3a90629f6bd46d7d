"""Boundary tests for event time parsing, pitch coordinates and match metrics."""

from datetime import timedelta

import pytest

from matchflow.operators import alerts, events, features, team_stats, windows
from matchflow.operators.copies import deduplicate_keep_first, deduplicate_keep_latest
from matchflow.operators.match_play import with_zone
from tests.compare import to_records
from tests.samples import KICKOFF, catalog, make_match, history


def collect_column(df, name: str) -> list:
    return [row[name] for row in to_records(df.orderBy("arrival_no").select(name))]


def test_clock_parsing_requires_exact_format(spark):
    clocks = {
        "00:00:00.000": 0,
        "23:59:59.999": 86_399_999,
        "24:00:00.000": None,
        "00:00:60.000": None,
        "00:01:02": None,
        " 00:01:02.345": None,
        "00:01:02.345\n": None,
        "00:0١:02.345": None,
        None: None,
    }
    events_df = history(spark, *({"timestamp": clock} for clock in clocks))
    assert collect_column(
        events.with_event_time(events_df, catalog(spark)), "clock_ms"
    ) == list(clocks.values())


def test_stoppage_time_window_does_not_overlap_next_half(spark):
    events_df = history(
        spark,
        {"match_id": 1, "period": 1, "timestamp": "00:46:00.000"},
        {"match_id": 1, "period": 2, "timestamp": "00:01:00.000"},
        {"match_id": 1, "period": 1, "timestamp": "00:04:59.999"},
        {"match_id": 1, "period": None, "timestamp": "00:01:00.000"},
        {"match_id": 2, "period": 1, "timestamp": "00:01:00.000"},
    )
    window_starts = collect_column(
        events.with_event_time(events_df, catalog(spark, make_match(1))), "window_start"
    )
    assert window_starts == [
        KICKOFF + timedelta(minutes=45),
        KICKOFF + timedelta(minutes=60),
        KICKOFF,
        None,
        None,
    ]


def test_location_parsing_requires_numeric_array(spark):
    locations = {
        "[60.0,40.5]": (60.0, 40.5, True),
        " [ 1.2e2 ,\n80, 3 ] ": (120.0, 80.0, True),
        "[-0.1,40]": (-0.1, 40.0, False),
        "[60.0]": (None, None, None),
        '[60,40,"high"]': (None, None, None),
        "[60,null]": (None, None, None),
        "[060,40]": (None, None, None),
        "[60,40] or so": (None, None, None),
        None: (None, None, None),
    }
    coordinates_df = events.with_coordinates(
        history(spark, *({"location": text} for text in locations))
    )
    actual = coordinates_df.orderBy("arrival_no").select("x", "y", "on_pitch").collect()
    assert list(map(tuple, actual)) == list(locations.values())


def test_last_zones_include_upper_pitch_bounds(spark):
    events_df = history(
        spark,
        *(
            {"location": text}
            for text in ["[0,0]", "[9.99,10]", "[120,80]", "[120.1,80]"]
        ),
    )
    assert collect_column(with_zone(events_df, "zone", "location"), "zone") == [
        0,
        1,
        95,
        None,
    ]


def test_pass_completion_rate_differs_from_live_rate(spark):
    events_df = history(
        spark,
        {"team": "A", "type": "Pass"},
        {"team": "A", "type": "Pass", "pass_outcome": "Incomplete"},
        {"team": "A", "type": "Shot"},
        {"team": "A", "type": "Shot"},
        {"team": "B", "type": "Pass", "pass_outcome": "Complete"},
        {"team": "C", "type": "Duel"},
    )
    rates = {
        row.team: (row.completion_rate, row.live_rate)
        for row in team_stats.pass_completion(events_df).collect()
    }
    assert rates == {"A": (0.5, 1.5), "B": (1.0, 0.0), "C": (None, None)}


def test_xg_label_threshold_is_exclusive_and_null_keys_are_preserved(spark):
    events_df = history(
        spark,
        {"team": "level", "shot_xg": 0.1},
        {"team": "above", "shot_xg": 0.11},
        {"team": None},
    )
    labelled_df = features.compute_team_features(events_df).withColumn(
        "label", features.xg_label("xg_avg")
    )
    assert {
        row.team: (row.match_id, row.xg_avg, row.label) for row in labelled_df.collect()
    } == {
        "level": (None, 0.1, 0),
        "above": (None, 0.11, 1),
        None: (None, 0.0, 0),
    }


@pytest.mark.parametrize(("shots", "best_xg", "raised"), [(3, 0.8, 0), (4, 0.81, 1)])
def test_alert_thresholds_are_exclusive(spark, shots, best_xg, raised):
    shot_event = {"match_id": 1, "type": "Shot", "shot_xg": best_xg}
    pass_event = {"match_id": 1, "type": "Pass"}
    events_df = history(spark, *[shot_event] * shots, *[pass_event] * (20 - shots))
    assert alerts.shot_rate_alerts(events_df, ["match_id"]).count() == raised
    assert alerts.big_chance_alerts(events_df, ["match_id"]).count() == raised


def test_big_chance_alert_breaks_ties_by_earliest_event(spark):
    chances = [(None, "unplaced"), (9, "later"), (4, "earliest"), (4, "resent")]
    events_df = history(
        spark,
        *(
            {"match_id": 1, "shot_xg": 0.875, "index": i, "player": name}
            for i, name in chances
        ),
    )
    assert (
        alerts.big_chance_alerts(events_df, ["match_id"]).first().player == "earliest"
    )


def test_correction_replaces_entire_event(spark):
    events_df = history(
        spark,
        {"id": "a", "type": "Shot", "shot_xg": 0.5},
        {"id": "b", "type": "Pass"},
        {"id": "a", "type": "Pass"},
        {"id": "b", "type": "Shot"},
        {"id": None, "type": "Shot"},
    )
    assert to_records(
        deduplicate_keep_latest(events_df, ["shot_xg"], where="type = 'Shot'")
    ) == [{"id": "b", "shot_xg": None}]
    assert collect_column(deduplicate_keep_latest(events_df), "arrival_no") == [3, 4]
    assert collect_column(deduplicate_keep_first(events_df), "arrival_no") == [1, 2]


def test_latest_windows_are_selected_independently(spark):
    def make_event(
        match_id: int, team: str, minute: int, event_type: str, **fields
    ) -> dict:
        clock = f"00:{minute:02d}:00.000"
        return {
            "match_id": match_id,
            "team": team,
            "period": 1,
            "timestamp": clock,
            "type": event_type,
            **fields,
        }

    events_df = history(
        spark,
        make_event(1, "Home", 1, "Shot", shot_xg=0.25),
        make_event(1, "Home", 2, "Pass"),
        make_event(1, "Home", 6, "Pass", pass_outcome="Out"),
        make_event(1, "Away", 7, "Duel"),
        make_event(2, "Home", 1, "Pass"),
    )
    catalog_df = catalog(spark, make_match(1), make_match(2))
    latest_df = windows.get_latest_windows(
        windows.compute_window_metrics(
            windows.compute_window_totals(events_df, catalog_df)
        )
    )
    (match,) = to_records(features.build_latest_window_features(latest_df, catalog_df))
    assert {name: match[name] for name in features.MATCH_FEATURES if match[name]} == {
        "home_possession_count": 50.0,
        "home_shots": 1,
        "home_xg": 0.25,
        "home_passes": 1,
        "away_possession_count": 50.0,
    }
