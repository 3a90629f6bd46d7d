"""Test jobs against hand-calculated results for a small synthetic league.

A beats B 2-1, B draws 0-0 with C a day later, and C is yet to play A in a cup.
"""

from datetime import timedelta

import pytest

from matchflow.plans.registry import discover_jobs
from tests.compare import to_records
from tests.samples import (
    KICKOFF,
    make_match,
    make_message,
    make_history_rows,
    write_tables,
)

JOBS = discover_jobs()
NEXT_DAY = KICKOFF + timedelta(days=1)
MIDFIELD, BOX = "[55,45]", "[115,45]"


def make_event(
    name: str,
    match_id: int,
    index: int,
    possession: int,
    team: str,
    player: str,
    event_type: str,
    **overrides,
) -> dict:
    time_fields = {"period": 1, "minute": index, "timestamp": f"00:{index:02d}:00.000"}
    actor_fields = {"team": team, "possession_team": team, "player": player}
    event_fields = {
        "id": name,
        "match_id": match_id,
        "index": index,
        "possession": possession,
        "type": event_type,
    }
    return event_fields | time_fields | actor_fields | overrides


EVENTS = [
    make_event(
        "p1",
        1,
        1,
        1,
        "A",
        "Ann",
        "Pass",
        pass_recipient="Abe",
        pass_length=10.0,
        under_pressure=True,
    )
    | {"location": MIDFIELD, "pass_end_location": BOX, "play_pattern": "Kick Off"},
    make_event(
        "s1",
        1,
        2,
        1,
        "A",
        "Abe",
        "Shot",
        shot_xg=0.125,
        shot_outcome="Goal",
        location=BOX,
    ),
    make_event(
        "d1", 1, 3, 1, "B", "Bo", "Duel", duel_type="Tackle", possession_team="A"
    ),
    make_event(
        "s2", 1, 4, 2, "B", "Bo", "Shot", shot_xg=0.25, shot_outcome="Saved", batch_id=1
    ),
    make_event(
        "p2",
        1,
        5,
        3,
        "A",
        "Ann",
        "Pass",
        pass_recipient="Al",
        pass_length=30.0,
        pass_outcome="Out",
        batch_id=2,
    )
    | {"location": MIDFIELD, "pass_end_location": BOX, "under_pressure": True},
    # The first shot is sent again with a corrected xG.
    make_event(
        "s1",
        1,
        2,
        1,
        "A",
        "Abe",
        "Shot",
        shot_xg=0.75,
        shot_outcome="Goal",
        location=BOX,
        batch_id=2,
    ),
    make_event(
        "s3", 2, 1, 1, "C", "Cy", "Shot", shot_xg=0.25, shot_outcome="Goal", batch_id=3
    ),
    make_event(
        "c1",
        2,
        2,
        2,
        "B",
        "Bo",
        "Carry",
        location="[0,0]",
        end_location="[3,4]",
        batch_id=3,
    ),
    {"id": "x1", "match_id": 2, "team": " c", "batch_id": 3},
]

# Ann's PageRank starts at 1/2 and updates to 0.075 + 0.85 * (1 - score) / 2, oscillating as it converges to 20/57.
ANN_PAGERANK = 20 / 57 + (1 / 2 - 20 / 57) * (-0.425) ** 20
# With margins of 1/2 for A over B and 1/4 for C over B, B's rating goes 0, -1/4, -1/8 and converges to -3/16, with the
# error shrinking threefold every two iterations. A and C are each rated (margin + B's previous rating) / 2.
B_AFTER_19 = -3 / 16 - (1 / 16) / 3**9
B_AFTER_20 = -3 / 16 + (1 / 16) / 3**9

EXPECTED = {
    "league_table": [
        (11, 90, "A", 1, 1, 1, 0, 0, 2, 1, 3, 0.75, 0.25),
        (11, 90, "C", 2, 1, 0, 1, 0, 0, 0, 1, 0.25, 0.0),
        (11, 90, "B", 3, 2, 0, 1, 1, 1, 2, 1, 0.25, 1.0),
    ],
    "team_form": [
        (1, "A", KICKOFF, 0, 0, None),
        (1, "B", KICKOFF, 0, 0, None),
        (2, "B", NEXT_DAY, 1, 0, 0.25),
        (2, "C", NEXT_DAY, 0, 0, None),
    ],
    "team_strength_ratings": [
        ("A", 1, 0.5, (0.5 + B_AFTER_19) / 2),
        ("B", 2, -0.375, B_AFTER_20),
        ("C", 1, 0.25, (0.25 + B_AFTER_19) / 2),
    ],
    "competition_overview": [
        ("season", 11, 90, "League", "2024/25", 2, 2, 9, 4, 1.375),
        ("season", 5, 1, None, None, 1, 0, 0, 0, 0.0),
        ("competition", 11, None, None, None, 2, 2, 9, 4, 1.375),
        ("competition", 5, None, None, None, 1, 0, 0, 0, 0.0),
        ("all", None, None, None, None, 3, 2, 9, 4, 1.375),
    ],
    "player_season_stats": [
        (11, 90, "A", "Ann", 1, 2, 0, 0, 0.0, 2, 0.5, 0, 0),
        (11, 90, "A", "Abe", 1, 1, 1, 1, 0.75, 0, None, 0, 0),
        (11, 90, "B", "Bo", 2, 3, 1, 0, 0.25, 0, None, 1, 1),
        (11, 90, "C", "Cy", 1, 1, 1, 1, 0.25, 0, None, 0, 0),
    ],
    "top_players_by_xg": [
        (11, 90, 1, "A", "Abe", 1, 0.75),
        (11, 90, 2, "B", "Bo", 1, 0.25),
        (11, 90, 3, "C", "Cy", 1, 0.25),
    ],
    "xg_timeline": [
        (1, 1, "s1", 2, "home", 0.75, 0.75, 0.0, 1, 0),
        (1, 2, "s2", 4, "away", 0.25, 0.75, 0.25, 1, 0),
        (2, 1, "s3", 1, "away", 0.25, 0.0, 0.25, 0, 1),
    ],
    "shot_assists": [
        ("s1", 1, "A", "Abe", 0.75, "p1", "Ann"),
        ("s2", 1, "B", "Bo", 0.25, None, None),
        ("s3", 2, "C", "Cy", 0.25, None, None),
    ],
    "possession_sequences": [
        (1, 1, "A", "Kick Off", 1, 3, "Duel", 3, 1, 1, 0.75),
        (1, 2, "B", None, 4, 4, "Shot", 1, 0, 1, 0.25),
        (1, 3, "A", None, 5, 5, "Pass", 1, 1, 0, 0.0),
        (2, 1, "C", None, 1, 1, "Shot", 1, 0, 1, 0.25),
        (2, 2, "B", None, 2, 2, "Carry", 1, 0, 0, 0.0),
    ],
    "pressure_distance_features": [
        (1, "A", 2 / 3, 0.5, 40.0, 0.0),
        (1, "B", 0.0, None, 0.0, 0.0),
        (2, "B", 0.0, None, 0.0, 5.0),
        (2, "C", 0.0, None, 0.0, 0.0),
        (2, " c", 0.0, None, 0.0, 0.0),
    ],
    "pass_network": [
        ("A", "Ann", "Abe", 1, 1, 10.0, 0.5),
        ("A", "Ann", "Al", 1, 0, 30.0, 0.5),
    ],
    "pass_network_rank": [
        ("A", "Ann", 1, 0, ANN_PAGERANK),
        ("A", "Abe", 0, 1, 1 - ANN_PAGERANK),
    ],
    "expected_threat_grid": [
        ("A", 5, 4, 2, 0.375),
        ("A", 11, 4, 1, 0.75),
        ("B", 0, 0, 1, 0.0),
    ],
    "late_event_audit": [(1, 5, 2, 1, 300_000)],
    "cumulative_stats_by_batch": [
        (0, 1, "A", 2, 2, 0.125),
        (0, 1, "B", 1, 1, None),
        (1, 1, "A", 0, 2, 0.125),
        (1, 1, "B", 1, 2, 0.25),
        (2, 1, "A", 2, 4, 0.4375),
        (2, 1, "B", 0, 2, 0.25),
        (3, 2, "B", 1, 1, None),
        (3, 2, "C", 1, 1, 0.25),
        (3, 2, " c", 1, 1, None),
    ],
    "possession_share": [
        (1, "A", 4, 400 / 6, 5, 500 / 6),
        (1, "B", 2, 200 / 6, 1, 100 / 6),
        (2, "B", 1, 100 / 3, 1, 50.0),
        (2, "C", 1, 100 / 3, 1, 50.0),
        (2, " c", 1, 100 / 3, 0, 0.0),
    ],
    "team_attack_ranking": [
        ("A", 0.875, 2, 1, 1),
        ("B", 0.25, 1, 2, 2),
        ("C", 0.25, 1, 3, 3),
    ],
    "assign_sides": [(1, "A", "B", 2, True), (2, "C", "B", 3, False)],
    "team_name_audit": [(" c", "C", 1, 1)],
    "xg_calibration": [
        (2, 2, 0.25, 0.5, (0.25**2 + 0.75**2) / 2),
        (7, 1, 0.75, 1.0, 0.25**2),
    ],
}


@pytest.fixture(scope="module")
def mini_league(tmp_path_factory) -> str:
    matches = [
        make_match(1, home_team="A", away_team="B", home_score=2, away_score=1),
        make_match(
            2,
            home_team="B",
            away_team="C",
            home_score=0,
            away_score=0,
            kickoff=NEXT_DAY,
        ),
        make_match(3, home_team="C", away_team="A", competition_id=5, season_id=1),
    ]
    # Minute 1 is sent at the same time as minute 7, so it is not late. Minutes 6 and 2 are one and five minutes late.
    messages = [
        make_message(
            offset,
            {"match_id": 1, "period": 1, "timestamp": f"00:0{minute}:00.000"},
            second,
        )
        for offset, (second, minute) in enumerate(
            [(0, 7), (0, 1), (1, 6), (2, 2), (3, 8)]
        )
    ]
    seasons = [
        {
            "competition_id": 11,
            "season_id": 90,
            "competition_name": "League",
            "season_name": "2024/25",
        }
    ]
    return write_tables(
        tmp_path_factory.mktemp("mini"),
        make_history_rows(EVENTS),
        messages,
        matches,
        seasons=seasons,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_calculated_rows(spark, mini_league, name):
    def get_non_float_sort_key(row: tuple) -> str:
        return repr([str(value) for value in row if not isinstance(value, float)])

    actual = sorted(
        (tuple(row.values()) for row in to_records(JOBS[name](spark, mini_league))),
        key=get_non_float_sort_key,
    )
    expected = sorted(EXPECTED[name], key=get_non_float_sort_key)
    assert actual == [
        tuple(pytest.approx(v, abs=1e-12) if isinstance(v, float) else v for v in row)
        for row in expected
    ]
