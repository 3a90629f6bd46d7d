"""Tests for streaming inference: features must match the reference SQL, and scores must match batch inference."""

from matchflow.models import match
from matchflow.models.forest import train
from matchflow.models.match import MATCH_MODEL_CONFIG
from matchflow.streaming.halftime import HalftimePredictions
from matchflow.streaming.inplay import InPlayPredictions
from matchflow.streaming.learning import OnlineLearning
from tests.samples import (
    catalog,
    write_messages,
    make_match,
    make_message,
    write_tables,
)


def test_result_is_learned_only_after_match_or_input_ends(spark, folder, topic):
    catalog_df = catalog(
        spark, make_match(1), make_match(2, home_score=2, away_score=3)
    )
    job = OnlineLearning(catalog_df, folder / "learning", folder / "checkpoint")

    def ingest_and_get_labels(second: int, *events: dict) -> dict:
        write_messages(
            topic.folder,
            [make_message(second + i, event, second) for i, event in enumerate(events)],
        )
        job.drain(topic.stream())
        return dict(job.read().select("match_id", "label").collect())

    def make_goal(match_id: int, team: str, minute: int) -> dict:
        clock = {"period": 1 + minute // 45, "minute": minute}
        return {
            "id": f"{match_id}-{minute}",
            "match_id": match_id,
            "team": team,
            "shot_outcome": "Goal",
            **clock,
        }

    initial_goals = [
        make_goal(match_id, *goal)
        for match_id in (1, 2)
        for goal in [("Home", 5), ("Away", 9), ("Home", 60)]
    ]
    assert ingest_and_get_labels(0, *initial_goals, make_goal(1, "Away", 88)) == {}
    assert ingest_and_get_labels(100, make_goal(1, "Away", 88)) == {1: None, 2: None}
    assert ingest_and_get_labels(430, make_goal(3, "Home", 1)) == {1: "draw", 2: None}
    assert job.model().matches_learned == 1
    job.finish()
    assert dict(job.read().select("match_id", "label").collect()) == {
        1: "draw",
        2: "away_win",
    }
