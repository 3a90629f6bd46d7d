"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from matchflow.operators.skew import lookup_join
from matchflow.plans.registry import discover_jobs
from matchflow.session import default_settings
from matchflow.sources.tables import Tables

JOBS = discover_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns the physical plan as text, with automatic broadcast joins disabled."""

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with default_settings(spark, settings):
        yield explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("parse_messages", 0),
        ("encode_event_messages", 0),
        ("event_times", 0),
        ("event_locations", 0),
        ("active_match_history", 0),
        ("first_events", 0),
        ("pass_completion", 1),
        ("team_training_features", 1),
        ("big_chance_alerts", 1),
        ("window_xg", 1),
        ("window_possession", 2),
        ("shot_zone_map", 2),
        ("shot_assists", 2),
        ("xg_timeline", 2),
        ("expected_threat_grid", 3),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, data_dir, plan_of, name, shuffles
):
    plan = plan_of(JOBS[name](spark, data_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert len(re.findall(r"FileScan.*(match_events|topic_messages)", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("team_shot_list", "EqualTo(team,Velmora Wanderers)"),
        ("big_chance_alerts", "GreaterThan(shot_xg,0.8)"),
        ("first_half_features", "EqualTo(period,1)"),
        ("window_xg", "EqualTo(type,Shot)"),
        ("peek_topic", "LessThanOrEqual(topic_offset,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, data_dir, plan_of, name, pushed):
    assert pushed in plan_of(JOBS[name](spark, data_dir))


def test_messages_are_parsed_once(spark, data_dir, plan_of):
    assert plan_of(JOBS["parse_messages"](spark, data_dir)).count("from_json") == 1


def test_deduplication_and_top_n_apply_group_limits_before_shuffle(
    spark, data_dir, plan_of
):
    partition_keys = re.findall(
        r"WindowGroupLimit \[(\w+).*Partial",
        plan_of(JOBS["top_players_by_xg"](spark, data_dir)),
    )
    assert partition_keys == ["competition_id", "id"]


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, data_dir, plan_of, request
):
    tables = Tables(spark, data_dir)
    assert "BroadcastHashJoin" in plan_of(
        lookup_join(tables.events, tables.catalog, "match_id")
    )
    request.getfixturevalue("tight_limits")
    assert "Broadcast" not in plan_of(
        lookup_join(tables.events, tables.catalog, "match_id")
    )
