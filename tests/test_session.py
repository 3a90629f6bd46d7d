"""Tests for session config precedence, shuffle partition tuning and concurrent Spark actions."""

import pytest

from matchflow.session import (
    run_concurrently,
    default_settings,
    tune_shuffle_partitions,
)


def test_default_settings_respect_session_config_and_are_unset_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.matchflow.trial": "on"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("spark.matchflow.trial"),
        ) == ("4", "on")
    assert spark.conf.get("spark.matchflow.trial", None) is None


@pytest.mark.parametrize(("input_bytes", "partitions"), [(2**20, 4), (2**40, 16_384)])
def test_shuffle_partitions_scale_with_input_size(
    spark, capsys, input_bytes, partitions
):
    session = spark.newSession()
    tune_shuffle_partitions(session, input_bytes)
    session.range(9).selectExpr("id % 2").distinct().explain()
    assert f", {partitions}), ENSURE_REQUIREMENTS" in capsys.readouterr().out


def test_concurrent_actions_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("matchflow.trial", "inherited")
    results = run_concurrently(
        spark, lambda: sc.getLocalProperty("matchflow.trial"), spark.range(3).count
    )
    assert results == ["inherited", 3]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
