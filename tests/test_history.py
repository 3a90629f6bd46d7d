"""Tests for reading and appending to an existing event history, with events numbered in send order."""

import re

import pytest
from matchflow.plans import features, streams, teams
from matchflow.sources.tables import Tables
from tests.compare import assert_columns_match_sql, assert_same_rows
from tests.samples import make_match, history, write_tables


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_continued_history_contains_all_messages_in_send_order(
    spark, request, tight_limits, tables
):
    data_dir = request.getfixturevalue(tables)
    history_table = streams.stream_continue_history(spark, data_dir).toArrow()
    assert_columns_match_sql(history_table, data_dir, streams.CONTINUED_HISTORY_SQL)
    batch_ids = history_table.sort_by("arrival_no")["batch_id"].to_pylist()
    assert batch_ids == sorted(batch_ids)


def test_partitioned_history_matches_unpartitioned_history(spark, awkward_dir, folder):
    unpartitioned_df = Tables(spark, awkward_dir).events
    unpartitioned_df.write.partitionBy("period").parquet(
        (folder / "match_events.parquet").path
    )
    assert_same_rows(Tables(spark, folder.path).events, unpartitioned_df)
    assert_same_rows(
        teams.shot_rate_alerts(spark, folder.path),
        teams.shot_rate_alerts(spark, awkward_dir),
    )
