"""Check that approximate aggregates stay within their documented error bounds."""

import bisect

import pytest

from matchflow.operators.inspection import compute_approx_summary
from matchflow.plans import inspection, streams, teams
from matchflow.sources.tables import Tables
from tests.compare import assert_same_rows, to_records, run_sql


@pytest.fixture(params=["large_data_dir", "awkward_dir", "empty_dir"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(
    estimated: list[dict], exact: list[dict], key: str, exact_column: str
) -> None:
    expected_by_key = {row.pop(key): row for row in exact}
    assert len(estimated) == len(expected_by_key)
    for row in estimated:
        expected = expected_by_key[row.pop(key)]
        assert row == pytest.approx(expected, rel=0.05, abs=2)
        assert all(
            row[name] == value
            for name, value in expected.items()
            if name == exact_column or value == 0
        )


def test_history_approx_distinct_counts_within_tolerance(spark, tables_dir):
    estimated = to_records(inspection.approx_dataset_summary(spark, tables_dir))
    exact = to_records(run_sql(tables_dir, inspection.EXACT_DAILY_SUMMARY_SQL))
    assert_close_counts(estimated, exact, "write_date", "row_count")


def test_duplicate_rows_do_not_change_estimates(spark, data_dir):
    events = Tables(spark, data_dir).events
    duplicated_df = events.union(events).repartition(5, "index")
    assert_same_rows(
        compute_approx_summary(duplicated_df).drop("row_count"),
        compute_approx_summary(events).drop("row_count"),
    )


def test_streaming_approx_distinct_counts_within_tolerance(spark, tables_dir):
    estimated = to_records(streams.stream_approx_active_players(spark, tables_dir))
    exact = to_records(run_sql(tables_dir, streams.EXACT_FEED_ACTIVITY_SQL))
    assert_close_counts(estimated, exact, "minute_start", "messages")


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tables_dir):
    exact = to_records(run_sql(tables_dir, teams.TEAM_METRIC_VALUES_SQL))
    values_by_team_metric = {
        (row["team"], row["metric"]): row["sorted_values"] for row in exact
    }
    estimated = teams.approx_team_quantiles(spark, tables_dir).collect()
    assert len(estimated) == len(values_by_team_metric)
    for row in estimated:
        values = values_by_team_metric[row.team, row.metric]
        assert row.value_count == len(values) and row.p50 <= row.p90 <= row.p99
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect.bisect_left(values, value) + 1
            max_rank = bisect.bisect_right(values, value)
            tolerance = 0.01 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
