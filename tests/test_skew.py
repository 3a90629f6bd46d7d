"""Tests that skew-aware operators match reference results and distribute hot keys across partitions."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from matchflow.operators.propagation import (
    propagate,
    propagate_in_tasks,
    propagate_with_joins,
)
from matchflow.operators.running import (
    running_count,
    running_max,
    running_sum,
    with_row_number,
    with_trailing_aggregates,
    with_running_aggregates,
)
from matchflow.operators.skew import (
    fits_broadcast,
    build_hot_key_filter,
    lookup_join,
    semi_join,
    salted_join,
)
from matchflow.session import default_settings
from matchflow.settings import BROADCAST_BYTES
from tests.compare import assert_same_rows, to_records
from tests.samples import make_dataframe

_RNG = random.Random(3)
# About half of the rows share one key, and null is also a hot key.
ROWS = [
    {
        "key": _RNG.choice([1, 1, 1, None, 2 + position % 40, 50]),
        "place": position,
        "value": _RNG.choice([None, 1, 5, 9]),
    }
    for position in _RNG.sample(range(1000), 300)
]


@pytest.fixture
def rows(spark):
    return make_dataframe(spark, "key int, place int, value int", ROWS).repartition(
        4, "place"
    )


@pytest.fixture
def table(spark):
    return make_dataframe(
        spark,
        "key int, name string",
        ({"key": key, "name": f"n{key}"} for key in [1, 1, 2, 3, 99, None]),
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing and automatic broadcast joins."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with default_settings(spark, settings):
        yield


def get_sorted_groups() -> list[list[dict]]:
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: row["place"]):
        groups[row["key"]].append(row)
    return list(groups.values())


def count_hot_key_partitions(df) -> int:
    rows_with_partition_id = df.select(
        "*", spark_partition_id().alias("task")
    ).collect()
    return len({row.task for row in rows_with_partition_id if row.key == 1})


def test_hot_key_filter_selects_oversized_groups(rows, tight_limits):
    hot_keys_df = (
        rows.filter(build_hot_key_filter(rows, ["key"])).select("key").distinct()
    )
    assert {row.key for row in hot_keys_df.collect()} == {1, 50, None}
    assert build_hot_key_filter(rows, ["place"]) is None


def test_hot_key_threshold_depends_on_partition_count(spark, tight_limits):
    uniform_df = spark.range(1200 * 10).selectExpr("id % 1200 AS key")
    assert build_hot_key_filter(uniform_df, ["key"]) is None
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400"}
    ):
        assert (
            uniform_df.filter(build_hot_key_filter(uniform_df, ["key"])).count()
            == 1200 * 10
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_on_large_table_matches_standard_join(
    rows, table, tight_limits, how
):
    assert_same_rows(lookup_join(rows, table, "key", how), rows.join(table, "key", how))


def test_fits_broadcast_accounts_for_row_size(spark):
    with default_settings(spark, {BROADCAST_BYTES.key: "1000"}):
        assert fits_broadcast(
            spark.range(3).selectExpr(
                "id", "struct(repeat('x', 10), string(NULL)) AS names"
            )
        )
        assert not fits_broadcast(
            spark.range(3).selectExpr(
                "id", "struct(repeat('x', 400), string(NULL)) AS names"
            )
        )


def test_salted_join_distributes_hot_key_across_partitions(
    rows, table, tight_limits, uncoalesced
):
    assert count_hot_key_partitions(rows.join(table, "key")) == 1
    assert count_hot_key_partitions(salted_join(rows, table, "key")) > 1


def test_semi_join_does_not_duplicate_rows_or_match_null_keys(rows, table, request):
    expected_df = rows.filter("key IN (1, 2, 3)")
    assert_same_rows(semi_join(rows, table, "key"), expected_df)
    assert semi_join(rows, table.limit(0), "key").isEmpty()
    request.getfixturevalue("tight_limits")
    assert_same_rows(semi_join(rows, table, "key"), expected_df)


def test_running_aggregates_on_skewed_groups_match_reference(
    rows, tight_limits, uncoalesced
):
    aggregates = {
        "number": running_count(),
        "total": running_sum("value"),
        "best": running_max(col("value")),
    }
    result_df = with_running_aggregates(rows, ["key"], ["place"], aggregates)
    expected = {}
    for group in get_sorted_groups():
        for row_number, row in enumerate(group, 1):
            values = [
                frame_row["value"]
                for frame_row in group[:row_number]
                if frame_row["value"] is not None
            ]
            expected[row["place"]] = (
                row_number,
                sum(values),
                max(values, default=None),
            )
    assert {
        row.place: (row.number, row.total, row.best) for row in result_df.collect()
    } == expected
    assert count_hot_key_partitions(result_df) > 1


def test_grouped_and_global_row_numbers_match_reference(
    rows, tight_limits, uncoalesced
):
    numbered_df = with_row_number(rows, "number", ["key"], ["place"])
    expected = {
        row["place"]: row_number
        for group in get_sorted_groups()
        for row_number, row in enumerate(group, 1)
    }
    assert {row.place: row.number for row in numbered_df.collect()} == expected
    assert count_hot_key_partitions(numbered_df) > 1

    ranked_df = with_row_number(rows, "number", [], [desc("place")]).select(
        "number", "place"
    )
    assert sorted(ranked_df.collect()) == list(
        enumerate(sorted(expected, reverse=True), 1)
    )


def test_duplicate_rows_get_consecutive_numbers_across_partitions(
    spark, tight_limits, uncoalesced
):
    duplicates_df = spark.range(200, numPartitions=4).selectExpr(
        "1 AS key", "7 AS place"
    )
    running_count_df = with_running_aggregates(
        duplicates_df, ["key"], ["place"], {"number": running_count()}
    )
    for numbered_df in (
        running_count_df,
        with_row_number(duplicates_df, "number", ["key"], ["place"]),
    ):
        assert sorted(row.number for row in numbered_df.collect()) == list(
            range(1, 201)
        )
        assert count_hot_key_partitions(numbered_df) > 1


def test_trailing_aggregates_span_block_boundaries(rows, tight_limits):
    numbered_df = with_running_aggregates(
        rows, ["key"], ["place"], {"number": running_count()}
    )
    result_df = with_trailing_aggregates(
        numbered_df, ["key"], "number", 5, {"before": F.sum("place")}
    )
    expected = {
        row["place"]: (
            sum(frame_row["place"] for frame_row in group[max(index - 5, 0) : index])
            if index
            else None
        )
        for group in get_sorted_groups()
        for index, row in enumerate(group)
    }
    assert {row.place: row.before for row in result_df.collect()} == expected


@pytest.mark.parametrize(
    "strategy", [propagate, propagate_in_tasks, propagate_with_joins]
)
def test_propagation_matches_matrix_iteration(spark, tight_limits, strategy):
    rng = np.random.default_rng(5)
    nodes, edges, expected = [], [], {}
    for network, size in {"large": 8, "small": 3, "unlinked": 1}.items():
        base, value, spread = rng.random((3, size))
        weights = rng.random((size, size)) * (1 - np.eye(size))
        nodes += [
            {
                "network": network,
                "node": node,
                "base": base[node],
                "value": value[node],
                "spread": spread[node],
            }
            for node in range(size)
        ]
        edges += [
            {
                "network": network,
                "source": source,
                "target": target,
                "weight": weights[target, source],
            }
            for target, source in zip(*weights.nonzero())
        ]
        for _ in range(3):
            value = base + weights @ value + spread @ value
        expected |= {(network, node): value[node] for node in range(size)}
    edges.append({"network": "small", "source": 77, "target": 0, "weight": 1.0})

    result_df = strategy(
        make_dataframe(
            spark,
            "network string, node long, base double, value double, spread double",
            nodes,
        ),
        make_dataframe(
            spark, "network string, source long, target long, weight double", edges
        ),
        3,
    )
    assert {
        (row["network"], row["node"]): row["value"] for row in to_records(result_df)
    } == pytest.approx(expected)
