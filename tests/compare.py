"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import inspect
import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from statistics import fmean

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from matchflow.plans.registry import Job

TABLES = (
    "competition_seasons",
    "match_catalog",
    "feed_files",
    "topic_messages",
    "match_events",
)


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for the job's full result, if it has one."""
    return getattr(inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "**" / "*.parquet" if path.is_dir() else path
            conn.sql(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}', hive_partitioning = false)"
            )
        return conn.sql(sql).to_arrow_table()


def to_records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries with timezone-aware timestamps."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def _sort_key(row: dict) -> tuple:
    exact_values = [
        (value is None, value)
        for value in row.values()
        if not isinstance(value, float | list) or value is None
    ]
    return repr(exact_values), repr(
        [f"{value:.9g}" for value in row.values() if isinstance(value, float)]
    )


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_same, left, right))
    return left == right


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Cast the table to canonical nullable fields, so that equivalent types compare equal."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us", "UTC")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and order match, and that rows are equal within floating-point tolerance."""
    actual, expected = (
        _normalize_schema(result.toArrow() if isinstance(result, DataFrame) else result)
        for result in (actual, expected)
    )
    assert (
        actual.schema == expected.schema
    ), f"got\n{actual.schema}\nexpected\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        sorted(to_records(actual), key=_sort_key),
        sorted(to_records(expected), key=_sort_key),
    ):
        assert _same(
            list(actual_row.values()), list(expected_row.values())
        ), f"got {actual_row}, expected {expected_row}"


def assert_columns_match_sql(
    actual: DataFrame | pa.Table, data_dir: str, sql: str
) -> None:
    """Compare only the columns that ``sql`` returns."""
    expected = run_sql(data_dir, sql)
    assert_same_rows(actual.select(expected.column_names), expected)


def assert_valid_win_scores(rows: list[dict], features: Sequence[str]) -> None:
    """Assert that probabilities are in [0, 1], agree with the prediction, and are equal for identical features."""
    probability_by_features = {}
    for row in rows:
        probability = row["win_probability"]
        assert 0 <= probability <= 1 and row["prediction"] == int(probability > 0.5)
        assert (
            probability_by_features.setdefault(
                tuple(row[name] for name in features), probability
            )
            == probability
        )


def assert_valid_forecasts(rows: list[dict]) -> None:
    """Assert that the three probabilities form a distribution and the prediction is their argmax (first on ties)."""
    for row in rows:
        probabilities = {
            outcome: row[f"p_{outcome}"] for outcome in ("away_win", "draw", "home_win")
        }
        assert min(probabilities.values()) >= 0 and math.isclose(
            sum(probabilities.values()), 1
        )
        assert row["prediction"] == max(probabilities, key=probabilities.get)


def compute_accuracy(rows: Iterable[dict]) -> float:
    return fmean(row["prediction"] == row["label"] for row in rows)
