"""Skew-aware row numbers, running aggregates and trailing aggregates.

A window function sorts each group in a single task, which is the best plan for normal-sized groups. Groups with hot
keys are range-partitioned instead: each range is aggregated independently and then merged with the aggregates of the
preceding ranges.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from matchflow.functions.play import coalesce_zero
from matchflow.operators.skew import build_hot_key_filter
from matchflow.settings import HOT_KEY_ROWS
from matchflow.storage.workspace import materialize

_GroupTransform = Callable[[DataFrame, Sequence[str]], DataFrame]


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` and a function to ``merge`` it with the nullable aggregate of preceding rows."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(column: Column | str) -> RunningAggregate:
    """Define a running sum that treats nulls as zero."""
    return RunningAggregate(
        coalesce_zero(column),
        F.sum,
        lambda current, preceding: current + coalesce_zero(preceding),
    )


def running_count() -> RunningAggregate:
    """Define a running count, equal to the 1-based row number within the group."""
    return running_sum(lit(1))


def running_max(column: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(column, F.max, greatest)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, RunningAggregate],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``totals``, partitioned by ``keys`` and aggregated in ``order`` up to and including the current row.

    Group sizes are measured first. If ``rows`` is expensive to compute, pass a cheaper DataFrame as ``sized_by``, with
    some of the key columns and at least as many rows per key. Without keys, all rows form one group.
    """
    default_transform, skew_transform = (
        partial(func, order=order, totals=totals)
        for func in (_accumulate, _accumulate_by_range)
    )
    return _apply_by_group_size(rows, keys, sized_by, default_transform, skew_transform)


def with_row_number(
    rows: DataFrame,
    name: str,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in ``order``, without gaps or ties. See :func:`with_running_aggregates`."""
    default_transform = partial(
        _accumulate, order=order, totals={name: running_count()}
    )
    return _apply_by_group_size(
        rows,
        keys,
        sized_by,
        default_transform,
        partial(_row_number_by_range, order=order, name=name),
    )


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    window_size: int,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add aggregates over the preceding ``window_size`` rows in each group. ``position_col`` must have no gaps.

    Groups are split into blocks of bounded size, and the last rows of each block are replicated into the next one.
    """
    block_size = max(HOT_KEY_ROWS.of(rows.sparkSession), window_size)
    current_block = expr(f"{position_col} div {block_size}")
    next_block = expr(f"({position_col} + {window_size}) div {block_size}")
    trailing_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(position_col)
        .rowsBetween(-window_size, -1)
    )
    return (
        rows.withColumn("_block", explode(sequence(current_block, next_block)))
        .withColumns({name: agg.over(trailing_window) for name, agg in totals.items()})
        .filter(col("_block") == current_block)
        .drop("_block")
    )


def get_first_rows(
    rows: DataFrame, order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows in ``order``, numbered in ``row_no``. Each task emits only its local top rows."""
    return (
        rows.orderBy(*order)
        .limit(limit)
        .select(row_number().over(Window.orderBy(*order)).alias("row_no"), "*")
    )


def _apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None,
    default_transform: _GroupTransform,
    skew_transform: _GroupTransform,
) -> DataFrame:
    if not keys:
        return skew_transform(rows.withColumn("_all", lit(0)), ["_all"]).drop("_all")
    sizing_df = rows if sized_by is None else sized_by
    is_hot_key = build_hot_key_filter(
        sizing_df, [key for key in keys if key in sizing_df.columns]
    )
    if is_hot_key is None:
        return default_transform(rows, keys)
    if sized_by is not None:
        rows = materialize(rows)
    return default_transform(rows.filter(~is_hot_key), keys).unionByName(
        skew_transform(rows.filter(is_hot_key), keys)
    )


def _accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, RunningAggregate],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.withColumns(
        {
            name: agg.aggregate(agg.value).over(running_window)
            for name, agg in totals.items()
        }
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``rows``, adding ``_range`` (group and partition) and ``_row`` (consecutive per range).

    The input partition ID is the last partitioning key, so large runs of identical rows are also split. Spark
    resamples the range boundaries on every evaluation, so the result is materialized to keep them stable. There are
    at most a few ranges per shuffle partition, so one row per range is safe to broadcast.
    """
    range_id = struct(
        struct(*keys).alias("group"), spark_partition_id().alias("number")
    )
    return materialize(
        rows.withColumn("_range", spark_partition_id())
        .repartitionByRange(*keys, *order, "_range")
        .sortWithinPartitions(*keys, *order)
        .withColumns({"_range": range_id, "_row": monotonically_increasing_id()})
    )


def _preceding_ranges_window() -> WindowSpec:
    return (
        Window.partitionBy("_range.group")
        .orderBy("_range.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _row_number_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number rows by adding a per-range offset to the sorted row IDs, which avoids shuffling the rows again."""
    partitioned = _range_partition(rows, keys, order)
    offsets = (
        partitioned.groupBy("_range")
        .agg(count("*").alias("rows"), F.min("_row").alias("first_row"))
        .select(
            "_range",
            (
                coalesce_zero(F.sum("rows").over(_preceding_ranges_window()))
                - col("first_row")
                + 1
            ).alias("_shift"),
        )
    )
    numbered = partitioned.join(broadcast(offsets), "_range").withColumn(
        name, expr("_row + _shift")
    )
    return numbered.drop("_range", "_row", "_shift")


def _accumulate_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, RunningAggregate],
) -> DataFrame:
    partitioned = _range_partition(rows, keys, order)
    preceding_cols = {name: f"_before_{name}" for name in totals}
    preceding_window = _preceding_ranges_window()
    preceding_totals = (
        partitioned.groupBy("_range")
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in totals.items()))
        .select(
            "_range",
            *(
                agg.aggregate(name).over(preceding_window).alias(preceding_cols[name])
                for name, agg in totals.items()
            ),
        )
    )
    return (
        _accumulate(partitioned, ["_range"], ["_row"], totals)
        .join(broadcast(preceding_totals), "_range")
        .withColumns(
            {
                name: agg.merge(col(name), col(preceding_cols[name]))
                for name, agg in totals.items()
            }
        )
        .drop("_range", "_row", *preceding_cols.values())
    )
