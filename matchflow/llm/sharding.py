"""Size-balanced corpus sharding by sampled range partitioning, using only DataFrame functions.

Documents are sorted by text hash, then by id hash, which randomizes the corpus order and keeps duplicate texts
adjacent. Quantiles of a size-weighted sample split these keys into many small ranges. Exact sizes are computed for each
range, and oversized ranges are resampled and split again. A shard consists of consecutive whole ranges, and rows are
numbered per range, so no task has to hold an entire shard or a heavily skewed group of duplicates.
"""

import bisect
import json
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    expr,
    from_json,
    get,
    greatest,
    lit,
    lpad,
    octet_length,
    row_number,
    when,
    xxhash64,
)

from matchflow.llm.frames import materialize, text_or_empty, uniform, temp_column_name

# Targets for the number of ranges. The maximum bounds the sample and everything else collected to the driver.
_RANGES_PER_SHARD = 128
_RANGE_BYTES = 256 * 1024 * 1024
_MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 8
_BOUNDARY_SPLITS = 32
# A duplicate group of up to this many rows never exceeds the row limit for one task.
_GROUP_ROWS = 20_000
# A key is the text hash followed by the id hash, in hex. Splitters truncated to the text hash never split duplicates.
_TEXT_HASH_DIGITS = 16
_MAX_ID_SENTINEL = "~"


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tolerance: float = 0.002,
    max_group_fraction: float = 0.05,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus one), a 0-based ``shard``, and ``slot``, a consecutive 0-based index per shard.

    Each boundary is within ``tolerance`` times the shard size of its ideal offset, as far as individual documents and
    groups of duplicate texts allow. A duplicate group stays in one shard unless it is oversized: larger than both
    ``max_group_fraction`` of a shard and twice the largest document, or with too many rows for one task.

    A null text is treated as empty, and a null id like any other id. Every row gets a unique slot; rows with the same
    id and text get adjacent slots. Small inputs may leave some shards empty, and an empty input gives an empty result.
    The result does not depend on the order or partitioning of the input.
    """
    if not 1 <= num_shards <= _MAX_RANGES:
        raise ValueError(f"there can be 1 to {_MAX_RANGES} shards")
    size = octet_length(text_or_empty()).cast("long") + 1
    key = concat(
        *(
            lpad(F.hex(xxhash64(col)), _TEXT_HASH_DIGITS, "0")
            for col in (text_or_empty(), "doc_id")
        )
    )
    keys = materialize(docs.select(key.alias("key"), size.alias("size")))
    ranges = _choose_ranges(keys, num_shards, tolerance, max_group_fraction)

    total_bytes = sum(key_range.bytes for key_range in ranges)
    byte_offset = 0
    shard_row_counts = [0] * num_shards
    shard_by_range, first_slot_by_range = [], []
    for key_range in ranges:
        shard_by_range.append(
            (2 * byte_offset + key_range.bytes) * num_shards // (2 * total_bytes)
        )
        first_slot_by_range.append(shard_row_counts[shard_by_range[-1]])
        byte_offset += key_range.bytes
        shard_row_counts[shard_by_range[-1]] += key_range.rows

    key_col = temp_column_name("key")
    range_col = temp_column_name("range")
    bucketed = _assign_range(
        docs.withColumns({key_col: key, "size": size}),
        key_col,
        range_col,
        _range_splitters(ranges),
    )
    index_in_range = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    shard = _array_literal(shard_by_range, "int")[F.col(range_col)]
    first_slot = _array_literal(first_slot_by_range, "long")[F.col(range_col)]
    return bucketed.withColumns(
        {"shard": shard, "slot": first_slot + index_in_range}
    ).drop(key_col, range_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, with a ``shard=<n>`` partition for each non-empty shard.

    Each task writes the ranges it numbered, sorted by ``slot``, so a shard spans multiple files and no further shuffle
    is needed. ``path`` must not already exist.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


@dataclass(frozen=True)
class _RangeLimits:
    """Thresholds for splitting a range, derived from the corpus totals."""

    shard_bytes: float
    range_bytes: float
    range_rows: float
    boundary_bytes: float
    group_bytes: float
    group_rows: float

    def keeps_whole(self, num_bytes: int, num_rows: int) -> bool:
        return num_bytes <= self.group_bytes and num_rows <= self.group_rows

    def pieces(self, key_range: Row, byte_offset: int) -> int:
        """Return the number of subranges to split a range into, or 1 if it is within limits or cannot be split."""
        if (
            key_range.first == key_range.last
            or _is_single_group(key_range)
            and self.keeps_whole(key_range.bytes, key_range.rows)
        ):
            return 1
        load_factor = max(
            key_range.bytes / self.range_bytes, key_range.rows / self.range_rows
        )
        inner_start = byte_offset + self.boundary_bytes
        inner_end = byte_offset + key_range.bytes - self.boundary_bytes
        if inner_start // self.shard_bytes < inner_end // self.shard_bytes:
            return max(round(load_factor), _BOUNDARY_SPLITS)
        return round(load_factor) if load_factor > 3 else 1


def _choose_ranges(
    keys: DataFrame, num_shards: int, tolerance: float, max_group_fraction: float
) -> list[Row]:
    """Return sorted key ranges, none oversized, each with its first and last key, byte size and row count."""
    ranges = _compute_range_stats(keys, [])
    if not ranges:
        return []
    (corpus_stats,) = ranges
    num_ranges = min(
        max(num_shards * _RANGES_PER_SHARD, corpus_stats.bytes // _RANGE_BYTES),
        _MAX_RANGES,
    )
    shard_bytes = corpus_stats.bytes / num_shards
    limits = _RangeLimits(
        shard_bytes,
        range_bytes=max(corpus_stats.bytes / num_ranges, corpus_stats.largest),
        range_rows=max(corpus_stats.rows / num_ranges, _SAMPLES_PER_RANGE),
        boundary_bytes=tolerance * shard_bytes,
        group_bytes=max(max_group_fraction * shard_bytes, 2 * corpus_stats.largest),
        group_rows=max(3 * corpus_stats.rows / num_ranges, _GROUP_ROWS),
    )
    while True:
        split_counts = list(
            map(
                limits.pieces,
                ranges,
                accumulate((key_range.bytes for key_range in ranges), initial=0),
            )
        )
        if max(split_counts) == 1:
            return ranges
        ranges = _compute_range_stats(
            keys,
            sorted(
                {
                    *_range_splitters(ranges),
                    *_sample_splitters(keys, ranges, split_counts),
                }
            ),
        )


def _compute_range_stats(keys: DataFrame, splitters: list[str]) -> list[Row]:
    agg_exprs = (
        "min(key) AS first",
        "max(key) AS last",
        "sum(size) AS bytes",
        "count(*) AS rows",
        "max(size) AS largest",
    )
    range_stats = (
        _assign_range(keys, "key", "range", splitters)
        .groupBy("range")
        .agg(*map(expr, agg_exprs))
    )
    return sorted(range_stats.collect(), key=attrgetter("range"))


def _sample_splitters(
    keys: DataFrame, ranges: list[Row], split_counts: list[int]
) -> set[str]:
    """Return splitters at the sample quantiles of each range that needs splitting.

    A row is weighted by its fraction of the range's bytes plus its fraction of the rows, so ranges of many tiny texts
    are split too. Sampling probability is proportional to that weight, and a row whose probability is capped at 1
    counts as more than one sample.
    """
    sample_sizes = [
        (count > 1) * count * _SAMPLES_PER_RANGE / 2 for count in split_counts
    ]
    byte_weight = _array_literal(
        [count / key_range.bytes for count, key_range in zip(sample_sizes, ranges)],
        "double",
    )[F.col("range")]
    row_weight = _array_literal(
        [count / key_range.rows for count, key_range in zip(sample_sizes, ranges)],
        "double",
    )[F.col("range")]
    bucketed = _assign_range(keys, "key", "range", _range_splitters(ranges))
    sampled = bucketed.withColumn(
        "weight", byte_weight * F.col("size") + row_weight
    ).filter(uniform("key") < F.col("weight"))
    sample_rows = (
        sampled.groupBy("range", "key")
        .agg(greatest(F.sum("weight"), lit(1.0)).alias("weight"))
        .collect()
    )

    splitters = {
        range_id: [key_range.last]
        for range_id, key_range in enumerate(ranges)
        if split_counts[range_id] > 1
    }
    for range_id, rows in groupby(sorted(sample_rows), attrgetter("range")):
        _, sampled_keys, weights = zip(*rows)
        cum_weights = list(accumulate(weights))
        quantiles = (
            cum_weights[-1] * i / split_counts[range_id]
            for i in range(1, split_counts[range_id])
        )
        split_keys = [
            sampled_keys[bisect.bisect_left(cum_weights, quantile)]
            for quantile in quantiles
        ]
        # Keep the range's last key as a fallback splitter only if the sampled keys would not split the range.
        splitters[range_id] = (
            split_keys
            if split_keys[-1] > ranges[range_id].first
            else split_keys + splitters[range_id]
        )
    return {
        splitter
        for range_id, split_keys in splitters.items()
        for splitter in _align_splitters_to_groups(split_keys, ranges[range_id])
    }


def _align_splitters_to_groups(splitters: list[str], key_range: Row) -> list[str]:
    """Align each splitter to the start of its duplicate group, unless the range is a single group.

    A group that contains multiple splitters, or contains one and starts the range, also gets a splitter at its end,
    so its size is measured separately.
    """
    if _is_single_group(key_range):
        return splitters
    hash_counts = Counter(
        key[:_TEXT_HASH_DIGITS] for key in [key_range.first, *splitters]
    )
    return [
        *hash_counts,
        *(
            text_hash + _MAX_ID_SENTINEL
            for text_hash, count in hash_counts.items()
            if count > 1
        ),
    ]


def _is_single_group(key_range: Row) -> bool:
    return key_range.first[:_TEXT_HASH_DIGITS] == key_range.last[:_TEXT_HASH_DIGITS]


def _range_splitters(ranges: list[Row]) -> list[str]:
    return [key_range.first for key_range in ranges[1:]]


def _assign_range(
    df: DataFrame, key_col: str, range_col: str, splitters: list[str]
) -> DataFrame:
    """Add ``range_col``, the number of splitters less than or equal to ``key_col``, found by binary search."""
    splitter_array = _array_literal(splitters, "string")
    steps = _array_literal(
        [2**level for level in reversed(range(len(splitters).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(splitter_array, index + step - 1) <= F.col(key_col), index + step
        ).otherwise(index)

    return df.withColumn(range_col, aggregate(steps, lit(0), advance))


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array column that Spark constant-folds into a single literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
