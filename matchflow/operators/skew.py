"""Skew-aware joins for data in which one match, club or player accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from matchflow.session import get_shuffle_partitions
from matchflow.settings import BROADCAST_BYTES, FILTER_KEYS, HOT_KEY_ROWS

# A key is hot only if this many groups of its size would exceed the average row count per shuffle partition.
_GROUPS_PER_TASK = 4
_SPLITS_PER_CORE = 4


def build_hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all rows with hot keys, or None if there are no hot keys.

    Scans the key columns once. The threshold scales with the average partition size, so the number of keys in the
    predicate is bounded by a multiple of the number of shuffle partitions.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*keys)
    max_hot_keys = _GROUPS_PER_TASK * get_shuffle_partitions(spark)
    key_counts = (
        df.select(key_hash.alias("fingerprint"))
        .rollup("fingerprint")
        .agg(F.count("*").alias("rows"))
    )
    top_counts = dict(
        key_counts.filter(col("rows") > HOT_KEY_ROWS.of(spark))
        .orderBy(desc("rows"))
        .take(max_hot_keys + 1)
    )
    total_rows = top_counts.pop(None, 0)
    hot_key_hashes = [
        hash_value
        for hash_value, count in top_counts.items()
        if count * max_hot_keys > total_rows
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits within the broadcast threshold.

    The size is measured in one aggregation, because estimates from compressed file sizes are unreliable.
    """
    (size_bytes,) = df.select(
        F.sum(_estimate_bytes(struct(*df.columns), df.schema))
    ).first()
    return (size_bytes or 0) <= BROADCAST_BYTES.of(df.sparkSession)


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    """Estimate the per-row size of ``column`` in bytes: one 8-byte word plus any variable-length or nested data."""
    word_size = lit(8)
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            column,
            word_size.cast("long"),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, word_size)
    if isinstance(data_type, StringType | BinaryType):
        return coalesce(word_size + octet_length(column), word_size)
    if isinstance(data_type, AtomicType):
        return word_size
    raise TypeError(
        f"a lookup table cannot have a column of type {data_type.simpleString()}"
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large ``df`` to a narrow ``lookup_df`` that has few rows per key.

    The lookup table is measured first. A small one is broadcast to avoid shuffling ``df``; a large one uses a salted
    join. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), on, how)
    return salted_join(df, lookup_df, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` and replicates their ``lookup_df`` rows for each salt value.

    The salt is derived from the input partition ID, so it separates even identical rows and is stable on task retry.
    """
    join_keys = [on] if isinstance(on, str) else on
    if (is_hot_key := build_hot_key_filter(df, join_keys)) is None:
        return df.join(lookup_df, join_keys, how)
    num_salts = when(
        is_hot_key, _SPLITS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def semi_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` occurs in ``lookup_df``. Null keys never match and no row is duplicated.

    A small set of keys becomes a filter that is pushed down to the scan of ``df``; a larger set is joined.
    """
    distinct_keys = lookup_df.select(key).filter(col(key).isNotNull()).distinct()
    max_filter_keys = FILTER_KEYS.of(df.sparkSession)
    key_rows = distinct_keys.take(max_filter_keys + 1)
    if len(key_rows) <= max_filter_keys:
        return df.filter(col(key).isin([row[key] for row in key_rows]))
    return lookup_join(df, distinct_keys, key, "left_semi").select(*df.columns)
