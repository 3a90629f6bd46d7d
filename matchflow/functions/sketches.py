"""Approximate distinct counts in fixed memory using mergeable HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union

# 2**14 registers use at most 16 kB and give a standard error of 0.8%. Low-cardinality estimates are nearly exact.
_REGISTER_BITS = 14


def distinct_sketch(*columns: str) -> Column:
    """Aggregate value combinations of ``columns`` into a sketch, skipping rows where any of them is null.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return expr(
        f"hll_sketch_agg(if({all_not_null}, xxhash64({', '.join(columns)}), NULL), {_REGISTER_BITS})"
    )


def distinct_estimate(sketch_col: str) -> Column:
    """Estimate the number of distinct values in a sketch.

    An unmerged sketch's estimate depends on insertion order. Merging it with itself makes the estimate depend
    only on the set of values, regardless of how the rows were partitioned.
    """
    return hll_sketch_estimate(hll_union(sketch_col, sketch_col))
