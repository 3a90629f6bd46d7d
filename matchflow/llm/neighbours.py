"""Exact top-k inner product search, implemented as a kNN join over Voronoi cells.

Based on Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce" (2012). Vectors and queries are
projected onto a unit sphere, where the highest inner product is the smallest distance, and assigned to the cell of
their nearest pivot. Per-cell statistics bound the distance from a cell's queries to their neighbours. A vector is
replicated only to query groups whose bound it satisfies, and each group is searched locally, one block at a time.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    desc,
    explode,
    floor,
    lit,
    row_number,
    transform,
    when,
    xxhash64,
)

from matchflow.llm.arrays import find_in_sorted, lengths_to_offsets
from matchflow.llm.frames import materialize, uniform, with_struct_fields
from matchflow.llm.tasks import prepare_workers

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"
# Well above the rounding error of distances on the unit sphere, so pruning never drops a tie.
_DISTANCE_TOLERANCE = 1e-6
_SCORES_PER_BATCH = 2**21
_FLOAT32_EXACT_LIMIT = 2.0**23
_FLOAT64_EXACT_LIMIT = 2.0**52
_MAX_SQUARED_NORM = 2.0**62
# Lower than any score between vectors within the norm limit.
_MASKED_SCORE = -3 * 2**61
_MIN_GROUP_QUERIES = 32
_SAMPLES_PER_PIVOT = 8
# Up to this k, one pass over the scores per rank is faster than sorting them.
_MAX_PASSES = 256


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite components become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_k_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    max_pivots: int = 1_024,
    group_queries: int = 16_384,
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Return each query's top ``k`` ``vectors`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. A query never matches its own id, ties go to the
    smaller id, and all candidates are returned if there are fewer than ``k``. At most ``max_pivots`` pivots are chosen
    from a sample. Each task is limited to roughly ``group_queries`` queries and ``block_bytes`` of vectors. These
    tuning parameters do not affect the result.

    Rows with a null id, vector or component are dropped, as are vectors with a norm of 2^31 or more, whose scores could
    overflow. Shorter arrays are zero-padded. Rows with the same id count as one candidate or query, with their best
    score. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    spark = vectors.sparkSession
    prepare_workers(spark)
    queries = materialize(_filter_valid_vectors(queries))
    vectors = materialize(_filter_valid_vectors(vectors))
    stat_exprs = (
        "count(*) AS rows",
        "max(size(vector)) AS width",
        "max(squared_norm) AS squared_radius",
    )
    query_stats = queries.selectExpr(*stat_exprs).first()
    vector_stats = vectors.selectExpr(*stat_exprs).first()
    if not query_stats.rows or not vector_stats.rows:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    sphere = _SphereProjection(
        max(query_stats.width, vector_stats.width, 1),
        math.sqrt(vector_stats.squared_radius) or 1.0,
    )
    pivot_count = min(max_pivots, math.isqrt(vector_stats.rows))
    sample = (
        vectors.orderBy(xxhash64("vec_id"))
        .limit(_SAMPLES_PER_PIVOT * pivot_count)
        .select("vector")
        .toArrow()
    )
    pivots = _order_by_nearest_neighbour(
        _select_pivots(sphere.lift(sample["vector"], as_query=False), pivot_count)
    )
    pivots_bc = spark.sparkContext.broadcast(pivots)
    queries = materialize(_assign_cells(queries, sphere, pivots_bc, as_query=True))
    vectors = materialize(_assign_cells(vectors, sphere, pivots_bc, as_query=False))

    queries_per_core = max(
        query_stats.rows / spark.sparkContext.defaultParallelism, _MIN_GROUP_QUERIES
    )
    group_count = math.ceil(query_stats.rows / min(queries_per_core, group_queries))
    block_rows = max(block_bytes // (8 * sphere.width), 1)
    routes_bc = spark.sparkContext.broadcast(
        _Routes.of(queries, vectors, pivots, k, group_count, block_rows)
    )
    cogrouped = _route_to_tasks(
        queries, lambda *columns: routes_bc.value.of_queries(*columns)
    ).cogroup(
        _route_to_tasks(vectors, lambda *columns: routes_bc.value.of_vectors(*columns))
    )
    candidates = cogrouped.applyInArrow(
        lambda left, right: _search_block(
            left, right, routes_bc.value.nearest_needed, sphere.width, k
        ),
        "query_id long, vec_id long, score long",
    )
    best_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a norm below the limit. A null component nulls the norm, dropping the row."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norms = df.select(
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
        squared_norm.alias("squared_norm"),
    )
    return with_norms.filter(
        col("vec_id").isNotNull() & (col("squared_norm") < _MAX_SQUARED_NORM)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    sq_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


@dataclass(frozen=True)
class _SphereProjection:
    """Projection onto a unit sphere with one extra dimension, where a higher inner product means a smaller distance."""

    width: int
    radius: float

    def lift(self, vectors: pa.Array | pa.ChunkedArray, as_query: bool) -> np.ndarray:
        """Normalize queries, or divide vectors by ``radius`` and pad them to unit norm in the extra dimension."""
        matrix = _to_matrix(vectors, self.width)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if as_query:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                matrix / self.radius,
                np.sqrt(np.maximum(1 - (norms / self.radius) ** 2, 0)),
            ]
        )


def _select_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` pivots by k-means++ seeding, weighting by squared distance to avoid missing clusters."""
    rng = np.random.default_rng(0)
    pivot_indices = [0]
    sq_distances = np.full(len(sample), np.inf)
    while len(pivot_indices) < count:
        sq_distances = np.minimum(
            sq_distances, ((sample - sample[pivot_indices[-1]]) ** 2).sum(axis=1)
        )
        if not sq_distances.any():
            break
        pivot_indices.append(
            rng.choice(len(sample), p=sq_distances / sq_distances.sum())
        )
    return sample[pivot_indices]


def _order_by_nearest_neighbour(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by a greedy nearest-neighbour tour, so that consecutive cells share most of their candidates."""
    distances = _pairwise_distances(pivots, pivots)
    order = [0]
    while len(order) < len(pivots):
        distances[:, order[-1]] = np.inf
        order.append(distances[order[-1]].argmin())
    return pivots[order]


def _assign_cells(
    df: DataFrame, sphere: _SphereProjection, pivots_bc: Broadcast, as_query: bool
) -> DataFrame:
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(sphere.lift(vectors, as_query), pivots_bc.value)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    assignment = arrow_udf(find_nearest_pivot, "cell long, distance double")("vector")
    return with_struct_fields(df.select("vec_id", "vector"), assignment)


@dataclass(frozen=True)
class _Routes:
    """Routing table from queries and vectors to tasks. A task pairs a query group with one block of its candidates.

    Queries are ordered by cell and split into equal-sized groups, so a skewed cell spans several groups. A vector in
    cell ``j`` is a candidate for queries in cell ``i`` only if it is at least ``nearest_needed[i, j]`` from its pivot.
    Apart from that pivot-by-pivot matrix, the table stores one number per cell and per group.
    """

    nearest_needed: np.ndarray
    cell_places: np.ndarray
    first_tasks: np.ndarray

    @classmethod
    def of(
        cls,
        queries: DataFrame,
        vectors: DataFrame,
        pivots: np.ndarray,
        k: int,
        group_count: int,
        block_rows: int,
    ) -> "_Routes":
        query_counts, query_radii = _compute_cell_stats(queries, len(pivots))
        vector_counts, vector_radii = _compute_cell_stats(vectors, len(pivots))
        pivot_distances = _pairwise_distances(pivots, pivots)
        search_radii = query_radii + _compute_pivot_radii(
            vectors, pivot_distances, k + 1
        )
        lower_bounds = (
            pivot_distances
            - (query_radii + search_radii + _DISTANCE_TOLERANCE)[:, None]
        )
        lower_bounds[query_counts == 0] = np.inf

        cell_offsets = (
            lengths_to_offsets(query_counts) * group_count / query_counts.sum()
        )
        needs_cell = lower_bounds <= vector_radii
        candidate_counts = [
            needs_cell[start:end].any(axis=0) @ vector_counts
            for start, end in _group_cell_ranges(cell_offsets).T
        ]
        return cls(
            lower_bounds,
            cell_offsets,
            lengths_to_offsets(np.array(candidate_counts) // block_rows + 1),
        )

    def of_queries(
        self, cells: np.ndarray, _: np.ndarray, salts: np.ndarray
    ) -> list[np.ndarray]:
        starts = self.cell_places[cells]
        ends = self.cell_places[cells + 1]
        groups = np.minimum(starts + salts * (ends - starts), np.ceil(ends) - 1).astype(
            np.int64
        )
        return [
            np.arange(self.first_tasks[group], self.first_tasks[group + 1])
            for group in groups
        ]

    def of_vectors(
        self, cells: np.ndarray, distances: np.ndarray, salts: np.ndarray
    ) -> list[np.ndarray]:
        (start_cells, end_cells), block_counts, tasks = (
            _group_cell_ranges(self.cell_places),
            np.diff(self.first_tasks),
            [],
        )
        for cell, distance, salt in zip(cells, distances, salts):
            cumulative_matches = lengths_to_offsets(
                self.nearest_needed[:, cell] <= distance
            )
            groups = np.flatnonzero(
                cumulative_matches[end_cells] > cumulative_matches[start_cells]
            )
            tasks.append(
                self.first_tasks[groups]
                + (salt * block_counts[groups]).astype(np.int64)
            )
        return tasks


def _group_cell_ranges(cell_offsets: np.ndarray) -> np.ndarray:
    """Return the half-open range of cells ``[start, end)`` for each query group."""
    groups = np.arange(cell_offsets[-1])
    return np.stack(
        [
            np.searchsorted(cell_offsets, groups, side="right") - 1,
            np.searchsorted(cell_offsets, groups + 1),
        ]
    )


def _compute_cell_stats(
    df: DataFrame, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's row count and radius (the maximum distance from a row to its pivot)."""
    counts = np.zeros(cell_count, np.int64)
    radii = np.zeros(cell_count)
    for cell, count, radius in (
        df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _compute_pivot_radii(
    vectors: DataFrame, pivot_distances: np.ndarray, count: int
) -> np.ndarray:
    """Return a radius per pivot that covers at least ``count`` distinct ids, based on each cell's innermost vectors."""
    rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    innermost = vectors.select(
        "vec_id", "cell", "distance", rank.alias("place")
    ).filter(col("place") <= count)
    deduplicated = innermost.dropDuplicates(["vec_id"]).toArrow()
    if deduplicated.num_rows < count:
        return np.full(len(pivot_distances), np.inf)
    cells = deduplicated["cell"].to_numpy()
    distances = deduplicated["distance"].to_numpy()
    return np.array(
        [
            np.partition(row[cells] + distances, count - 1)[count - 1]
            for row in pivot_distances
        ]
    )


def _route_to_tasks(
    df: DataFrame, route_fn: Callable[..., list[np.ndarray]]
) -> GroupedData:
    def assign_tasks(cells: pa.Array, distances: pa.Array, salts: pa.Array) -> pa.Array:
        return pa.array(
            route_fn(cells.to_numpy(), distances.to_numpy(), salts.to_numpy()),
            pa.list_(pa.int64()),
        )

    task_ids = arrow_udf(assign_tasks, "array<long>")(
        "cell", "distance", uniform("vec_id")
    )
    return df.withColumn("task", explode(task_ids)).groupBy("task")


def _search_block(
    queries: pa.Table, block: pa.Table, lower_bounds: np.ndarray, width: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` ids in one block, scoring only the vectors that satisfy its cell's bound."""
    block = block.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    query_cells = queries["cell"].to_numpy()
    ids, cells, distances = (
        block[name].to_numpy() for name in ("vec_id", "cell", "distance")
    )
    query_matrix = _to_matrix(queries["vector"], width)
    vector_matrix = _to_matrix(block["vector"], width)
    dtype = _select_exact_dtype(query_matrix, vector_matrix)
    query_matrix = query_matrix.astype(dtype)
    vector_matrix = vector_matrix.astype(dtype)

    results = [np.empty((3, 0), np.int64)]
    for cell in np.unique(query_cells):
        vector_rows = np.flatnonzero(lower_bounds[cell, cells] <= distances)
        if not len(vector_rows):
            continue
        candidates, (candidate_ids, id_offsets) = vector_matrix[vector_rows], np.unique(
            ids[vector_rows], return_index=True
        )
        query_rows = np.flatnonzero(query_cells == cell)
        for batch_rows in np.array_split(
            query_rows,
            math.ceil(len(query_rows) * len(vector_rows) / _SCORES_PER_BATCH),
        ):
            scores = query_matrix[batch_rows] @ candidates.T
            if len(candidate_ids) < len(vector_rows):
                scores = np.maximum.reduceat(scores, id_offsets, axis=1)
            rows, columns, top_scores = _top_k_per_row(
                scores, find_in_sorted(candidate_ids, query_ids[batch_rows]), k
            )
            results.append(
                np.stack(
                    [query_ids[batch_rows[rows]], candidate_ids[columns], top_scores]
                )
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that is exact for all partial sums, which are bounded by the product of the norms."""
    bound = np.linalg.norm(queries, axis=1).max(initial=0) * np.linalg.norm(
        vectors, axis=1
    ).max(initial=0)
    return (
        np.float32
        if bound < _FLOAT32_EXACT_LIMIT
        else np.float64 if bound < _FLOAT64_EXACT_LIMIT else np.int64
    )


def _top_k_per_row(
    scores: np.ndarray, self_columns: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of each row's top ``k`` scores. Modifies ``scores`` in place.

    Ties go to the lowest column index. ``self_columns`` gives each row's self-match to exclude, or -1 if it has none.
    """
    rows = np.arange(len(scores))
    has_self_match = self_columns >= 0
    scores[rows[has_self_match], self_columns[has_self_match]] = _MASKED_SCORE
    if k > _MAX_PASSES:
        columns = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        values = np.take_along_axis(scores, columns, axis=1)
    else:
        columns = np.empty((len(rows), k), np.int64)
        values = np.empty((len(rows), k), scores.dtype)
        for rank in range(k):
            columns[:, rank] = best_columns = scores.argmax(axis=1)
            values[:, rank], scores[rows, best_columns] = (
                scores[rows, best_columns],
                _MASKED_SCORE,
            )
    is_valid = values > _MASKED_SCORE
    return np.nonzero(is_valid)[0], columns[is_valid], values[is_valid].astype(np.int64)
