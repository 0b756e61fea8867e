"""Exact top-k inner product search using the threshold algorithm.

Each vector shard is indexed with one sorted list per dimension. The search scans all lists in
parallel, fully scores each row it encounters, and stops once no unseen row can beat the kth best
(Fagin, Lotem and Naor, "Optimal aggregation algorithms for middleware", PODS 2001). Early
termination works well with few or skewed dimensions, but saves little with many independent ones.

Query blocks are paired with item shards in a grid of tasks, so neither side is broadcast and each
task returns only `k` rows per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from skytally.llm.tasks import task_count
from skytally.runtime import add_library_to_worker_path, materialize

_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_LONG = np.iinfo(np.int64)
_MIN_SHARD_ROWS = 256
# Maximum number of task waves. Beyond this, each task searches several grid cells sequentially.
_MAX_WAVES = 64
# Queries in a batch scan the sorted lists together and share candidate rows.
_QUERY_BATCH_SIZE = 64


def quantize(vectors: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`, or null if it is null or non-finite."""

    def quantize_component(value: Column) -> Column:
        double_value = value.cast("double")
        return when(F.abs(double_value) < math.inf, floor(double_value * scale))

    return transform(vectors, quantize_component)


def top_k(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    exclude_self: bool = True,
    cell_values: int = 2_000_000,
) -> DataFrame:
    """Return up to `k` top items per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Rows with a null
    id, vector or component are dropped. Shorter vectors are zero-padded. Ties are broken by the
    smaller id, and scores that overflow a long are clamped. Duplicate items get consecutive ranks;
    queries are deduplicated by id, keeping the lexicographically smallest vector. With
    `exclude_self`, items with the same id as the query are skipped. If either input is empty, the
    result is empty.

    Each task holds about `cell_values` item components and as many query components.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = items.sparkSession
    # Cap duplicates at k: further copies can never rank and would all hash to the same shard.
    copies = least(count("*"), lit(k)).cast("int").alias("copies")
    items = materialize(
        _filter_valid_vectors(items).groupBy("vec_id", "vector").agg(copies)
    )
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )

    item_count, num_dims = items.agg(count("*"), F.max(size("vector"))).first()
    rows_per_cell = max(cell_values // (num_dims or 1), 1)
    num_blocks = max(math.ceil(queries.count() / rows_per_cell), 1)
    min_shards = min(
        math.ceil(task_count(spark) / num_blocks), item_count // _MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(item_count / rows_per_cell), min_shards, 1)

    def hash_to_bucket(num_buckets: int) -> Column:
        return pmod(F.hash("vec_id", "vector"), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    cells = (
        items.withColumn("shard", hash_to_bucket(num_shards))
        .withColumn("block", explode_buckets(num_blocks))
        .unionByName(
            queries.withColumn("block", hash_to_bucket(num_blocks)).withColumn(
                "shard", explode_buckets(num_shards)
            ),
            allowMissingColumns=True,
        )
    )
    add_library_to_worker_path(spark)
    # Scoring is CPU-bound, so partitions must not be coalesced based on data size.
    num_tasks = min(num_shards * num_blocks, _MAX_WAVES * task_count(spark))
    task_id = (col("shard").cast("long") * num_blocks + col("block")) % num_tasks
    candidates = (
        cells.withColumn("task", task_id.cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "shard", "block")
        .applyInArrow(lambda cell: _search_cell(cell, k, exclude_self), _RESULT_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class SortedLists:
    """An index of integer vectors, with row indices sorted by value for each dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.lists = np.argsort(vectors, axis=0)
        self.rows_scored = 0
        self._reach = _max_abs(vectors) * vectors.shape[1]

    def search(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row indices and scores of each query's top `k` rows.

        Ties are broken by the lower row index. `excluded[q]` is the half-open range of rows to
        skip for query `q`.
        """
        num_rows = len(self.vectors)
        dimensions = np.arange(self.vectors.shape[1])
        inner_products = partial(_inner_products, reach=self._reach * _max_abs(queries))
        scores = np.full((len(queries), k), _LONG.min)
        rows = np.full((len(queries), k), num_rows)
        unseen = np.ones(num_rows, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and unseen.any():
            positive = np.maximum(queries[active], 0)
            negative = np.minimum(queries[active], 0)
            # Sorted access: descending for non-negative query weights, ascending for negative ones.
            scan_range = slice(depth, depth := min(num_rows, max(k, 2 * depth)))
            visited = np.zeros(num_rows, bool)
            visited[self.lists[::-1][scan_range, (negative == 0).any(axis=0)]] = True
            visited[self.lists[scan_range, negative.any(axis=0)]] = True
            new_rows = np.flatnonzero(visited & unseen)
            unseen[new_rows] = False

            # Random access: compute the full score of each new row.
            new_scores = inner_products(queries[active], self.vectors[new_rows])
            new_scores[
                (new_rows >= excluded[active, :1]) & (new_rows < excluded[active, 1:])
            ] = _LONG.min
            scores[active], rows[active] = _merge_top_k(
                scores[active], rows[active], new_scores, new_rows
            )
            self.rows_scored += new_scores.size

            # The frontier bounds the score of any unseen row, which could still win a tie.
            frontier = self.vectors[
                self.lists[[num_rows - depth, depth - 1]], dimensions
            ]
            thresholds = inner_products(
                np.hstack([positive, negative]), frontier.reshape(1, -1)
            )[:, 0]
            active = active[scores[active, -1] <= thresholds]
        is_filled = scores > _LONG.min
        return np.nonzero(is_filled)[0], rows[is_filled], scores[is_filled]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    has_no_nulls = size(array_compact("vector")) == size("vector")
    typed_df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return typed_df.filter(
        col("vec_id").isNotNull() & col("vector").isNotNull() & has_no_nulls
    )


def _search_cell(cell: pa.Table, k: int, exclude_self: bool) -> pa.Table:
    queries = cell.filter(pc.is_null(cell["copies"]))
    items = cell.filter(pc.is_valid(cell["copies"])).sort_by("vec_id")
    results = [np.empty((3, 0), np.int64)]
    if len(items) and len(queries):
        items = items.take(np.repeat(np.arange(len(items)), items["copies"].to_numpy()))
        num_dims = max(pc.max(pc.list_value_length(cell["vector"])).as_py(), 1)
        index = SortedLists(_to_matrix(items, num_dims))
        query_vectors = _to_matrix(queries, num_dims)
        item_ids = items["vec_id"].to_numpy()
        query_ids = queries["vec_id"].to_numpy()
        sides = ("left", "right" if exclude_self else "left")
        excluded = np.column_stack(
            [np.searchsorted(item_ids, query_ids, side) for side in sides]
        )
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            query_indices, rows, scores = index.search(
                query_vectors[batch], k, excluded[batch]
            )
            results.append(
                np.stack([query_ids[batch][query_indices], item_ids[rows], scores])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table, num_dims: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), num_dims), np.int64)
    matrix[np.arange(num_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return matrix


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _inner_products(left: np.ndarray, right: np.ndarray, reach: int) -> np.ndarray:
    """Compute exact inner products, where `reach` bounds the magnitude of every sum.

    Results are clamped to a long, whose minimum value is reserved as the missing-score sentinel.
    """
    if reach < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    products = left.astype(object) @ right.astype(object).T
    return products.clip(-int(_LONG.max), int(_LONG.max)).astype(np.int64)


def _merge_top_k(
    scores: np.ndarray, rows: np.ndarray, new_scores: np.ndarray, new_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new candidates into each query's current top `k`, sorted by descending score."""
    num_queries, k = scores.shape
    scores = np.hstack([scores, new_scores])
    rows = np.hstack([rows, np.broadcast_to(new_rows, new_scores.shape)])
    is_candidate = scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    query_indices = np.nonzero(is_candidate)[0]
    scores = scores[is_candidate]
    rows = rows[is_candidate]
    query_offsets = np.searchsorted(query_indices, np.arange(num_queries))
    top_indices = np.lexsort([rows, ~scores, query_indices])[
        query_offsets[:, None] + np.arange(k)
    ]
    return scores[top_indices], rows[top_indices]
