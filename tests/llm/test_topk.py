"""Tests for threshold-algorithm top-k search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from skytally.llm import queries, sql
from skytally.llm.topk import SortedLists, quantize, top_k
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.llm.corpora import with_conflicting_columns
from tests.llm.frames import frame

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_rows: list[tuple], item_rows: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query_vector in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query_vector, vector)), vec_id)
            for vec_id, vector in item_rows
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scored)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return results


@settings(deadline=None)
@given(st.integers(0, 10**6), st.integers(1, 80), st.integers(1, 4), st.integers(1, 6))
def test_search_is_exact_with_many_ties(seed, vector_count, dimensions, k):
    vectors = np.random.default_rng(seed).integers(-2, 3, (vector_count, dimensions))
    query_ids = np.arange(min(vector_count, 1 + seed % 3))
    actual = SortedLists(vectors).search(
        vectors[query_ids], k, np.column_stack([query_ids, query_ids + 1])
    )
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, *rest)
        for query_id, _, *rest in brute_force_top_k(rows[: len(query_ids)], rows, k)
    ]
    assert list(zip(*actual)) == expected


def test_search_terminates_early_on_score_bound():
    index = SortedLists(
        np.random.default_rng(0).normal(0, 100, (20_000, 3)).astype(np.int64)
    )
    index.search(np.array([[5, -3, 2]]), 5, np.array([[0, 0]]))
    assert index.rows_scored < 4000


def test_matches_brute_force_across_many_shards_and_blocks(spark):
    rng = random.Random(0)
    rows = [(vec_id, [rng.randint(-3, 3) for _ in range(4)]) for vec_id in range(300)]
    items_df = frame(spark, rows, VECTOR_SCHEMA)
    result_df = top_k(items_df.filter("vec_id < 120"), items_df, 5, cell_values=400)
    assert_rows_equal(result_df, brute_force_top_k(rows[:120], rows, 5))
    plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert (
        "Join" not in plan and "Cartesian" not in plan and plan.count("Exchange") == 2
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [2**30, 2**30 + 1, 7]),
        (5, [-1, -1]),
    ]
    rows = [*valid_rows, (None, [9, 9]), (6, None), (7, [9, None])]
    items_df = with_conflicting_columns(
        frame(spark, rows, VECTOR_SCHEMA), "rank", "score", "copies", "cell"
    )
    assert_rows_equal(
        top_k(items_df, items_df, 9),
        brute_force_top_k(list(dict(valid_rows).items()), valid_rows, 9),
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_on_long_overflow(spark):
    items_df = frame(spark, [(1, [2**31 + 1]), (2, [2**62])], VECTOR_SCHEMA)
    result_df = top_k(items_df.filter("vec_id = 1"), items_df, 2, exclude_self=False)
    assert_rows_equal(result_df, [(1, 1, 2, 2**63 - 1), (1, 2, 1, (2**31 + 1) ** 2)])


def test_handles_empty_input(spark):
    empty_df = frame(spark, [], VECTOR_SCHEMA)
    assert top_k(empty_df, empty_df, 5).collect() == []


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values_df = frame(
        spark, [([0.5, -0.001, math.nan, -math.inf, None],)], "x array<float>"
    )
    assert collect_rows(values_df.select(quantize(col("x"), 256))) == [
        ([128, -1, None, None, None],)
    ]


def test_query_matches_sql_on_sample_data(spark, sample_dir):
    result_df = queries.top_inner_products(spark, sample_dir)
    assert_matches_sql(result_df, sql.TOP_INNER_PRODUCTS, sample_dir)
