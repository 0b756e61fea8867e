"""Tests for the graph algorithms, using exact solutions and worst-case topologies."""

import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from skytally.operators import graph
from skytally.queries import traffic
from tests.builders import create_df
from tests.comparing import assert_rows_equal, collect_rows, fetch_sql_rows

EDGE_SCHEMA = "source string, target string, weight long"
ROUTES_SQL = """
    SELECT origin_airport_iata AS origin, destination_airport_iata AS destination, count(*)
    FROM (SELECT DISTINCT ON (id) * FROM flights_detailed ORDER BY id, run_ts DESC)
    WHERE origin NOT IN ('', 'N/A') AND destination NOT IN ('', 'N/A') AND origin <> destination
    GROUP BY ALL
"""


def solve_exact_pagerank(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    transitions /= transitions.sum(axis=0)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions, teleport))
    )


def modularity(edges, community_by_node):
    total_weight = sum(weight for *_, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    degrees = Counter()
    for source, target, weight in edges:
        degrees[community_by_node[source]] += weight
        degrees[community_by_node[target]] += weight
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


def test_pagerank_converges_with_rank_sink_dangling_node_and_long_chain(spark):
    edges = [(f"feeder{n}", "tail0", 1) for n in range(200)]
    edges += [(f"tail{n}", f"tail{n + 1}", 1) for n in range(25)]
    edges += [
        ("tail25", "a", 9),
        ("tail25", "dead end", 1),
        ("a", "b", 1),
        ("b", "a", 1),
    ]
    scores = dict(collect_rows(graph.pagerank(create_df(spark, EDGE_SCHEMA, edges))))
    assert scores == pytest.approx(solve_exact_pagerank(edges), rel=1e-3)


def test_airport_pagerank_matches_exact_solution(spark, sample_dir):
    scores = dict(collect_rows(traffic.airport_pagerank(spark, sample_dir)))
    assert scores == pytest.approx(
        solve_exact_pagerank(fetch_sql_rows(ROUTES_SQL, sample_dir)), rel=1e-3
    )
    assert sum(scores.values()) == pytest.approx(1)


def test_least_costs_prefers_lower_cost_over_fewer_hops(spark):
    edges = [(f"n{n}", f"n{n + 1}", 1) for n in range(15)] + [
        ("n0", "n14", 50),
        ("far", "n0", 1),
    ]
    edges_df = create_df(spark, EDGE_SCHEMA, edges)
    sources_df = create_df(spark, "node string, cost long", [("n0", 0)])
    costs_df = graph.least_costs(
        edges_df, sources_df, lambda cost: cost + col("weight")
    )
    assert_rows_equal(costs_df, [(f"n{n}", n) for n in range(16)])


def test_connected_components_converges_quickly_on_chain_with_increasing_weights(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "materialize", Mock(wraps=graph.materialize))
    chain = random.Random(7).sample([f"n{n:03}" for n in range(300)], 300)
    edges = [*zip(chain, chain[1:], range(1, 300)), ("y", "x", 1), ("x", "y", 2)]
    expected = [(node, "n000", 300) for node in chain] + [("x", "x", 2), ("y", "x", 2)]
    assert_rows_equal(
        graph.connected_components(create_df(spark, EDGE_SCHEMA, edges)), expected
    )
    assert graph.materialize.call_count < 20


def test_cliques_joined_by_single_edges_are_separate_communities(spark):
    edges = [
        (f"{c}{a}", f"{c}{b}", 5) for c in "abc" for a in range(5) for b in range(a)
    ]
    edges += [("a0", "b0", 1), ("b1", "c1", 1)]
    expected = [(f"{c}{n}", f"{c}0", 5) for c in "abc" for n in range(5)]
    assert_rows_equal(graph.communities(create_df(spark, EDGE_SCHEMA, edges)), expected)


def test_communities_do_not_depend_on_row_order_or_partitioning(spark):
    rng = random.Random(8)
    edges = [(*(f"n{n}" for n in rng.sample(range(40), 2)), 1) for _ in range(70)]
    expected = collect_rows(graph.communities(create_df(spark, EDGE_SCHEMA, edges)))
    assert_rows_equal(
        graph.communities(create_df(spark, EDGE_SCHEMA, edges[::-1]).repartition(3)),
        expected,
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_airport_communities_have_high_modularity(spark, data_root, scale):
    data_dir = str(data_root / scale)
    rows = collect_rows(traffic.airport_communities(spark, data_dir))
    labels = {airport: label for airport, label, _ in rows}
    assert len(labels) == len(rows)
    assert modularity(fetch_sql_rows(ROUTES_SQL, data_dir), labels) >= 0.55
    sizes = Counter(labels.values())
    assert all(
        labels[label] == label <= airport and sizes[label] == n
        for airport, label, n in rows
    )
