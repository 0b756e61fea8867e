"""Connected components by graph contraction, over (`source`, `target`) edges of 64-bit node ids."""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from skytally.llm.arrays import splitmix64
from skytally.llm.tasks import map_batches
from skytally.operators.lookup import look_up
from skytally.runtime import materialize

_LINKS_IN_MEMORY = 500_000


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each `node` in `edges` with a `label`, the representative node of its component.

    In each iteration, every task computes components over its local edges, each node takes the
    lowest-ranked label proposed for it, and the labels become the next iteration's nodes. Labels are
    ranked by a freshly seeded hash each time, so even a long chain shrinks by a constant factor.
    """
    edges, label_history = materialize(edges), []
    while not edges.isEmpty():
        symmetric_edges = edges.union(edges.select("target", "source"))
        candidates = map_batches(
            symmetric_edges.hint("rebalance", "source").sortWithinPartitions("source"),
            partial(_propose_labels, seed=len(label_history)),
            "node long, label long, rank long",
        )
        labels = materialize(
            candidates.groupBy("node").agg(min_by("label", "rank").alias("label"))
        )
        for endpoint in ("source", "target"):
            edges = look_up(edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
        label_cols = ("source_label", "target_label")
        contracted = edges.select(
            least(*label_cols).alias("source"), greatest(*label_cols).alias("target")
        )
        edges = materialize(contracted.filter("source < target").distinct())
        label_history.append(labels)
    return (
        reduce(_relabel, reversed(label_history))
        if label_history
        else edges.toDF("node", "label")
    )


def contract_to_stars(
    edges: Iterable[np.ndarray], seed: int = 0
) -> Iterator[np.ndarray]:
    """Reduce `edges` to about one per node, preserving connectivity. Each array has shape (2, n).

    Every node is linked to its component's root, the first node in hash order. Roots get self-loops.
    """
    buffer, edge_count = [], 0
    for batch in edges:
        buffer.append(batch)
        edge_count += batch.shape[1]
        if edge_count >= _LINKS_IN_MEMORY:
            buffer = [_link_to_roots(np.hstack(buffer), seed)]
            edge_count = buffer[0].shape[1]
            if 2 * edge_count >= _LINKS_IN_MEMORY:
                yield buffer.pop()
                edge_count = 0
    if buffer:
        yield _link_to_roots(np.hstack(buffer), seed)


def roots(edges: np.ndarray, count: int) -> np.ndarray:
    """Map each node in `range(count)` to the smallest node in its component, given (2, n) `edges`.

    Vectorised union-find: attach each root to a smaller one, compress the paths, and repeat.
    """
    parent = np.arange(count)
    while edges.size:
        np.minimum.at(parent, np.maximum(*edges), np.minimum(*edges))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges.compress(edges[0] != edges[1], axis=1)
    return parent


def _rank(nodes: np.ndarray, seed: int) -> np.ndarray:
    return splitmix64(splitmix64(nodes) + np.uint64(seed)).view(np.int64)


def _link_to_roots(edges: np.ndarray, seed: int) -> np.ndarray:
    _, first_indices, endpoints = np.unique(
        _rank(edges.ravel(), seed), return_index=True, return_inverse=True
    )
    nodes = edges.ravel()[first_indices]
    return np.stack([nodes, nodes[roots(endpoints.reshape(2, -1), len(nodes))]])


def _propose_labels(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[tuple]:
    edges = (np.stack([batch["source"], batch["target"]]) for batch in batches)
    for nodes, labels in contract_to_stars(edges, seed):
        yield nodes, labels, _rank(labels, seed)


def _relabel(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = look_up(earlier, later.toDF("label", "final"), "label")
    return materialize(joined.select("node", coalesce("final", "label").alias("label")))
