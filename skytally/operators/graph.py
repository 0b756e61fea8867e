"""Graph algorithms as iterative joins and aggregations over edges (`source`, `target`, ...).

All algorithms run to convergence with no iteration limit. State is checkpointed to shared storage
to truncate lineage and tolerate executor loss. Input edges must not contain self-loops.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from skytally.operators.lookup import broadcast_if_small, look_up
from skytally.runtime import materialize

_PASSES_BY_WEIGHT = 3


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct `node` that appears as a source or target."""
    return edges.select(explode(array("source", "target")).alias("node")).distinct()


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each `node`'s PageRank `score` over edges with a `weight`, to a relative `tolerance`.

    Solves `visits = 1 + damping * inflow` and normalizes the result to sum to 1, which is
    equivalent to teleporting uniformly from dangling nodes. After `n` steps, each node's relative
    error is at most `n` times the maximum relative growth in the last step, so the tolerance is
    guaranteed.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transition_prob = (col("weight") / col("total")).alias("share")
    graph = _with_self_loops(
        look_up(edges, out_weights, "source").select(
            "source", "target", transition_prob
        )
    )

    visits = 1 + damping * coalesce(F.sum(col("visits") * col("share")), lit(0.0))
    growth = visits / F.max(when(_is_self_loop(), col("visits"))) - 1
    updates = [visits.alias("visits"), growth.alias("growth")]

    def propagate_ranks(state: DataFrame) -> DataFrame:
        messages = state.join(graph, col("node") == col("source"))
        return messages.groupBy(col("target").alias("node")).agg(*updates)

    def exceeds_tolerance(num_steps: int) -> Column:
        return col("growth") > tolerance / (1 + tolerance) / num_steps

    nodes = graph.filter(_is_self_loop()).select(col("source").alias("node"))
    initial_state = nodes.withColumn("visits", lit(1.0))
    converged = _iterate_until_converged(
        initial_state, propagate_ranks, exceeds_tolerance, steps_per_save=10
    )
    total = converged.agg(F.sum("visits")).scalar()
    return converged.select("node", (col("visits") / total).alias("score"))


def least_costs(
    edges: DataFrame, sources: DataFrame, cost_fn: Callable[[Column], Column]
) -> DataFrame:
    """Compute the shortest-path `cost` of every `node` reachable from `sources` (`node`, `cost`).

    `cost_fn` returns the cost at an edge's target given the cost at its source and the edge's
    columns, or null if the edge cannot be traversed. It must be monotonically non-decreasing and
    never return less than its input cost.
    """
    graph = _with_self_loops(edges)
    current_cost = F.min(when(_is_self_loop(), col("cost")))
    best_cost = least(current_cost, F.min(when(~_is_self_loop(), cost_fn(col("cost")))))

    def relax_edges(state: DataFrame) -> DataFrame:
        return (
            state.join(
                graph,
                (col("node") == col("source")) & (col("improved") | _is_self_loop()),
            )
            .groupBy(col("target").alias("node"))
            .agg(
                best_cost.alias("cost"),
                (~best_cost.eqNullSafe(current_cost)).alias("improved"),
            )
            .filter(col("cost").isNotNull())
        )

    initial_state = sources.withColumn("improved", lit(True))
    return _iterate_until_converged(
        initial_state, relax_edges, lambda _: col("improved"), steps_per_save=6
    ).drop("improved")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its component's smallest node (`group`) and size (`group_size`).

    In each pass, every group adopts a neighbour's label. Early passes pick the highest weighted
    degree, which quickly contracts hub-and-spoke networks. Later passes pick by a per-pass hash,
    so even a long chain needs a logarithmic number of passes (based on Bögeholz, Brand and Todor,
    "In-database connected component analysis", ICDE 2020). Edges must have a `weight`.
    """

    def choose_label(level: int) -> Column:
        priority = col("target_degree") if level < _PASSES_BY_WEIGHT else lit(0)
        return F.max(struct(priority, xxhash64("target", lit(level)), "target"))[
            "target"
        ]

    return _agglomerate(edges, choose_label)


def communities(edges: DataFrame) -> DataFrame:
    """Label each `node` with its community's smallest node (`group`) and size (`group_size`).

    Each group finds the neighbour with the largest modularity gain and merges into it if that
    neighbour has the higher weighted degree. This repeats until no merge improves modularity.
    Edges must have a `weight` and are treated as undirected. The result is deterministic.
    """
    total_degree = 2 * (edges.agg(F.sum("weight")).first()[0] or 1)
    expected_weight = col("source_degree") / total_degree * col("target_degree")
    gain = when(_is_self_loop(), 0.0).otherwise(col("weight") - expected_weight)
    best = F.max(struct(gain.alias("gain"), "target_degree", "target"))
    source_priority = struct(F.max("source_degree"), "source")
    has_higher_priority = (
        struct(best["target_degree"], best["target"]) > source_priority
    )
    next_label = when(
        (best["gain"] > 0) & has_higher_priority, best["target"]
    ).otherwise(col("source"))
    return _agglomerate(edges, lambda _: next_label)


def _is_self_loop() -> Column:
    return col("source") == col("target")


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop to each node to carry its state to the next step without an extra join."""
    self_loops = distinct_nodes(edges).select(
        col("node").alias("source"), col("node").alias("target")
    )
    return broadcast_if_small(
        materialize(edges.unionByName(self_loops, allowMissingColumns=True))
    )


def _iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_unconverged: Callable[[int], Column],
    steps_per_save: int,
) -> DataFrame:
    """Apply `step` until no row matches `is_unconverged`, checking every `steps_per_save` steps."""
    for num_steps in count(steps_per_save, steps_per_save):
        for _ in range(steps_per_save):
            state = step(state)
        state = materialize(state)
        if state.filter(is_unconverged(num_steps)).isEmpty():
            return state


def _agglomerate(edges: DataFrame, choose_label: Callable[[int], Column]) -> DataFrame:
    """Start with one group per node and relabel groups level by level until no label changes.

    `choose_label` returns an aggregate expression that picks a group's next label from its edges,
    including its self-loop.
    """
    endpoints = ("source", "target")
    graph = _with_self_loops(
        edges.select(*endpoints, "weight").union(
            edges.select(*endpoints[::-1], "weight")
        )
    )
    labels = graph.filter(_is_self_loop()).select(*endpoints).toDF("node", "label")
    next_label = col("choice")
    updates = [
        "node",
        next_label.alias("label"),
        (next_label != col("label")).alias("moved"),
    ]
    for level in count():
        contracted = _contract_graph(graph, labels)
        label_mapping = (
            contracted.groupBy("source")
            .agg(choose_label(level))
            .toDF("label", "choice")
        )
        labels = materialize(labels.join(label_mapping, "label").select(*updates))
        if labels.filter("moved").isEmpty():
            break
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group"), F.count("*").alias("group_size")
    )
    return look_up(labels, groups, "label").select("node", "group", "group_size")


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract each group into one node and add both endpoints' weighted degrees to each edge."""
    for endpoint in ("source", "target"):
        edges = look_up(
            edges, labels.select(col("node").alias(endpoint), "label"), endpoint
        )
        edges = edges.withColumn(endpoint, col("label")).drop("label")
    contracted = edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    degrees = contracted.groupBy("source").agg(F.sum("weight"))
    for endpoint in ("source", "target"):
        contracted = contracted.join(
            degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    return contracted
