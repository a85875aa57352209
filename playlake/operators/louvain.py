"""Community detection by the Louvain method (Blondel et al., 2008), with parallel node moves.

In each sweep, every node finds the neighbouring community with the highest modularity gain, and a hash-based sample
of the nodes moves. Individually beneficial moves can conflict, so a sweep that lowers modularity is discarded and
retried with a smaller sample. The node with the highest gain always moves, so a small enough sample is guaranteed to
succeed. Once a level converges, its communities become the nodes of the next level.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.components import connected_components
from playlake.operators.joins import skew_join
from playlake.workspace import materialize, materialize_with_metrics

# Modularity changes below this are treated as floating-point error.
_GAIN_EPSILON = 1e-12

# A level has converged when the nodes with an improving move hold less than this fraction of the total weight.
_CONVERGENCE_FRACTION = 0.02


def louvain(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `strength` (weighted degree) and `community` label. Every community is connected.

    `edges` lists each undirected edge once, as `source`, `target` and a positive `weight`.
    """
    reversed_edges = edges.select(
        F.col("target").alias("source"), F.col("source").alias("target"), "weight"
    )
    graph, metrics = materialize_with_metrics(
        edges.unionByName(reversed_edges), weight=F.sum("weight")
    )

    nodes = _init_singleton_communities(graph)
    coarse_graph = graph
    for level in count():
        assignments = (
            _run_local_moving(coarse_graph, metrics["weight"], level)
            if metrics["weight"]
            else None
        )
        if assignments is None:
            return _split_disconnected(nodes, graph)
        nodes = (
            materialize(_map_to_community(nodes, assignments, "community"))
            if level
            else assignments
        )
        mapped_edges = _map_to_community(
            _map_to_community(coarse_graph, assignments, "source"),
            assignments,
            "target",
        )
        coarse_graph = materialize(
            mapped_edges.groupBy("source", "target").agg(
                F.sum("weight").alias("weight")
            )
        )


def _init_singleton_communities(graph: DataFrame) -> DataFrame:
    nodes = graph.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    return nodes.withColumn("community", F.col("node"))


def _map_to_community(rows: DataFrame, nodes: DataFrame, node_col: str) -> DataFrame:
    """Replace each node ID in `node_col` with its community label."""
    labels = nodes.select(
        F.col("node").alias(node_col), F.col("community").alias("_label")
    )
    return (
        skew_join(rows, labels, [node_col])
        .withColumn(node_col, F.col("_label"))
        .drop("_label")
    )


def _run_local_moving(
    graph: DataFrame, total_weight: float, level: int
) -> DataFrame | None:
    """Run local moving from singleton communities. Return the assignments, or None if no sweep improves modularity."""

    def evaluate(nodes: DataFrame) -> tuple[DataFrame, dict]:
        # The normalized sum of `stay_gain` equals the modularity up to a constant.
        return materialize_with_metrics(
            _find_best_communities(graph, nodes, total_weight),
            modularity=F.sum("stay_gain") / total_weight,
            keenest=F.max(
                F.struct(
                    ((F.col("best_gain") - F.col("stay_gain")) / total_weight).alias(
                        "gain"
                    ),
                    "node",
                )
            ),
            restless=F.sum(
                F.when(
                    F.col("best") != F.col("community"), F.col("strength")
                ).otherwise(0)
            )
            / total_weight,
        )

    choices, metrics = evaluate(_init_singleton_communities(graph))
    assignments, move_probability = None, 1.0
    for sweep in count():
        if (
            metrics["restless"] < _CONVERGENCE_FRACTION
            or metrics["keenest"].gain <= _GAIN_EPSILON
        ):
            return assignments
        trial, trial_metrics = evaluate(
            _move(choices, level, sweep, move_probability, metrics["keenest"].node)
        )
        if trial_metrics["modularity"] - metrics["modularity"] > _GAIN_EPSILON:
            choices = trial
            metrics = trial_metrics
            assignments = trial.select("node", "strength", "community")
            move_probability = min(1.5 * move_probability, 1.0)
        else:
            move_probability /= 2


def _move(
    choices: DataFrame, level: int, sweep: int, boldness: float, keenest: object
) -> DataFrame:
    """Move nodes to their best community with probability `boldness`. The highest-gain node, `keenest`, always moves.

    Sampled moves must ascend a random ordering of the communities, so that two neighbours merge instead of swapping.
    On the first level nodes are small and swaps are harmless, so descending moves are allowed at half the probability.
    """
    salt = F.lit(f"{level}/{sweep}")
    is_ascending = F.xxhash64("best", salt) > F.xxhash64("community", salt)
    probability = F.when(is_ascending, boldness).otherwise(
        0.0 if level else boldness / 2
    )
    should_move = (
        F.pmod(F.xxhash64("node", salt), 2**40) + 1 <= 2**40 * probability
    ) | (F.col("node") == keenest)
    community = F.when(should_move, F.col("best")).otherwise(F.col("community"))
    return choices.select("node", "strength", community.alias("community"))


def _find_best_communities(
    graph: DataFrame, nodes: DataFrame, total_weight: float
) -> DataFrame:
    to_neighbours = _map_to_community(
        graph.filter(F.col("source") != F.col("target")), nodes, "target"
    ).select(F.col("source").alias("node"), F.col("target").alias("option"), "weight")
    to_current = nodes.select(
        "node", F.col("community").alias("option"), F.lit(0).alias("weight")
    )
    candidates = (
        to_neighbours.unionByName(to_current)
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = nodes.groupBy(F.col("community").alias("option")).agg(
        F.sum("strength").alias("volume")
    )

    is_current = F.col("option") == F.col("community")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    gain = F.col("weight") - F.col("strength") / total_weight * volume_without_node
    return (
        skew_join(skew_join(candidates, nodes, ["node"]), volumes, ["option"])
        .groupBy("node", "strength", "community")
        .agg(
            F.max(F.struct(gain, is_current, "option"))["option"].alias("best"),
            F.max(gain).alias("best_gain"),
            F.max(F.when(is_current, gain)).alias("stay_gain"),
        )
    )


def _split_disconnected(nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Split each community into its connected components.

    Moving a node can disconnect its former community. Splitting such a community can only increase modularity.
    """
    edges = graph.filter(F.col("source") < F.col("target")).withColumns(
        {"a": F.col("source"), "b": F.col("target")}
    )
    intra_edges = _map_to_community(
        _map_to_community(edges, nodes, "a"), nodes, "b"
    ).filter(F.col("a") == F.col("b"))
    components = connected_components(intra_edges.select("source", "target"))
    return nodes.join(components, "node", "left").select(
        "node", "strength", F.coalesce("component", "node").alias("community")
    )
