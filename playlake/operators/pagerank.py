"""PageRank on a weighted graph, iterated until every score is within a guaranteed error bound."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import skew_join
from playlake.workspace import materialize, materialize_with_metrics

# The steps in a pass share one shuffle of the links and one write of the scores.
_STEPS_PER_PASS = 3


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each `node` with its `score` (stationary probability), within a relative error of `tolerance`.

    `edges` has `source`, `target` and `weight`. With probability `damping`, the random walk follows an edge chosen
    in proportion to its weight. Otherwise, and always from a dangling node, it teleports to a random node.

    The scores are linear in the teleport mass each node receives, with non-negative coefficients. So when a pass
    changes no score by more than a fraction of that mass, each score is within that fraction of its limit, and
    the normalized scores are within twice that.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    probability = (damping * F.col("weight") / F.col("out_weight")).alias("share")
    links = materialize(
        skew_join(edges, out_weights, ["source"]).select(
            "source", "target", probability
        )
    )

    metric_exprs = {
        "mass": F.sum("score"),
        "stranded": F.sum(F.col("score") * F.col("is_dead_end").cast("int")),
    }
    initial_scores = nodes.join(
        out_weights, F.col("node") == F.col("source"), "left"
    ).select(
        "node", F.lit(1.0).alias("score"), F.isnull("out_weight").alias("is_dead_end")
    )
    scores, metrics = materialize_with_metrics(
        initial_scores, nodes=F.count("*"), **metric_exprs
    )
    node_count = metrics["nodes"]

    converged = node_count == 0
    while not converged:
        # Express scores in units of teleport mass so that every pass runs the same code, which Spark compiles once.
        teleport_mass = (
            (1 - damping) * metrics["mass"] + damping * metrics["stranded"]
        ) / node_count
        updated_scores = start_scores = scores.withColumn(
            "score", F.col("score") / teleport_mass
        )
        for _ in range(_STEPS_PER_PASS):
            updated_scores = _update_scores(links, updated_scores, start_scores)
        scores, metrics = materialize_with_metrics(
            updated_scores, change=F.max("change"), **metric_exprs
        )
        converged = metrics["change"] <= tolerance / (2 + tolerance)
    return scores.select(
        "node", (F.col("score") / F.lit(metrics["mass"])).alias("score")
    )


def _update_scores(
    links: DataFrame, scores: DataFrame, start_scores: DataFrame
) -> DataFrame:
    """Run one PageRank step and return the scores with their `change` since the start of the pass."""
    contributions = skew_join(
        links, scores.select(F.col("node").alias("source"), "score"), ["source"]
    ).select(
        F.col("target").alias("node"), (F.col("share") * F.col("score")).alias("inflow")
    )
    score = 1 + F.zeroifnull(F.sum("inflow"))
    return (
        contributions.unionByName(start_scores, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            score.alias("score"),
            F.bool_or("is_dead_end").alias("is_dead_end"),
            F.abs(score - F.max("score")).alias("change"),
        )
    )
