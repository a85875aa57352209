"""Absorption probabilities and expected steps for random walks on a weighted graph (an absorbing Markov chain)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import skew_join
from playlake.workspace import materialize, materialize_with_metrics

# The transitions in a pass share one shuffle of the edges and one write. Six covers cycles of length two and three.
_TRANSITIONS_PER_PASS = 6

_OUTCOMES = ("probability", "expected_moves")


def compute_absorption(
    edges: DataFrame, goal: str, tolerance: float = 1e-11
) -> DataFrame:
    """Return each `state` with its total `weight`, `probability` of absorption at `goal`, and `expected_moves`.

    `edges` has distinct pairs of string `source` and `target`, with a `weight`. A walk follows an edge with
    probability proportional to its weight and is absorbed at `goal` or at a null target. Every state must be able
    to reach one of the two.

    Each pass propagates several more transitions and accumulates the increments (gains). If all gains decayed by a
    ratio between two bounds, so will all later ones, so the remainder is bounded by two geometric series. Iteration
    stops when these agree within `tolerance`, which depends on the mixing time rather than on the walk length.
    """
    edges = materialize(edges)
    states = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = skew_join(edges.filter(F.col("source") != goal), states, ["source"])
    transitions = materialize(
        transitions.select(
            "source", "target", (F.col("weight") / F.col("total")).alias("share")
        )
    )

    # Gains from the first transition. The first pass adds them back in at every propagation step.
    goal_probability = F.sum(
        F.when(F.col("target") == goal, F.col("share")).otherwise(0.0)
    )
    aggs = {"probability_gain": goal_probability, "expected_moves_gain": F.lit(1.0)}
    gains = base_gains = materialize(
        transitions.groupBy("source").agg(
            *[agg.alias(name) for name, agg in aggs.items()]
        )
    )
    values = gains.select("source", *[F.lit(0.0).alias(name) for name in _OUTCOMES])
    while True:
        for _ in range(_TRANSITIONS_PER_PASS - (base_gains is not None)):
            gains = _propagate_gains(transitions, gains, base_gains)
        values, metrics = _add_gains(values, gains)
        tails = {
            name: [
                _geometric_series_sum(metrics[name][bound])
                for bound in ("least", "most")
            ]
            for name in _OUTCOMES
        }
        bounds_converged = all(
            (high - low) * metrics[name].gain <= tolerance
            for name, (low, high) in tails.items()
        )
        if bounds_converged or metrics["expected_moves"].gain <= tolerance:
            break
        gains, base_gains = values, None

    if bounds_converged:
        values = values.withColumns(
            {
                name: F.col(name) + tails[name][0] * F.col(f"{name}_gain")
                for name in _OUTCOMES
            }
        )
    return states.join(values, "source", "left").select(
        F.col("source").alias("state"),
        F.col("total").alias("weight"),
        F.when(F.col("source") == goal, 1.0)
        .otherwise(F.least("probability", F.lit(1.0)))
        .alias("probability"),
        F.zeroifnull("expected_moves").alias("expected_moves"),
    )


def _propagate_gains(
    transitions: DataFrame, gains: DataFrame, base_gains: DataFrame | None
) -> DataFrame:
    gain_cols = [f"{name}_gain" for name in _OUTCOMES]
    joined = skew_join(
        transitions,
        gains.select(F.col("source").alias("target"), *gain_cols),
        ["target"],
    )
    weighted = joined.select(
        "source", *[(F.col("share") * F.col(name)).alias(name) for name in gain_cols]
    )
    terms = weighted if base_gains is None else weighted.unionByName(base_gains)
    return terms.groupBy("source").agg(*[F.sum(name).alias(name) for name in gain_cols])


def _add_gains(values: DataFrame, gains: DataFrame) -> tuple[DataFrame, dict]:
    """Add `gains` to `values` and return the result with convergence metrics.

    The metrics for each outcome are the maximum `gain` and the minimum (`least`) and maximum (`most`) decay ratio.
    """
    previous = values.withColumnsRenamed(
        {f"{name}_gain": f"{name}_before" for name in _OUTCOMES}
    )
    aggs, metric_exprs = [], {}
    for name in _OUTCOMES:
        gain = F.zeroifnull(F.sum(f"{name}_gain"))
        previous_gain = (
            F.sum(f"{name}_before")
            if f"{name}_before" in previous.columns
            else F.lit(0.0)
        )
        ratio = F.when(previous_gain > 0, gain / previous_gain).when(gain > 0, math.inf)
        aggs += [
            (F.sum(name) + gain).alias(name),
            gain.alias(f"{name}_gain"),
            ratio.alias(f"{name}_factor"),
        ]
        extrema = {
            "gain": F.max(f"{name}_gain"),
            "least": F.min(f"{name}_factor"),
            "most": F.max(f"{name}_factor"),
        }
        metric_exprs[name] = F.struct(
            *[F.zeroifnull(value).alias(label) for label, value in extrema.items()]
        )
    combined = previous.unionByName(gains, allowMissingColumns=True)
    return materialize_with_metrics(
        combined.groupBy("source").agg(*aggs), **metric_exprs
    )


def _geometric_series_sum(ratio: float) -> float:
    """Return the sum of `ratio`**n for n >= 1, or infinity if the series diverges."""
    return ratio / (1 - ratio) if ratio < 1 else math.inf
