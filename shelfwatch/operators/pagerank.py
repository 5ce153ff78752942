"""Weighted PageRank with a proven error bound.

Redistributing the score of dangling nodes uniformly only rescales the solution. This module therefore solves
`score = (1 - damping) + damping * received` without that term and then normalizes the mean to 1.

The residual of an iterate is what one more step would add to it. If every residual lies between `low`
and `high` times `1 - damping`, every relative error lies between `-high` and `-low`; that is the
convergence criterion. Steps run in sweeps, and after each sweep its iterates are combined to minimize
the residual (reduced rank extrapolation), which roughly halves the number of steps.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import checkpoint_to_storage

STEPS_PER_SWEEP = 7
# A node with more edges than this justifies an extra shuffle in every step to spread them across tasks.
HUB_EDGES = 1_000_000


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each `node`'s PageRank from (`source`, `target`, `weight`) edges, within a relative `tolerance`."""
    # Nodes are joined and shuffled dozens of times, which is cheaper with numeric ids than with strings.
    node_ids = checkpoint_to_storage(
        nodes.select("node", monotonically_increasing_id().alias("number"))
    )
    for endpoint in ("source", "target"):
        edges = (
            edges.join(node_ids.toDF(endpoint, "number"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("number", endpoint)
        )
    scores = _solve(
        node_ids.select(col("number").alias("node")), edges, damping, tolerance
    )
    return node_ids.join(scores.withColumnRenamed("node", "number"), "number").drop(
        "number"
    )


def _solve(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    reset_prob = 1 - damping
    transitions = checkpoint_to_storage(_build_transitions(nodes, edges, damping))
    has_hub = (
        not transitions.groupBy("node")
        .count()
        .filter(col("count") > HUB_EDGES)
        .isEmpty()
    )
    state = nodes.select("node", lit(0.0).alias("score"), lit(reset_prob).alias("r0"))
    while True:
        state, min_residual, max_residual, mean = _extrapolate(
            checkpoint_to_storage(_sweep(state, transitions, has_hub))
        )
        if mean is None or max_residual - min_residual <= tolerance * (
            reset_prob - max_residual
        ):
            return state.select("node", (col("score") / (mean or 1.0)).alias("score"))


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability (`share`), and add self-loops (`keeps`) to carry node state."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_transitions = edges.join(prepare_for_skew_join(out_weights), "source").select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("outgoing")).alias("share"),
        lit(False).alias("keeps"),
    )
    return edge_transitions.union(nodes.select("node", "node", lit(0.0), lit(True)))


def _sweep(state: DataFrame, transitions: DataFrame, has_hub: bool) -> DataFrame:
    """Add the residual after each step as `r1`, `r2` and so on. The edges are shuffled only once per sweep."""
    state_columns = ["score", "r0"]
    for step in range(1, STEPS_PER_SWEEP + 1):
        state = (
            transitions.join(
                (prepare_for_skew_join(state) if has_hub else state).hint(
                    "shuffle_hash"
                ),
                "node",
            )
            .groupBy(col("target").alias("node"))
            .agg(
                *(
                    expr(f"sum({name}) FILTER (WHERE keeps) AS {name}")
                    for name in state_columns
                ),
                expr(f"sum(share * r{step - 1}) AS r{step}"),
            )
        )
        state_columns.append(f"r{step}")
    return state


def _extrapolate(state: DataFrame) -> tuple[DataFrame, float, float, float | None]:
    """Return the next state, its minimum and maximum residual, and its mean score.

    The extrapolation is used only if its L1 residual is smaller than that of the sweep's last iterate,
    so convergence is never slower than with plain iteration.
    """
    last_iterate_weights = np.eye(STEPS_PER_SWEEP + 1)[-1]
    candidates = [
        _combine_iterates(weights)
        for weights in (last_iterate_weights, _extrapolation_weights(state))
    ]
    stats = state.agg(
        *(
            array(F.sum(F.abs(residual)), F.min(residual), F.max(residual), avg(score))
            for score, residual in candidates
        )
    ).first()
    (score, residual), (_, min_residual, max_residual, mean) = min(
        zip(candidates, stats), key=lambda x: x[1][0] or 0.0
    )
    return (
        state.select("node", score.alias("score"), residual.alias("r0")),
        min_residual,
        max_residual,
        mean,
    )


def _extrapolation_weights(state: DataFrame) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the combined residual's sum of squares."""
    size = STEPS_PER_SWEEP + 1
    upper_indices = np.triu_indices(size)
    gram = np.zeros((size, size))
    gram[upper_indices] = state.selectExpr(
        *(f"coalesce(sum(r{i} * r{j}), 0)" for i, j in zip(*upper_indices))
    ).first()
    gram += np.triu(gram, 1).T
    weights = np.linalg.solve(
        gram / (gram.max() or 1.0) + 1e-13 * np.eye(size), np.ones(size)
    )
    return weights / weights.sum()


def _combine_iterates(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the weighted mean of a sweep's iterates, and its residual."""

    def sum_weighted_residuals(factors: np.ndarray) -> Column:
        return expr(
            " + ".join(
                f"{factor:.17e} * r{step}" for step, factor in enumerate(factors)
            )
        )

    return col("score") + sum_weighted_residuals(
        1 - np.cumsum(weights)
    ), sum_weighted_residuals(weights)
