"""Estimate question difficulty adjusted for player skill, using a Rasch model with standard normal priors.

The miss probability is ``1 / (1 + exp(skill - difficulty))``. Each question and player is a ``node`` with
a ``value`` in a single parameter table. Each iteration joins that table to the answers and aggregates
per node. Updates are diagonal Newton steps with Anderson acceleration, which only requires collecting
the pairwise inner products of the last few steps to the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zip_with

from playtally.functions.sql import aggregate, with_columns
from playtally.operators.joins import null_safe_join
from playtally.runtime import reliable_checkpoint
from playtally.schema import PLAYER_ID
from playtally.sources.files import materialize_iteration

_STEP_HISTORY_SIZE = 10
# Question and player parameters are updated simultaneously, so undamped steps would overshoot.
_DAMPING = 0.75


def estimate_question_difficulty(
    answers: DataFrame, tolerance: float = 2e-3
) -> DataFrame:
    """Return each question's answer counts, difficulty, and miss probability for an average player."""
    edge_keys = [
        "concat('q', question_address) AS question",
        f"concat('p', {PLAYER_ID}) AS player",
    ]
    edges = reliable_checkpoint(
        aggregate(
            answers, edge_keys, {"tries": "count(*)", "misses": "count_if(missed)"}
        )
    )
    count_aggs = {
        "answer_count": "sum(tries)",
        "miss_count": "sum(misses)",
        "player_count": "count(*)",
    }
    stats = aggregate(edges, ["question AS node"], count_aggs).join(
        _fit(edges, tolerance), "node"
    )
    stats = stats.selectExpr(
        "substr(node, 2) AS question_address",
        *count_aggs,
        "round(value, 6) AS difficulty",
    )
    return with_columns(stats, {"miss_chance": "1 / (1 + exp(-difficulty))"})


def _fit(edges: DataFrame, tolerance: float) -> DataFrame:
    """Update node values until the largest absolute gradient is below ``tolerance``.

    The Hessian's rows sum to 1, so that gradient bounds each value's distance from its optimum.
    """
    nodes = edges.selectExpr("stack(2, question, player) AS node").distinct()
    nodes = nodes.selectExpr(
        "node",
        "0D AS value",
        "CAST(array() AS array<struct<step: double, aim: double>>) AS past",
    )
    history_size, prev_squared_norm = 0, math.inf
    while True:
        nodes = materialize_iteration(_with_gradient_step(nodes, edges, history_size))
        gram, max_gradient = _compute_step_inner_products(nodes)
        if max_gradient < tolerance:
            return nodes
        # Restart Anderson acceleration whenever the step norm fails to decrease.
        num_steps = len(gram) if gram[0, 0] < prev_squared_norm else 1
        nodes = _apply_update(
            nodes, _solve_mixing_weights(gram[:num_steps, :num_steps])
        )
        history_size = min(num_steps, _STEP_HISTORY_SIZE)
        prev_squared_norm = gram[0, 0]


def _with_gradient_step(
    nodes: DataFrame, edges: DataFrame, history_size: int
) -> DataFrame:
    """Compute each node's ``gradient`` and Hessian diagonal (``stiffness``), and prepend its step to ``past``."""
    values = nodes.select("node", "value")
    joined = null_safe_join(edges, values.toDF("question", "difficulty"), ["question"])
    joined = null_safe_join(joined, values.toDF("player", "skill"), ["player"])
    endpoints = joined.selectExpr("*", "1 / (1 + exp(skill - difficulty)) AS chance")
    endpoints = endpoints.selectExpr(
        "*", "stack(2, question, 1, player, -1) AS (node, side)"
    )
    aggs = {
        "pull": "sum(side * (tries * chance - misses))",
        "stiffness": "1 + sum(tries * chance * (1 - chance))",
    }
    step = f"greatest(-1D, least(1D, -{_DAMPING}D * (pull + value) / stiffness))"
    history = f"array_prepend(slice(past, 1, {history_size}), struct({step} AS step, value + {step} AS aim))"
    return with_columns(
        nodes.join(aggregate(endpoints, ["node"], aggs), "node"),
        {"gradient": "pull + value", "past": history},
    )


def _compute_step_inner_products(nodes: DataFrame) -> tuple[np.ndarray, float]:
    """Return the weighted Gram matrix of the step history (latest first) and the largest absolute gradient."""
    products_expr = "flatten(transform(past, a -> transform(past, b -> stiffness * a.step * b.step)))"
    terms = nodes.selectExpr(
        "gradient", f"posexplode({products_expr}) AS (place, term)"
    )
    sums = sorted(
        aggregate(
            terms, ["place"], {"product": "sum(term)", "largest": "max(abs(gradient))"}
        ).collect()
    )
    size = math.isqrt(len(sums))
    return np.reshape([row.product for row in sums], (size, size)), (
        sums[0].largest if sums else 0.0
    )


def _solve_mixing_weights(gram: np.ndarray) -> list[float]:
    """Solve for the Anderson mixing weights, which sum to 1 and minimize the norm of the combined steps."""
    diffs = np.diff(np.eye(len(gram)), axis=0)
    diffs /= np.sqrt(np.abs(np.diag(diffs @ gram @ diffs.T)) + 1e-300)[:, None]
    coefficients = np.linalg.lstsq(
        diffs @ gram @ diffs.T, diffs @ gram[0], rcond=1e-10
    )[0]
    return (np.eye(len(gram))[0] - coefficients @ diffs).tolist()


def _apply_update(nodes: DataFrame, weights: list[float]) -> DataFrame:
    """Step towards the weighted sum of past targets, scaling uniformly so that no value changes by more than 1."""
    targets = zip_with(
        F.slice("past.aim", 1, len(weights)),
        lit(weights),
        lambda target, weight: target * weight,
    )
    delta = F.aggregate(targets, -col("value"), lambda acc, x: acc + x)
    (max_delta,) = nodes.agg(F.max(F.abs(delta))).first()
    return nodes.select(
        "node", (col("value") + delta / max(max_delta, 1.0)).alias("value"), "past"
    )
