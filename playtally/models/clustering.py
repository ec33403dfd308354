"""Deterministic k-means whose result is independent of partitioning, so it can run at any parallelism.

Initialization follows k-means++, using hashes of the points instead of a random number generator. Means use exact
decimal sums. Multiple runs are trained together and share one aggregation over the points per iteration.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict

from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate, literal
from playtally.operators.joins import null_safe_join
from playtally.runtime import reliable_checkpoint

# A run converges when no centroid moves farther than this. Reaching the iteration limit first raises an error.
_CONVERGENCE_TOLERANCE = 0.01
_MAX_ITERATIONS = 10_000

# A sparse centroid (dimension -> value), and the list of centroids for each run.
Centroid = dict[int, float]
CentroidsByRun = list[list[Centroid]]


def with_clusters(df: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    """Replace ``features`` with a ``cluster`` ID, numbered from 1 in descending order of cluster size.

    Features must be a sorted, non-empty array of (``dimension``, ``value``) structs. Centroids are held in memory,
    so the dimensionality must be fixed. Identical vectors are merged into one weighted point. The run with the most
    non-empty clusters is selected, with ties broken by lowest cost. ``df`` is read twice and should be checkpointed.
    """
    points = reliable_checkpoint(aggregate(df, ["features"], {"weight": "count(*)"}))
    if points.isEmpty():
        return df.selectExpr("* EXCEPT (features)", "1 AS cluster")
    centroids = _run_lloyd_iterations(
        points, _init_centroids(points, num_clusters, num_runs)
    )
    cluster_aggs = {"size": "sum(weight)", "cost": _exact_weighted_sum_sql("distance")}
    cluster_stats = aggregate(
        _assign_to_centroids(points, centroids), ["attempt", "centre"], cluster_aggs
    ).collect()
    best_stats = min(
        (
            sorted(row for row in cluster_stats if row.attempt == run)
            for run in range(num_runs)
        ),
        key=lambda run_stats: (-len(run_stats), sum(row.cost for row in run_stats)),
    )
    ids_by_size = ", ".join(
        str(row.centre) for row in sorted(best_stats, key=lambda row: -row.size)
    )
    assignments = _assign_to_centroids(
        points, [centroids[best_stats[0].attempt]]
    ).selectExpr(
        "features", f"int(array_position(array({ids_by_size}), centre)) AS cluster"
    )
    return null_safe_join(df, assignments, ["features"]).drop("features")


def _init_centroids(
    points: DataFrame, num_clusters: int, num_runs: int
) -> CentroidsByRun:
    """Sample initial centroids in proportion to weight times squared distance from the nearest one (k-means++)."""
    centroids: CentroidsByRun = [[] for _ in range(num_runs)]
    candidates = points.selectExpr(
        "*", f"explode(sequence(0, {num_runs - 1})) AS attempt", "1D AS distance"
    )
    for cluster in range(num_clusters):
        uniform = (
            f"(pmod(xxhash64(features, attempt, {cluster}), {2**52}) + 0.5D) / {2**52}"
        )
        sample_agg = {"seed": f"min_by(features, -ln({uniform}) / (weight * distance))"}
        for run, seed in aggregate(
            candidates.filter("distance > 1e-12"), ["attempt"], sample_agg
        ).collect():
            centroids[run].append(dict(seed))
        candidates = _assign_to_centroids(points, centroids)
    return centroids


def _run_lloyd_iterations(points: DataFrame, seeds: CentroidsByRun) -> CentroidsByRun:
    """Run Lloyd's algorithm to convergence. Empty clusters keep their centroids, and converged runs are skipped."""
    centroids, active_runs = [list(run_seeds) for run_seeds in seeds], list(
        range(len(seeds))
    )
    for _ in range(_MAX_ITERATIONS):
        # Sentinel dimension -1 is 1 for every point, so its weighted sum is the cluster size.
        explode_expr = (
            "inline(array_append(features, struct(-1 AS dimension, 1D AS value)))"
        )
        assigned = _assign_to_centroids(
            points, [centroids[run] for run in active_runs]
        ).selectExpr("*", explode_expr)
        sums = aggregate(
            assigned,
            ["attempt", "centre", "dimension"],
            {"total": _exact_weighted_sum_sql("value")},
        )
        totals = defaultdict(dict)
        unconverged_runs = set()
        for active_index, cluster, dimension, total in sorted(sums.collect()):
            totals[active_runs[active_index], cluster][dimension] = total
        for (run, cluster), dim_totals in totals.items():
            size, old = dim_totals.pop(-1), centroids[run][cluster]
            new = centroids[run][cluster] = {
                dimension: float(total / size)
                for dimension, total in dim_totals.items()
            }
            if (
                math.hypot(
                    *(
                        new.get(dim, 0) - old.get(dim, 0)
                        for dim in new.keys() | old.keys()
                    )
                )
                > _CONVERGENCE_TOLERANCE
            ):
                unconverged_runs.add(run)
        if not (active_runs := sorted(unconverged_runs)):
            return centroids
    raise RuntimeError("The clusters did not settle.")


def _assign_to_centroids(points: DataFrame, centroids: CentroidsByRun) -> DataFrame:
    """Find the nearest centroid (``centre``) and its squared ``distance`` for each point and run (``attempt``)."""

    def to_dense(centroid: Centroid) -> dict:
        values = [centroid.get(dimension, 0) for dimension in range(max(centroid) + 1)]
        return {"square": math.fsum(value**2 for value in values), "values": values}

    json_literal = literal(
        json.dumps([list(map(to_dense, run)) for run in centroids], separators=",:")
    )
    centroids_expr = f"from_json({json_literal}, 'array<array<struct<square: double, values: array<double>>>>')"
    term = (
        "own.value * (own.value - 2 * coalesce(get(centre.values, own.dimension), 0D))"
    )
    distance = f"aggregate(features, centre.square, (total, own) -> total + {term})"
    nearest = f"array_min(transform(attempt, (centre, number) -> struct({distance} AS distance, number AS centre)))"
    nearest_per_run = f"posexplode(transform({centroids_expr}, attempt -> {nearest})) AS (attempt, nearest)"
    return points.selectExpr("*", nearest_per_run).selectExpr(
        "* EXCEPT (nearest)", "nearest.*"
    )


def _exact_weighted_sum_sql(expr: str) -> str:
    return f"sum(CAST(weight * {expr} AS decimal(28, 10)))"
