"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count grows
logarithmically with component size, and the edge count never increases. A node's neighbours are
only aggregated to their minimum and joined back, never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate
from playtally.operators.joins import null_safe_join
from playtally.runtime import reliable_checkpoint
from playtally.sources.files import materialize_iteration


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own.
    """
    directed_edges = (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    directed_edges = reliable_checkpoint(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize_iteration(_small_star(_large_star(directed_edges)))
    return directed_edges


def _find_min_neighbour(edges: DataFrame) -> DataFrame:
    return aggregate(edges, ["node AS centre"], {"least": "min(root)"})


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = null_safe_join(
        edges.selectExpr("node", "root AS centre"),
        _find_min_neighbour(edges),
        ["centre"],
        "left",
    )
    return joined.selectExpr("node", "coalesce(least, centre) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = null_safe_join(
        edges.selectExpr("node AS centre", "root"),
        _find_min_neighbour(edges),
        ["centre"],
    )
    return joined.selectExpr(
        "IF(root = least, centre, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    nodes = edges.selectExpr("stack(2, node, TRUE, root, FALSE) AS (id, links_down)")
    return (
        aggregate(nodes, ["id"], {"is_inner": "bool_or(links_down) AND count(*) > 1"})
        .filter("is_inner")
        .isEmpty()
    )
