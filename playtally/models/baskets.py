"""Market basket analysis and item recommendations for shop purchases."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, product

from playtally.functions.sql import aggregate, filter_without_pushdown, with_columns
from playtally.models.clustering import with_clusters
from playtally.operators.joins import null_safe_join, semi_join, anti_join
from playtally.operators.repeats import top_n_per_group
from playtally.operators.timeline import ROW_NUMBER, Timeline
from playtally.runtime import reliable_checkpoint
from playtally.schema import HAS_PLAYER, PLAYER_ID

# Players with at least this many items have their latest one held out to evaluate the recommendations.
MIN_ITEMS_TO_HOLD_OUT = 3

# Pseudo-count of buyers used to smooth each cluster's item scores towards overall popularity.
_PRIOR_BUYERS = 5
_SKETCH_DIMENSIONS = 1024


def shop_purchases(events: DataFrame) -> DataFrame:
    """Return one row per player and raw shop ``item`` purchased, with its ``first_bought`` timestamp."""
    spends = events.filter(f"event_name = 'spend_virtual_currency' AND {HAS_PLAYER}")
    purchases = filter_without_pushdown(
        spends,
        "event_params__where_its_spent = 'shop' AND event_params__spent_to IS NOT NULL",
    )
    return aggregate(
        purchases,
        [PLAYER_ID, "event_params__spent_to AS item"],
        {"first_bought": "min(event_timestamp)"},
    )


def find_frequent_itemsets(
    purchases: DataFrame, support_denominator: int = 50, min_players: int = 3
) -> DataFrame:
    """Find itemsets of any size owned by at least ``min_players`` and ``1 / support_denominator`` of all buyers."""
    purchases = reliable_checkpoint(purchases.select(PLAYER_ID, "item"))
    num_buyers = max(purchases.select(PLAYER_ID).distinct().count(), 1)
    min_count = max(min_players, -(-num_buyers // support_denominator))
    frequent_items = aggregate(purchases, ["item"], {"owners": "count(*)"}).filter(
        f"owners >= {min_count}"
    )

    # Filter to frequent items before collect_list to bound the basket size.
    frequent_purchases = semi_join(purchases, frequent_items, ["item"])
    baskets = reliable_checkpoint(
        aggregate(frequent_purchases, [PLAYER_ID], {"items": "collect_list(item)"})
    )
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=min_support).fit(baskets).freqItemsets
    members = itemsets.selectExpr(
        "sort_array(items) AS item_set",
        "freq AS player_count",
        "explode(items) AS item",
    )
    return (
        null_safe_join(members, frequent_items, ["item"])
        .groupBy("item_set", "player_count")
        .agg(product(col("owners") / num_buyers).alias("by_chance"))
        .selectExpr(
            "item_set",
            "size(item_set) AS set_size",
            "player_count",
            f"player_count / {num_buyers} AS support",
            f"player_count / {num_buyers} / by_chance AS lift",
        )
    )


def recommend_items(
    purchases: DataFrame, top_k: int = 3, num_clusters: int = 8, num_runs: int = 2
) -> DataFrame:
    """Recommend the top items each buyer doesn't own, ranked by popularity within their cluster.

    Each eligible player's latest item is held out of training and flagged with ``is_held_out`` if recommended.
    For a player who owns n items, only the cluster's top n + ``top_k`` can be candidates, which avoids
    a cross join of players and items.
    """
    purchases = reliable_checkpoint(purchases)
    holdout_expr = f"IF(count(*) >= {MIN_ITEMS_TO_HOLD_OUT}, max(struct(first_bought, item)).item, NULL)"
    training = null_safe_join(
        purchases,
        aggregate(purchases, [PLAYER_ID], {"held_out": holdout_expr}),
        [PLAYER_ID],
    )
    training = reliable_checkpoint(training.filter("NOT item <=> held_out"))
    players = reliable_checkpoint(_cluster_baskets(training, num_clusters, num_runs))
    rankings = _rank_items_by_cluster(
        null_safe_join(training.select(PLAYER_ID, "item"), players, [PLAYER_ID]),
        players,
        num_clusters,
    )

    ranks = players.selectExpr("*", f"explode(sequence(1L, owned + {top_k})) AS rank")
    candidates = anti_join(
        null_safe_join(ranks, rankings, ["cluster", "rank"]),
        training,
        [PLAYER_ID, "item"],
    )
    return top_n_per_group(
        candidates, [PLAYER_ID], ["rank"], top_k, "list_position"
    ).selectExpr(
        PLAYER_ID, "list_position", "item", "score", "item <=> held_out AS is_held_out"
    )


def _cluster_baskets(
    training: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    """Cluster baskets by their L2-normalized count sketches.

    Each item is hashed to +1 or -1 in one of a fixed number of dimensions. This approximately preserves distances
    and bounds the size of basket vectors and centroids as the catalogue grows. Item ranking still uses exact counts.
    """
    dimension = f"int(pmod(xxhash64(item), {_SKETCH_DIMENSIONS})) AS dimension"
    bucket_aggs = {
        "held_out": "max(held_out)",
        "owned": "count(*)",
        "value": "sum(IF(xxhash64(item) < 0, -1, 1))",
    }
    normalized = "struct(own.dimension AS dimension, own.value / sqrt(greatest(square, 1)) AS value)"
    sketch_aggs = {
        "square": "sum(value * value)",
        "features": "sort_array(collect_list(struct(dimension, value)))",
    }
    buckets = aggregate(training, [PLAYER_ID, dimension], bucket_aggs)
    baskets = aggregate(
        buckets,
        [PLAYER_ID],
        {"held_out": "max(held_out)", "owned": "sum(owned)", **sketch_aggs},
    )
    baskets = with_columns(
        baskets, {"features": f"transform(features, own -> {normalized})"}
    ).drop("square")
    return with_clusters(reliable_checkpoint(baskets), num_clusters, num_runs)


def _rank_items_by_cluster(
    purchases: DataFrame, players: DataFrame, num_clusters: int
) -> DataFrame:
    """Score and rank every item within each cluster by its smoothed ownership rate."""
    cluster_sizes = dict(players.groupBy("cluster").count().collect())
    prior_count = f"{_PRIOR_BUYERS} * count(*) / {max(sum(cluster_sizes.values()), 1)}"
    score_entries = ", ".join(
        f"{cluster}, (count_if(cluster = {cluster}) + {prior_count}) / {cluster_sizes.get(cluster, 0) + _PRIOR_BUYERS}"
        for cluster in range(1, num_clusters + 1)
    )
    scores = aggregate(purchases, ["item"], {"shares": f"map({score_entries})"})
    scores = scores.selectExpr("item", "explode(shares) AS (cluster, score)")
    scores = reliable_checkpoint(with_columns(scores, {"descending": "-score"}))
    return Timeline.of(scores, ["cluster"], ["descending", "item"]).scan(
        scores, {"rank": ROW_NUMBER}
    )
