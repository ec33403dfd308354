"""Segment players by play style."""

from __future__ import annotations

from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate, with_columns
from playtally.models.clustering import with_clusters
from playtally.runtime import reliable_checkpoint
from playtally.schema import HAS_PLAYER, PLAYER_ID, SESSION_ID
from playtally.summaries.measures import event_count_exprs

FEATURES = {
    "session_count": f"count(DISTINCT {SESSION_ID})",
    **event_count_exprs(questions="question_completed", ads="ad_rewarded"),
    **event_count_exprs(
        mini_games="mini_game_started", spends="spend_virtual_currency"
    ),
}


def segment_players(
    events: DataFrame, num_segments: int = 5, num_runs: int = 5
) -> DataFrame:
    """Return each player's activity counts and ``segment``, numbered in descending order of segment size.

    Counts are log-transformed and scaled to unit variance. Players with identical counts are merged into
    one weighted point, so clustering processes far fewer rows than there are players.
    """
    feature_names = list(FEATURES)
    players = reliable_checkpoint(
        aggregate(events.filter(HAS_PLAYER), [PLAYER_ID], FEATURES)
    )
    stddevs = players.selectExpr(
        *(f"stddev_pop(log1p({name}))" for name in feature_names)
    ).first()
    scaled_exprs = [
        f"log1p({name}) / {stddev:.9e}D" if stddev else "0D"
        for name, stddev in zip(feature_names, stddevs)
    ]
    features_sql = ", ".join(
        f"struct({i} AS dimension, {expr} AS value)"
        for i, expr in enumerate(scaled_exprs)
    )
    points = with_columns(players, {"features": f"array({features_sql})"})
    return with_clusters(points, num_segments, num_runs).withColumnRenamed(
        "cluster", "segment"
    )
