"""Predict churn (no activity in the following week) from a player's first day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate, to_int_flag, literal, with_columns
from playtally.models.logistic import fit_logistic_regression
from playtally.runtime import reliable_checkpoint
from playtally.schema import HAS_PLAYER, PLAYER_ID

ABSENCE_DAYS = 7

_FIRST_DAY_AGGREGATES = {
    "first_day_events": "count(*)",
    "removed_app": "bool_or(event_name = 'app_remove')",
    "came_from_ad": "count_if(traffic_source__medium = 'cpc') > 0",
}
# Counts by event type add noise rather than signal once the total count is included.
_FEATURES = (
    "log1p(first_day_events)",
    to_int_flag("removed_app"),
    to_int_flag("came_from_ad"),
)


def predict_churn(events: DataFrame, today: date, test_from: date) -> DataFrame:
    """Score every player whose first week has ended, training on players first seen before ``test_from``."""
    player_days = aggregate(
        events.filter(HAS_PLAYER),
        [PLAYER_ID, "event_date AS first_date"],
        _FIRST_DAY_AGGREGATES,
    )
    player_window = f"OVER (PARTITION BY {PLAYER_ID} ORDER BY first_date)"
    label_exprs = {
        "day_no": f"row_number() {player_window}",
        "churned": f"coalesce(datediff(lead(first_date) {player_window}, first_date) > {ABSENCE_DAYS}, TRUE)",
        "data_split": f"IF(first_date < {literal(test_from)}, 'train', 'test')",
    }
    cutoff_date = today - timedelta(days=ABSENCE_DAYS)
    players = reliable_checkpoint(
        with_columns(player_days, label_exprs).filter(
            f"day_no = 1 AND first_date < {literal(cutoff_date)}"
        )
    )
    probability = fit_logistic_regression(
        players.filter("data_split = 'train'"), "churned", _FEATURES
    )
    return players.selectExpr(
        PLAYER_ID,
        "first_date",
        "first_day_events",
        "data_split",
        "churned",
        f"{probability} AS churn_probability",
    )
