"""Build the summary tables from enriched events and compute their control totals."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.sql import aggregate, literal
from playtally.operators.changes import WEIGHT, ChangeSet
from playtally.operators.joins import union_by_name
from playtally.plans.editions import SummarySnapshot
from playtally.schema import EVENT_ORDER, param_columns
from playtally.sources.versions import VersionHistory
from playtally.summaries import days, incidents, players, questions, sessions
from playtally.summaries.measures import GOLD_PARAMS

SUMMARY_TABLES: dict[str, Callable[[DataFrame, Rules], DataFrame]] = {
    "by_sessions": sessions.session_table,
    "by_users": players.player_table,
    "by_questions": questions.question_table,
    "by_ads": lambda enriched_df, _: incidents.ad_table(enriched_df),
    "by_date": days.day_table_with_ads,
    "technical_events": lambda enriched_df, _: incidents.build_error_table(enriched_df),
    "most_active_users": sessions.most_active_players,
}

# Each of these tables counts rewarded ads independently, so their totals can be reconciled against each other.
_ADS_WATCHED_COLUMNS = {
    "by_sessions": "ads_watched_count",
    "by_users": "total_ads_watched",
    "by_questions": "ads_watched",
    "by_date": "ads_watched",
    "by_ads": "event_name = 'Ad Rewarded'",
    "kpi_summary": "total_ads_viewed",
}

# The enriched columns that the summary tables and the report read.
SUMMARY_INPUTS = tuple(
    dict.fromkeys(
        [
            *EVENT_ORDER,
            *incidents.AD_COLUMNS,
            *incidents.ERROR_COLUMNS,
            *players.PROFILE_SOURCES.values(),
            *(
                "event_date",
                "session_duration_seconds",
                "session_event_no",
                "shop_consumable_item",
            ),
            *param_columns(
                *GOLD_PARAMS,
                "spent_to",
                "mini_game_ri",
                "answered_wrong",
                "menu_name",
                "tutorial_video",
            ),
        ]
    )
)


def write_summary_tables(
    enriched_df: DataFrame, folder: str, rules: Rules = DEFAULT_RULES
) -> SummarySnapshot:
    """Write each table under its name and publish them as one snapshot. A failed build leaves the previous one intact.

    Every table reads the enriched events, so materialize them first to avoid recomputation.
    """
    history = VersionHistory(enriched_df.sparkSession, folder)
    return SummarySnapshot(
        history.publish_whole(
            SUMMARY_TABLES, lambda name: SUMMARY_TABLES[name](enriched_df, rules)
        )
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame], changes: Mapping[str, ChangeSet] | None = None
) -> DataFrame:
    """Return each table's row count and rewarded ad count. With ``changes``, also count rows removed and added."""
    count_dfs = []
    for name, table_df in tables.items():
        name_expr = f"{literal(name)} AS table_name"
        ads_expr = _ADS_WATCHED_COLUMNS.get(name)
        count_dfs.append(
            table_df.sparkSession.range(1).selectExpr(
                name_expr, f"bigint({'0' if ads_expr else 'NULL'}) AS ads"
            )
        )
        count_dfs.append(
            table_df.selectExpr(
                name_expr, f"bigint({ads_expr or 'NULL'}) AS ads", f"0 AS {WEIGHT}"
            )
        )
        if changes and name in changes:
            count_dfs.append(changes[name].weighted().selectExpr(name_expr, WEIGHT))
    agg_exprs = {"row_count": f"count_if({WEIGHT} = 0)", "ads_watched": "sum(ads)"}
    if changes is not None:
        agg_exprs |= {
            "rows_removed": f"count_if({WEIGHT} < 0)",
            "rows_added": f"count_if({WEIGHT} > 0)",
        }
    return aggregate(union_by_name(count_dfs), ["table_name"], agg_exprs)
