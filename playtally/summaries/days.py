"""One row per UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from playtally.config import DEFAULT_RULES, Rules
from playtally.functions.sql import (
    Expressions,
    aggregate,
    count_equal,
    literal,
    with_columns,
)
from playtally.operators.grids import densify_along_axis, build_axis, pivot_wide
from playtally.runtime import reliable_checkpoint
from playtally.schema import PLAYER_ID, SESSION_ID
from playtally.summaries import measures

# The ad parameters that are broken down by day, with the prefix of the columns that their values make.
AD_PREFIXES = {"ad_network": "nwk_", "ad_unit_id": "unt_", "ad_instance": "ins_"}
AD_COLUMN_NAMES = tuple(
    f"concat('{prefix}', event_params__{key})" for key, prefix in AD_PREFIXES.items()
)
OS_BY_COLUMN = {"android_users": "ANDROID", "ios_users": "IOS"}
CHARTED_METRICS = ("unique_users", "new_users", "unique_sessions", "ads_watched")


def count_distinct_sessions(
    rules: Rules = DEFAULT_RULES, condition: str = "TRUE"
) -> str:
    """Aggregate: the different session ids on rows that meet the condition."""
    session = f"IF({condition}, {SESSION_ID}, NULL)"
    return (
        f"count(DISTINCT {PLAYER_ID}, {session})"
        if rules.separate_shared_session_ids
        else f"count(DISTINCT {session})"
    )


def daily_count_exprs(rules: Rules = DEFAULT_RULES) -> Expressions:
    def on_system(name: str) -> str:
        if rules.count_players_per_system:
            return f"count(DISTINCT IF(device__operating_system = {literal(name)}, {PLAYER_ID}, NULL))"
        return count_equal("device__operating_system", name)

    return {
        "unique_users": f"count(DISTINCT {PLAYER_ID})",
        **measures.event_count_exprs(new_users="First Open"),
        **{name: on_system(system) for name, system in OS_BY_COLUMN.items()},
        **measures.event_count_exprs(uninstall_count="App Removed"),
        "unique_sessions": count_distinct_sessions(rules),
        **measures.event_count_exprs(
            ads_watched="Ad Rewarded",
            questions_started="Question Started",
            questions_completed="Question Completed",
        ),
    }


def build_daily_table(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Players, installs, removals, sessions, ads and questions for each date that has events."""
    return aggregate(
        events, ["event_date", "ts_weekday AS weekday"], daily_count_exprs(rules)
    )


def count_ad_events(events: DataFrame) -> DataFrame:
    """Events per date and ad ``column_name``, checkpointed. A null name counts all events, so no date is missing."""
    entries = events.selectExpr(
        "event_date",
        f"explode(array(NULL, {', '.join(AD_COLUMN_NAMES)})) AS column_name",
    )
    return reliable_checkpoint(
        aggregate(entries, ["event_date", "column_name"], {"event_count": "count(*)"})
    )


def build_ad_breakdown(counts: DataFrame) -> DataFrame:
    """The ad counts in long form, with a row for every date and every name that occurs on any date."""
    names = counts.select("column_name").dropna().distinct()
    grid = densify_along_axis(
        names, build_axis(counts, ["event_date"], "day_no"), "day_no"
    )
    return grid.join(counts, ["event_date", "column_name"], "left").selectExpr(
        "event_date", "column_name", "coalesce(event_count, 0L) AS event_count"
    )


def pivot_ad_counts(counts: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """The ad counts in wide form: a row per date, and a column per network, unit and instance."""
    return pivot_wide(counts, ["event_date"], "column_name", "event_count", rows=days)


def day_table_with_ads(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return pivot_ad_counts(count_ad_events(events), build_daily_table(events, rules))


def drop_ad_fields(stored: StructType) -> StructType:
    """The part of a stored table's schema that any session can read, whether or not it is case-sensitive."""
    return StructType(
        [
            field
            for field in stored
            if not field.name.startswith(tuple(AD_PREFIXES.values()))
        ]
    )


def with_cumulative_user_days(days: DataFrame) -> DataFrame:
    """Add the running total of daily players. The window holds one row per calendar day."""
    return with_columns(
        days, {"cumulative_user_days": "sum(unique_users) OVER (ORDER BY event_date)"}
    )


def unpivot_daily_metrics(days: DataFrame) -> DataFrame:
    """The report's daily curves in long form."""
    metrics = [*CHARTED_METRICS, "cumulative_user_days"]
    return with_cumulative_user_days(days).unpivot(
        "event_date", metrics, "metric", "metric_value"
    )
