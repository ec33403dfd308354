"""Audience analytics: active players, segments, acquisition and retention.

Window functions in this module run over daily aggregates, never over individual events.
"""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import product

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.time_features import local_daypart
from playtally.functions.ordering import first_value, stamped
from playtally.functions.sql import aggregate, literal, to_aliased_columns, with_columns
from playtally.operators.components import find_connected_components
from playtally.operators.joins import null_safe_join, union_by_name
from playtally.operators.repeats import deduplicate_events
from playtally.operators.timeline import ROW_NUMBER, Lead, GroupAggregate, Lag, Timeline
from playtally.runtime import reliable_checkpoint
from playtally.schema import HAS_PLAYER, PLAYER_ID, SESSION_ID
from playtally.summaries.measures import event_count_exprs
from playtally.summaries.retention import player_days


def cohort_triangle(events: DataFrame) -> DataFrame:
    """Compute retention by first-seen date cohort and day offset, through the last date in the data."""
    active_counts = aggregate(
        player_days(events),
        ["first_date AS cohort_date", "day_offset"],
        {"users": "count(*)"},
    )
    cohorts = aggregate(
        active_counts,
        ["cohort_date"],
        {
            "users": "map_from_entries(collect_list(struct(day_offset, users)))",
            "last_date": "date_add(cohort_date, max(day_offset))",
        },
    )
    return (
        with_columns(
            cohorts, {"days_observed": "datediff(max(last_date) OVER (), cohort_date)"}
        )
        .selectExpr("*", "explode(sequence(0, days_observed)) AS day_offset")
        .selectExpr(
            "cohort_date",
            "day_offset",
            "users[0] AS cohort_size",
            "coalesce(try_element_at(users, day_offset), 0L) AS active_users",
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
    )


def rolling_actives(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active players per calendar date, plus new and reactivated players.

    Each active day adds a player to a rolling window's count, and subtracts them when the window
    expires or on their next active day, whichever is first. Running sums of these deltas give the
    distinct counts without exploding each player-day into 30 rows.
    """
    player_window = f"OVER (PARTITION BY {PLAYER_ID} ORDER BY event_date)"
    active_days = with_columns(
        player_days(events),
        {
            "gap": f"datediff(event_date, lag(event_date) {player_window})",
            "next_date": f"lead(event_date) {player_window}",
        },
    )
    deltas = active_days.selectExpr(
        "gap",
        """stack(3,
            'active', event_date,
            'out_of_week', least(next_date, date_add(event_date, 7)),
            'out_of_month', least(next_date, date_add(event_date, 30))) AS (change, changed_on)""",
    )
    active_count = "count_if(change = 'active')"
    daily_aggs = {
        "active": active_count,
        "new": "count_if(change = 'active' AND gap IS NULL)",
        "back": f"count_if(change = 'active' AND gap > {rules.inactive_days})",
        "week_change": f"{active_count} - count_if(change = 'out_of_week')",
        "month_change": f"{active_count} - count_if(change = 'out_of_month')",
    }
    date_window = "OVER (ORDER BY changed_on)"
    window_exprs = {
        "active_7d": f"sum(week_change) {date_window}",
        "active_30d": f"sum(month_change) {date_window}",
        "users_to_date": f"sum(new) {date_window}",
        "holds_until": f"least(date_sub(lead(changed_on) {date_window}, 1), max(IF(active > 0, changed_on, NULL)) OVER ())",
    }
    return (
        with_columns(aggregate(deltas, ["changed_on"], daily_aggs), window_exprs)
        .filter("changed_on <= holds_until")
        .selectExpr(
            "*", "explode(sequence(0, datediff(holds_until, changed_on))) AS days_on"
        )
        .selectExpr(
            "date_add(changed_on, days_on) AS event_date",
            "IF(days_on = 0, active, 0L) AS active_1d",
            "active_7d",
            "active_30d",
            "IF(days_on = 0, new, 0L) AS new_users",
            "IF(days_on = 0, back, 0L) AS comeback_users",
            "users_to_date",
        )
        .selectExpr("*", "try_divide(active_1d, active_30d) AS stickiness")
    )


def survival_curves(
    events: DataFrame, today: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve per platform over player lifetime in days."""
    player_aggs = {
        "platform": first_value("platform"),
        "lifetime_days": "datediff(max(event_date), min(event_date))",
        "is_churned": f"datediff({literal(today)}, max(event_date)) >= {rules.churn_days}",
    }
    lifetime_counts = aggregate(
        aggregate(events.filter(HAS_PLAYER), [PLAYER_ID], player_aggs),
        ["platform", "lifetime_days"],
        {
            "churned_count": "count_if(is_churned)",
            "censored_count": "count_if(NOT is_churned)",
        },
    )
    at_risk = "sum(churned_count + censored_count) OVER (PARTITION BY platform ORDER BY lifetime_days DESC)"
    risk_table = lifetime_counts.selectExpr(
        "platform",
        "lifetime_days",
        f"{at_risk} AS at_risk",
        "churned_count",
        "censored_count",
    )
    cumulative_window = Window.partitionBy("platform").orderBy("lifetime_days")
    return risk_table.withColumn(
        "survival",
        product(F.expr("1 - churned_count / at_risk")).over(cumulative_window),
    )


def acquisition_channel_metrics(events: DataFrame) -> DataFrame:
    """Aggregate players, payers, retention and revenue by first-touch traffic source."""
    events = deduplicate_events(
        events.filter(HAS_PLAYER), only="event_value_in_usd IS NOT NULL"
    )
    channel_columns = {
        "source": "traffic_source__source",
        "medium": "traffic_source__medium",
        "campaign": "traffic_source__name",
    }
    channel = f"struct({', '.join(channel_columns.values())})"
    daily_aggs = {
        "channel": f"min({stamped(channel, 'traffic_source__source IS NOT NULL')})",
        "paid": "bool_or(event_name = 'in_app_purchase')",
        "revenue": "coalesce(sum(event_value_in_usd), 0D)",
    }
    daily_activity = with_columns(
        aggregate(events, [PLAYER_ID, "event_date"], daily_aggs),
        {
            "day_offset": f"datediff(event_date, min(event_date) OVER (PARTITION BY {PLAYER_ID}))"
        },
    )
    player_aggs = {
        "channel": "min(channel).value",
        "paid": "bool_or(paid)",
        "back_after_1": "bool_or(day_offset = 1)",
        "back_after_7": "bool_or(day_offset = 7)",
        "revenue": "sum(revenue)",
        "early_revenue": "sum(IF(day_offset < 7, revenue, 0D))",
    }
    channel_aggs = {
        "player_count": "count(*)",
        "payer_count": "count_if(paid)",
        "retained_1d": "count_if(back_after_1)",
        "retained_7d": "count_if(back_after_7)",
        "revenue_usd": "sum(revenue)",
        "revenue_7d_usd": "sum(early_revenue)",
        "revenue_per_player": "avg(revenue)",
    }
    group_keys = [
        f"channel.{column} AS {name}" for name, column in channel_columns.items()
    ]
    return aggregate(
        aggregate(daily_activity, [PLAYER_ID], player_aggs), group_keys, channel_aggs
    )


def segment_cube(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build a KPI cube over country, platform and local daypart, including all subtotals.

    Events are pre-aggregated by session before being expanded into the eight grouping sets. The player ID
    stays in the grouping key until the last step, so even the grand total is computed in parallel.
    """
    dimensions = {
        "country": "geo__country",
        "platform": "platform",
        "daypart": local_daypart(rules)["ts_daytime_named"],
    }
    count_aggs = {
        "event_count": "count(*)",
        **event_count_exprs(
            ads_watched="ad_rewarded",
            questions_completed="question_completed",
            exceptions="app_exception",
        ),
    }
    sum_aggs = {name: f"sum({name})" for name in count_aggs}
    sessions = aggregate(
        events,
        [
            *(f"{expr} AS {name}" for name, expr in dimensions.items()),
            PLAYER_ID,
            SESSION_ID,
        ],
        count_aggs,
    )

    grouping_sets = [
        [*subset, PLAYER_ID]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    player_aggs = {
        "grouping_level": "CAST(4 * grouping(country) + 2 * grouping(platform) + grouping(daypart) AS INT)",
        "sessions": f"count(DISTINCT {SESSION_ID})",
        **sum_aggs,
    }
    players = sessions.groupingSets(grouping_sets, *dimensions, PLAYER_ID).agg(
        *to_aliased_columns(player_aggs)
    )
    segment_aggs = {
        "event_count": sum_aggs["event_count"],
        "player_count": f"count({PLAYER_ID})",
        "session_count": f"sum(IF({HAS_PLAYER}, sessions, 0L))",
        **sum_aggs,
        "ads_per_player": f"try_divide(sum(ads_watched), count({PLAYER_ID}))",
    }
    return aggregate(players, ["grouping_level", *dimensions], segment_aggs)


def version_history(events: DataFrame) -> DataFrame:
    """Build each player's app version history as SCD Type 2 periods with no gaps or overlaps."""
    player_timeline = Timeline.of(events, [PLAYER_ID])
    versioned_events = events.filter(f"{HAS_PLAYER} AND app_info__version IS NOT NULL")
    event_window_columns = {
        "previous_version": Lag("app_info__version"),
        "row_no": ROW_NUMBER,
        "row_count": GroupAggregate("1", "sum"),
    }
    period_starts = player_timeline.scan(versioned_events, event_window_columns).filter(
        "NOT previous_version <=> app_info__version"
    )
    period_window_columns = {
        "period_no": ROW_NUMBER,
        "next_time": Lead("event_timestamp"),
        "next_row_no": Lead("row_no"),
    }
    return player_timeline.scan(period_starts, period_window_columns).selectExpr(
        PLAYER_ID,
        "period_no",
        "app_info__version AS app_version",
        "previous_version",
        "timestamp_micros(event_timestamp) AS valid_from",
        "timestamp_micros(next_time) AS valid_to",
        "next_time IS NULL AS is_current",
        "coalesce(next_row_no, row_count + 1) - row_no AS event_count",
    )


def account_groups(events: DataFrame) -> DataFrame:
    """Assign each player to an identity group: a connected component of installations linked by shared accounts."""
    group_keys = [PLAYER_ID, "nullif(user_id, '') AS account"]
    player_accounts = reliable_checkpoint(
        aggregate(
            events.filter(HAS_PLAYER), group_keys, {"first_date": "min(event_date)"}
        )
    )
    account_links = player_accounts.filter("account IS NOT NULL")
    account_owners = aggregate(
        account_links, ["account"], {"owner": f"min({PLAYER_ID})"}
    )
    components = find_connected_components(
        null_safe_join(account_links, account_owners, ["account"]).select(
            PLAYER_ID, "owner"
        )
    ).toDF(PLAYER_ID, "root")

    player_records = union_by_name(
        [player_accounts.drop("account"), account_owners.toDF("account", PLAYER_ID)]
    )
    players = aggregate(
        player_records,
        [PLAYER_ID],
        {"first_date": "min(first_date)", "accounts_owned": "count(account)"},
    )
    players = reliable_checkpoint(
        with_columns(
            players.join(components, PLAYER_ID, "left"),
            {"group_id": f"coalesce(root, {PLAYER_ID})"},
        )
    )
    group_aggs = {
        "group_players": "count(*)",
        "group_accounts": "sum(accounts_owned)",
        "group_first_date": "min(first_date)",
    }
    return null_safe_join(
        players, aggregate(players, ["group_id"], group_aggs), ["group_id"]
    ).select(PLAYER_ID, "group_id", *group_aggs)
