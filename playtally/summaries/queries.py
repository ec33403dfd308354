"""Named queries that build summary tables and report datasets from a folder of input tables.

Each query applies only the event enrichment it needs. Only the session, question, ad and
error tables require a window over sessions; the rest are plain aggregations.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.config import DEFAULT_RULES, Rules
from playtally.dataset import TODAY, Dataset
from playtally.events.enrich import QUESTION_PARAMS, locate_selected_events, locate
from playtally.events.sessions import SESSION_CONTEXT_PARAMS, add_session_context
from playtally.events.spending import SPEND_PARAMS, add_spend_categories
from playtally.events.time_features import day_of_week, local_daypart, server_delay
from playtally.functions.sql import with_columns
from playtally.runtime import make_scratch_path
from playtally.schema import EVENT_KEY
from playtally.sources import files
from playtally.summaries import (
    charts,
    days,
    incidents,
    kpis,
    measures,
    onboarding,
    players,
    questions,
    required_labels,
    retention,
    sessions,
)


def by_sessions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise duration, questions, wheel, ads, gold, items and last action for each session over 15 seconds."""
    dataset = Dataset(spark, folder, rules)
    return sessions.session_table_from_flat(
        dataset.flat(*sessions.SESSION_PARAMS), dataset.labels, rules
    )


def by_users(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each player's profile, play time, activity counts and last action."""
    return players.player_table(
        Dataset(spark, folder, rules).labelled(*players.PLAYER_PARAMS), rules
    )


def by_questions(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count starts, answers, purchases, item use and ads per question and session id, with per-start ratios."""
    dataset = Dataset(spark, folder, rules)
    events = locate(
        dataset.flat(*QUESTION_PARAMS, *SPEND_PARAMS, "menu_name"),
        dataset.labels,
        rules,
    )
    return questions.question_table(events, rules)


def by_date(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count players, installs, uninstalls, sessions, ads and questions per UTC date."""
    return days.build_daily_table(
        _load_events_with_weekday(Dataset(spark, folder, rules)), rules
    )


def by_ads(spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each ad event with its network, placement, current question and time of day."""
    dataset = Dataset(spark, folder, rules)
    time_exprs = day_of_week() | local_daypart(rules) | server_delay(rules)
    events = with_columns(
        dataset.flat(*QUESTION_PARAMS, *incidents.AD_PARAMS), time_exprs
    )
    return incidents.ad_table(
        locate_selected_events(events, incidents.AD_EVENTS, dataset.labels, rules)
    )


def technical_events(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each crash and ad load failure with the preceding event and menu."""
    return incidents.build_error_table(
        _load_events_with_previous_event(Dataset(spark, folder, rules))
    )


def most_active_users(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the top 100 players by total time in sessions over ten seconds."""
    return sessions.most_active_players(
        Dataset(spark, folder, rules).flat("ga_session_id"), rules
    )


def kpi_summary(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row of KPIs for reach, sessions, ads, retention, errors and the tutorial."""
    return kpis.kpi_row(Dataset(spark, folder, rules).labelled(*kpis.KPI_PARAMS), rules)


def session_gold(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return gold totals per session, and whether the player went into debt for a doll."""
    dataset = Dataset(spark, folder, rules)
    events = dataset.labelled("ga_session_id", *measures.GOLD_PARAMS)
    return sessions.aggregate_by_session(events, measures.gold(dataset.rules))


def users_meta(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return onboarding flags and milestones for each player of the renamed edition."""
    return onboarding.onboarding_table(
        Dataset(spark, folder, rules).prelabelled(), rules
    )


def onboarding_funnel(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return onboarding funnel drop-off for new players, by starting version."""
    return onboarding.build_funnel(users_meta(spark, folder, rules))


def user_profiles_extended(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the profile, first and latest version, play time and key events per player of the renamed edition."""
    return players.extended_player_table(
        Dataset(spark, folder, rules).prelabelled(), rules
    )


def vocabulary_item_usage(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count item, menu and wheel use per session of the renamed edition, using the standard column names."""
    dataset = Dataset(spark, folder, rules)
    return sessions.count_item_usage(dataset.prelabelled(), dataset.edition_rules)


def retention_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The share of all players who are active exactly 1, 7 and 30 days after their first day."""
    return retention.retention_by_horizon(Dataset(spark, folder).flat())


def days_since_first_event(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event with its player's first active date and the day offset from that date."""
    events = retention.with_day_offset(Dataset(spark, folder).flat())
    return events.selectExpr(*EVENT_KEY, "event_date", "first_date", "day_offset")


def player_lifecycle(
    spark: SparkSession, folder: str, today: date = TODAY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each player's lifetime, recency, churn and retention flags, and status."""
    return retention.build_player_lifecycle(
        Dataset(spark, folder, rules).flat("ga_session_id"), today, rules
    )


def question_heatmaps(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the six character-by-question matrices in long format, with each cell's row and column position."""
    return questions.build_heatmap_cells(by_questions(spark, folder, rules))


def wrong_answer_matrix(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return wrong answers per start, with a row per character and a column per question."""
    return questions.pivot_heatmaps(
        by_questions(spark, folder, rules), ["wrong_answer_ratio"]
    ).drop("metric")


def ad_watch_matrix(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return rewarded ads per start, with a row per character and a column per question."""
    return questions.pivot_heatmaps(
        by_questions(spark, folder, rules), ["ads_watch_ratio"]
    ).drop("metric")


def item_use_matrix(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return item uses per start, with a row per item and character and a column per question."""
    return questions.pivot_heatmaps(
        by_questions(spark, folder, rules), questions.ITEM_USE_RATIOS
    )


def daily_series(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily time series of players, installs, sessions, ads and cumulative player-days, in long format."""
    return days.unpivot_daily_metrics(by_date(spark, folder, rules))


def cumulative_users(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return daily active players and their running total, which counts a player once per active day."""
    return days.with_cumulative_user_days(
        by_date(spark, folder, rules).select("event_date", "unique_users")
    )


def daily_ad_breakdown(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count daily events per ad network, unit and instance. Write the wide format and return the long format."""
    counts = days.count_ad_events(Dataset(spark, folder).flat(*days.AD_PREFIXES))
    files.store(
        days.pivot_ad_counts(counts),
        f"{output or make_scratch_path(spark, 'ads')}/daily_ad_columns",
    )
    return days.build_ad_breakdown(counts)


def daily_ad_pivots(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily event counts, pivoted to a column for each ad network, unit and instance."""
    return days.pivot_ad_counts(
        days.count_ad_events(Dataset(spark, folder).flat(*days.AD_PREFIXES))
    )


def daily_activity(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the daily table in its stored schema: activity counts followed by the ad columns."""
    return days.day_table_with_ads(
        _load_events_with_weekday(Dataset(spark, folder, rules), *days.AD_PREFIXES),
        rules,
    )


def session_duration_histogram(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count sessions in one-minute duration bins, with each bin's share of the total."""
    events = Dataset(spark, folder, rules).flat("ga_session_id")
    return charts.duration_histogram(
        sessions.aggregate_valid_sessions(events, {}, rules)
    )


def session_last_event_counts(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count sessions by their last action."""
    events = Dataset(spark, folder, rules).labelled("ga_session_id")
    return charts.count_sessions_by_last_event(
        sessions.aggregate_valid_sessions(
            events, sessions.last_event_exprs(rules), rules
        )
    )


def churned_user_last_events(
    spark: SparkSession, folder: str, today: date = TODAY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count players who have been inactive for more than a week, by their last action."""
    last_actions = players.last_actions(Dataset(spark, folder, rules).labelled(), rules)
    return charts.count_inactive_players_by_last_event(last_actions, today, rules)


def newest_users(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the profiles of the 100 newest players."""
    return charts.newest_players(by_users(spark, folder, rules))


def latest_technical_events(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the 100 most recent crashes and ad load failures, each with its preceding event."""
    return incidents.get_latest_errors(
        _load_events_with_previous_event(Dataset(spark, folder, rules))
    )


def required_labels_check(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each label required by the summaries appears in the label dictionary and in the events."""
    dataset = Dataset(spark, folder, rules)
    events = dataset.labels.apply(
        add_spend_categories(dataset.flat(*required_labels.CHECKED_PARAMS), rules)
    )
    return required_labels.label_check(events, dataset.labels, rules)


def _load_events_with_weekday(dataset: Dataset, *params: str) -> DataFrame:
    return dataset.labels.apply(
        with_columns(dataset.flat("ga_session_id", *params), day_of_week())
    )


def _load_events_with_previous_event(dataset: Dataset) -> DataFrame:
    events = add_session_context(
        dataset.flat(*SESSION_CONTEXT_PARAMS, *incidents.AD_PARAMS), dataset.rules
    )
    return dataset.labels.apply(with_columns(events, server_delay(dataset.rules)))
