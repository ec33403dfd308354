"""Named analytics queries over a folder of tables. Queries that write data accept an ``output`` folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import (
    abnormal,
    audience,
    economy,
    gameplay,
    quality,
    sketches,
    stability,
)
from playtally.config import DEFAULT_RULES, Rules
from playtally.dataset import START_DATE, TODAY, Dataset
from playtally.events.enrich import QUESTION_PARAMS
from playtally.events.sessions import SESSION_CONTEXT_PARAMS
from playtally.events.spending import SPEND_PARAMS, add_spend_categories
from playtally.runtime import make_scratch_path
from playtally.sources import files
from playtally.summaries.kpis import KPI_PARAMS, kpi_row
from playtally.summaries.measures import GOLD_PARAMS


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the retention triangle: the share of each first-seen date cohort active on each later day."""
    return audience.cohort_triangle(Dataset(spark, folder).flat())


def rolling_active_users(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active players, plus new players, reactivated players and stickiness."""
    return audience.rolling_actives(Dataset(spark, folder, rules).flat(), rules)


def player_survival(
    spark: SparkSession, folder: str, today: date = TODAY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute survival curves per platform, treating players who haven't churned as right-censored."""
    return audience.survival_curves(Dataset(spark, folder, rules).flat(), today, rules)


def acquisition_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate players, retention and revenue by first-touch traffic source."""
    return audience.acquisition_channel_metrics(Dataset(spark, folder).flat())


def segment_kpi_cube(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build a KPI cube over country, platform and local daypart, including all subtotals."""
    return audience.segment_cube(
        Dataset(spark, folder, rules).flat("ga_session_id"), rules
    )


def player_version_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write and return each player's app version history as SCD Type 2 periods."""
    history = audience.version_history(Dataset(spark, folder).flat())
    return files.store(
        history, f"{output or make_scratch_path(spark, 'versions')}/version_history"
    )


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group installations by shared accounts, so that a reinstall isn't counted as a new user."""
    return audience.account_groups(Dataset(spark, folder).flat())


def question_dropoff(
    spark: SparkSession, folder: str, today: date = TODAY, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the players who started, completed and dropped off at each question."""
    dataset = Dataset(spark, folder, rules)
    return gameplay.dropoff(
        dataset.flat(*QUESTION_PARAMS), dataset.labels, today, rules
    )


def question_solve_times(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute attempt counts, solved counts and solve time statistics per question."""
    dataset = Dataset(spark, folder, rules)
    return gameplay.solve_times(dataset.flat(*QUESTION_PARAMS), dataset.labels, rules)


def mini_game_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate wins, losses, abandoned plays and play time by mini-game and maze level."""
    events = Dataset(spark, folder).labelled(
        "ga_session_id", "mini_game_name", "mini_game_ri", "time_spent"
    )
    return gameplay.mini_game_results(events)


def gold_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each reported gold balance with the previous balance and the gold earned and spent in between."""
    return economy.reconcile_gold(Dataset(spark, folder).labelled(*GOLD_PARAMS))


def economy_flows(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate weekly sources and sinks of each in-game currency, with shares and running totals."""
    dataset = Dataset(spark, folder, rules)
    events = add_spend_categories(
        dataset.flat(*GOLD_PARAMS, *SPEND_PARAMS, "where_its_earned"), rules
    )
    return economy.weekly_currency_flows(dataset.labels.apply(events))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily purchase and ad revenue, payers, first-time payers and revenue per active player."""
    return economy.revenue_by_day(Dataset(spark, folder).flat())


def ad_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ad request funnel from load to reward, per ad network and ad unit."""
    return stability.ad_request_funnel(
        Dataset(spark, folder).flat("ad_id", "ad_network", "ad_unit_id")
    )


def ad_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of three or more ad load failures in a session, and report whether loading recovered."""
    return stability.failure_streaks(
        Dataset(spark, folder).flat("ga_session_id", "ad_network", "ad_error_code")
    )


def release_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Report crash-free sessions and players by app version and device model."""
    return stability.crash_rates(Dataset(spark, folder).flat("ga_session_id", "fatal"))


def error_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect dates on which crashes or ad load failures exceeded twice their recent rate."""
    return stability.detect_error_spikes(Dataset(spark, folder).flat())


def approx_active_users(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write a player sketch per country and date, and use them to estimate daily, 7-day and 30-day active players."""
    daily_sketches = sketches.daily_player_sketches(Dataset(spark, folder).flat())
    stored_sketches = files.store(
        daily_sketches,
        f"{output or make_scratch_path(spark, 'sketches')}/daily_players",
    )
    return sketches.estimate_active_players(stored_sketches)


def approx_duration_quantiles(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the median and tail quantiles of session duration and time between events, per platform."""
    return sketches.duration_quantiles(
        Dataset(spark, folder, rules).flat(*SESSION_CONTEXT_PARAMS), rules
    )


def approx_heavy_players(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters (installations with over 1% of all events) without a full count per installation."""
    return sketches.find_heavy_hitters(Dataset(spark, folder).table("game_events"))


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the player overlap between each pair of characters."""
    return sketches.audience_overlap(Dataset(spark, folder).labelled("character_name"))


def export_validation(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    start_date: date = START_DATE,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine events that fail validation, and count the validation results per shard."""
    raw_events = Dataset(spark, folder, rules).table("game_events")
    return quality.validate(
        raw_events, output or make_scratch_path(spark, "validation"), start_date, rules
    )


def param_key_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each parameter key in the export, including its value types and flattened column name."""
    return quality.profile_param_keys(Dataset(spark, folder).table("game_events"))


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report mapped raw values, unmapped raw values and unused labels."""
    dataset = Dataset(spark, folder)
    return quality.label_usage(
        dataset.flat(*quality.LABELLED_PARAMS), dataset.table("value_labels")
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count events and duplicate deliveries by event date and arrival delay in days."""
    return quality.arrival_delay_stats(Dataset(spark, folder).table("game_events"))


def abnormal_players(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each player for bot-like event rates, impossible gold gains and test-farm behaviour."""
    return abnormal.score_players(
        Dataset(spark, folder, rules).flat(*GOLD_PARAMS), rules=rules
    )


def kpi_summary_normal_players(
    spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the KPI summary excluding bots, cheaters and test farms."""
    events = Dataset(spark, folder, rules).labelled(*KPI_PARAMS)
    return kpi_row(
        abnormal.exclude_abnormal_players(
            events, abnormal_players(spark, folder, rules)
        ),
        rules,
    )
