"""Additive metrics that let the daily table, KPIs and label check be updated incrementally by adding deltas.

A tally row has a nullable ``event_date``, a ``measure``, a nullable ``item`` and an ``amount``. Distinct counts are
additive when computed over stored state that keeps each entity in a single row or partition: players are counted
from their rows with active-day bitmaps, and session ids from complete partitions of session parts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from playtally.config import Rules
from playtally.functions import day_sets
from playtally.functions.sql import aggregate, literal
from playtally.operators.changes import WEIGHT
from playtally.operators.joins import union_by_name
from playtally.summaries import days, kpis, required_labels
from playtally.summaries.player_state import player_segment_conditions
from playtally.summaries.retention import HORIZONS

KEY = ("event_date", "measure", "item")

_NO_DATE = "CAST(NULL AS date)"
_NO_ITEM = "CAST(NULL AS string)"


def compute_event_metrics(weighted_events: DataFrame, rules: Rules) -> DataFrame:
    """Compute event tallies per day (with its weekday), per ad column and per required label."""
    distinct_measures = {*player_segment_conditions(rules), "unique_sessions"}
    count_exprs = {
        name: expr
        for name, expr in days.daily_count_exprs(rules).items()
        if name not in distinct_measures
    } | kpis.EVENT_COUNTS
    label_exprs = required_labels.label_count_exprs(rules)
    labels_by_alias = {f"_{index}": pair for index, pair in enumerate(label_exprs)}
    keys = [
        WEIGHT,
        "event_date",
        "ts_weekday",
        *(f"event_params__{key}" for key in days.AD_PREFIXES),
    ]
    wide = aggregate(
        weighted_events,
        keys,
        {
            "events": "count(*)",
            **count_exprs,
            **dict(zip(labels_by_alias, label_exprs.values())),
        },
    )
    return _unpivot_measures(
        wide,
        [
            ("event_date", "events", "ts_weekday", "events"),
            *(
                ("event_date", "ad_column", name, "events")
                for name in days.AD_COLUMN_NAMES
            ),
            *(("event_date", name, _NO_ITEM, name) for name in count_exprs),
            *(
                (_NO_DATE, f"label {field}", literal(label), alias)
                for alias, (field, label) in labels_by_alias.items()
            ),
        ],
    )


def compute_session_metrics(weighted_parts: DataFrame, rules: Rules) -> DataFrame:
    """Compute session tallies. Each side of a change (old and new rows) must include all parts of its session ids."""
    visits = weighted_parts.selectExpr("*", "explode(visits.event_date) AS event_date")
    daily_exprs = {
        "unique_sessions": days.count_distinct_sessions(rules),
        "started": "count_if(event_date = start_date)",
    }
    overall_exprs = kpis.session_total_exprs(rules)
    return _unpivot_daily_measures(
        aggregate(visits, [WEIGHT, "event_date"], daily_exprs), daily_exprs
    ).unionByName(
        _unpivot_overall_measures(
            aggregate(weighted_parts, [WEIGHT], overall_exprs), overall_exprs
        )
    )


def compute_player_metrics(weighted_players: DataFrame, rules: Rules) -> DataFrame:
    """Compute player tallies: overall totals, daily counts per segment and counts per last action."""
    active_days = "days.unique_users"
    first_day = day_sets.first_day("days.unique_users")
    overall_exprs = {
        "total_users": "count(*)",
        **{
            f"retained_{offset}": f"count_if({day_sets.contains_day(active_days, f'{first_day} + {offset}')})"
            for offset in HORIZONS
        },
        "tutored": f"count_if({kpis.has_completed_tutorial('tutorial_completed', rules)})",
    }
    bitmap_entries = ", ".join(
        f"{literal(name)}, days.{name}" for name in player_segment_conditions(rules)
    )
    daily_tallies = weighted_players.selectExpr(
        f"explode(map({bitmap_entries})) AS (measure, days)", WEIGHT
    ).selectExpr(
        f"explode({day_sets.dates('days')}) AS event_date",
        "measure",
        f"{_NO_ITEM} AS item",
        f"{WEIGHT} AS amount",
    )
    last_action_tallies = _unpivot_measures(
        weighted_players, [("last_event_date", "last_action", "last_event_name", "1L")]
    )
    return union_by_name(
        [
            _unpivot_overall_measures(
                aggregate(weighted_players, [WEIGHT], overall_exprs), overall_exprs
            ),
            daily_tallies,
            last_action_tallies,
        ]
    )


def build_daily_table(tallies: DataFrame) -> DataFrame:
    count_exprs = {name: _sum_measure_expr(name) for name in days.daily_count_exprs()}
    columns = {"weekday": "max(IF(measure = 'events', item, NULL))", **count_exprs}
    return aggregate(tallies.filter("event_date IS NOT NULL"), ["event_date"], columns)


def build_daily_table_with_ads(tallies: DataFrame) -> DataFrame:
    ad_counts = tallies.filter("measure = 'ad_column'").withColumnsRenamed(
        {"item": "column_name", "amount": "event_count"}
    )
    return days.pivot_ad_counts(ad_counts, build_daily_table(tallies))


def kpi_row(tallies: DataFrame) -> DataFrame:
    additive_measures = [
        *kpis.EVENT_COUNTS,
        *kpis.session_total_exprs(),
        "total_users",
        "tutored",
    ]
    total_exprs = {
        "first_date": "min(event_date)",
        "last_date": "max(event_date)",
        "dates": "count_if(measure = 'events')",
        "session_dates": "count_if(measure = 'started')",
        **{
            name: _sum_measure_expr(name)
            for name in [
                *additive_measures,
                *(f"retained_{offset}" for offset in HORIZONS),
            ]
        },
    }
    return kpis.compute_kpis_from_totals(aggregate(tallies, [], total_exprs))


def get_label_counts(tallies: DataFrame, rules: Rules) -> DataFrame:
    """Return the ``event_count`` for each required label."""
    pairs = required_labels.required_labels(rules)
    count_exprs = {
        (field, label): _sum_measure_expr(f"label {field}", f"item = {literal(label)}")
        for field, label in pairs
    }
    return required_labels.unpivot_label_counts(tallies, count_exprs)


def count_errors_per_day(tallies: DataFrame) -> DataFrame:
    errors = tallies.filter("measure IN ('exceptions', 'ad_failures')")
    return aggregate(errors, ["event_date"], {"errors": "sum(amount)"})


def last_actions(tallies: DataFrame) -> DataFrame:
    """Return the number of ``players`` by last action date and name."""
    column_mapping = {
        "event_date": "last_event_date",
        "item": "last_event_name",
        "amount": "players",
    }
    return tallies.filter("measure = 'last_action'").withColumnsRenamed(column_mapping)


def _sum_measure_expr(measure: str, condition: str = "TRUE") -> str:
    return f"coalesce(sum(IF(measure = {literal(measure)} AND {condition}, amount, NULL)), 0L)"


def _unpivot_daily_measures(wide: DataFrame, measures: Iterable[str]) -> DataFrame:
    return _unpivot_measures(
        wide, [("event_date", name, _NO_ITEM, name) for name in measures]
    )


def _unpivot_overall_measures(wide: DataFrame, measures: Iterable[str]) -> DataFrame:
    return _unpivot_measures(
        wide, [(_NO_DATE, name, _NO_ITEM, name) for name in measures]
    )


def _unpivot_measures(
    wide: DataFrame, measure_specs: Iterable[tuple[str, str, str, str]]
) -> DataFrame:
    """Unpivot weighted rows into tallies. Each spec is a (date SQL, measure name, item SQL, amount SQL) tuple."""
    struct_exprs = ", ".join(
        f"struct({date} AS event_date, {literal(measure)} AS measure, {item} AS item, {WEIGHT} * {amount} AS amount)"
        for date, measure, item, amount in measure_specs
    )
    return wide.selectExpr(f"inline(array({struct_exprs}))")
