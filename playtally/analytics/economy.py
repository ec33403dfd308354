"""Economy analytics: revenue, in-game currency sources and sinks, and balance reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from playtally.functions.sql import aggregate, to_int_flag, is_in, with_columns
from playtally.operators.repeats import deduplicate_events
from playtally.operators.timeline import RunningSum, Timeline
from playtally.schema import HAS_PLAYER, PLAYER_ID

GOLD_TOLERANCE = 0.5


def reconcile_gold(
    events: DataFrame, gold_names: Sequence[str] = ("Gold",)
) -> DataFrame:
    """Reconcile each reported gold balance with the previous balance and the gold earned and spent in between.

    An unexplained difference indicates missing events or cheating.
    """
    is_report = (
        "(raw_event_name = 'start_currencies' AND event_params__gold IS NOT NULL)"
    )
    is_earn = "raw_event_name = 'earn_virtual_currency'"
    is_spend = "raw_event_name = 'spend_virtual_currency'"
    is_currency_event = (
        f"raw_event_name = 'start_currencies' OR {is_earn} OR {is_spend}"
    )
    ledger = deduplicate_events(
        events.filter(f"{HAS_PLAYER} AND ({is_currency_event})")
    )
    ledger = ledger.filter(
        f"{is_report} OR {is_in('event_params__currency_name', gold_names)}"
    )
    ledger = Timeline.of(events, [PLAYER_ID]).scan(
        ledger, {"reports_so_far": RunningSum(to_int_flag(is_report))}
    )

    # Assign every entry to the next balance report's period. A report is also its own period's closing balance.
    report_numbers = f"explode(IF({is_report}, array(reports_so_far, reports_so_far + 1), array(reports_so_far + 1)))"
    is_closing = "report_no = reports_so_far"
    is_opening = f"{is_report} AND report_no > reports_so_far"
    period_aggs = {
        "report_time": f"timestamp_micros(max(IF({is_closing}, event_timestamp, NULL)))",
        "reported_gold": f"max(IF({is_closing}, event_params__gold, NULL))",
        "previous_gold": f"max(IF({is_opening}, event_params__gold, NULL))",
        "gold_gained": f"coalesce(sum(IF({is_earn}, event_params__earned_amount, NULL)), 0D)",
        "gold_spent": f"coalesce(sum(IF({is_spend}, event_params__spent_amount, NULL)), 0D)",
    }
    return (
        aggregate(
            ledger.selectExpr("*", f"{report_numbers} AS report_no"),
            [PLAYER_ID, "report_no"],
            period_aggs,
        )
        .filter("report_no > 1 AND reported_gold IS NOT NULL")
        .selectExpr(
            "*",
            "reported_gold - previous_gold - gold_gained + gold_spent AS unexplained_gold",
        )
        .selectExpr("*", f"abs(unexplained_gold) < {GOLD_TOLERANCE}D AS is_consistent")
    )


def revenue_by_day(events: DataFrame) -> DataFrame:
    """Compute daily purchase and ad revenue, payers and revenue per active player. Revenue events are deduplicated."""
    is_purchase = "raw_event_name = 'in_app_purchase'"
    is_ad = "raw_event_name = 'ad_impression'"
    player_day_aggs = {
        "purchase_count": f"count_if({is_purchase})",
        "ad_impressions": f"count_if({is_ad})",
        "purchase_revenue_usd": f"coalesce(sum(IF({is_purchase}, event_value_in_usd, NULL)), 0D)",
        "ad_revenue_usd": f"coalesce(sum(IF({is_ad}, event_value_in_usd, NULL)), 0D)",
    }
    player_days = aggregate(
        deduplicate_events(events, only=f"{is_purchase} OR {is_ad}"),
        [PLAYER_ID, "event_date"],
        player_day_aggs,
    )
    first_purchase_date = (
        f"min(IF(purchase_count > 0, event_date, NULL)) OVER (PARTITION BY {PLAYER_ID})"
    )
    daily_aggs = {
        "active_players": f"count({PLAYER_ID})",
        **{name: f"sum({name})" for name in player_day_aggs},
        "payers": f"count_if({HAS_PLAYER} AND purchase_count > 0)",
        "first_time_payers": f"count_if({HAS_PLAYER} AND first_paid = event_date)",
    }
    revenue = "purchase_revenue_usd + ad_revenue_usd"
    derived_exprs = {
        "revenue_per_active_player": f"try_divide({revenue}, active_players)",
        "revenue_to_date_usd": f"sum({revenue}) OVER (ORDER BY event_date)",
    }
    daily_totals = aggregate(
        with_columns(player_days, {"first_paid": first_purchase_date}),
        ["event_date"],
        daily_aggs,
    )
    return with_columns(daily_totals, derived_exprs)


def weekly_currency_flows(enriched_events: DataFrame) -> DataFrame:
    """Aggregate weekly sources and sinks of each currency, with shares and running totals."""
    is_earn = "event_name = 'Earned Virtual Currency'"
    group_keys = [
        "date_sub(event_date, weekday(event_date)) AS week_start",
        "event_params__currency_name AS currency",
        f"IF({is_earn}, 'earned', 'spent') AS direction",
        f"IF({is_earn}, event_params__where_its_earned, event_params__spent_to) AS channel",
    ]
    weekly_aggs = {
        "event_count": "count(*)",
        "player_count": f"count(DISTINCT {PLAYER_ID})",
        "total_amount": f"coalesce(sum(IF({is_earn}, event_params__earned_amount, event_params__spent_amount)), 0D)",
    }
    window_exprs = {
        "week_share": "try_divide(total_amount, sum(total_amount) OVER (PARTITION BY week_start, currency, direction))",
        "amount_to_date": "sum(total_amount) OVER (PARTITION BY currency, direction, channel ORDER BY week_start)",
    }
    transactions = enriched_events.filter(
        f"{is_earn} OR event_name = 'Spent Virtual Currency'"
    )
    return with_columns(aggregate(transactions, group_keys, weekly_aggs), window_exprs)
