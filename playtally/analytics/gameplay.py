"""Gameplay analytics: question drop-off, solve times and mini-game outcomes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.enrich import locate_selected_events
from playtally.events.labels import Labels
from playtally.events.mini_games import maze_features
from playtally.functions.ordering import stamped
from playtally.functions.sql import aggregate, filter_without_pushdown, literal, is_in
from playtally.functions.times import micros_to_seconds
from playtally.operators.joins import union_by_name
from playtally.operators.percentiles import compute_distribution, percentile_sql
from playtally.operators.repeats import deduplicate_events
from playtally.operators.timeline import Lead, Timeline
from playtally.runtime import reliable_checkpoint
from playtally.schema import HAS_PLAYER, IN_SESSION, PLAYER_ID, SESSION_KEY
from playtally.summaries.questions import QUESTION_COLUMNS

STARTED = "Question Started"
COMPLETED = "Question Completed"
_GAME_STARTED = "Mini-game Started"
_GAME_WON = "Mini-game Completed"
_GAME_LOST = "Mini-game Failed"


def dropoff(
    flat_events: DataFrame, labels: Labels, today: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count players who started and completed each question, and inactive players whose last start was that question."""
    events = locate_selected_events(flat_events, [STARTED, COMPLETED], labels, rules)
    events = filter_without_pushdown(
        events, f"{HAS_PLAYER} AND question_address IS NOT NULL"
    )
    question_fields = ", ".join(
        f"{column} AS {name}" for name, column in QUESTION_COLUMNS.items()
    )
    player_question_aggs = {
        "last_start": f"max({stamped('TRUE', f'event_name = {literal(STARTED)}')})",
        "solved": f"bool_or(event_name = '{COMPLETED}')",
    }
    player_questions = aggregate(
        events,
        [PLAYER_ID, f"struct(question_address, {question_fields}) AS question"],
        player_question_aggs,
    )
    player_questions = reliable_checkpoint(
        player_questions.filter("last_start IS NOT NULL")
    )

    player_recency = aggregate(
        flat_events,
        [PLAYER_ID],
        {"days_away": f"datediff({literal(today)}, max(event_date))"},
    )
    last_questions = aggregate(
        player_questions,
        [PLAYER_ID],
        {"question": "max_by(question, last_start)", "quit": "TRUE"},
    )
    dropoffs = last_questions.join(
        player_recency.filter(f"days_away > {rules.inactive_days}"),
        PLAYER_ID,
        "left_semi",
    )
    question_aggs = {
        "players_started": "count(last_start)",
        "players_completed": "count_if(solved)",
        "players_quit": "count(quit)",
        "quit_rate": "count(quit) / count(last_start)",
    }
    return aggregate(
        union_by_name([player_questions, dropoffs]), ["question"], question_aggs
    ).select("question.*", *question_aggs)


def solve_times(
    flat_events: DataFrame, labels: Labels, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute attempt counts, solved counts and exact solve time statistics per question.

    An attempt is solved if the next question event in the session completes the same question.
    """
    session_timeline = Timeline.of(flat_events, SESSION_KEY)
    events = locate_selected_events(
        flat_events,
        [STARTED, COMPLETED],
        labels,
        rules,
        once=True,
        sessions=session_timeline,
    ).filter(IN_SESSION)
    lead_columns = {
        "answered": Lead(f"IF(event_name = '{COMPLETED}', question_address, NULL)"),
        "next_time": Lead("event_timestamp"),
    }
    attempts = session_timeline.scan(events, lead_columns).filter(
        f"event_name = '{STARTED}' AND question_address IS NOT NULL"
    )
    solve_seconds = f"IF(answered = question_address, {micros_to_seconds('next_time - event_timestamp')}, NULL)"
    question_aggs = {
        "attempt_count": "sum(frequency)",
        "solved_count": "max(known)",
        "mean_seconds": "try_divide(sum(value * frequency), max(known))",
        "median_seconds": percentile_sql(0.5),
        "p90_seconds": percentile_sql(0.9),
    }
    return aggregate(
        compute_distribution(attempts, ["question_address"], solve_seconds),
        ["question_address"],
        question_aggs,
    )


def mini_game_results(labelled_events: DataFrame) -> DataFrame:
    """Aggregate wins, losses, abandoned plays and play time by mini-game and maze level."""
    game_column = "event_params__mini_game_name"
    is_game_event = is_in("event_name", [_GAME_STARTED, _GAME_WON, _GAME_LOST])
    game_events = deduplicate_events(labelled_events.filter(is_game_event)).filter(
        f"{IN_SESSION} AND {game_column} IS NOT NULL"
    )
    lead_columns = {
        "ending": Lead("event_name"),
        "seconds": Lead("event_params__time_spent"),
    }
    plays = (
        Timeline.of(labelled_events, [*SESSION_KEY, game_column])
        .scan(game_events, lead_columns)
        .filter(f"event_name = '{_GAME_STARTED}'")
    )
    is_win = f"ending = '{_GAME_WON}'"
    is_loss = f"ending = '{_GAME_LOST}'"
    game_aggs = {
        "play_count": "count(*)",
        "player_count": f"count(DISTINCT {PLAYER_ID})",
        "completed_count": f"count_if({is_win})",
        "failed_count": f"count_if({is_loss})",
        "abandoned_count": f"count(*) - count_if({is_win}) - count_if({is_loss})",
        "win_rate": f"count_if({is_win}) / count(*)",
        "mean_seconds": f"avg(IF({is_win} OR {is_loss}, seconds, NULL))",
    }
    return aggregate(
        plays,
        [
            f"{game_column} AS mini_game_name",
            f"{maze_features()['maze_level']} AS maze_level",
        ],
        game_aggs,
    )
