"""Extract player answers and predict the probability of a wrong answer."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from playtally.config import DEFAULT_RULES, Rules
from playtally.events.enrich import locate_selected_events
from playtally.events.labels import Labels
from playtally.functions.sql import aggregate, to_int_flag, literal, with_columns
from playtally.models.logistic import fit_logistic_regression
from playtally.operators.joins import null_safe_join
from playtally.operators.timeline import RunningSum, Timeline
from playtally.runtime import reliable_checkpoint
from playtally.schema import HAS_PLAYER, PLAYER_ID

ANSWER_KEY = (
    PLAYER_ID,
    "event_timestamp",
    "event_bundle_sequence_id",
    "batch_event_index",
)

# Smoothing prior for question and player statistics, as a pseudo-count of average answers.
_PRIOR_ANSWERS = 4
# Fixed-point scale: expected misses are summed as integers so the sums don't depend on row order.
_MILLION = 1_000_000


def answers(
    flat_events: DataFrame, labels: Labels, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return deduplicated question completions that have a player and a question address.

    ``missed`` is true if the first attempt was wrong.
    """
    completed = locate_selected_events(
        flat_events, ["Question Completed"], labels, rules, once=True
    )
    return completed.filter(
        f"{HAS_PLAYER} AND question_address IS NOT NULL"
    ).selectExpr(
        *ANSWER_KEY,
        "event_date",
        "question_address",
        "event_params__current_tier AS tier",
        "event_params__answered_wrong > 0 AS missed",
    )


def predict_wrong_answers(answers_df: DataFrame, test_from: date) -> DataFrame:
    """Predict the miss probability of answers on or after ``test_from``, training on earlier answers.

    Features are the tier, the question's history on previous days, and the player's residual
    (actual minus expected misses) over previous answers.
    """
    answers_df = reliable_checkpoint(answers_df)
    question_exprs = {"tries": "1", "misses": to_int_flag("missed")}
    baseline_df = _with_prior_totals(
        answers_df, "question_address", "event_date", question_exprs
    )
    expected_miss_rate = (
        f"((misses + {_PRIOR_ANSWERS} / 2D) / (tries + {_PRIOR_ANSWERS}))"
    )
    baseline_df = reliable_checkpoint(
        with_columns(baseline_df, {"expected": expected_miss_rate})
    )

    player_exprs = {
        "played": "1",
        "surplus": f"CAST(({to_int_flag('missed')} - expected) * {_MILLION} AS BIGINT)",
    }
    examples = reliable_checkpoint(
        _with_prior_totals(baseline_df, PLAYER_ID, "event_timestamp", player_exprs)
    )
    features = [
        "ln(expected / (1 - expected))",
        f"surplus / {_MILLION} / (played + {_PRIOR_ANSWERS})",
        f"{_PRIOR_ANSWERS} / (tries + {_PRIOR_ANSWERS})",
        f"{_PRIOR_ANSWERS} / (played + {_PRIOR_ANSWERS})",
        "tier",
    ]
    is_training = f"event_date < {literal(test_from)}"
    probability = fit_logistic_regression(
        examples.filter(is_training), "missed", features
    )
    return examples.filter(f"NOT {is_training}").selectExpr(
        *ANSWER_KEY, "question_address", "missed", f"{probability} AS miss_probability"
    )


def _with_prior_totals(
    df: DataFrame, key: str, time_col: str, sum_exprs: Mapping[str, str]
) -> DataFrame:
    """Add a running sum of each expression per key, over rows with a strictly earlier ``time_col``."""
    subtotals = aggregate(
        df,
        [key, time_col],
        {f"_{name}": f"sum({expr})" for name, expr in sum_exprs.items()},
    )
    totals = Timeline.of(df, [key], [time_col]).scan(
        subtotals, {name: RunningSum(f"_{name}") for name in sum_exprs}
    )
    prior_totals = totals.selectExpr(
        key, time_col, *(f"{name} - _{name} AS {name}" for name in sum_exprs)
    )
    return null_safe_join(df, prior_totals, [key, time_col])
