"""First and last values in event order, computed with aggregates instead of windows.

They buffer one candidate per group and partially aggregate before the shuffle, so they are robust to skew.
"""

from __future__ import annotations

from playtally.schema import EVENT_ORDER


def stamped(value: str, condition: str | None = None) -> str:
    """Return a struct of the event sort keys followed by ``value``, or null if the condition is not met.

    The default condition is that the value is not null. ``min`` and ``max`` of these structs
    are partial aggregates that can be persisted and merged later.
    """
    return f"IF({condition or f'({value}) IS NOT NULL'}, struct({', '.join(EVENT_ORDER)}, {value} AS value), NULL)"


def first_value(value: str, condition: str | None = None) -> str:
    return f"min({stamped(value, condition)}).value"


def last_value(value: str, condition: str | None = None) -> str:
    return f"max({stamped(value, condition)}).value"
