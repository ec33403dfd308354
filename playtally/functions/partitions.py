"""Partition keys for merge target tables, chosen so that each batch touches few partitions."""

from playtally.functions.times import DAY, period_index

_SECONDS_PER_DAY = 86_400
_SESSION_PARTITIONS = 1024

EVENT_DAY_PARTITION = period_index("event_timestamp", DAY)
# Equivalent partition key for tables that only store the event time as a timestamp.
EVENT_DATETIME_PARTITION = period_index("unix_micros(event_datetime)", DAY)


def session_day_partition(session_id: str) -> str:
    """Return a partition key that colocates each day's sessions.

    Clients use the session's start time in epoch seconds as its ID. The modulo bounds the
    partition count for IDs in any other format.
    """
    return f"pmod({session_id} DIV {_SECONDS_PER_DAY}, {_SESSION_PARTITIONS})"
