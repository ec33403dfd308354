"""Extract typed values from the export's key/value arrays."""

from __future__ import annotations

from playtally.functions.sql import literal

_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The value struct's typed fields (slots) in order of precedence, each with the non-null default it may hold when unset.
_SLOT_DEFAULTS = {"string_value": "''", "int_value": "0L", "float_value": "0D"}


def reversed_keys(entries: str) -> str:
    return f"reverse({entries}.key)"


def last_entry(entries: str, key: str) -> str:
    """Return the value struct of the last entry matching ``key``, or null if there is none.

    A positional lookup supports codegen, unlike ``filter`` with a lambda,
    and tolerates the null and duplicate keys that ``map_from_entries`` rejects.
    """
    position_from_end = (
        f"CAST(array_position({reversed_keys(entries)}, {literal(key)}) AS INT)"
    )
    return f"get({entries}, array_size({entries}) - {position_from_end}).value"


def param_value(record: str, sql_type: str = "string", keep_zeros: bool = False) -> str:
    """Cast a value struct's first populated slot to string, bigint or double. Missing or invalid values become null."""
    convert = {"string": _as_string, "bigint": _as_integer, "double": _as_double}[
        sql_type
    ]
    cases = " ".join(
        f"WHEN {record}.{slot} {'IS NOT NULL' if keep_zeros else f'<> {default}'} THEN {convert(record, slot)}"
        for slot, default in _SLOT_DEFAULTS.items()
    )
    return f"CASE {cases} ELSE {convert(record, 'double_value')} END"


def _as_string(record: str, slot: str) -> str:
    return f"CAST({record}.{slot} AS STRING)"


def _as_integer(record: str, slot: str) -> str:
    value = f"{record}.{slot}"
    if slot == "int_value":
        return value
    if slot == "string_value":
        value = f"try_cast({value} AS DECIMAL(38, 18))"
    return f"IF({value} % 1 = 0, try_cast({value} AS BIGINT), NULL)"


def _as_double(record: str, slot: str) -> str:
    value = f"{record}.{slot}"
    number = f"try_cast({value} AS DOUBLE)"
    if slot == "int_value":
        return number
    is_number = f"abs({number}) < CAST('Infinity' AS DOUBLE)"
    if slot == "string_value":
        is_number = f"{value} RLIKE {literal(_DECIMAL_PATTERN)} AND {is_number}"
    return f"IF({is_number}, {number}, NULL)"
