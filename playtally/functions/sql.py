"""Helpers for quoting SQL literals and identifiers, and applying named expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Output column name -> SQL expression.
Expressions = dict[str, str]

# "$" is escaped because Spark would otherwise apply variable substitution to ${...}.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def literal(value: str | int | date) -> str:
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, date):
        return f"DATE'{value:%Y-%m-%d}'"
    return str(value)


def identifier(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_in(value: str, options: Iterable[str | int]) -> str:
    in_list = ", ".join(literal(option) for option in options)
    return f"{value} IN ({in_list})" if in_list else "FALSE"


def count_equal(value: str, expected: str, condition: str = "TRUE") -> str:
    """Return an aggregate expression counting rows where ``value`` equals ``expected`` and ``condition`` is true."""
    return f"count_if({value} = {literal(expected)} AND {condition})"


def to_int_flag(condition: str) -> str:
    """Return an expression that is 1 if ``condition`` is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def to_aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in one projection. All expressions are evaluated against the input columns."""
    return (
        df.withColumns({name: expr(sql) for name, sql in expressions.items()})
        if expressions
        else df
    )


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on expensive columns such as parameters.

    Spark pushes a regular filter towards the scan by inlining the column expressions, which
    evaluates them multiple times. A generator is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(TRUE), NULL)) AS _kept"
    ).drop("_kept")


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregations: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and apply ``aggregations``. Each key is a column name or ``<expression> AS <name>``."""
    return df.groupBy(*[expr(key) for key in keys]).agg(
        *to_aliased_columns(aggregations)
    )
