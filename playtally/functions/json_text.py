"""Strict JSON parsing. By default, Spark accepts single quotes and ignores trailing content after the first value."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, StructType

from playtally.functions.sql import literal

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def is_valid_json(text: str, schema: ArrayType | StructType) -> str:
    """Return a predicate checking that already trimmed text is exactly one JSON array or object, as ``schema`` requires.

    The text is parsed as the first element of a two-element array, which fails on trailing content.
    The second element is a sentinel, set to the text's hash so that the input cannot spoof it.
    """
    opening_bracket = "[" if isinstance(schema, ArrayType) else "{"
    sentinel = f"CAST(xxhash64({text}) AS STRING)"
    elements = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return f"coalesce(startswith({text}, '{opening_bracket}') AND get({elements}, 1) = {sentinel}, FALSE)"


def parse_json(text: str, schema: ArrayType | StructType) -> str:
    """Parse JSON text using ``schema``. Unknown fields are ignored; missing fields and type mismatches become null."""
    return f"from_json({text}, {literal(schema.json())}, {_STRICT_JSON_OPTIONS})"
