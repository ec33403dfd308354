"""String expression helpers that return null instead of an empty string when nothing matches."""

from __future__ import annotations

import re
from collections.abc import Iterable

from playtally.functions.sql import literal

_IDEOGRAPHIC_SPACE = 0x3000
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(_IDEOGRAPHIC_SPACE + 1))))

# One or more Unicode letters or digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return f"btrim({text}, {literal(_WHITESPACE)})"


def first_match(text: str, pattern: str, group: int = 0) -> str:
    return f"get(regexp_extract_all({text}, {literal(pattern)}, {group}), 0)"


def any_word_pattern(words: Iterable[str]) -> str:
    """Build a regex that matches any of ``words`` literally. It never matches if ``words`` is empty."""
    return "|".join(map(re.escape, words)) or "(?!)"
