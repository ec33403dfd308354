"""Rounding and division semantics used in reports."""


def to_fixed_point(value: str, scale: int) -> str:
    """Convert the value to a fixed-point integer with ``scale`` decimal places, rounding half to even.

    Sums of these integers are exact, so they don't depend on how rows are partitioned.
    """
    return f"CAST(rint(({value}) * {10**scale}D) AS BIGINT)"


def round_half_even(value: str, scale: int) -> str:
    """Scale, round half to even, and scale back. Spark's ``round`` and ``bround`` differ from this near ties."""
    return f"(rint(({value}) * {10**scale}D) / {10**scale}D)"


def safe_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return the rounded ratio, or 0 if the denominator is zero or either operand is null."""
    return f"coalesce({round_half_even(f'try_divide({numerator}, {denominator})', scale)}, 0D)"
