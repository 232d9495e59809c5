"""Exact decimal arithmetic for reports: every figure is rounded once, half away from zero."""

from __future__ import annotations

from decimal import Decimal

_MAX_RATIO_PLACES = 4


def round_amount(amount: str, scale: int) -> str:
    return f"CAST({amount} AS decimal(28,{scale}))"


def in_thousands(amount: str, scale: int) -> str:
    return round_amount(f"{amount} * 0.001", scale)


def in_millions(amount: str, scale: int = 2) -> str:
    return round_amount(f"{amount} * 0.000001", scale)


def ratio(numerator: str, denominator: str, scale: int) -> str:
    """Divide two sums or counts. The result is null if either is null or the denominator is 0.

    Spark rounds a high-precision decimal quotient to as few as six decimal places, and double
    rounding can change the last digit. Subtracting the remainder first makes the division exact to
    ``scale + 1`` places, which is all the final rounding needs.
    """
    if scale > _MAX_RATIO_PLACES:
        raise ValueError(
            f"a ratio of sums is exact to at most {_MAX_RATIO_PLACES} places"
        )
    modulus = f"({denominator}) * {Decimal(1).scaleb(-scale - 1):f}"
    truncated_numerator = f"({numerator}) - try_mod({numerator}, {modulus})"
    return round_amount(f"try_divide({truncated_numerator}, {denominator})", scale)


def percentage(part: str, total: str) -> str:
    return ratio(f"({part}) * 100", total, 2)


def add_and_round_to_cents(large_amount: str, small_amount: str) -> str:
    """Add a large amount with scale 2 to a small amount with a higher scale, and round to cents.

    Only a clamped portion of the large amount is rounded, enough to preserve the sign of the total.
    """
    clamped = f"CAST(greatest(least({large_amount}, 1e12BD), -1e12BD) AS decimal(15,2))"
    return f"CAST({large_amount} - {clamped} + round({clamped} + {small_amount}, 2) AS decimal(38,2))"
