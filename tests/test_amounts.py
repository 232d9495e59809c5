"""Tests that report amounts are rounded only once, even near a rounding midpoint."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from tests.builders import collect_rows, table
from tradehouse.functions.amounts import in_millions, percentage, ratio

TOTAL_TYPE = pa.decimal128(28, 2)


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if value >= 0 else -magnitude


def totals(spark, **cents):
    def to_decimal_array(values):
        return pa.array(
            [None if c is None else Decimal(c).scaleb(-2) for c in values], TOTAL_TYPE
        )

    return table(
        spark, **{name: to_decimal_array(values) for name, values in cents.items()}
    )


def test_in_millions_avoids_double_rounding(spark):
    df = totals(spark, amount=[100_499_999, 100_500_000, -100_500_000, None])
    expected = [(Decimal("1.00"),), (Decimal("1.01"),), (Decimal("-1.01"),), (None,)]
    assert collect_rows(df, in_millions("amount")) == expected


@pytest.mark.parametrize(
    ("sql", "factor", "places"),
    [
        (ratio("a", "b", 2), 1, 2),
        (ratio("a", "b", 4), 1, 4),
        (percentage("a", "b"), 100, 2),
    ],
    ids=["two places", "four places", "percentage"],
)
def test_quotients_round_correctly_near_midpoints(spark, sql, factor, places):
    rng = random.Random(places)
    divisors = [
        sign * rng.randint(1, 10 ** rng.randint(1, 20)) for sign in [-1, 1] * 450
    ]
    midpoints = (
        Fraction(2 * rng.randint(-999, 999) + 1, 2 * factor * 10**places)
        for _ in divisors
    )
    dividends = [
        round(midpoint * b) + rng.randint(-1, 1)
        for midpoint, b in zip(midpoints, divisors)
    ]
    for a, b, result in collect_rows(
        totals(spark, a=dividends, b=divisors), "a", "b", sql
    ):
        assert result == round_half_away_from_zero(
            factor * Fraction(a) / Fraction(b), places
        )


def test_ratio_is_null_for_zero_divisor_or_null_operand(spark):
    df = totals(spark, a=[1, None, 1], b=[0, 1, None])
    assert collect_rows(df, ratio("a", "b", 2)) == [(None,)] * 3
