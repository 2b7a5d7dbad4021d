"""Money arithmetic that stays exact on two-decimal amounts.

Double sums drift (0.1 + 0.2 != 0.3), so totals are taken over whole cents as
64-bit integers and turned back into a double once, at the end. The cents of
an amount already rounded to two places are exact after rounding its
product with 100, because the representation error is far below half a cent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGE_CENTS = 1 << 31


def round_half_up(amount: Column | str, scale: int = 2) -> Column:
    """Round half away from zero on the decimal form of the double (2.675 -> 2.68)."""
    return F.round(_col(amount), scale)


def cents(amount: Column | str) -> Column:
    """Whole cents of an amount that has two decimals at most, as a double."""
    return F.round(_col(amount) * F.lit(100))


def sum_cents(amount: Column | str) -> Column:
    """Aggregate: sum of an amount's cents, as a double.

    Cents are added as 64-bit integers, which is exact in any order. Amounts from about 21 million
    on are added as doubles instead, so that no amount, however large, overflows the sum; below
    2**53 cents in total that is exact too.
    """
    value = cents(amount)
    usual = F.abs(value) < LARGE_CENTS
    small, large = F.sum(F.when(usual, value.cast("long"))).cast("double"), F.sum(F.when(~usual, value))
    return F.coalesce(small + large, small, large)


def exact_sum(amount: Column | str) -> Column:
    """Aggregate: exact sum of two-decimal amounts, as a double."""
    return sum_cents(amount) / F.lit(100.0)


def from_cents(total_cents: Column | str) -> Column:
    return _col(total_cents) / F.lit(100.0)


def mean_half_up(total_cents: Column | str, count: Column | str) -> Column:
    """Mean of amounts rounded half up to cents, from their cent total and count.

    floor((2s + n) / 2n) is s/n rounded half up, in integer arithmetic; the sign
    is handled separately so that negative means round away from zero too.
    """
    s = F.abs(_col(total_cents).cast("double"))
    n = _col(count).cast("double")
    numerator = s * 2 + n
    whole = F.try_divide(numerator - F.pmod(numerator, F.nullif(n * 2, F.lit(0.0))), n * 2)
    return F.when(n > 0, F.signum(_col(total_cents)) * whole / F.lit(100.0))


def is_finite(value: Column | str) -> Column:
    v = _col(value)
    return ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
