"""Lenient number parsing, clipping and exact rounding of grades and means.

Means and percentages are computed from integer sums (grades are kept in
tenths), so the rounding of a tie never depends on floating-point error or on
how rows were split across partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from padron.functions.text import trim_text

# A finite decimal number: optional sign, digits with an optional fraction or a
# fraction alone, optional exponent.
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """The trimmed token as a double when it is a finite decimal number, else NULL."""
    t = trim_text(_col(c).cast("string"))
    v = t.try_cast("double")
    ok = t.rlike(DECIMAL_PATTERN) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf")))
    return F.when(ok, v)


def round_half_even(c: Column | str, digits: int) -> Column:
    """Scale by 10**digits in IEEE doubles, round halves to even, scale back."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip_range(c: Column | str, low: float, high: float) -> Column:
    """Clamp into [low, high]; NULL stays NULL."""
    c = _col(c)
    return F.when(c < F.lit(low), F.lit(low)).when(c > F.lit(high), F.lit(high)).otherwise(c)


def tenths(c: Column | str) -> Column:
    """A one-decimal grade as an exact integer number of tenths."""
    return F.rint(_col(c) * F.lit(10.0)).cast("long")


def exact_round_half_even(num: Column, den: Column) -> Column:
    """Integer num / den (den > 0) rounded to nearest, halves to even; exact."""
    r = F.pmod(num, den)
    q = ((num - r) / den).cast("long")
    twice = r * F.lit(2)
    up = (twice > den) | ((twice == den) & (F.pmod(q, F.lit(2)) == F.lit(1)))
    return F.when(den > F.lit(0), q + F.when(up, F.lit(1)).otherwise(F.lit(0)))


def exact_round_half_up(num: Column, den: Column) -> Column:
    """Integer num / den (den > 0) rounded to nearest, halves up; exact."""
    n2 = num * F.lit(2) + den
    d2 = den * F.lit(2)
    return F.when(den > F.lit(0), ((n2 - F.pmod(n2, d2)) / d2).cast("long"))


def mean_hundredths_half_even(sum_tenths: Column, n: Column) -> Column:
    """Mean of grades given as a sum of tenths, to two decimals, halves to even."""
    return exact_round_half_even(sum_tenths * F.lit(10), n) / F.lit(100.0)


def mean_hundredths_half_up(sum_tenths: Column, n: Column) -> Column:
    """Mean of grades given as a sum of tenths, to two decimals, halves up."""
    return exact_round_half_up(sum_tenths * F.lit(10), n) / F.lit(100.0)


def percent_one_decimal_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole to one decimal, halves up, computed exactly."""
    return exact_round_half_up(part * F.lit(1000), whole) / F.lit(10.0)
