"""Exact arithmetic and rounding.

Reports round sums and averages of money and weight to a few places, halves
away from zero.  Doing that on doubles makes results depend on the order in
which partitions are summed, and a sum that should end in ...5 can land on
either side of the tie.  Measures are therefore cast to decimals before any
arithmetic, summed exactly, rounded once (``round`` is HALF_UP on decimals)
and only cast back to double in the final projection.  Everything stays a
built-in expression, so it runs inside whole-stage code generation.

An infinite measure has no exact value: it reads as NULL here, so a line with
one still counts but adds nothing to sums of that measure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Raw measures (kilograms, RMB per kilogram, percent): ten integer digits and
# six decimals.  Products of three such values still fit in 38 digits.
MEASURE = DecimalType(16, 6)
# Retention factor, a fraction rounded to six places.
FACTOR = DecimalType(10, 6)
# Amounts already rounded to four places, as stored in the fact.
AMOUNT = DecimalType(20, 4)
# Wide type for the operands of an exact ratio.
_WIDE = DecimalType(38, 8)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """Whether a measure is an ordinary number; NULL for NULL."""
    return F.abs(col_of(c)) < F.lit(float("inf"))


def any_infinite(*columns: Column | str) -> Column:
    """Whether any of the measures is infinite or not a number; NULL ones are not."""
    tests = [F.coalesce(~finite(c), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, tests)


def exact(c: Column | str, dtype: DecimalType = MEASURE) -> Column:
    """The exact decimal value of a double column; NULL for NULL and infinite values."""
    return F.when(finite(c), col_of(c).cast(dtype))


def rounded(c: Column | str, places: int) -> Column:
    """Round an exact value half away from zero and return it as a double."""
    return F.round(col_of(c), places).cast("double")


def ratio(num: Column | str, den: Column | str, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    Both operands should be exact (decimal or integral).  The quotient is the
    integral division ``(2|n|*10^p + |d|) div (2|d|)``, so no intermediate
    rounding can move a result across a tie.  NULL when ``den`` is NULL or 0
    (the guarded division of the reports).
    """
    n = col_of(num).cast(_WIDE)
    d = col_of(den).cast(_WIDE)
    scale = 10**places
    top = (F.abs(n) * F.lit(2 * scale) + F.abs(d)).cast(_WIDE)
    bottom = (F.abs(d) * F.lit(2)).cast(_WIDE)
    magnitude = F.call_function("div", top, bottom)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    value = signed.cast(DecimalType(38, 0)) / F.lit(scale).cast(DecimalType(38, 0))
    return F.when(d != 0, F.round(value, places).cast("double"))


def mean_half_even(total: Column | str, count: Column | str, unit_places: int, places: int) -> Column:
    """``total / count`` rounded once, halves to even, as a double.

    ``total`` counts units of 10^-unit_places, of which there are more than
    ``places``.  NULL when ``count`` is 0.
    """
    whole = DecimalType(38, 0)
    n = F.abs(col_of(total).cast(whole))
    d = (col_of(count).cast(DecimalType(20, 0)) * F.lit(10 ** (unit_places - places))).cast(whole)
    low = F.call_function("div", n, d).cast(whole)
    twice = ((n - low * d) * 2).cast(whole)
    up = (twice > d) | ((twice == d) & (low % 2 == 1))
    value = (low + up.cast("int")).cast("double") / F.lit(float(10**places))
    return F.when(col_of(count) != 0, F.when(col_of(total) < 0, -value).otherwise(value))


def scaled(c: Column | str, places: int = 6) -> Column:
    """A double measure as a whole number of 10^-places units (a long).

    Exact for values with at most ``places`` decimals below about 9e9, which
    covers kilograms and RMB; more decimals are rounded to the nearest unit.
    """
    return F.when(finite(c), F.rint(col_of(c) * F.lit(float(10**places))).cast("long"))


def in_units(c: Column, places: int) -> Column:
    """A double measure as a whole number of 10^-places units, kept as a double.

    NULL when it has more decimals or is 1000 or more.
    """
    unit = F.lit(float(10**places))
    whole = F.rint(c * unit)
    return F.when((F.abs(c) < F.lit(1e3)) & (whole / unit == c), whole)


def half_away(c: Column) -> Column:
    """A double rounded to a whole number, halves away from zero.

    A half moves up by a few of its last bits first.  Below 5 * 10^6 that takes
    nothing across a half that is at least 10^-8 away from it.
    """
    return F.rint(c * F.lit(1 + 2.0**-50))


def unit_sum(c: Column | str, places: int = 6) -> Column:
    """Sum of a double measure in whole 10^-places units (a long).

    Use it for partial sums that are summed again: longs add as primitives
    at every level, and :func:`units` turns only the final totals into
    decimals.
    """
    return F.sum(scaled(c, places))


def units(c: Column | str, places: int = 6) -> Column:
    """The exact decimal value of a count of 10^-places units."""
    whole = col_of(c).cast(DecimalType(38, 0))
    return (whole / F.lit(10**places).cast(DecimalType(38, 0))).cast(DecimalType(38, places))


def exact_sum(c: Column | str, places: int = 6) -> Column:
    """Exact sum of a double measure, as a decimal with ``places`` decimals.

    The aggregation buffer holds a long count of 10^-places units, which
    Spark adds as a primitive; a decimal buffer wider than 18 digits would
    be re-encoded as a big decimal on every row.  ANSI mode turns an
    overflow into an error rather than a wrong sum.  Only the final value is
    turned into a decimal.
    """
    return units(unit_sum(c, places), places)


def share_pct(part: Column | str, whole: Column | str, places: int) -> Column:
    """``100 * part / whole`` rounded half away from zero."""
    return ratio(col_of(part).cast(_WIDE) * F.lit(100), whole, places)
