"""Exact decimal rounding and number validation, all as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesmart.schemas import VALUE_TYPE

# Values at or above this magnitude are rejected: DECIMAL(20,8) holds 12 integer digits.
MAX_MAGNITUDE = 10 ** 12


def round_ratio_half_away(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` must hold integral values.  The quotient is formed in
    integer arithmetic, ``floor((2|num|·10^p + |den|) / (2|den|))``, so no
    intermediate rounding can move a tie.  A zero or null ``den`` gives null.
    """
    n = F.abs(num).cast("decimal(38,0)")
    d = F.abs(den).cast("decimal(38,0)")
    scaled = n * F.lit(2 * 10 ** places) + d
    two_d = d * F.lit(2)
    quotient = ((scaled - scaled % two_d) / two_d).cast("decimal(38,0)")
    signed = F.when((num < 0) != (den < 0), -quotient).otherwise(quotient)
    result = (signed / F.lit(10 ** places)).cast(f"decimal(38,{places})")
    return F.when(den.isNotNull() & (den != 0), result)


def mean_half_away(total: Column, count: Column, places: int = 4) -> Column:
    """Exact mean of DECIMAL(·,8) values from their sum and count, rounded half away from zero."""
    units = (total * F.lit(10 ** 8)).cast("decimal(38,0)")
    return round_ratio_half_away(units, count * F.lit(10 ** 8), places)


def pct_change_half_away(current: Column, previous: Column, places: int = 2,
                         scale: int = 4) -> Column:
    """``(current - previous) / previous * 100`` on DECIMAL(·,scale) values, rounded exactly.

    The divisor keeps its sign, so -0.5 to 0.25 is -150; null on a null or zero base.
    """
    factor = F.lit(10 ** scale)
    num = ((current - previous) * factor * F.lit(100)).cast("decimal(38,0)")
    den = (previous * factor).cast("decimal(38,0)")
    return round_ratio_half_away(num, den, places)


def double_to_value(valor: Column) -> Column:
    """A double as DECIMAL(20,8): its shortest round-trip decimal form rounded half away from zero.

    Null for NaN, infinities and magnitudes of 10^12 or more.  Spark's cast goes
    through the double's decimal string, which is the shortest form that reads
    back as the same double for every value this range holds.
    """
    finite = ~F.isnan(valor) & (F.abs(valor) < F.lit(float(MAX_MAGNITUDE)))
    return F.when(finite, valor.try_cast(VALUE_TYPE))


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    return F.nanvl(col, F.lit(None).cast("double"))


def pct_change_double(value: Column, previous: Column) -> Column:
    """Unrounded percent change in doubles; null on a null or zero previous value."""
    v = value.cast("double")
    p = previous.cast("double")
    return F.when(p != 0, (v - p) / p * F.lit(100.0))
