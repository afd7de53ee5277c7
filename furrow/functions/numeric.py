"""Numeric column expressions: clamping, half-up rounding, exact sums and means, ET0.

Rounding rule used throughout: half away from zero, applied to the exact decimal value of
the stored double (its shortest decimal form). Spark's ``round`` on a double already works
that way. Means are taken over exact decimal sums, which makes them independent of the
partitioning and of the order in which partial sums are combined. Values from 1e16 on don't fit
the decimal type. They are added as doubles, and a mean they take part in is as exact as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fractional digits kept when a double is read as a decimal for exact sums.
EXACT_SCALE = 12
EXACT_TYPE = f"decimal(28,{EXACT_SCALE})"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, NULL included, is unchanged."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def clamp(c: Column | str, lo: float, hi: float) -> Column:
    """Clamp into [lo, hi]; NULL stays NULL (``greatest`` alone would turn NULL into lo)."""
    c = col(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(float(lo))), F.lit(float(hi))))


def round_half_up(c: Column | str, places: int) -> Column:
    return F.round(col(c), places)


def as_exact(c: Column | str) -> Column:
    """The value as an exact decimal; NaN and NULL give NULL."""
    return nan_to_null(c).cast(EXACT_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact decimal sum of the non-NULL, non-NaN values, all of them below 1e16."""
    return F.sum(as_exact(c))


def exact_count(c: Column | str) -> Column:
    """Aggregate: number of non-NULL, non-NaN values."""
    return F.count(nan_to_null(c))


def sum_parts(c: Column | str) -> tuple[Column, Column]:
    """Aggregates for a column of any size: the exact sum of the values that fit the decimal type,
    and the sum of the others as a double, NULL when there are none."""
    value = nan_to_null(c)
    fitting = value.try_cast(EXACT_TYPE)
    return F.sum(fitting), F.sum(F.when(fitting.isNull(), value))


def _as_double(total: Column, large: Column) -> Column:
    return F.when(large.isNull(), total.cast("double")).otherwise(F.coalesce(total.cast("double"), F.lit(0.0)) + large)


def exact_total(c: Column | str) -> Column:
    """Aggregate: sum of the non-NULL, non-NaN values, as a double."""
    return _as_double(*sum_parts(c))


def ratio(total: Column, count: Column) -> Column:
    """Exact sum over count as a double; NULL when the count is 0."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: mean of the exact decimal values, as a double."""
    return ratio(exact_total(c), exact_count(c))


def rounded_ratio(total: Column, count: Column, places: int, large: Column | None = None) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals, exactly.

    ``total`` is an exact decimal sum (scale EXACT_SCALE), ``count`` a positive integer.
    The quotient is formed with integer division, so no intermediate rounding can turn a
    value just below a tie into a tie. When ``total`` has more than 19 digits before the point, or
    ``large`` adds a sum that doesn't fit a decimal, the quotient is that of two doubles.
    """
    scale_up = F.lit(2 * 10**places).cast(f"decimal({places + 2},0)")
    magnitude = F.abs(total).try_cast("decimal(31,12)")
    num = magnitude * scale_up + count.cast("decimal(20,0)")
    den = (count * 2).cast("decimal(20,0)")
    units = ((num - num % den) / den).try_cast("long")
    signed = F.when(total < 0, -units).otherwise(units)
    large = F.lit(None).cast("double") if large is None else large
    exact = F.when(large.isNull(), signed / F.lit(float(10**places)))
    return F.when(count > 0, F.coalesce(exact, F.round(ratio(_as_double(total, large), count), places)))


def exact_mean_rounded(c: Column | str, places: int) -> Column:
    """Aggregate: exact mean of the non-NULL values, rounded half away from zero."""
    total, large = sum_parts(c)
    return rounded_ratio(total, exact_count(c), places, large)


def et0(temperature: Column | str, sunlight: Column | str) -> Column:
    """Reference evapotranspiration, 0.0023 x (T + 17.8) x sqrt(sunlight) x 0.408, 3 places.

    The factors are multiplied in this order, in doubles, so results match the published
    formula to the last bit. NULL input or negative sunlight gives NULL.
    """
    t, s = col(temperature), col(sunlight)
    raw = F.lit(0.0023) * (t + F.lit(17.8)) * F.sqrt(s) * F.lit(0.408)
    return F.when(t.isNotNull() & s.isNotNull() & (s >= 0), F.round(raw, 3))


def lenient_double(c: Column | str) -> Column:
    """Text or number to double; unparsable text gives NULL instead of an error."""
    return col(c).cast("string").try_cast("double")
