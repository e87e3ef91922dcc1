"""Exact half-up rounding of ratios and means.

Reports round means and percentages half up (ties away from zero). Rounding a DOUBLE
average would depend on summation order and binary representation, so these helpers keep
sums exact (integers or decimals) and round the exact ratio with integer arithmetic:
``round(a / b, k) = sign(a) * floor((2 * |a| * 10^k + b) / (2 * b)) / 10^k`` for ``b > 0``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measures enter exact sums as decimals with 8 fractional digits and up to 14 integer digits.
# A double beyond that has no exact pence to lose, so means over such values use doubles.
MEASURE_DECIMAL = "decimal(22,8)"


def _literal(value: int) -> Column:
    """An integer literal typed as a decimal just wide enough for it."""
    return F.lit(value).cast(f"decimal({len(str(value))},0)")


def _floor_div(a: Column, b: Column) -> Column:
    """``floor(a / b)`` for exact ``a >= 0`` and ``b > 0``, as BIGINT, without rounding."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as DOUBLE.

    ``num`` and ``den`` must be exact (integral or decimal) and ``den`` a count; the result
    is NULL when ``den`` is 0 or NULL.
    """
    q = _floor_div(F.abs(num) * _literal(2 * 10**places) + den, den * 2)
    value = F.signum(num) * q / F.lit(10**places)
    return F.when(den > 0, value)


def whole_ratio_half_up(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to a whole number, as BIGINT."""
    q = _floor_div(F.abs(num) * 2 + den, den * 2)
    return F.when(den > 0, F.signum(num).cast("long") * q)


def percent_half_up(part: Column, whole: Column, places: int) -> Column:
    """``100 * part / whole`` rounded half up to ``places`` decimals, as DOUBLE."""
    return ratio_half_up(part * 100, whole, places)


def mean_half_up(measure: Column, places: int) -> Column:
    """Aggregate: mean of the non-NULL values, rounded half up; NULL without values.

    The mean is exact unless some value is too large for ``MEASURE_DECIMAL``.
    """
    exact = measure.try_cast(MEASURE_DECIMAL)
    exact_mean = ratio_half_up(F.sum(exact), F.count(exact), places)
    return F.when(F.count(exact) == F.count(measure), exact_mean).otherwise(F.round(F.avg(measure), places))


def round_half_up(value: Column, places: int) -> Column:
    """A DOUBLE rounded half up to ``places`` decimals of its shortest decimal form."""
    return F.round(value, places)
