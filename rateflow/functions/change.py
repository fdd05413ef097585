"""Column expressions for exchange rate changes.

Two sign conventions are in use. Daily changes are the usual ``new - old``: a rise is positive. The weekly
model reports ``previous - current``, so its ``INCREASE`` means that the rate fell, that is, the quote
currency appreciated against the dollar. A zero denominator always yields null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rint, try_divide, try_mod, when

from rateflow.functions.columns import ColumnOrName, as_column

RATE_TYPE = "decimal(28,10)"
SLOPES = ("INCREASE", "DECREASE", "SAME")


def diff(first: ColumnOrName, second: ColumnOrName | None = None) -> Column:
    """Return ``first - second``, where ``second`` defaults to zero."""
    return as_column(first) - (lit(0) if second is None else as_column(second))


def percent(part: ColumnOrName, base: ColumnOrName) -> Column:
    """Return ``100 * part / base`` as a double."""
    return try_divide(
        as_column(part).cast("double") * 100, as_column(base).cast("double")
    )


def rounded_percent(part: ColumnOrName, base: ColumnOrName, digits: int = 2) -> Column:
    """Return the exact ``100 * part / base`` of two decimals, rounded half away from zero to at most 5 places.

    Double arithmetic is much cheaper, so decimal division is used only when the value is very large or close to
    a rounding tie. Spark rounds a decimal quotient to six places, and rounding it again would turn 0.0049999996
    into 0.01. Subtracting the remainder first avoids this by truncating the quotient to ``digits + 1`` places.
    """
    base = as_column(base)
    unit = Decimal(1).scaleb(-digits)
    scaled = percent(part, base) * 10**digits
    use_double = (F.abs(scaled) < 1e9) & (F.abs(scaled - rint(scaled)) < 0.499)
    numerator = as_column(part) * 100
    remainder = try_mod(numerator, base * lit(unit / 10))
    exact = F.round(try_divide(numerator - remainder, base), digits)
    return (
        when(use_double, rint(scaled).try_cast("int") * lit(unit))
        .otherwise(exact)
        .cast(f"decimal(38,{digits})")
    )


def percent_diff(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return ``first - second`` as a percentage of ``first`` (the weekly sign convention)."""
    return percent(diff(first, second), first)


def percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return ``new - old`` as a percentage of ``old``, unrounded."""
    return percent(diff(new, old), old)


def rounded_percent_change(old: ColumnOrName, new: ColumnOrName) -> Column:
    """Return ``new - old`` as a percentage of ``old``, rounded exactly to two decimal places."""
    return rounded_percent(diff(new, old), old)


def change_over_threshold(
    base: ColumnOrName, value: ColumnOrName, threshold_percent: int | Decimal
) -> Column:
    """Compare the absolute change from a positive ``base`` to the threshold: positive if above, zero if equal."""
    return F.abs(diff(value, base)) * 100 - as_column(base) * threshold_percent


def slope(previous: ColumnOrName, current: ColumnOrName) -> Column:
    """Return the weekly trend: INCREASE if the rate fell, DECREASE if it rose, otherwise SAME (including nulls)."""
    previous = as_column(previous)
    current = as_column(current)
    increase, decrease, same = SLOPES
    return (
        when(previous > current, increase)
        .when(previous < current, decrease)
        .otherwise(same)
    )


def mean_rate(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide a sum of rates by their count, rounding once to ten decimal places (``avg`` would round twice)."""
    return try_divide(as_column(total).cast("decimal(38,10)"), count).cast(RATE_TYPE)
