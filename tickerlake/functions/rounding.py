"""Exact means rounded half up.

Prices are cent values stored as doubles.  A mean computed in floating point
can land a hair below a half-cent tie (100.00 and 100.01 average to
100.00499999...), and summation order then decides the rounding.  These helpers
take the mean of the decimal text of each double instead, so the result is the
same on every run, partitioning and engine.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Decimal used for prices and volatilities: 20 integer digits and 8 decimals
# hold every value a double carries to cent (or 4-place) precision.
PRICE_DECIMAL = "decimal(28,8)"

# Decimal used for summing whole numbers such as volumes.
COUNT_DECIMAL = "decimal(38,0)"


def exact_decimal(col: Column | str, decimal_type: str = PRICE_DECIMAL) -> Column:
    """The decimal text of a double (NaN and out-of-range values give null)."""
    c = F.col(col) if isinstance(col, str) else col
    if decimal_type == COUNT_DECIMAL:
        return c.try_cast(decimal_type)
    return F.when(~F.isnan(c), c.try_cast(decimal_type))


# Prices below this bound are summed as exact whole numbers of 1e-8 in a
# long (30 of them stay far below the long range); larger ones, which no
# listed price reaches, are summed as decimals.
UNIT_SCALE = 10**8
_LONG_PRICE_BOUND = 1e8


def price_units(col: Column | str) -> Column:
    """A price as a whole number of 1e-8 (its decimal text at 8 places), for
    prices below 1e8; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    small = F.abs(c) < _LONG_PRICE_BOUND
    return F.when(small, (c.try_cast("decimal(18,8)") * F.lit(UNIT_SCALE)).cast("long"))


def large_price(col: Column | str) -> Column:
    """A price of 1e8 or more as a decimal; null otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.abs(c) >= _LONG_PRICE_BOUND, exact_decimal(c))


def half_up_from_sums(unit_sum: Column, large_sum: Column, n: Column, places: int) -> Column:
    """Mean of ``n`` prices rounded half up, from the sum of their units and
    the sum of the large ones (null if there are none).  Values must not be negative."""
    step = 10 ** (8 - places)
    from_units = F.call_function(
        "div", unit_sum * 2 + n * step, n * (2 * step)
    ).cast("double") / F.lit(float(10**places))
    # The large sum stands first: where it is null, Spark skips the decimal arithmetic.
    total = large_sum + F.coalesce(unit_sum, F.lit(0)).cast("decimal(38,8)") / F.lit(UNIT_SCALE)
    return F.coalesce(F.round(total / n, places).cast("double"), from_units)


def window_mean_half_up(col: Column | str, window: WindowSpec, places: int) -> Column:
    """Exact mean of a price over a small row frame, rounded half up, as double.

    The sums run on longs: each price is taken as its decimal text at 8 places
    and counted in units of 1e-8; ``(2 * sum + n * 10^(8-places)) div (2 * n *
    10^(8-places))`` is then the mean rounded half up.  Frames holding a
    price of 1e8 or more fall back to decimal arithmetic.  Values must not be
    negative (cleaned prices are positive).
    """
    c = F.col(col) if isinstance(col, str) else col
    n = F.count(exact_decimal(c)).over(window)
    large = large_price(c)
    return half_up_from_sums(F.sum(price_units(c)).over(window), F.sum(large).over(window), n, places)


def mean_half_up(total: Column, n: Column, places: int) -> Column:
    """round(total / n, places) half up, exactly, as double.

    ``total`` is an exact decimal sum and ``n`` a count.  Computed as
    ``(2 * |total| * 10^places + n) div (2 * n)``, signed and scaled back, which
    avoids the fixed-scale division inside ``avg``: with millions of rows in a
    group that division can round a mean just below a tie onto it.  A zero
    count gives null.
    """
    quotient = F.call_function("div", F.abs(total) * F.lit(2 * 10**places) + n, n * 2)
    signed = F.when(total < 0, -quotient).otherwise(quotient)
    return F.when(n > 0, signed.cast("double") / F.lit(float(10**places)))


def grouped_mean_half_up(col: Column | str, places: int,
                         decimal_type: str = PRICE_DECIMAL) -> Column:
    """Aggregate: exact mean of the non-null values, rounded half up."""
    value = exact_decimal(col, decimal_type)
    return mean_half_up(F.sum(value), F.count(value), places)


def grouped_integer_mean_half_up(col: Column | str) -> Column:
    """Aggregate: exact mean of a whole-number column rounded to 0 places."""
    return grouped_mean_half_up(col, 0, COUNT_DECIMAL)
