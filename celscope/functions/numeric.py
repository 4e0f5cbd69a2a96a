"""Safe arithmetic that returns null where plain SQL would fail or produce NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    date_from_unix_date,
    floor,
    least,
    lit,
    log2,
    nanvl,
    rint,
    try_divide,
    unix_seconds,
    when,
)

from celscope.functions.names import column

_SECONDS_PER_DAY = 86_400
_MAX_BIGINT_DOUBLE = math.nextafter(2.0**63, 0)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null.

    The modulo turns infinities into NaN, leaves other values unchanged, and evaluates the value only once.
    """
    return nanvl(value % math.inf, lit(None).cast("double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without clamping, returning null for a zero denominator or a non-finite result."""
    return finite_or_null(try_divide(numerator, denominator))


def clip(value: Column | str, lo: float, hi: float) -> Column:
    """Clamp the value to [lo, hi], preserving nulls."""
    value = column(value)
    return when(value < lo, lo).when(value > hi, hi).otherwise(value)


def truncate_to_bigint(value: Column) -> Column:
    """Truncate a double toward zero, saturating at the bounds of the bigint range."""
    return clip(value, -_MAX_BIGINT_DOUBLE, _MAX_BIGINT_DOUBLE).cast("bigint")


def round_for_display(value: Column | str, decimals: int) -> Column:
    """Round half to even at the given number of decimals, converting negative zero to zero."""
    return bround(value, decimals) + 0.0


def round_for_comparison(value: Column | str) -> Column:
    """Round to nine decimals so that comparisons do not depend on the order of a distributed sum."""
    return F.round(value, 9)


def bin_number(value: Column, lo: Column, hi: Column, num_bins: int) -> Column:
    """Return the value's 1-based bin among ``num_bins`` equal-width bins over [lo, hi]. The last bin includes ``hi``."""
    bin_index = coalesce(floor(try_divide(num_bins * (value - lo), hi - lo)), lit(0))
    return (least(bin_index, lit(num_bins - 1)) + 1).cast("int")


def grid_point(step: Column, lo: Column, hi: Column, num_steps: int) -> Column:
    """Interpolate linearly from ``lo`` to ``hi`` at ``step`` out of ``num_steps`` equal steps."""
    return lo + step * (hi - lo) / num_steps


def floor_log2(value: Column) -> Column:
    """Return the integer k such that 2^k <= value < 2^(k+1), for a positive value.

    To avoid floating-point error, the logarithm only finds the nearest exponent and an exact comparison corrects it.
    """
    nearest_exponent = rint(log2(value))
    return (
        when(value < F.pow(2.0, nearest_exponent), nearest_exponent - 1)
        .otherwise(nearest_exponent)
        .cast("int")
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
