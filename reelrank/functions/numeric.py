"""Numeric expressions: half-up rounding and exact fixed-point means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, decimals: int = 2) -> Column:
    """Round half up (away from zero) on the value's shortest decimal form.

    Spark's ``round`` does exactly this for doubles, e.g. 3.125 -> 3.13 and
    1.025 -> 1.03, unlike banker's or binary-exact rounding.
    """
    return F.round(_col(c), decimals)


def to_units(rating, scale: int = 4) -> Column:
    """A rating as an exact integer number of 10^-scale units, via DECIMAL(2+scale, scale).

    Values that do not fit the decimal type become NULL instead of failing the job.
    """
    fixed = _col(rating).try_cast(f"decimal({2 + scale},{scale})")
    return (fixed * F.lit(10 ** scale)).cast("long")


def exact_mean_decimal(units_sum, count, scale: int = 4) -> Column:
    """Mean of integer units as DECIMAL(2+scale, scale), rounded half up exactly.

    ``units_sum / count`` is a rational number. Rounding it half up (away from
    zero) as floor((2|s| + n) / 2n) avoids the double rounding that a decimal
    ``avg`` followed by a cast would do. NULL when ``count`` is 0.
    """
    s = _col(units_sum).cast("decimal(20,0)")
    n = _col(count).cast("decimal(20,0)")
    magnitude = F.floor((F.abs(s) * 2 + n) / (n * 2))
    signed = F.when(s < 0, -magnitude).otherwise(magnitude).cast("decimal(20,0)")
    return F.when(n > 0, (signed / F.lit(10 ** scale)).cast(f"decimal({2 + scale},{scale})"))
