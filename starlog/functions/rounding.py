"""Rounding that matches the audit's published figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(col: Column | str, places: int = 0) -> Column:
    """Round a double half away from zero at ``places`` decimals.

    The value is scaled by a power of ten, rounded to a whole number and scaled
    back, all in double precision. Rounding the scaled double (rather than the
    decimal text of the input) makes 1.025 go to 1.02, because 1.025 is stored
    as slightly less than 1.025; this is the behaviour of the SQL engines the
    audit's figures come from.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    if places == 0:
        return F.round(c.cast("double"))
    return F.round(c.cast("double") * F.lit(scale)) / F.lit(scale)


def mean_of_rounded(col: Column | str, places: int) -> Column:
    """Exact mean of values already rounded to ``places`` decimals.

    The values are summed as whole multiples of 10^-places, so the sum does not
    depend on the order in which partitions are combined, and divided once.
    NULL values are skipped; the mean of no values is NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    units = F.round(c * F.lit(scale)).cast("long")
    return F.try_divide(F.sum(units).cast("double"), F.count(units) * F.lit(scale))
