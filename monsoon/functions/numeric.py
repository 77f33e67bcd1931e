"""Arithmetic helpers: safe ratios, great-circle distance, hashing rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_skipping_zero(num: Column | str, den: Column | str) -> Column:
    """``num / den``, NULL when either is NULL or ``den`` is zero (never raises)."""
    return F.try_divide(_col(num), _col(den))


def haversine_m(lat1: Column | str, lng1: Column | str, lat2: Column | str, lng2: Column | str) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lng2)) - F.radians(_col(lng1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def md5_prefix_number(c: Column | str, digits: int = 8) -> Column:
    """The first ``digits`` hex digits of ``md5(c)`` read as a number."""
    return F.conv(F.substring(F.md5(_col(c)), 1, digits), 16, 10).cast("long")


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation that is NULL (not an error) on zero variance or < 2 pairs."""
    x, y = _col(x), _col(y)
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half away from zero on the decimal value, returning a double.

    Binary doubles turn an exact half such as a mean of 109.295 into
    109.29499999999999, which plain ``round`` takes down. Going through
    DECIMAL(38,10) first settles those artefacts at the tenth place.
    """
    return F.round(_col(c).cast("decimal(38,10)"), places).cast("double")
