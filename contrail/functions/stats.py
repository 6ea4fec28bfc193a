"""Statistics built from Spark's exact, mergeable regression aggregates.

``corr`` raises DIVIDE_BY_ZERO under ANSI mode when a group has a constant
input. The ``regr_*`` aggregates skip incomplete pairs the same way and
``try_divide`` turns a zero variance into NULL, so these forms never fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schemas import EARTH_RADIUS_MILES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _clamp(c: Column) -> Column:
    # least and greatest skip NULLs and rank NaN above every number, so keep both.
    within = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c))
    return F.when(F.isnan(c), c).when(c.isNotNull(), within)


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson correlation over rows where both are non-NULL.

    NULL with fewer than two pairs or when either side has zero variance.
    """
    y, x = _col(y), _col(x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return _clamp(r)


def ols_columns(y: str | Column, x: str | Column) -> list[Column]:
    """Least-squares line ``y = intercept + slope * x``: n, slope, intercept, r2.

    slope, intercept and r2 are NULL with fewer than two pairs or when x has
    zero variance; r2 (the squared Pearson correlation) is also NULL when y
    is constant.
    """
    y, x = _col(y), _col(x)
    sxx = F.regr_sxx(y, x)
    sxy = F.regr_sxy(y, x)
    syy = F.regr_syy(y, x)
    slope = F.try_divide(sxy, sxx)
    intercept = F.when(slope.isNotNull(), F.regr_avgy(y, x) - slope * F.regr_avgx(y, x))
    r = F.when(slope.isNotNull(), F.try_divide(sxy, F.sqrt(sxx * syy)))
    r2 = _clamp(r) * _clamp(r)
    return [
        F.regr_count(y, x).alias("n"),
        slope.alias("slope"),
        intercept.alias("intercept"),
        r2.alias("r2"),
    ]


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles between two points given in degrees; NULL if
    a coordinate is."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # least() skips NULLs, so they are kept out of it.
    return F.when(a.isNotNull(), 2 * EARTH_RADIUS_MILES * F.asin(F.least(F.lit(1.0), F.sqrt(a))))
