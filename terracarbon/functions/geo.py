"""Map projection and binning as column expressions.

The projection is the ellipsoidal Lambert conformal conic of Snyder,
*Map Projections: A Working Manual* (USGS Professional Paper 1395, 1987,
chapter 15).  Cone constants are computed once on the driver; the per-point
work is plain trigonometry that Spark generates code for.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from terracarbon.config import DEFAULT_PROJECTION, LambertConformalConic


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_lonlat(lon: str | Column, lat: str | Column) -> Column:
    """True for a placeable point: both set, in range, and not the (0, 0) junk point."""
    lon, lat = _c(lon), _c(lat)
    return (
        lon.isNotNull()
        & lat.isNotNull()
        & lon.between(-180.0, 180.0)
        & lat.between(-90.0, 90.0)
        & ~((lon == 0.0) & (lat == 0.0))
    )


def invalid_reason(lon: str | Column, lat: str | Column) -> Column:
    """Why a point cannot be placed: 'null', 'range' or 'zero', checked in that order."""
    lon, lat = _c(lon), _c(lat)
    return (
        F.when(lon.isNull() | lat.isNull(), F.lit("null"))
        .when(~(lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)), F.lit("range"))
        .when((lon == 0.0) & (lat == 0.0), F.lit("zero"))
    )


def lcc_forward(
    lon: str | Column, lat: str | Column, p: LambertConformalConic = DEFAULT_PROJECTION
) -> tuple[Column, Column]:
    """(x, y) in projected units (US survey feet by default) of degrees lon/lat."""
    n, a_f, rho0 = p.constants
    e = p.e
    phi = F.radians(_c(lat))
    lam = F.radians(_c(lon))
    es = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))
    rho = F.lit(a_f) * F.pow(t, F.lit(n))
    theta = F.lit(n) * (lam - F.lit(math.radians(p.lon0)))
    x_m = F.lit(p.false_easting_m) + rho * F.sin(theta)
    y_m = F.lit(p.false_northing_m + rho0) - rho * F.cos(theta)
    unit = F.lit(p.metres_per_unit)
    return x_m / unit, y_m / unit


def lcc_inverse(
    x: str | Column, y: str | Column, p: LambertConformalConic = DEFAULT_PROJECTION
) -> tuple[Column, Column]:
    """(lon, lat) in degrees of projected (x, y); latitude from Snyder's series (eq. 3-5)."""
    n, a_f, rho0 = p.constants
    e2 = p.e**2
    unit = p.metres_per_unit
    dx = _c(x) * F.lit(unit) - F.lit(p.false_easting_m)
    dy = F.lit(rho0) - (_c(y) * F.lit(unit) - F.lit(p.false_northing_m))
    sign = 1.0 if n > 0 else -1.0
    rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
    theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
    t = F.pow(rho / F.lit(a_f), F.lit(1.0 / n))
    chi = F.lit(math.pi / 2) - 2 * F.atan(t)
    c2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
    c4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
    c6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
    c8 = 4279 * e2**4 / 161280
    phi = (
        chi
        + F.lit(c2) * F.sin(2 * chi)
        + F.lit(c4) * F.sin(4 * chi)
        + F.lit(c6) * F.sin(6 * chi)
        + F.lit(c8) * F.sin(8 * chi)
    )
    lam = theta / F.lit(n) + F.lit(math.radians(p.lon0))
    return F.degrees(lam), F.degrees(phi)


def hex_centre(u: Column, v: Column) -> tuple[Column, Column]:
    """Nearest centre of the two-lattice hexagon tiling (Carr et al., JASA 82, 1987).

    ``u`` and ``v`` are coordinates scaled so that centres sit on the integer
    lattice and on the lattice shifted by one half; distance is du^2 + 3 dv^2
    and the integer lattice wins a tie.
    """
    u1, v1 = F.floor(u + 0.5), F.floor(v + 0.5)
    u2, v2 = F.floor(u) + 0.5, F.floor(v) + 0.5
    d1 = (u - u1) * (u - u1) + 3 * (v - v1) * (v - v1)
    d2 = (u - u2) * (u - u2) + 3 * (v - v2) * (v - v2)
    first = d1 <= d2
    return (
        F.when(first, u1.cast("double")).otherwise(u2),
        F.when(first, v1.cast("double")).otherwise(v2),
    )
