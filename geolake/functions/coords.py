"""Coordinate expressions: anonymising rounding, exact fixed-point sums,
great-circle distance and a Z-order key for spatial clustering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_coordinate(c, precision: int = 3) -> Column:
    """Round half away from zero at ``precision`` decimals of the double's
    shortest decimal text; -0.0 comes out as 0.0 and null stays null.

    Spark's ``round`` already works on the shortest decimal text, so
    0.5005 gives 0.501 where binary rounding would give 0.5.
    """
    # Adding zero turns -0.0 into 0.0 and changes nothing else.
    return F.round(_col(c), precision) + F.lit(0.0)


def fixed_point(rounded, precision: int = 3) -> Column:
    """A rounded coordinate as an exact integer count of 10^-precision units.

    Sums of these longs are exact and independent of row order, so centroids
    do not change with partitioning or salting, and they stay in primitive
    longs inside generated code.
    """
    scaled = F.round(_col(rounded) * F.lit(10 ** precision), 0)
    return scaled.try_cast("bigint")


def from_fixed_point(total, precision: int = 3) -> Column:
    """The double nearest to ``total`` units of 10^-precision."""
    return _col(total).cast("double") / F.lit(float(10 ** precision))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres on a sphere of mean Earth radius."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def _quantise(c: Column, lo: float, hi: float, bits: int) -> Column:
    cells = (1 << bits) - 1
    q = F.floor((c - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(cells)))
    return F.least(F.lit(cells), F.greatest(F.lit(0), q)).cast("long")


def zorder_key(lat, lon, bits: int = 20) -> Column:
    """Interleave the bits of quantised (lat, lon) into one long.

    Latitude takes the odd bit positions and longitude the even ones, so rows
    close in both coordinates get close keys. Null coordinates give null.
    """
    if not 1 <= bits <= 31:
        raise ValueError("bits must be between 1 and 31")
    qy = _quantise(_col(lat), -90.0, 90.0, bits)
    qx = _quantise(_col(lon), -180.0, 180.0, bits)
    z = F.lit(0).cast("long")
    for i in range(bits):
        z = z.bitwiseOR(F.shiftleft(F.shiftright(qy, i).bitwiseAND(1), 2 * i + 1))
        z = z.bitwiseOR(F.shiftleft(F.shiftright(qx, i).bitwiseAND(1), 2 * i))
    return F.when(_col(lat).isNull() | _col(lon).isNull(), F.lit(None).cast("long")).otherwise(z)
