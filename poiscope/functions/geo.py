"""Great-circle distance and the spatial cells used to join points by distance."""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

from poiscope.presets import EARTH_DIAMETER_KM, EARTH_RADIUS_KM


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def distance_km(lat1, lon1, lat2, lon2, diameter_km: float = EARTH_DIAMETER_KM) -> Column:
    """Haversine great-circle distance in km between two points in degrees.

    ``a`` is clamped to 1 with a CASE rather than ``least`` so that a NULL
    coordinate yields NULL instead of a finite distance.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(diameter_km) * F.asin(F.sqrt(a))


def valid_position(lat="lat", lon="lon") -> Column:
    """True when both coordinates are present, not NaN and on the globe."""
    la, lo = _col(lat), _col(lon)
    return (la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
            & (la >= -90.0) & (la <= 90.0) & (lo >= -180.0) & (lo <= 180.0))


def unit_xyz(lat="lat", lon="lon", radius_km: float = EARTH_RADIUS_KM) -> list[Column]:
    """Cartesian coordinates in km of a point on the sphere."""
    phi, lmb = F.radians(_col(lat)), F.radians(_col(lon))
    return [
        F.lit(radius_km) * F.cos(phi) * F.cos(lmb),
        F.lit(radius_km) * F.cos(phi) * F.sin(lmb),
        F.lit(radius_km) * F.sin(phi),
    ]


def reach_km(radius_km: float) -> float:
    """Search radius widened by a hair so rounding never loses a pair on the edge."""
    return radius_km * (1.0 + 1e-9) + 1e-12


def cell_size_km(radius_km: float) -> float:
    """Edge of the cubic cells: twice the search radius.  A chord is never
    longer than its arc, so every partner of a point lies inside the ball of
    the radius around it, and that ball touches at most two cells per axis."""
    return 2.0 * reach_km(radius_km)


# The 27 offsets of a cell and its neighbours in three dimensions.
NEIGHBOUR_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def reachable_offsets(radius_km: float, lower=("_lx", "_ly", "_lz"), forward_only: bool = False) -> Column:
    """Offsets ``(dx, dy, dz)`` of the cells that the search ball around a
    point touches, given the point's distance to the lower face of its cell
    on each axis: its own cell, a neighbour across a face closer than the
    radius, and edge or corner neighbours whose squared face distances sum to
    at most the squared radius.  About 7 cells on average instead of 27, so
    the replicated side of a distance join shuffles about four times less.

    With ``forward_only`` only the own cell and offsets after (0, 0, 0) in
    lexicographic order are kept: in a self-join every pair of neighbouring
    cells then meets once, from whichever side sees the other as forward."""
    size = cell_size_km(radius_km)
    r2 = reach_km(radius_km) ** 2
    lo = [_col(c) for c in lower]
    hi = [F.lit(size) - c for c in lo]
    cands = []
    for off in NEIGHBOUR_OFFSETS:
        if forward_only and off < (0, 0, 0):
            continue
        d2 = F.lit(0.0)
        for axis, o in enumerate(off):
            if o == -1:
                d2 = d2 + lo[axis] * lo[axis]
            elif o == 1:
                d2 = d2 + hi[axis] * hi[axis]
        cands.append(F.struct(F.lit(off[0]).alias("dx"), F.lit(off[1]).alias("dy"), F.lit(off[2]).alias("dz"),
                              d2.alias("d2")))
    return F.filter(F.array(*cands), lambda s: s["d2"] <= F.lit(r2))


def grid_cell(value, cell_deg: float) -> Column:
    """Index of the grid cell of a coordinate in degrees: floor(value / cell)."""
    return F.floor(_col(value) / F.lit(float(cell_deg))).cast("bigint")
