"""Distances and search cells on the globe.

Cells are cubes in space, so they work alike at every latitude and across the date line. A point lies in one cell; a
search around a point covers the few cells that a box around it touches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# Cells are numbered from here on each axis, so that no number is negative.
_OFFSET = 1 << 20


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def in_space(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """A point's coordinates in metres from the centre of the earth."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(lat) * F.cos(lon), r * F.cos(lat) * F.sin(lon), r * F.sin(lat)


def _number(x: Column, y: Column, z: Column) -> Column:
    return F.shiftleft(x, 42).bitwiseOR(F.shiftleft(y, 21)).bitwiseOR(z)


def _index(metres: Column, radius_m: float) -> Column:
    return F.floor(metres / F.lit(2.0 * radius_m)).cast("bigint") + _OFFSET


def cell(latitude: Column, longitude: Column, radius_m: float) -> Column:
    """The cell of a point, for searches within ``radius_m`` (7 metres at least)."""
    return _number(*(_index(c, radius_m) for c in in_space(latitude, longitude)))


def cells_around(latitude: Column, longitude: Column, radius_m: float) -> Column:
    """All cells that may hold points within ``radius_m`` of a point: one to eight."""
    # A little more than the radius, so that rounding loses no point on the edge.
    reach = F.lit(radius_m * 1.000001)
    first = [_index(c - reach, radius_m) for c in in_space(latitude, longitude)]
    last = [_index(c + reach, radius_m) for c in in_space(latitude, longitude)]
    return F.array_distinct(
        F.array(*(_number(x, y, z) for x in (first[0], last[0]) for y in (first[1], last[1]) for z in (first[2], last[2])))
    )
