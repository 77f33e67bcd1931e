"""Map cells that turn "within so many metres" into an equality join."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Metres of one degree of latitude, a little under the true value so that no cell is missed.
_DEGREE_M = 111_000.0


def cell_size(metres: float) -> float:
    """Cell width in degrees at which a circle of that radius meets few cells."""
    return max(0.01, metres / 100_000)


def cell_at(lat: Column, lng: Column, size: float) -> Column:
    """The number of the cell that holds a point; NULL without coordinates."""
    return F.floor(lat / size) * F.lit(1_000_000) + F.floor(lng / size)


def cells_within(lat: Column, lng: Column, metres: float, size: float) -> Column:
    """The numbers of all cells that any point at most ``metres`` away can lie in."""
    up = F.lit(metres / _DEGREE_M)
    side = F.lit(metres / _DEGREE_M) / F.greatest(F.cos(F.radians(F.abs(lat) + up)), F.lit(math.cos(math.radians(89))))
    rows = F.sequence(F.floor((lat - up) / size), F.floor((lat + up) / size))
    columns = F.sequence(F.floor((lng - side) / size), F.floor((lng + side) / size))
    return F.flatten(F.transform(rows, lambda r: F.transform(columns, lambda c: r * F.lit(1_000_000) + c)))
