"""Positions and distances on a spherical Earth.

Positions are 3D Cartesian coordinates in metres, so the antimeridian and the poles need no special handling. Chord
(straight-line) distance increases monotonically with great-circle distance and is much cheaper to compare.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether `latitude` and `longitude` are non-null and in range."""
    return F.expr("coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)")


def position(
    latitude: Column | str, longitude: Column | str, prefix: str = ""
) -> dict[str, Column]:
    """Return Cartesian x, y and z columns. The origin is a corner of Earth's bounding cube, so none is negative."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return {
        prefix + axis: (value + 1) * EARTH_RADIUS_M
        for axis, value in zip(AXES, unit_vector)
    }


def length(component_sql: str) -> Column:
    """Return a vector's Euclidean norm, given a SQL template for one component with `{0}` as the axis name."""
    return F.expr(
        "sqrt({})".format(
            " + ".join(f"pow({component_sql.format(axis)}, 2)" for axis in AXES)
        )
    )


def chord_distance() -> Column:
    """Return the Euclidean distance from (x, y, z) to (other_x, other_y, other_z)."""
    return length("{0} - other_{0}")


def chord_to_arc_metres(chord_m: Column) -> Column:
    """Convert a chord length to great-circle distance, rounded to whole metres."""
    diameter = 2 * EARTH_RADIUS_M
    return F.floor(F.asin(F.least(chord_m / diameter, F.lit(1.0))) * diameter + 0.5)


def max_chord_distance(distance_m: int) -> float:
    """Return the chord length below which great-circle distance rounds to at most `distance_m`."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * math.sin(min((distance_m + 0.5) / diameter, math.pi / 2))
