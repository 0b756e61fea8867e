"""Geometry on a spherical Earth, with no special handling of the antimeridian or the poles."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    hypot,
    lit,
    percentile_approx,
    pmod,
    radians,
    sin,
    sqrt,
    when,
)

from skytally.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


class Point(NamedTuple):
    """Latitude and longitude columns, in degrees."""

    latitude: ColumnOrName
    longitude: ColumnOrName


POSITION = Point("latitude", "longitude")


def is_valid(point: Point) -> Column:
    """Check that both coordinates are in range. Never true for null or NaN."""
    latitude, longitude = map(as_column, point)
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_km(start: Point, end: Point) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    start_latitude, start_longitude = map(as_column, start)
    end_latitude, end_longitude = map(as_column, end)
    sin_half_dlat = sin(radians(end_latitude - start_latitude) / 2)
    sin_half_dlon = sin(radians(end_longitude - start_longitude) / 2)
    cos_lat_product = cos(radians(start_latitude)) * cos(radians(end_latitude))
    half_chord = sqrt(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
    # For antipodal points, floating-point error can push the half chord slightly above 1.
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def to_cartesian(point: Point) -> list[Column]:
    """Convert a point to Earth-centred x, y and z coordinates in kilometres."""
    latitude, longitude = map(radians, point)
    return [
        EARTH_RADIUS_KM * cos(latitude) * cos(longitude),
        EARTH_RADIUS_KM * cos(latitude) * sin(longitude),
        EARTH_RADIUS_KM * sin(latitude),
    ]


def from_cartesian(x: Column, y: Column, z: Column) -> Point:
    """Project an Earth-centred (x, y, z) vector onto the surface as latitude and longitude."""
    return Point(degrees(atan2(z, hypot(x, y))), degrees(atan2(y, x)))


def between(
    start: Point, end: Point, fraction: Column, km: Column | None = None
) -> Point:
    """Interpolate at `fraction` along the shorter great-circle arc. The endpoints must differ.

    If the arc length is already in a column, pass it as `km` to avoid recomputing it many times.
    """
    angle = (distance_km(start, end) if km is None else km) / EARTH_RADIUS_KM
    start_weight = sin((1 - fraction) * angle)
    end_weight = sin(fraction * angle)
    return from_cartesian(
        *(
            start_weight * a + end_weight * b
            for a, b in zip(*map(to_cartesian, (start, end)))
        )
    )


def median_point(point: Point) -> Point:
    """Aggregate points to their approximate per-axis Cartesian median, which is outlier-robust."""
    return from_cartesian(
        *(percentile_approx(axis, 0.5, 1000) for axis in to_cartesian(point))
    )


def bearing(start: Point, end: Point) -> Column:
    """Return the initial bearing from `start` to `end`, in radians clockwise from north."""
    start_latitude = radians(start.latitude)
    end_latitude = radians(end.latitude)
    delta_longitude = radians(end.longitude) - radians(start.longitude)
    east = cos(end_latitude) * sin(delta_longitude)
    radial = cos(end_latitude) * cos(delta_longitude)
    north = cos(start_latitude) * sin(end_latitude) - sin(start_latitude) * radial
    return atan2(east, north)


def destination_point(start: Point, heading: Column, km: Column) -> Point:
    """Return the point `km` along a great circle from `start` at initial `heading` (degrees)."""
    latitude = radians(start.latitude)
    heading_rad = radians(heading)
    arc = km / EARTH_RADIUS_KM
    north = sin(arc) * cos(heading_rad)
    relative_point = from_cartesian(
        cos(latitude) * cos(arc) - sin(latitude) * north,
        sin(arc) * sin(heading_rad),
        sin(latitude) * cos(arc) + cos(latitude) * north,
    )
    longitude = as_column(start.longitude) + relative_point.longitude
    return Point(relative_point.latitude, pmod(longitude + 180, lit(360)) - 180)


def along_and_cross_track_km(
    start: Point, end: Point, point: Point
) -> tuple[Column, Column]:
    """Return the along-track and cross-track distances of `point`.

    The track is the great circle from `start` to `end`. Cross-track is positive to the right.
    """
    arc = distance_km(start, point) / EARTH_RADIUS_KM
    angle = bearing(start, point) - bearing(start, end)
    along_track = atan2(sin(arc) * cos(angle), cos(arc))
    return EARTH_RADIUS_KM * along_track, EARTH_RADIUS_KM * asin(sin(arc) * sin(angle))
