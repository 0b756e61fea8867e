"""Anomaly scoring based on each flight's deviation from the typical track for its route.

To avoid pairwise comparisons, each route is split into segments, its flights are aggregated into
one corridor per segment, and each flight is scored against those corridors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    floor,
    greatest,
    hypot,
    inline,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from skytally.functions.geo import (
    POSITION,
    Point,
    along_and_cross_track_km,
    distance_km,
    median_point,
)
from skytally.operators.lookup import broadcast_if_small, look_up
from skytally.plans.entities import ROUTE, has_route
from skytally.plans.tracks import MAX_SPEED_KMH, compute_track_steps
from skytally.runtime import materialize

TRACK_SEGMENTS = 10
# Segments with fewer flights fall back to the direct path as the typical track.
MIN_CORRIDOR_FLIGHTS = 5
# Minimum corridor width, so deviations of a few kilometres never score as anomalies.
MIN_CORRIDOR_KM = 25.0
# Track endpoints below this altitude, in feet, are assumed to be near their airport.
TERMINAL_ALTITUDE = 10_000


def track_scores(positions: DataFrame) -> DataFrame:
    """Return one scored row per flight with a track and a route, using its first reported route.

    `deviation_km` is the maximum deviation from the corridor centreline across segments. `score`
    is the root mean square deviation in corridor widths: below 1 is normal, while detours and
    diversions score much higher. `route_flights` is the number of flights used for the corridor.
    Score and deviation are null if either airport's location cannot be inferred from any track.
    """
    points = _filter_plausible_points(positions)
    flights = materialize(_summarize_flights(points))
    segments = materialize(
        _segment_deviations(points, _with_airport_positions(flights))
    )

    quartiles = percentile_approx("offset", [0.25, 0.5, 0.75], 1000)
    has_enough_flights = count("*") >= MIN_CORRIDOR_FLIGHTS
    iqr = when(has_enough_flights, quartiles[2] - quartiles[0]).otherwise(0.0)
    corridors = segments.groupBy(*ROUTE, "stretch").agg(
        count("*").alias("peers"),
        when(has_enough_flights, quartiles[1]).otherwise(0.0).alias("middle"),
        (iqr + MIN_CORRIDOR_KM).alias("width"),
    )
    deviation = hypot(col("offset") - col("middle"), "overshoot")
    return (
        look_up(segments, materialize(corridors), [*ROUTE, "stretch"])
        .groupBy("id", *ROUTE)
        .agg(
            F.sum("points").alias("points"),
            F.max("peers").alias("route_flights"),
            F.max(deviation).alias("deviation_km"),
            sqrt(avg((deviation / col("width")) ** 2)).alias("score"),
        )
    )


def _filter_plausible_points(positions: DataFrame) -> DataFrame:
    """Drop invalid track points, which would otherwise be scored as extreme detours.

    When a step implies an impossible speed, either endpoint could be wrong, so both are dropped.
    """
    nonzero_positions = positions.filter(
        (col("latitude") != 0) | (col("longitude") != 0)
    )
    route = when(has_route(), struct(*ROUTE)).alias("route")
    time_columns = ["position_time", "previous_time"]
    steps = compute_track_steps(nonzero_positions).select(
        "id", *time_columns, *POSITION, "altitude", "speed_kmh", route
    )
    steps = materialize(steps)
    invalid_steps = steps.filter(col("speed_kmh") > MAX_SPEED_KMH)
    suspect_points = invalid_steps.select(
        "id", explode(array(*time_columns)).alias("position_time")
    )
    return steps.join(
        broadcast_if_small(materialize(suspect_points)),
        suspect_points.columns,
        "left_anti",
    )


def _summarize_flights(points: DataFrame) -> DataFrame:
    """Return each flight's first route, plus the airport and position at both track endpoints."""

    def build_endpoint(airport_column: str) -> Column:
        return struct(
            col(f"route.{airport_column}").alias("airport"), *POSITION, "altitude"
        )

    (origin, destination), time = ROUTE, "position_time"
    endpoints = array(
        min_by(build_endpoint(origin), time), max_by(build_endpoint(destination), time)
    )
    by_flight = points.filter(col("route").isNotNull()).groupBy("id")
    flights = by_flight.agg(
        min_by("route", time).alias("route"), endpoints.alias("ends")
    )
    return flights.select("id", "route.*", "ends")


def _with_airport_positions(flights: DataFrame) -> DataFrame:
    terminal_points = flights.select(inline("ends")).filter(
        col("altitude") < TERMINAL_ALTITUDE
    )
    location = struct(
        *(value.alias(name) for value, name in zip(median_point(POSITION), POSITION))
    )
    airports = materialize(
        terminal_points.groupBy("airport").agg(location.alias("place"))
    )
    for airport_column, name in zip(ROUTE, ("start", "end")):
        flights = look_up(flights, airports.toDF(airport_column, name), airport_column)
    return flights.drop("ends")


def _segment_deviations(points: DataFrame, flights: DataFrame) -> DataFrame:
    """Compute the mean cross-track `offset` and along-track `overshoot` per flight and segment."""
    start, end = (
        Point(f"{name}.latitude", f"{name}.longitude") for name in ("start", "end")
    )
    along_track, cross_track = along_and_cross_track_km(start, end, POSITION)
    projected = points.join(flights, "id").select(
        "id",
        *ROUTE,
        along_track.alias("along"),
        cross_track.alias("across"),
        distance_km(start, end).alias("length"),
    )
    clamped_along = least(greatest("along", lit(0.0)), "length")
    segment = least(
        floor(try_divide(clamped_along, "length") * TRACK_SEGMENTS),
        lit(TRACK_SEGMENTS - 1),
    )
    # Group by a struct: plain `id` would reuse the join's partitioning and prevent skew splitting.
    aggregated = projected.groupBy(
        struct("id", *ROUTE, segment.alias("stretch")).alias("key")
    ).agg(
        count("*").alias("points"),
        avg("across").alias("offset"),
        avg(col("along") - clamped_along).alias("overshoot"),
    )
    return aggregated.select("key.*", "points", "offset", "overshoot")
