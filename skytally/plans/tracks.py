"""Flight track reconstruction from position snapshots and flight detail trails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    posexplode,
    sequence,
    try_divide,
    try_subtract,
    when,
)

from skytally.functions.geo import POSITION, Point, between, distance_km, is_valid
from skytally.functions.times import DAY, HOUR, floor_to
from skytally.operators.ordered import (
    Ordering,
    partition_for_ordering,
    with_next,
    with_previous,
    with_running_sum,
)
from skytally.operators.ranking import latest_per_key
from skytally.plans.entities import DESTINATION, ORIGIN, has_position_fix

# Upper bound on the ground speed of any aircraft in the feed.
MAX_SPEED_KMH = 1500

_STEP_START = Point("previous.latitude", "previous.longitude")


def merge_trails(details: DataFrame) -> DataFrame:
    """Deduplicate trail points by flight and `ts`, and number them in time order.

    Keeps the point from the latest fetch, breaking ties by lowest index in the trail.
    """
    points = (
        details.select("id", "run_ts", posexplode("trail").alias("index", "point"))
        .select("id", "run_ts", "index", "point.*")
        .filter(col("ts").isNotNull())
    )
    points, ordering = partition_for_ordering(
        points, ["id"], ["ts"], floor_to("ts", DAY)
    )
    latest_points = latest_per_key(points, ["id", "ts"], ["run_ts", -col("index")])
    numbered_points = with_running_sum(latest_points, ordering, lit(1), "point_number")
    return numbered_points.select("id", "ts", "point_number", "lat", "lng", "alt")


def compute_track_steps(positions: DataFrame) -> DataFrame:
    """Add `previous_time`, `seconds`, `distance_km` and `speed_kmh` relative to the previous point.

    Points are deduplicated by flight and `position_time`, keeping the latest run.
    """
    return _with_steps(*_get_track_points(positions))


def resample_tracks(
    positions: DataFrame,
    interval_seconds: int = 300,
    max_gap_seconds: int = HOUR,
    max_speed_kmh: float = MAX_SPEED_KMH,
) -> DataFrame:
    """Resample each flight's position and altitude at multiples of `interval_seconds`.

    A jump is a step faster than `max_speed_kmh`. Outliers with a jump on both sides are dropped
    first. The remaining points are interpolated along great circles, except across jumps or gaps
    longer than `max_gap_seconds`. Nothing is extrapolated.
    """
    end_time = col("position_time")
    ts = col("ts")
    start_time = col("previous_time")
    is_jump = coalesce(col("speed_kmh") > max_speed_kmh, lit(False))
    points, ordering = _get_track_points(positions)
    flagged = (
        _with_steps(points, ordering).withColumn("is_jump", is_jump).drop("previous")
    )
    flagged_with_next = with_next(flagged, ordering, ["is_jump"])
    valid_points = flagged_with_next.filter(
        ~(col("is_jump") & col("next.is_jump").eqNullSafe(True))
    ).drop("next")

    is_usable = ~is_jump & (col("seconds") <= max_gap_seconds)
    steps = _with_steps(valid_points, ordering).withColumn("is_usable", is_usable)
    steps = with_next(steps, ordering, ["is_usable"])
    # Assign the boundary shared by two usable steps to the later one to avoid duplicate rows.
    upper_bound = when(col("next.is_usable"), end_time - 1).otherwise(end_time)
    first_ts = floor_to(start_time + interval_seconds - 1, interval_seconds)
    last_ts = floor_to(upper_bound, interval_seconds)
    usable_steps = steps.filter(col("is_usable") & (first_ts <= last_ts))
    fraction = (ts - start_time) / col("seconds")
    step_km = col("distance_km")
    altitude_delta = col("altitude").cast("double") - col("previous.altitude")
    interpolated = {
        name: when(step_km > 0, coordinate).otherwise(col(name))
        for name, coordinate in zip(
            POSITION, between(_STEP_START, POSITION, fraction, step_km)
        )
    } | {"altitude": col("previous.altitude") + fraction * altitude_delta}

    def resample_column(name: str) -> Column:
        endpoint_value = when(ts == end_time, col(name)).when(
            ts == start_time, col("previous")[name]
        )
        # Adding zero normalizes -0.0 to 0.0.
        return (endpoint_value.otherwise(interpolated[name]) + 0.0).alias(name)

    samples = usable_steps.withColumn(
        "ts", explode(sequence(first_ts, last_ts, lit(interval_seconds)))
    )
    return samples.select("id", "ts", *map(resample_column, interpolated))


def detect_position_jumps(
    positions: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH
) -> DataFrame:
    """Return steps with an implied speed above `max_speed_kmh`. One outlier produces two jumps."""
    jumps = compute_track_steps(positions).filter(col("speed_kmh") > max_speed_kmh)
    return jumps.select(
        "id", "position_time", "previous_time", "distance_km", "speed_kmh"
    )


def summarize_tracks(positions: DataFrame) -> DataFrame:
    """Summarize each track's distance, maximum altitude and time coverage, including jumps."""
    return (
        compute_track_steps(positions)
        .groupBy("id")
        .agg(
            count("*").alias("points"),
            F.min("position_time").alias("first_time"),
            F.max("position_time").alias("last_time"),
            coalesce(F.sum("distance_km"), lit(0.0)).alias("track_km"),
            F.max("seconds").alias("longest_gap"),
            F.max("altitude").alias("max_altitude"),
        )
    )


def compute_trip_progress(details: DataFrame) -> DataFrame:
    """Compute remaining distance, distance flown and fraction completed per flight and run."""
    valid_details = details.filter(is_valid(POSITION) & is_valid(DESTINATION))
    distances = valid_details.select(
        "id",
        "run_ts",
        distance_km(POSITION, DESTINATION).alias("remaining_km"),
        when(is_valid(ORIGIN), distance_km(ORIGIN, POSITION)).alias("flown_km"),
    )
    progress = try_divide("flown_km", col("flown_km") + col("remaining_km"))
    return distances.dropDuplicates(["id", "run_ts"]).withColumn("progress", progress)


def _get_track_points(positions: DataFrame) -> tuple[DataFrame, Ordering]:
    time_col = "position_time"
    points, ordering = partition_for_ordering(
        positions.filter(has_position_fix()),
        ["id"],
        [time_col],
        floor_to(time_col, DAY),
    )
    return latest_per_key(points, ["id", time_col], ["run_ts"]), ordering


def _with_steps(points: DataFrame, ordering: Ordering) -> DataFrame:
    point_cols = ["position_time", *POSITION, "altitude"]
    steps = with_previous(points, ordering, point_cols).withColumns(
        {
            "previous_time": col("previous.position_time"),
            "seconds": try_subtract("position_time", "previous.position_time"),
            "distance_km": distance_km(_STEP_START, POSITION),
        }
    )
    return steps.withColumn("speed_kmh", col("distance_km") / (col("seconds") / HOUR))
