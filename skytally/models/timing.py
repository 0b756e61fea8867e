"""Models for flight duration, late arrival probability and time to landing.

Each model trains on flights last seen before the `cutoff` date and scores all other flights.
Predictions are returned alongside the actual value where available.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    nvl2,
    percentile_approx,
    sqrt,
    when,
)

from skytally.functions.geo import POSITION, distance_km, is_valid
from skytally.functions.times import DAY, HOUR, MINUTE, epoch_seconds, timestamp_literal
from skytally.models.linear import fit_median, fit_probability
from skytally.operators.lookup import look_up
from skytally.plans.entities import (
    DESTINATION,
    ORIGIN,
    has_schedule,
    is_late,
    get_latest_flights,
    with_flat_times,
)
from skytally.runtime import materialize

# Fallback when there is no training data: an airliner flying at 800 km/h.
_SECONDS_PER_KM = 4.5
# Schedules have five-minute granularity, so smaller errors are treated as noise.
_NOISE_SECONDS = 5.0 * MINUTE
# Number of training flights at which an aircraft model's pace factor gets half weight.
_PACE_PRIOR_FLIGHTS = 5


def scheduled_durations(details: DataFrame, cutoff: date) -> DataFrame:
    """Compute `predicted_duration` from route distance and a pace factor per aircraft model."""
    flights = materialize(
        get_latest_flights(details)
        .filter(is_valid(ORIGIN) & is_valid(DESTINATION))
        .select(
            "id",
            "run_ts",
            "aircraft_model",
            distance_km(ORIGIN, DESTINATION).alias("km"),
            _scheduled_seconds().alias("duration"),
        )
    )
    is_training = col("duration").isNotNull() & (
        col("run_ts") < timestamp_literal(cutoff)
    )
    training = flights.filter(is_training)
    km = col("km")

    fitted = fit_median(training, [km, sqrt(km)], "duration", _NOISE_SECONDS)
    baseline = greatest(coalesce(fitted, km * _SECONDS_PER_KM), lit(_NOISE_SECONDS))
    pace_weight = count("*") / (count("*") + _PACE_PRIOR_FLIGHTS)
    pace_factor = (
        percentile_approx(col("duration") / baseline, 0.5, 1000) ** pace_weight
    )
    pace_factors = materialize(
        training.groupBy("aircraft_model").agg(pace_factor.alias("pace"))
    )

    predicted = baseline * coalesce("pace", lit(1.0))
    to_score = look_up(flights.filter(~is_training), pace_factors, "aircraft_model")
    return to_score.select("id", "duration", predicted.alias("predicted_duration"))


def late_arrivals(details: DataFrame, cutoff: date) -> DataFrame:
    """Predict the `probability` of a late arrival from departure delay and scheduled duration."""
    is_completed = (col("actual_departure") > 0) & (col("actual_arrival") > 0)
    flights = materialize(
        get_latest_flights(details)
        .filter(has_schedule() & is_completed)
        .select(
            "id",
            "run_ts",
            is_late("arrival").alias("late"),
            (col("actual_departure") - col("scheduled_departure")).alias("delay"),
            _scheduled_seconds().alias("duration"),
        )
    )
    is_training = col("run_ts") < timestamp_literal(cutoff)
    # Clamp the delay: beyond +/-1 hour the outcome is certain, and any exceptions are bad data.
    features = [_clamp(col("delay"), -HOUR, HOUR), log("duration")]
    probability = fit_probability(flights.filter(is_training), features, "late")
    return flights.filter(~is_training).select(
        "id", "late", probability.alias("probability")
    )


def times_to_landing(details: DataFrame, cutoff: date) -> DataFrame:
    """Compute `predicted_seconds` until landing for each airborne flight in each run.

    The model combines remaining distance with the scheduled duration minus the time elapsed since
    the actual departure.
    """
    examples = materialize(_airborne_examples(details))
    is_before_cutoff = col("last_run") < timestamp_literal(cutoff)
    is_training = col("seconds_left").isNotNull() & is_before_cutoff
    km = col("km")
    scheduled_remaining = col("by_schedule")
    features = [
        km,
        coalesce(scheduled_remaining, lit(0)),
        scheduled_remaining.isNull(),
        nvl2(scheduled_remaining, lit(0), km),
    ]
    fitted = fit_median(
        examples.filter(is_training), features, "seconds_left", _NOISE_SECONDS
    )
    predicted = greatest(coalesce(fitted, km * _SECONDS_PER_KM), lit(0.0))
    to_score = examples.filter(~is_training)
    return to_score.select(
        "id", "run_ts", "seconds_left", predicted.alias("predicted_seconds")
    )


def _airborne_examples(details: DataFrame) -> DataFrame:
    snapshot_time = epoch_seconds("run_ts")
    landing_time = col("landing")
    is_en_route = (col("actual_departure") > 0) & col("actual_arrival").isNull()
    # Remaining distances above the route length and schedules of a day or more are data errors.
    route_km = when(is_valid(ORIGIN), distance_km(ORIGIN, DESTINATION))
    duration = when(_scheduled_seconds() < DAY, _scheduled_seconds().cast("double"))
    scheduled_remaining = duration - _clamp(
        snapshot_time - col("actual_departure"), 0, duration
    )
    snapshots = (
        with_flat_times(details)
        .filter(is_en_route & is_valid(POSITION) & is_valid(DESTINATION))
        .select(
            "id",
            "run_ts",
            least(distance_km(POSITION, DESTINATION), route_km).alias("km"),
            scheduled_remaining.alias("by_schedule"),
        )
        .dropDuplicates(["id", "run_ts"])
    )
    outcomes = get_latest_flights(details).select(
        "id", col("run_ts").alias("last_run"), col("actual_arrival").alias("landing")
    )
    examples = look_up(snapshots, materialize(outcomes), "id")
    return examples.withColumn(
        "seconds_left", when(landing_time > snapshot_time, landing_time - snapshot_time)
    ).drop("landing")


def _scheduled_seconds() -> Column:
    return when(has_schedule(), col("scheduled_arrival") - col("scheduled_departure"))


def _clamp(value: Column, low: Column | int, high: Column | int) -> Column:
    return least(greatest(value, lit(low)), lit(high))
