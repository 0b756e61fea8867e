"""Track flights across runs: change detection, as-of joins and duplicate id resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    to_date,
)

from skytally.functions.text import is_known
from skytally.operators.lookup import look_up
from skytally.operators.ordered import as_of_join
from skytally.plans.entities import (
    get_latest_flights,
    with_flat_times,
    with_previous_observation,
)
from skytally.runtime import materialize

TRACKED_FIELDS = (
    "destination_airport_iata",
    "registration",
    "scheduled_departure",
    "scheduled_arrival",
)


def build_change_log(details: DataFrame) -> DataFrame:
    """Return diversions, aircraft swaps and schedule changes, one row per flight, run and field."""
    comparisons = [
        struct(
            lit(field).alias("field"),
            col(f"previous.{field}").cast("string").alias("old_value"),
            col(field).cast("string").alias("new_value"),
        )
        for field in TRACKED_FIELDS
    ]
    return (
        with_previous_observation(with_flat_times(details), TRACKED_FIELDS)
        .filter(col("previous").isNotNull())
        .select("id", "run_ts", inline(array(*comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def join_details_as_of(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Join each position record to its flight's latest details fetched at or before its run."""
    value_columns = ["aircraft_model", "destination_airport_iata", "scheduled_arrival"]
    observations = positions.select("id", "run_ts")
    history = with_flat_times(details).select("id", "run_ts", *value_columns)
    matched = as_of_join(observations, history, ["id"], "run_ts", to_date("run_ts"))
    return matched.select("id", "run_ts", "match.*").toDF(
        "id", "run_ts", "detail_run_ts", *value_columns
    )


def assign_trip_ids(details: DataFrame) -> DataFrame:
    """Map each flight id to a canonical `trip_id`, with the trip's id count as `trip_size`.

    Ids belong to the same trip when they share a known aircraft, origin and scheduled departure.
    """
    trip_keys = ["registration", "origin_airport_iata", "scheduled_departure"]
    flights = materialize(get_latest_flights(details).select("id", *trip_keys))
    registration, origin, departure = map(col, trip_keys)
    has_trip_keys = is_known(registration) & is_known(origin) & (departure > 0)
    duplicate_trips = (
        flights.filter(has_trip_keys)
        .groupBy(*trip_keys)
        .agg(F.min("id").alias("trip_id"), count("*").alias("trip_size"))
        .filter(col("trip_size") > 1)
    )
    return look_up(flights, materialize(duplicate_trips), trip_keys).select(
        "id",
        coalesce("trip_id", "id").alias("trip_id"),
        coalesce("trip_size", lit(1)).alias("trip_size"),
    )
