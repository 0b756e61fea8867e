"""Shared report definitions for flights, legs, movements, observations and name lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    try_subtract,
)

from skytally.functions.geo import POSITION, Point, is_valid
from skytally.functions.text import is_known
from skytally.operators.ordered import Ordering, partition_for_ordering, with_previous
from skytally.operators.ranking import latest_per_key, deduplicate_by_key

ROUTE = ("origin_airport_iata", "destination_airport_iata")
ORIGIN = Point("origin_airport_latitude", "origin_airport_longitude")
DESTINATION = Point("destination_airport_latitude", "destination_airport_longitude")

# A departure or arrival is on time up to this many seconds after its scheduled time.
ON_TIME_SECONDS = 900
# Minimum connection time for a passenger changing planes.
MIN_TRANSFER_SECONDS = 2700


def with_flat_times(details: DataFrame) -> DataFrame:
    """Flatten `time_details` into four `{scheduled,actual}_{departure,arrival}` columns."""
    time_columns = {
        f"{kind}_{event}": col(f"time_details.{kind}.{event}")
        for kind in ("scheduled", "actual")
        for event in ("departure", "arrival")
    }
    return details.withColumns(time_columns).drop("time_details")


def get_latest_flights(details: DataFrame) -> DataFrame:
    """Return the latest detail record for each flight, with flattened time columns."""
    return latest_per_key(with_flat_times(details), ["id"], ["run_ts"])


def has_route() -> Column:
    """Check that a flight's origin and destination are known and different."""
    origin, destination = map(col, ROUTE)
    return is_known(origin) & is_known(destination) & (origin != destination)


def has_schedule() -> Column:
    """Check that both scheduled times are set and in order. The feed also uses 0 for missing."""
    departure = col("scheduled_departure")
    return (departure > 0) & (col("scheduled_arrival") > departure)


def is_late(event: str) -> Column:
    """Check whether a flight's "departure" or "arrival" was late. False, not null, if unknown."""
    scheduled = col(f"scheduled_{event}")
    delay = try_subtract(f"actual_{event}", scheduled)
    return coalesce((scheduled > 0) & (delay > ON_TIME_SECONDS), lit(False))


def get_scheduled_legs(details: DataFrame) -> DataFrame:
    """Return the airports, times and airline of each flight with a valid route and schedule."""
    flights = get_latest_flights(details).filter(has_route() & has_schedule())
    return flights.select(
        col("origin_airport_iata").alias("origin"),
        col("destination_airport_iata").alias("destination"),
        col("scheduled_departure").alias("departure"),
        col("scheduled_arrival").alias("arrival"),
        "airline_iata",
    )


def explode_movements(flights: DataFrame) -> DataFrame:
    """Explode each flight into departure and arrival rows with their `airport`, in one pass."""
    movements = [
        struct(col(column).alias("airport"), lit(is_departure).alias("is_departure"))
        for column, is_departure in zip(ROUTE, (True, False))
    ]
    return flights.select("*", inline(array(*movements)))


def movement_count_aggregates() -> list[Column]:
    """Return aggregates that count departures and arrivals in `explode_movements` output."""
    is_departure = col("is_departure")
    return [
        count_if(is_departure).alias("departures"),
        count_if(~is_departure).alias("arrivals"),
    ]


def count_movements(flights: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Count `departures` and `arrivals` for each `airport` with traffic, in a single shuffle."""
    return (
        explode_movements(flights)
        .groupBy(*group_keys, "airport")
        .agg(*movement_count_aggregates())
    )


def has_position_fix() -> Column:
    """Check that a position record has a timestamp and valid coordinates."""
    return col("position_time").isNotNull() & is_valid(POSITION)


def is_airborne() -> Column:
    """Check that a position record shows an airborne aircraft with valid coordinates."""
    return (col("on_ground") == 0) & is_valid(POSITION)


def with_previous_observation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate by flight and run, and add a `previous` struct of `columns` lagged per flight."""
    df, ordering = partition_for_ordering(df, ["id"], ["run_ts"], to_date("run_ts"))
    return with_previous(deduplicate_by_key(df, ["id", "run_ts"]), ordering, columns)


def with_previous_run(runs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a `previous` struct of `columns` from the preceding run. Expects one row per run."""
    return with_previous(runs, Ordering([], ["run_ts"], to_date("run_ts")), columns)


def get_airline_names(airlines: DataFrame) -> DataFrame:
    """Return one `name` per `airline_iata`, taking the minimum for duplicate codes."""
    return airlines.groupBy(col("code").alias("airline_iata")).agg(
        F.min("name").alias("name")
    )


def get_airport_names(airports: DataFrame) -> DataFrame:
    """Return one `name` per `airport` code, taking the minimum for duplicate codes."""
    return airports.groupBy(col("iata").alias("airport")).agg(
        F.min("name").alias("name")
    )
