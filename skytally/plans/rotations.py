"""Aircraft rotation analysis: utilization, turnaround times and delay propagation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    struct,
    to_date,
    try_subtract,
    when,
)

from skytally.functions.text import is_known
from skytally.functions.times import DAY, floor_to, from_epoch_seconds
from skytally.operators.ordered import (
    Ordering,
    partition_for_ordering,
    with_previous,
    with_running_max,
    with_running_sum,
)
from skytally.plans.entities import is_late, get_latest_flights
from skytally.runtime import materialize


def compute_turnarounds(details: DataFrame) -> DataFrame:
    """Pair each flight with its aircraft's previous leg and compute ground time if they connect."""
    flights, _ = _build_rotations(details)
    prev_arrival = col("previous.actual_arrival")
    ground_seconds = when(
        col("connected") & (prev_arrival > 0), col("actual_departure") - prev_arrival
    )
    return flights.filter(col("previous").isNotNull()).select(
        "id",
        "registration",
        col("previous.id").alias("previous_id"),
        "connected",
        ground_seconds.alias("ground_seconds"),
    )


def find_delay_chains(details: DataFrame) -> DataFrame:
    """Find flights delayed by a late inbound aircraft and trace each delay to its root flight.

    `root_id` is the aircraft's most recent earlier flight with no inherited delay, `depth` legs back.
    """
    flights, ordering = _build_rotations(details)
    inherits_delay = col("left_late") & col("connected") & col("previous.arrived_late")
    flights = with_running_sum(
        flights.withColumn("inherits", inherits_delay), ordering, lit(1), "leg"
    )
    root_candidate = when(~col("inherits"), struct("leg", "id"))
    depth = col("leg") - col("root.leg")
    return (
        with_running_max(flights, ordering, root_candidate, "root")
        .filter("inherits")
        .select(
            "id", "registration", col("root.id").alias("root_id"), depth.alias("depth")
        )
    )


def compute_daily_utilization(details: DataFrame) -> DataFrame:
    """Compute daily `airborne_seconds` and `departures` per aircraft.

    Idle days between an aircraft's first and last active day are zero-filled. Overlapping or
    adjacent flights are merged into one interval, so duplicates count once: each flight contributes
    only the time after the latest arrival of all earlier departures.
    """
    departure = col("actual_departure")
    arrival = col("actual_arrival")
    day = col("day")
    is_valid_flight = (
        is_known("registration")
        & (departure > 0)
        & try_subtract(arrival, departure).between(1, DAY)
    )
    by_departure = (
        get_latest_flights(details)
        .filter(is_valid_flight)
        .groupBy("registration", departure)
    )
    flights = materialize(by_departure.agg(F.max(arrival).alias("actual_arrival")))
    flights, ordering = partition_for_ordering(
        flights, ["registration"], ["actual_departure"], floor_to(departure, DAY)
    )
    flights = with_previous(
        with_running_max(flights, ordering, arrival, "landed"), ordering, ["landed"]
    )

    start = greatest(departure, "previous.landed")
    is_new_interval = coalesce(departure > col("previous.landed"), lit(True))
    next_active_day = lead(day).over(Window.partitionBy("registration").orderBy(day))
    is_active_day = (col("midnight") == day).cast("int")
    return (
        flights.filter(start < arrival)
        .withColumn(
            "day", explode(sequence(floor_to(start, DAY), arrival - 1, lit(DAY)))
        )
        .groupBy("registration", day)
        .agg(
            F.sum(least(arrival, day + DAY) - greatest(start, day)).alias("seconds"),
            count_if(is_new_interval & (departure >= day)).alias("spells"),
        )
        .withColumn("idle_until", coalesce(next_active_day - DAY, day))
        .withColumn("midnight", explode(sequence(day, "idle_until", lit(DAY))))
        .select(
            "registration",
            to_date(from_epoch_seconds("midnight")).alias("flight_date"),
            (col("seconds") * is_active_day).alias("airborne_seconds"),
            (col("spells") * is_active_day).alias("departures"),
        )
    )


def _build_rotations(details: DataFrame) -> tuple[DataFrame, Ordering]:
    """Return departed flights with their `previous` leg, and the per-aircraft ordering.

    `connected` is true when the previous leg's destination matches this flight's origin.
    """
    origin = col("origin_airport_iata")
    arrival_cols = ["id", "destination_airport_iata", "actual_arrival", "arrived_late"]
    departed_flights = materialize(
        get_latest_flights(details)
        .filter(is_known("registration") & (col("actual_departure") > 0))
        .withColumns(
            {"left_late": is_late("departure"), "arrived_late": is_late("arrival")}
        )
        .select("registration", "actual_departure", origin, "left_late", *arrival_cols)
    )
    flights, ordering = partition_for_ordering(
        departed_flights, ["registration"], ["actual_departure", "id"]
    )
    is_connected = is_known(origin) & origin.eqNullSafe(
        col("previous.destination_airport_iata")
    )
    return (
        with_previous(flights, ordering, arrival_cols).withColumn(
            "connected", is_connected
        ),
        ordering,
    )
