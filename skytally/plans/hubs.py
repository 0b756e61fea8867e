"""Schedule-based airport metrics: peak hours and available connections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, nvl2, struct, when

from skytally.functions.text import is_known, known_or_null
from skytally.functions.times import HOUR
from skytally.operators.ordered import with_forward_sum
from skytally.operators.ranking import count_by
from skytally.plans.entities import (
    MIN_TRANSFER_SECONDS,
    get_latest_flights,
    explode_movements,
    get_scheduled_legs,
)
from skytally.runtime import materialize

MAX_TRANSFER_SECONDS = 4 * HOUR


def find_peak_hours(details: DataFrame) -> DataFrame:
    """Return each airport's total scheduled movements and peak rolling hour (earliest on ties)."""
    departure = col("scheduled_departure")
    arrival = col("scheduled_arrival")
    time = when(col("is_departure"), departure).otherwise(arrival)
    movements = explode_movements(get_latest_flights(details)).filter(
        is_known("airport") & (time > 0)
    )
    timeline = count_by(movements, ["airport", time.alias("time")], "tally")
    return (
        with_forward_sum(
            timeline, ["airport"], "time", "tally", "in_hour", start=0, end=HOUR - 1
        )
        .groupBy("airport")
        .agg(
            F.sum("tally").alias("movements"),
            F.max("in_hour").alias("peak_movements"),
            min_by("time", struct(-col("in_hour"), "time")).alias("peak_start"),
        )
    )


def count_connections(
    details: DataFrame,
    min_transfer: int = MIN_TRANSFER_SECONDS,
    max_transfer: int = MAX_TRANSFER_SECONDS,
) -> DataFrame:
    """Count arrival-departure connections per airport, excluding flights back to the origin.

    Four rolling counts avoid materializing the pairs: departures in an arrival's transfer window
    minus those back to its origin, both overall and for the same airline. A task needs at most
    twice `max_transfer` seconds of an airport's schedule to be co-located.
    """
    legs = materialize(get_scheduled_legs(details))
    arrivals = _count_movements_with_scopes(
        legs, airport="destination", other_end="origin", time="arrival"
    )
    departures = _count_movements_with_scopes(
        legs, airport="origin", other_end="destination", time="departure"
    )
    timeline = arrivals.withColumnRenamed("flights", "arriving").unionByName(
        departures.withColumnRenamed("flights", "leaving"), allowMissingColumns=True
    )
    # The rolling counts are added directly to each arrival row, which avoids a join.
    for name, keys in (("back", ["airport", "other_end"]), ("any", ["airport"])):
        airline_scope = {f"own_{name}": "airline"}
        timeline = with_forward_sum(
            timeline,
            keys,
            "time",
            "leaving",
            name,
            min_transfer,
            max_transfer,
            airline_scope,
        )

    arrival_count = col("arriving")
    onward_count = col("any") - col("back")
    same_airline_count = nvl2("airline", col("own_any") - col("own_back"), lit(0))
    return (
        timeline.filter(arrival_count.isNotNull() & (onward_count > 0))
        .groupBy("airport")
        .agg(
            F.sum(arrival_count * onward_count).alias("connections"),
            F.sum(arrival_count * same_airline_count).alias("same_airline"),
            F.sum(arrival_count).alias("connecting_arrivals"),
        )
    )


def _count_movements_with_scopes(
    legs: DataFrame, airport: str, other_end: str, time: str
) -> DataFrame:
    """Count movements by airport, time and the rolling-count scopes `other_end` and `airline`."""
    group_keys = ["airport", "time", "other_end", "airline"]
    movements = legs.select(airport, time, other_end, known_or_null("airline_iata"))
    return count_by(movements.toDF(*group_keys), group_keys, "flights")
