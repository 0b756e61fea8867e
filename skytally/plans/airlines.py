"""Per-airline metrics: flight distance, fleet, punctuality and peak concurrent flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    min_by,
    nvl2,
    struct,
    when,
)

from skytally.functions.geo import distance_km, is_valid
from skytally.functions.text import is_known
from skytally.functions.times import DAY, HOUR, floor_to
from skytally.operators.lookup import look_up
from skytally.operators.ordered import Ordering, with_running_sum
from skytally.operators.ranking import count_by, first_per_group, most_frequent_value
from skytally.plans.cleaning import with_aircraft_country
from skytally.plans.entities import (
    DESTINATION,
    ON_TIME_SECONDS,
    ORIGIN,
    ROUTE,
    has_schedule,
    get_latest_flights,
)


def compute_longest_distances(details: DataFrame) -> DataFrame:
    """Return each airline's longest flight, airport to airport, and `total_km` over all flights."""
    flight_cols = ["id", *ROUTE, "distance_km"]
    longest = min_by(struct(*flight_cols), struct(-col("distance_km"), "id"))
    return (
        get_latest_flights(details)
        .filter(is_known("airline_iata") & is_valid(ORIGIN) & is_valid(DESTINATION))
        .withColumn(
            "distance_km", F.round(distance_km(ORIGIN, DESTINATION)).cast("long")
        )
        .groupBy("airline_iata")
        .agg(longest.alias("longest"), F.sum("distance_km").alias("total_km"))
        .select("airline_iata", "longest.*", "total_km")
    )


def build_fleet_profiles(details: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Summarize each airline's aircraft, models and countries of registration.

    An aircraft's airline and model come from its latest observation.
    """
    observations = details.filter(
        is_known("registration") & is_known("airline_iata") & is_known("aircraft_model")
    )
    aircraft = first_per_group(observations, ["registration"], [desc("run_ts"), "id"])
    airline = "airline_iata"
    model = "aircraft_model"
    country = "aircraft_country"
    # Each row holds the count for either a model or a country; the other column is null.
    counts = (
        with_aircraft_country(aircraft, prefixes)
        .groupingSets([[airline, model], [airline, country]], airline, model, country)
        .agg(count("*").alias("tally"))
    )
    model_count, country_count = (
        nvl2(name, "tally", lit(0)) for name in (model, country)
    )
    return counts.groupBy(airline).agg(
        F.sum(model_count).alias("aircraft"),
        count(model).alias("models"),
        most_frequent_value(model, "tally").alias("main_model"),
        most_frequent_value(country, "tally").alias("main_country"),
        (F.sum(country_count) - F.max(country_count)).alias("foreign_aircraft"),
    )


def compute_punctuality(details: DataFrame) -> DataFrame:
    """Compute each airline's on-time share and mean, exact median and p90 arrival delay in seconds.

    Percentiles come from a cumulative histogram with one-second bins, so an airline's delays are
    never collected in a single task.
    """
    scheduled = col("scheduled_arrival")
    actual = col("actual_arrival")
    airline = "airline_iata"
    delay = col("delay")
    flight_count = col("tally")
    landed = get_latest_flights(details).filter(
        is_known(airline) & (scheduled > 0) & (actual > 0)
    )
    histogram = count_by(
        landed, [airline, (actual - scheduled).alias("delay")], "tally"
    )
    totals = histogram.groupBy(airline).agg(F.sum(flight_count).alias("flights"))
    by_delay = Ordering([airline], [delay], slice_by=floor_to(delay, HOUR))
    cumulative_counts = with_running_sum(histogram, by_delay, flight_count, "so_far")

    def weighted_mean(value: Column) -> Column:
        return F.sum(flight_count * value.cast("double")) / F.sum(flight_count)

    def percentile(percent: int) -> Column:
        return F.min(when(col("so_far") * 100 >= col("flights") * percent, delay))

    return (
        look_up(cumulative_counts, totals, airline)
        .groupBy(airline, "flights")
        .agg(
            weighted_mean(delay <= ON_TIME_SECONDS).alias("on_time_share"),
            weighted_mean(delay).alias("mean_delay"),
            percentile(50).alias("median_delay"),
            percentile(90).alias("p90_delay"),
        )
    )


def compute_peak_concurrent_flights(details: DataFrame) -> DataFrame:
    """Return each airline's peak number of concurrent scheduled flights and when it first occurs."""
    flights = get_latest_flights(details).filter(
        is_known("airline_iata") & has_schedule()
    )
    events = [
        struct(col(time_col).alias("time"), lit(delta).alias("change"))
        for time_col, delta in (("scheduled_departure", 1), ("scheduled_arrival", -1))
    ]
    timeline = (
        flights.select("airline_iata", inline(array(*events)))
        .groupBy("airline_iata", "time")
        .agg(
            F.sum("change").alias("net"),
            count_if(col("change") > 0).alias("departures"),
        )
    )
    by_time = Ordering(["airline_iata"], ["time"], slice_by=floor_to("time", DAY))
    concurrent_counts = with_running_sum(timeline, by_time, col("net"), "under_way")
    return concurrent_counts.groupBy("airline_iata").agg(
        F.sum("departures").alias("flights"),
        F.max("under_way").alias("peak_flights"),
        min_by("time", struct(-col("under_way"), "time")).alias("peak_time"),
    )
