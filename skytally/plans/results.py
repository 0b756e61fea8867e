"""The seven headline results, computed from cleaned flights.

Each result accepts `per`, a list of extra grouping columns. A backfill passes `run_ts` to recompute
the full history in one pass instead of one job per run. Flight counts are aggregated before joining
to reference tables, and ties are broken deterministically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, desc, desc_nulls_last, when

from skytally.functions.text import NOT_AVAILABLE
from skytally.operators.lookup import broadcast_if_small, look_up
from skytally.operators.ranking import count_by, first_per_group, top_n_per_group
from skytally.plans.cleaning import COUNTRY_NAME_COLUMNS
from skytally.plans.entities import get_airline_names, count_movements


def rank_airlines(
    flights: DataFrame, airlines: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Rank airlines by flight count.

    Codes missing from `airlines` are dropped, and duplicate codes produce one row per match.
    """
    commercial_flights = flights.filter(col("airline_iata") != NOT_AVAILABLE)
    airline_names = airlines.select(col("code").alias("airline_iata"), "name")
    return (
        count_by(commercial_flights, [*per, "airline_iata"], "number_of_flights")
        .join(broadcast_if_small(airline_names), "airline_iata")
        .select(*per, "name", "number_of_flights")
        .orderBy(*per, desc("number_of_flights"), "name")
    )


def filter_regional_flights(flights: DataFrame) -> DataFrame:
    """Keep flights whose origin and destination are on the same continent."""
    return flights.filter(col("origin_continent") == col("destination_continent"))


def find_top_regional_airlines(
    flights: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the airline with the most regional flights per continent, counting 'N/A' as one."""
    keys = [*per, "origin_continent"]
    counts = count_by(
        filter_regional_flights(flights), [*keys, "airline_iata"], "number_of_flights"
    )
    return select_top_airlines(counts, keys).orderBy(*keys)


def select_top_airlines(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest `number_of_flights` per `keys`, breaking ties by lowest code."""
    return first_per_group(counts, keys, [desc("number_of_flights"), "airline_iata"])


def find_longest_flight(
    flights: DataFrame, airlines: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the longest scheduled flight with its airline name. Outliers are not filtered."""
    duration_col = "estimated_flight_duration"
    label_cols = ["name", *COUNTRY_NAME_COLUMNS]
    order_by = [desc_nulls_last(duration_col), "id", *map(asc_nulls_last, label_cols)]
    enriched = look_up(flights, get_airline_names(airlines), "airline_iata")
    return first_per_group(
        enriched.select(*per, "id", duration_col, *label_cols), per, order_by
    )


def compute_average_regional_duration(
    flights: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Average the positive durations of regional flights per continent; null if there are none."""
    duration = col("estimated_flight_duration")
    avg_duration = avg(when(duration > 0, duration)).alias("average_flight_duration")
    return (
        filter_regional_flights(flights)
        .groupBy(*per, "origin_continent")
        .agg(avg_duration)
    )


def rank_manufacturers(flights: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Rank aircraft manufacturers by flight count."""
    identified_flights = flights.filter(col("aircraft_manufacturer") != NOT_AVAILABLE)
    counts = count_by(
        identified_flights, [*per, "aircraft_manufacturer"], "number_of_flights"
    )
    return counts.orderBy(*per, desc("number_of_flights"), "aircraft_manufacturer")


def find_top_models_per_country(
    flights: DataFrame, per: Sequence[str] = (), top_n: int = 3
) -> DataFrame:
    """Return the `top_n` aircraft models by flight count for each country of registration."""
    keys = [*per, "aircraft_country"]
    flights_with_country = flights.filter(col("aircraft_country").isNotNull())
    counts = count_by(flights_with_country, [*keys, "aircraft_model"], "count")
    return top_n_per_group(
        counts, keys, [desc("count"), "aircraft_model"], top_n, "rank"
    )


def compute_airport_imbalance(
    flights: DataFrame,
    airports: DataFrame,
    per: Sequence[str] = (),
    keep_inbound_only: bool = False,
) -> DataFrame:
    """Rank airports by the absolute difference between departures and arrivals.

    Returns one row per matching entry in `airports`. Airports with no departures are excluded
    unless `keep_inbound_only` is set.
    """
    movements = count_movements(flights, per)
    if not keep_inbound_only:
        movements = movements.filter(col("departures") > 0)
    airport_names = airports.select(col("iata").alias("airport"), "name")
    imbalance = F.abs(col("departures") - col("arrivals"))
    return (
        movements.join(broadcast_if_small(airport_names), "airport")
        .select(*per, "name", "departures", "arrivals", imbalance.alias("diff"))
        .orderBy(*per, desc("diff"), "name")
    )


def build_all_results(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    per: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return the seven results as lazy DataFrames, keyed by their published names."""
    return {
        "most_active_airline": rank_airlines(flights, airlines, per),
        "top_regional_airline_per_continent": find_top_regional_airlines(flights, per),
        "longest_ongoing_flight": find_longest_flight(flights, airlines, per),
        "average_flight_duration_per_continent": compute_average_regional_duration(
            flights, per
        ),
        "most_active_aircraft_manufacturer": rank_manufacturers(flights, per),
        "top_3_aircrafts_per_country": find_top_models_per_country(flights, per),
        "airport_with_max_diff_departure_arrival": compute_airport_imbalance(
            flights, airports, per
        ),
    }
