"""The seven headline queries over all stored details. Each applies only the cleaning it needs."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import cleaning, results
from skytally.sources.tables import Tables


def most_active_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by flight count, using names from the airline directory."""
    tables = Tables(spark, data_dir)
    return results.rank_airlines(_read_complete_details(tables), tables["airlines"])


def top_regional_airline_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airline with the most flights within each continent."""
    tables = Tables(spark, data_dir)
    return results.find_top_regional_airlines(
        cleaning.with_continents(_read_complete_details(tables), tables["countries"])
    )


def longest_ongoing_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight with the longest scheduled duration, with its airline and countries."""
    tables = Tables(spark, data_dir)
    flights = cleaning.with_corrected_countries(
        cleaning.with_estimated_duration(_read_complete_details(tables))
    )
    return results.find_longest_flight(flights, tables["airlines"])


def average_flight_duration_per_continent(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the average scheduled duration of regional flights per continent."""
    tables = Tables(spark, data_dir)
    flights = cleaning.with_continents(
        _read_complete_details(tables), tables["countries"]
    )
    return results.compute_average_regional_duration(
        cleaning.with_estimated_duration(flights)
    )


def most_active_aircraft_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank aircraft manufacturers by flight count."""
    return results.rank_manufacturers(
        cleaning.with_manufacturer(_read_complete_details(Tables(spark, data_dir)))
    )


def top_3_aircrafts_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most-used aircraft models for each country of registration."""
    tables = Tables(spark, data_dir)
    flights = cleaning.with_aircraft_country(
        _read_complete_details(tables), tables["registration_prefixes"]
    )
    return results.find_top_models_per_country(flights)


def airport_with_max_diff_departure_arrival(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rank airports by departure/arrival imbalance, excluding those with no departures."""
    tables = Tables(spark, data_dir)
    return results.compute_airport_imbalance(
        _read_complete_details(tables), tables["airports"]
    )


def airport_imbalance_with_inbound_only(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rank airports by departure/arrival imbalance, including those with only arrivals."""
    tables = Tables(spark, data_dir)
    return results.compute_airport_imbalance(
        _read_complete_details(tables), tables["airports"], keep_inbound_only=True
    )


def _read_complete_details(tables: Tables) -> DataFrame:
    return cleaning.filter_complete_rows(tables["flights_detailed"])
