"""Reports on airlines, airports, routes and the flight network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.times import today
from skytally.plans import airlines, estimates, hubs, network, traffic
from skytally.sources.tables import Tables


def daily_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by distinct flights per day."""
    tables = Tables(spark, data_dir)
    return traffic.compute_daily_airline_ranks(tables["flights"], tables["airlines"])


def daily_airport_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily outbound and inbound flights per airport, with a running balance."""
    tables = Tables(spark, data_dir)
    return traffic.compute_daily_airport_balances(
        tables["flights_detailed"], tables["airports"]
    )


def continent_flow_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic matrix between continents, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return traffic.compute_continent_flows(
        tables["flights_detailed"], tables["countries"]
    )


def busiest_routes_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten busiest routes per origin continent and the top airline on each route."""
    tables = Tables(spark, data_dir)
    return traffic.find_busiest_routes(tables["flights_detailed"], tables["countries"])


def manufacturer_share_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's flight share and active aircraft per origin continent."""
    tables = Tables(spark, data_dir)
    return traffic.compute_manufacturer_shares(
        tables["flights_detailed"], tables["countries"]
    )


def longest_flights_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's longest flight by distance and its total distance flown."""
    return airlines.compute_longest_distances(
        Tables(spark, data_dir)["flights_detailed"]
    )


def airline_fleet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each airline's fleet: size, top model, top country and aircraft registered elsewhere."""
    tables = Tables(spark, data_dir)
    return airlines.build_fleet_profiles(
        tables["flights_detailed"], tables["registration_prefixes"]
    )


def airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each airline's arrival delays relative to the schedule."""
    return airlines.compute_punctuality(Tables(spark, data_dir)["flights_detailed"])


def peak_ongoing_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent scheduled flights per airline."""
    return airlines.compute_peak_concurrent_flights(
        Tables(spark, data_dir)["flights_detailed"]
    )


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's busiest rolling hour by scheduled movements."""
    return hubs.find_peak_hours(Tables(spark, data_dir)["flights_detailed"])


def hub_connection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scheduled one-stop connections available at each airport."""
    return hubs.count_connections(Tables(spark, data_dir)["flights_detailed"])


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each airline's distinct aircraft and flight counts, per day and overall."""
    return estimates.estimate_distinct_aircraft(Tables(spark, data_dir)["flights"])


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate scheduled duration quantiles per continent to show spread that the mean hides."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_duration_quantiles(
        tables["flights_detailed"], tables["countries"]
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes in the live flight feed."""
    return estimates.find_frequent_routes(Tables(spark, data_dir)["flights"])


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the flight network."""
    return network.compute_airport_pagerank(Tables(spark, data_dir)["flights_detailed"])


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected airports."""
    return network.detect_airport_communities(
        Tables(spark, data_dir)["flights_detailed"]
    )


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return network.find_airline_components(Tables(spark, data_dir)["flights_detailed"])


def fewest_legs_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs from the busiest hub to each airport."""
    return network.find_fewest_legs_from_hub(
        Tables(spark, data_dir)["flights_detailed"]
    )


def earliest_arrival_from_hub(
    spark: SparkSession, data_dir: str, leaving: date | None = None
) -> DataFrame:
    """Find each airport's earliest scheduled arrival from the busiest hub (default: leave today)."""
    details_df = Tables(spark, data_dir)["flights_detailed"]
    return network.find_earliest_arrivals_from_hub(details_df, leaving or today())
