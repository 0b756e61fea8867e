"""Graph analysis of the airport network. Flights are first aggregated to one edge per route."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when

from skytally.functions.text import is_known
from skytally.functions.times import start_of_day
from skytally.operators import graph
from skytally.operators.ranking import count_by
from skytally.plans.entities import (
    MIN_TRANSFER_SECONDS,
    has_route,
    get_latest_flights,
    get_scheduled_legs,
)
from skytally.runtime import materialize

_EDGE_COLUMNS = {"source": "origin_airport_iata", "target": "destination_airport_iata"}


def compute_airport_pagerank(details: DataFrame) -> DataFrame:
    """Compute each airport's PageRank `score`, weighting routes by flight count."""
    return graph.pagerank(_build_route_edges(details)).withColumnRenamed(
        "node", "airport"
    )


def detect_airport_communities(details: DataFrame) -> DataFrame:
    """Detect densely connected airport communities, each labeled with its minimum airport code."""
    return graph.communities(_build_route_edges(details)).toDF(
        "airport", "community", "community_size"
    )


def find_airline_components(details: DataFrame) -> DataFrame:
    """Find the connected components of each airline's network, labeled by minimum airport code."""
    flights = get_latest_flights(details).filter(has_route() & is_known("airline_iata"))
    endpoints = [
        struct("airline_iata", col(column).alias("airport")).alias(endpoint)
        for endpoint, column in _EDGE_COLUMNS.items()
    ]
    components = graph.connected_components(
        materialize(count_by(flights, endpoints, "weight"))
    )
    component = col("group.airport")
    size = col("group_size")
    return components.select(
        "node.*", component.alias("component"), size.alias("component_size")
    )


def find_fewest_legs_from_hub(details: DataFrame) -> DataFrame:
    """Find the fewest legs from the busiest origin to each airport, or null if unreachable."""
    routes = _build_route_edges(details)
    hub = _find_busiest_origin(routes)
    start_nodes = details.sparkSession.range(1).select(
        hub.alias("node"), lit(0).alias("cost")
    )
    reachable = graph.least_costs(
        routes.drop("weight"), start_nodes, lambda legs: legs + 1
    )
    airports = graph.distinct_nodes(routes).join(reachable, "node", "left")
    return airports.select("node", hub, "cost").toDF("airport", "hub", "legs")


def find_earliest_arrivals_from_hub(
    details: DataFrame, start_date: date, min_transfer: int = MIN_TRANSFER_SECONDS
) -> DataFrame:
    """Find the earliest scheduled arrival at each airport reachable from the busiest origin.

    Journeys begin on or after `start_date`, and connections need at least `min_transfer` seconds.
    """
    timetable = materialize(
        get_scheduled_legs(details)
        .groupBy(
            col("origin").alias("source"),
            col("destination").alias("target"),
            "departure",
        )
        .agg(F.min("arrival").alias("arrival"), count("*").alias("weight"))
    )
    hub = _find_busiest_origin(timetable)
    # Subtract the transfer time so that the first flight of the day is eligible.
    start_time = lit(start_of_day(start_date) - min_transfer).cast("long")
    start_nodes = details.sparkSession.range(1).select(
        hub.alias("node"), start_time.alias("cost")
    )
    reachable = graph.least_costs(
        timetable.drop("weight"),
        start_nodes,
        lambda prev_arrival: when(
            col("departure") - min_transfer >= prev_arrival, col("arrival")
        ),
    )
    destinations = reachable.filter(col("node") != hub)
    return destinations.select("node", hub, "cost").toDF(
        "airport", "hub", "earliest_arrival"
    )


def _build_route_edges(details: DataFrame) -> DataFrame:
    endpoints = [
        col(column).alias(endpoint) for endpoint, column in _EDGE_COLUMNS.items()
    ]
    return materialize(
        count_by(get_latest_flights(details).filter(has_route()), endpoints, "weight")
    )


def _find_busiest_origin(edges: DataFrame) -> Column:
    departures = edges.groupBy("source").agg(F.sum("weight").alias("flights"))
    busiest = departures.orderBy(desc("flights"), "source").first()
    return lit(busiest.source if busiest else None).cast("string")
