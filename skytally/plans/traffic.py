"""Traffic volumes by day, airport, continent, route and manufacturer, counting each flight once.

Flights are aggregated before window functions are applied, so each window processes one row per
airline, day or manufacturer regardless of flight volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    to_date,
    try_divide,
    try_subtract,
    unix_date,
    when,
)

from skytally.functions.text import is_known, known_or_null
from skytally.operators.lookup import look_up
from skytally.operators.ranking import count_by, most_frequent_value, top_n_per_group
from skytally.plans.cleaning import with_continents, with_manufacturer
from skytally.plans.entities import (
    ROUTE,
    get_airline_names,
    get_airport_names,
    count_movements,
    has_route,
    get_latest_flights,
)


def compute_daily_airline_ranks(positions: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank airlines by daily flight count, including each one's rank on the previous calendar day."""
    rank_window = Window.partitionBy("snapshot_date").orderBy(desc("flights"))
    airline_window = Window.partitionBy("airline_iata").orderBy(
        unix_date("snapshot_date")
    )
    ranks = (
        positions.filter(is_known("airline_iata"))
        .groupBy(to_date("run_ts").alias("snapshot_date"), "airline_iata")
        .agg(count_distinct("id").alias("flights"))
        .withColumn("day_rank", F.rank().over(rank_window).cast("long"))
        .withColumn(
            "previous_rank", F.max("day_rank").over(airline_window.rangeBetween(-1, -1))
        )
    )
    return look_up(ranks, get_airline_names(airlines), "airline_iata").select(
        "snapshot_date", "airline_iata", "name", "flights", "day_rank", "previous_rank"
    )


def compute_daily_airport_balances(
    details: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count daily departures and arrivals per airport, with a running total of net departures."""
    flights = get_latest_flights(details).withColumn("snapshot_date", to_date("run_ts"))
    net_departures = col("departures") - col("arrivals")
    cumulative_window = Window.partitionBy("airport").orderBy("snapshot_date")
    balances = (
        count_movements(flights, ["snapshot_date"])
        .filter(is_known("airport"))
        .withColumn("running_balance", F.sum(net_departures).over(cumulative_window))
    )
    return look_up(balances, get_airport_names(airports), "airport").select(
        "airport", "snapshot_date", "name", "departures", "arrivals", "running_balance"
    )


def compute_continent_flows(details: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate flights, airlines and average duration by continent pair, labelling totals 'All'."""
    continent_cols = ["origin_continent", "destination_continent"]
    scheduled_duration = try_subtract("scheduled_arrival", "scheduled_departure")
    valid_duration = when(scheduled_duration > 0, scheduled_duration.cast("double"))
    # Pre-aggregate by airline because grouping sets replicate their input rows.
    by_airline = (
        with_continents(get_latest_flights(details), countries)
        .fillna("Unknown", continent_cols)
        .groupBy(*continent_cols, known_or_null("airline_iata").alias("airline"))
        .agg(
            count("*").alias("flights"),
            F.sum(valid_duration).alias("seconds"),
            count(valid_duration).alias("timed"),
        )
    )
    measures = [
        coalesce(F.sum("flights"), lit(0)).alias("flights"),
        count_distinct("airline").alias("airlines"),
        try_divide(F.sum("seconds"), F.sum("timed")).alias("average_duration"),
    ]
    flows = by_airline.groupingSets(
        [continent_cols, continent_cols[:1], continent_cols[1:]], *continent_cols
    ).agg(*measures)
    # Unlike a cube, a global aggregation returns a grand total row even for empty input.
    grand_total = by_airline.agg(*measures)
    return flows.unionByName(grand_total, allowMissingColumns=True).fillna(
        "All", continent_cols
    )


def find_busiest_routes(
    details: DataFrame, countries: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` directed routes per origin continent, each with its most frequent airline."""
    continent_col = "origin_continent"
    airline = known_or_null("airline_iata").alias("airline")
    flights = with_continents(get_latest_flights(details), countries)
    flights = flights.filter(has_route() & col(continent_col).isNotNull())
    routes = (
        count_by(flights, [continent_col, *ROUTE, airline], "flown")
        .groupBy(continent_col, *ROUTE)
        .agg(
            F.sum("flown").alias("flights"),
            most_frequent_value("airline", "flown").alias("leading_airline"),
        )
    )
    top_routes = top_n_per_group(
        routes, [continent_col], [desc("flights"), *ROUTE], top_n, "route_rank"
    )
    rank = col("route_rank").cast("long")
    return top_routes.select(continent_col, rank, *ROUTE, "flights", "leading_airline")


def compute_manufacturer_shares(details: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each manufacturer's flight count, aircraft count and flight share by origin continent."""
    continent_total = F.sum("flights").over(Window.partitionBy("origin_continent"))
    return (
        with_continents(with_manufacturer(get_latest_flights(details)), countries)
        .filter(is_known("aircraft_manufacturer") & col("origin_continent").isNotNull())
        .groupBy("origin_continent", "aircraft_manufacturer")
        .agg(
            count("*").alias("flights"),
            count_distinct(known_or_null("registration")).alias("aircraft"),
        )
        .withColumn("share", col("flights") / continent_total)
    )
