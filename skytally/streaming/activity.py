"""Streaming jobs that maintain exact distinct flight counts per time window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_distinct, to_date
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.text import is_known
from skytally.functions.times import DAY, HOUR
from skytally.operators.lookup import look_up
from skytally.operators.ranking import count_by
from skytally.plans.cleaning import (
    COUNTRY_NAME_COLUMNS,
    REQUIRED_COLUMNS,
    filter_complete_rows,
    with_continents,
)
from skytally.plans.entities import (
    ROUTE,
    get_airline_names,
    movement_count_aggregates,
    explode_movements,
)
from skytally.plans.results import select_top_airlines, filter_regional_flights
from skytally.schemas import DATE, LONG, TEXT, TIMESTAMP, record
from skytally.sources.keyed import KeyedTable
from skytally.sources.lake import Lake
from skytally.streaming.runner import Windows, start_windowed_query

HOURLY_ACTIVITY_INPUT_COLUMNS = ("id", "run_ts", "airline_iata")
DAILY_LEADERS_INPUT_COLUMNS = ("id", "run_ts", *REQUIRED_COLUMNS, *COUNTRY_NAME_COLUMNS)
IMBALANCE_INPUT_COLUMNS = ("id", "run_ts", *ROUTE)


def hourly_activity_table(lake: Lake) -> KeyedTable:
    """Return the table of distinct flight and position counts per airline and clock hour."""
    key_schema = record(hour_start=TIMESTAMP, airline_iata=TEXT)
    schema = record(key_schema, name=TEXT, flights=LONG, positions=LONG)
    return lake.current("Airline_hourly_activity", schema, key_schema.names)


def count_hourly_activity(
    positions: DataFrame, airlines: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `hourly_activity_table`."""

    def upsert_counts(listings: DataFrame) -> None:
        by_hour = listings.groupBy(
            col("window_start").alias("hour_start"), "airline_iata"
        )
        counts = by_hour.agg(
            count_distinct("id").alias("flights"), count("*").alias("positions")
        )
        hourly_activity_table(lake).upsert(
            look_up(counts, get_airline_names(airlines), "airline_iata")
        )

    job = "count_hourly_activity"
    windows = Windows(HOUR)
    commercial_positions = positions.filter(is_known("airline_iata"))
    facts = commercial_positions.select(
        windows.step_of_run(), "airline_iata", "id", "run_ts"
    )
    return start_windowed_query(
        facts, windows, ["airline_iata"], upsert_counts, lake, job, interval
    )


def daily_leaders_table(lake: Lake) -> KeyedTable:
    """Return the table of the top airline by distinct regional flights per day and continent."""
    key_schema = record(snapshot_date=DATE, origin_continent=TEXT)
    schema = record(key_schema, airline_iata=TEXT, number_of_flights=LONG)
    return lake.current("Regional_leaders", schema, key_schema.names)


def track_daily_leaders(
    details: DataFrame, countries: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `daily_leaders_table`."""
    job = "track_daily_leaders"
    leaders_table = daily_leaders_table(lake)
    counts_table = lake.current(
        "Regional_flights", leaders_table.schema, [*leaders_table.key, "airline_iata"]
    )

    def upsert_leaders(flights: DataFrame) -> None:
        dated_flights = flights.withColumn("snapshot_date", to_date("window_start"))
        updated_counts = counts_table.upsert(
            count_by(dated_flights, counts_table.key, "number_of_flights")
        )
        affected_dates = updated_counts.agg(collect_set("snapshot_date")).first()[0]
        daily_counts = counts_table.read().filter(
            col("snapshot_date").isin(affected_dates)
        )
        leaders_table.upsert(select_top_airlines(daily_counts, leaders_table.key))

    windows = Windows(DAY)
    group_cols = ["origin_continent", "airline_iata"]
    regional_flights = filter_regional_flights(
        with_continents(filter_complete_rows(details), countries)
    )
    facts = regional_flights.select(windows.step_of_run(), *group_cols, "id")
    return start_windowed_query(
        facts, windows, group_cols, upsert_leaders, lake, job, interval
    )


def sliding_imbalance_table(lake: Lake) -> KeyedTable:
    """Return the table of distinct departure and arrival counts per airport and window.

    Windows start on every hour and last three hours.
    """
    key_schema = record(window_start=TIMESTAMP, airport=TEXT)
    schema = record(key_schema, departures=LONG, arrivals=LONG, diff=LONG)
    return lake.current("Airport_imbalance", schema, key_schema.names)


def watch_imbalance(
    positions: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `sliding_imbalance_table`."""

    def upsert_imbalance(movements: DataFrame) -> None:
        sliding_imbalance_table(lake).upsert(
            movements.drop("step")
            .distinct()
            .groupBy("window_start", "airport")
            .agg(*movement_count_aggregates())
            .withColumn("diff", F.abs(col("departures") - col("arrivals")))
        )

    job = "watch_imbalance"
    windows = Windows(HOUR, steps=3)
    airport_movements = explode_movements(positions).filter(is_known("airport"))
    facts = airport_movements.select(
        windows.step_of_run(), "airport", "is_departure", "id"
    )
    return start_windowed_query(
        facts, windows, ["airport"], upsert_imbalance, lake, job, interval
    )
