"""Queries that replay stored tables through the streaming jobs and return the final output."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans.entities import with_flat_times
from skytally.sources.lake import Lake
from skytally.sources.tables import Tables
from skytally.streaming import activity, flight_state, matching, sessions, zones
from skytally.streaming.replay import replay


def stream_ingest_details(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest streaming detail responses, recording each once as stored, quarantined or failed."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    replay(zones.ingest_details, [tables.inbox("landed_details")], lake)
    flight_cols = (
        "id",
        "airline_iata",
        "destination_airport_iata",
        "scheduled_arrival",
    )
    responses_df = with_flat_times(zones.read_response_statuses(lake))
    return responses_df.select("response_id", "run_ts", "status", *flight_cols)


def stream_clean_details(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Clean streaming details and append them to the enhanced zone, once per flight and run."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    details_source = tables.inbox("flights_detailed", zones.CLEANING_INPUT_COLUMNS)
    lookups = {
        "countries": tables["countries"],
        "prefixes": tables["registration_prefixes"],
    }
    replay(zones.clean_details, [details_source], lake, **lookups)
    flight_cols = (
        "id",
        "run_ts",
        "aircraft_manufacturer",
        "origin_continent",
        "destination_continent",
    )
    return (
        lake.enhanced()
        .read()
        .select(*flight_cols, "estimated_flight_duration", "aircraft_country")
    )


def stream_airline_hourly_activity(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain hourly flight and position counts per airline."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    positions_source = tables.inbox("flights", activity.HOURLY_ACTIVITY_INPUT_COLUMNS)
    replay(
        activity.count_hourly_activity,
        [positions_source],
        lake,
        airlines=tables["airlines"],
    )
    return activity.hourly_activity_table(lake).read()


def stream_regional_leaders(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Track the top regional airline per continent and day."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    details_source = tables.inbox(
        "flights_detailed", activity.DAILY_LEADERS_INPUT_COLUMNS
    )
    replay(
        activity.track_daily_leaders,
        [details_source],
        lake,
        countries=tables["countries"],
    )
    return activity.daily_leaders_table(lake).read()


def stream_airport_imbalance(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Track each airport's outbound/inbound flight imbalance over a three-hour sliding window."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    replay(
        activity.watch_imbalance,
        [tables.inbox("flights", activity.IMBALANCE_INPUT_COLUMNS)],
        lake,
    )
    return activity.sliding_imbalance_table(lake).read()


def stream_latest_positions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Track each flight's latest position, tolerating stale and duplicate reports."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    positions_source = tables.inbox(
        "flights", flight_state.LATEST_POSITIONS_INPUT_COLUMNS
    )
    replay(flight_state.track_positions, [positions_source], lake)
    return flight_state.latest_positions_table(lake).read()


def stream_takeoffs_landings(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Detect takeoffs and landings from changes in the on-ground flag."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    positions_source = tables.inbox("flights", flight_state.RUNWAY_EVENTS_INPUT_COLUMNS)
    replay(flight_state.detect_runway_events, [positions_source], lake)
    return flight_state.runway_events_table(lake).read()


def stream_list_detail_match(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Join each flight listing to the details fetched for it within 30 minutes."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    positions_source = tables.inbox("flights", matching.POSITIONS_INPUT_COLUMNS)
    details_source = tables.inbox("flights_detailed", matching.DETAILS_INPUT_COLUMNS)
    replay(matching.match_details, [positions_source, details_source], lake)
    return matching.read_listing_matches(lake)


def stream_tracking_sessions(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Group each aircraft's position reports into continuous tracking sessions."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    replay(
        sessions.track_sessions,
        [tables.inbox("flights", sessions.SESSIONS_INPUT_COLUMNS)],
        lake,
    )
    return sessions.tracking_sessions_table(lake).read()
