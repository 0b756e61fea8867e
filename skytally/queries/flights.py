"""Flight-level and aircraft-level reports: history, tracks, positions and rotations."""

from pyspark.sql import DataFrame, SparkSession

from skytally.plans import airspace, cleaning, flight_history, rotations, tracks
from skytally.sources.tables import Tables


def registration_country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the aircraft's country to each flight listing by longest prefix match on registration."""
    tables = Tables(spark, data_dir)
    listings = tables["flights"].select("id", "run_ts", "registration").distinct()
    return cleaning.with_aircraft_country(listings, tables["registration_prefixes"])


def flight_detail_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect diversions, schedule changes and aircraft swaps between consecutive detail snapshots."""
    return flight_history.build_change_log(Tables(spark, data_dir)["flights_detailed"])


def link_duplicate_flight_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a shared trip ID to feed IDs that refer to the same physical flight."""
    return flight_history.assign_trip_ids(Tables(spark, data_dir)["flights_detailed"])


def positions_with_latest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each position to the latest details available at that time (as-of join)."""
    tables = Tables(spark, data_dir)
    return flight_history.join_details_as_of(
        tables["flights"], tables["flights_detailed"]
    )


def merge_flight_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the overlapping trails from all detail fetches into one ordered track per flight."""
    return tracks.merge_trails(Tables(spark, data_dir)["flights_detailed"])


def flight_track_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize track distance, maximum altitude and time coverage per flight in the live list."""
    return tracks.summarize_tracks(Tables(spark, data_dir)["flights"])


def resample_flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop position outliers and resample tracks at five-minute intervals for traffic replay."""
    return tracks.resample_tracks(Tables(spark, data_dir)["flights"])


def remaining_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance to destination and trip progress for each flight with details."""
    return tracks.compute_trip_progress(Tables(spark, data_dir)["flights_detailed"])


def nearest_airport_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each aircraft on the ground to the nearest airport, regardless of its reported route."""
    tables = Tables(spark, data_dir)
    return airspace.match_grounded_to_airports(tables["flights"], tables["airports"])


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne positions per global grid cell at three zoom levels."""
    return airspace.build_density_grid(Tables(spark, data_dir)["flights"])


def nearby_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne flights with other traffic nearby in the same snapshot."""
    return airspace.find_nearby_traffic(Tables(spark, data_dir)["flights"])


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's ground time between flights and flag missing legs in its rotation."""
    return rotations.compute_turnarounds(Tables(spark, data_dir)["flights_detailed"])


def aircraft_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily airborne time per aircraft, including idle days."""
    return rotations.compute_daily_utilization(
        Tables(spark, data_dir)["flights_detailed"]
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each propagated delay back through the aircraft's rotation to its root flight."""
    return rotations.find_delay_chains(Tables(spark, data_dir)["flights_detailed"])
