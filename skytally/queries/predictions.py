"""Prediction and scoring queries. Models are trained on data before `cutoff` (default: today)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.times import today
from skytally.models import departures, destinations, timing, unusual_tracks
from skytally.sources.tables import Tables


def predict_flight_duration(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Predict scheduled duration from route and aircraft, including for flights with no schedule."""
    details = Tables(spark, data_dir)["flights_detailed"]
    return timing.scheduled_durations(details, cutoff or today())


def predict_late_arrival(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Predict the probability, as of take-off, that a flight arrives more than 15 minutes late."""
    details = Tables(spark, data_dir)["flights_detailed"]
    return timing.late_arrivals(details, cutoff or today())


def predict_time_to_landing(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Predict the remaining time to landing for each snapshot of an airborne flight."""
    details = Tables(spark, data_dir)["flights_detailed"]
    return timing.times_to_landing(details, cutoff or today())


def infer_unknown_destinations(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> DataFrame:
    """Infer destinations for airborne flights, including those with no destination in the feed."""
    positions = Tables(spark, data_dir)["flights"]
    return destinations.inferred_destinations(positions, cutoff or today())


def forecast_airport_departures(
    spark: SparkSession, data_dir: str, day: date | None = None, history_days: int = 6
) -> DataFrame:
    """Forecast hourly departures per airport for `day` (default: today) from the preceding days."""
    details = Tables(spark, data_dir)["flights_detailed"]
    return departures.hourly_forecast(details, day or today(), history_days)


def cluster_airports_by_daily_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports by their hourly departure distribution."""
    return departures.cluster_by_hourly_profile(
        Tables(spark, data_dir)["flights_detailed"]
    )


def unusual_track_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each flight's deviation from the typical tracks on its route."""
    return unusual_tracks.track_scores(Tables(spark, data_dir)["flights"])
