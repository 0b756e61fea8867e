"""Date-dependent queries, pinned to the data for the week of 26 February 2024 for reproducibility.

Each wraps a query of the same name whose date parameter defaults to the current date or time.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.queries import etl, predictions, storage, traffic

CUTOFF = date(2024, 3, 2)


def full_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with a batch time of midnight on 5 March."""
    return etl.full_batch_run(spark, data_dir, batch_time=datetime(2024, 3, 5))


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the results with a batch time of midnight on 4 March."""
    return etl.publish_results(spark, data_dir, batch_time=datetime(2024, 3, 4))


def csv_snapshot_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the airport CSV snapshot for midnight on 4 March."""
    return storage.csv_snapshot_round_trip(spark, data_dir, run_ts=datetime(2024, 3, 4))


def read_day_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight detail snapshots for 29 February."""
    return storage.read_day_snapshots(spark, data_dir, day=date(2024, 2, 29))


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrivals for a departure from the hub on 26 February."""
    return traffic.earliest_arrival_from_hub(spark, data_dir, leaving=date(2024, 2, 26))


def predict_flight_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict flight durations from 2 March onwards."""
    return predictions.predict_flight_duration(spark, data_dir, CUTOFF)


def predict_late_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late arrivals from 2 March onwards."""
    return predictions.predict_late_arrival(spark, data_dir, CUTOFF)


def predict_time_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict time to landing from 2 March onwards."""
    return predictions.predict_time_to_landing(spark, data_dir, CUTOFF)


def infer_unknown_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer destinations from 2 March onwards."""
    return predictions.infer_unknown_destinations(spark, data_dir, CUTOFF)


def forecast_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast airport departures for 3 March."""
    return predictions.forecast_airport_departures(
        spark, data_dir, day=date(2024, 3, 3)
    )
