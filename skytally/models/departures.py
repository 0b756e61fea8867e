"""Departure forecasting and airport clustering based on hourly departure profiles."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, posexplode, transform

from skytally.functions.text import is_known
from skytally.functions.times import (
    DAY,
    HOUR,
    from_epoch_seconds,
    hour_of_day,
    start_of_day,
)
from skytally.plans.entities import get_latest_flights
from skytally.runtime import materialize

HOURS = range(24)

# Departure count at which an airport's profile has the same weight as the network-wide prior.
_PRIOR_DEPARTURES = 24
# k-means can produce an empty cluster, in which case it is retried with the next seed.
_SEEDS = range(5)


def hourly_forecast(details: DataFrame, day: date, history_days: int) -> DataFrame:
    """Return each airport's `forecast` and actual `departures` for the 24 hours of `day`.

    The mean daily total over the previous `history_days` is distributed by the airport's hourly
    profile for that period. The profile is smoothed over adjacent hours and, for small airports,
    shrunk towards the network-wide profile.
    """
    midnight = start_of_day(day)
    is_history = col("time") < midnight
    airports = materialize(
        _select_departures(details)
        .filter(col("time").between(midnight - history_days * DAY, midnight + DAY - 1))
        .groupBy("airport")
        .agg(
            count_if(is_history).alias("total"),
            _count_by_hour(is_history).alias("history"),
            _count_by_hour(~is_history).alias("actual"),
        )
        .filter(col("total") > 0)
    )
    hour = col("hour")
    history = col("history")
    total = col("total")
    network_profile = airports.agg(
        array(*(F.sum(history[h]) / F.sum(total) for h in HOURS))
    ).scalar()
    smoothed = (
        history[(hour + 23) % 24] + 2 * history[hour] + history[(hour + 1) % 24]
    ) / 4
    share = (smoothed + _PRIOR_DEPARTURES * network_profile[hour]) / (
        total + _PRIOR_DEPARTURES
    )
    return airports.select(
        "*", posexplode("actual").alias("hour", "departures")
    ).select(
        "airport",
        from_epoch_seconds(hour.cast("long") * HOUR + midnight).alias("hour_start"),
        "departures",
        (total / history_days * share).alias("forecast"),
    )


def cluster_by_hourly_profile(
    details: DataFrame, num_clusters: int = 6, min_departures: int = 5
) -> DataFrame:
    """Assign each airport a `cluster_id` using k-means on its share of departures per UTC hour."""
    shares = transform("by_hour", lambda count: count / col("departures"))
    profiles = materialize(
        _select_departures(details)
        .groupBy("airport")
        .agg(
            F.count("*").alias("departures"), _count_by_hour(lit(True)).alias("by_hour")
        )
        .filter(col("departures") >= min_departures)
        .select("airport", "departures", shares.alias("shares"))
        .orderBy("airport")
    )
    if profiles.isEmpty():
        return profiles.select("airport", "departures", lit(0).alias("cluster_id"))
    examples = profiles.withColumn("features", array_to_vector(col("shares")))
    # Only the "row" solver handles having fewer distinct profiles than clusters.
    kmeans = KMeans(
        k=num_clusters, maxIter=300, tol=1e-6, solver="row", predictionCol="cluster_id"
    )
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(examples)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model.transform(examples).select("airport", "departures", "cluster_id")


def _select_departures(details: DataFrame) -> DataFrame:
    airport = col("origin_airport_iata")
    time = col("scheduled_departure")
    flights = get_latest_flights(details).filter(is_known(airport) & (time > 0))
    return flights.select(airport, time, hour_of_day(time)).toDF(
        "airport", "time", "hour"
    )


def _count_by_hour(condition: Column) -> Column:
    return array(*(count_if(condition & (col("hour") == hour)) for hour in HOURS))
