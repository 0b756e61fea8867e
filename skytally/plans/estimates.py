"""Summaries built from map-side sketches or partial counts to avoid shuffling raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_date,
)

from skytally.functions.text import is_known, known_or_null
from skytally.operators.ranking import count_by
from skytally.plans.cleaning import (
    filter_complete_rows,
    with_continents,
    with_estimated_duration,
)
from skytally.plans.entities import ROUTE
from skytally.runtime import materialize

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_aircraft(
    positions: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """Estimate each airline's distinct aircraft and flights per day and overall (`period` 'all').

    Uses HyperLogLog sketches, with a standard error of 0.8% when `lg_config_k` is 14. Overall
    counts come from the union of the daily sketches, which avoids a second scan.
    """
    distinct_columns = {"aircraft": known_or_null("registration"), "flights": col("id")}
    return (
        positions.filter(is_known("airline_iata"))
        .groupBy("airline_iata", to_date("run_ts").alias("day"))
        .agg(
            *(
                hll_sketch_agg(column, lg_config_k).alias(name)
                for name, column in distinct_columns.items()
            )
        )
        .withColumn("period", explode(array(col("day").cast("string"), lit("all"))))
        .groupBy("airline_iata", "period")
        .agg(
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_columns
            )
        )
    )


def estimate_duration_quantiles(
    details: DataFrame, countries: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles of positive scheduled durations per origin continent.

    The relative rank error is at most 1 / `accuracy`.
    """
    duration = col("estimated_flight_duration")
    quantiles = percentile_approx(duration, list(QUANTILES.values()), accuracy)
    return (
        with_continents(
            with_estimated_duration(filter_complete_rows(details)), countries
        )
        .filter(col("origin_continent").isNotNull() & (duration > 0))
        .groupBy("origin_continent")
        .agg(
            count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_routes(positions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return routes that account for at least `min_share` of position records with a known route.

    Route cardinality is low enough for each task to count every route, so the counts are exact.
    """
    origin, destination = ROUTE
    positions_with_route = positions.filter(is_known(origin) & is_known(destination))
    counts = materialize(count_by(positions_with_route, ROUTE, "estimated_rows"))
    total = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.filter(col("estimated_rows") / total >= min_share)
