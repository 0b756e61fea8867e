"""Destination inference using only a flight's last airborne position."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, floor, when

from skytally.functions.geo import (
    POSITION,
    Point,
    is_valid,
    median_point,
    destination_point,
)
from skytally.functions.text import known_or_null
from skytally.functions.times import timestamp_literal
from skytally.operators.lookup import look_up
from skytally.operators.ranking import count_by, latest_per_key, most_frequent_value
from skytally.operators.spatial import find_nearest_site
from skytally.plans.entities import is_airborne
from skytally.runtime import materialize

# An airliner covers about 8 km for every 1,000 feet that it descends.
GLIDE_KM_PER_FOOT = 0.008
# Maximum distance between a projected touchdown point and a candidate airport.
TOUCHDOWN_RADIUS_KM = 100
HEADING_SECTOR_DEGREES = 15

# Join keys for the most frequent destination when a flight is not descending, in priority order.
_FALLBACK_KEYS = (["origin", "flight_number"], ["origin", "sector"], ["origin"])


def inferred_destinations(positions: DataFrame, cutoff: date) -> DataFrame:
    """Predict destinations for flights that lack one or were last airborne on or after `cutoff`.

    Airport locations are estimated from the projected touchdown points of earlier arrivals. For a
    descending flight, `predicted_destination` is the airport nearest its own projected touchdown.
    Other flights fall back to the most frequent destination of similar flights.
    """
    examples = materialize(_last_airborne_positions(positions))
    is_training = col("destination").isNotNull() & (
        col("run_ts") < timestamp_literal(cutoff)
    )
    training = examples.filter(is_training)
    to_score = examples.filter(~is_training)

    arrivals = training.filter(is_valid(POSITION)).groupBy(
        col("destination").alias("site")
    )
    sites = materialize(arrivals.agg(*_position_columns(median_point(POSITION))))
    nearest_sites = find_nearest_site(
        to_score.filter(is_valid(POSITION)), ["id"], sites, TOUCHDOWN_RADIUS_KM
    )

    candidates = to_score.join(nearest_sites, "id", "left")
    fallback_columns = [f"usual_{index}" for index in range(len(_FALLBACK_KEYS))]
    for join_keys, name in zip(_FALLBACK_KEYS, fallback_columns):
        candidates = look_up(
            candidates,
            _most_frequent_destination(training, join_keys).toDF(*join_keys, name),
            join_keys,
        )
    predicted = coalesce(
        "site", *fallback_columns, _most_frequent_destination(training, []).scalar()
    )
    return candidates.select(
        "id", "destination", predicted.alias("predicted_destination")
    )


def _last_airborne_positions(positions: DataFrame) -> DataFrame:
    """Return each flight's last airborne record, with its projected touchdown if descending."""
    glide_km = when(col("vertical_speed") < 0, col("altitude") * GLIDE_KM_PER_FOOT)
    return latest_per_key(positions.filter(is_airborne()), ["id"], ["run_ts"]).select(
        "id",
        "run_ts",
        known_or_null("destination_airport_iata").alias("destination"),
        known_or_null("origin_airport_iata").alias("origin"),
        known_or_null("flight_number").alias("flight_number"),
        floor(col("heading") / HEADING_SECTOR_DEGREES).alias("sector"),
        *_position_columns(destination_point(POSITION, col("heading"), glide_km)),
    )


def _most_frequent_destination(training: DataFrame, keys: list[str]) -> DataFrame:
    counts = count_by(training, [*keys, "destination"], "flights")
    return counts.groupBy(*keys).agg(most_frequent_value("destination", "flights"))


def _position_columns(point: Point) -> list[Column]:
    return [coordinate.alias(name) for coordinate, name in zip(point, POSITION)]
