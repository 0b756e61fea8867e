"""Spatial reports on aircraft positions: nearest airport, traffic density and nearby traffic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, try_divide

from skytally.functions.geo import POSITION, is_valid
from skytally.functions.text import is_known, parse_decimal
from skytally.operators.skew import get_hot_key_size
from skytally.operators.spatial import count_neighbours, find_nearest_site
from skytally.plans.entities import is_airborne


def match_grounded_to_airports(
    positions: DataFrame, airports: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Match each on-ground position to its nearest `airport` within `radius_km`, or null."""
    sites = airports.filter(is_known("iata")).select(
        col("iata").alias("site"),
        *(parse_decimal(name).alias(name) for name in POSITION)
    )
    grounded = positions.filter((col("on_ground") == 1) & is_valid(POSITION))
    nearest = find_nearest_site(
        grounded, ["id", "run_ts"], sites.filter(is_valid(POSITION)), radius_km
    )
    return nearest.withColumnRenamed("site", "airport")


def build_density_grid(
    positions: DataFrame, cell_sizes: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Aggregate airborne positions, flights and mean altitude per cell, sized in whole degrees."""
    floored_coords = [floor(name).alias(name) for name in POSITION]
    airborne = positions.filter(is_airborne()).select(
        "id", "run_ts", *floored_coords, "altitude"
    )
    if get_hot_key_size(airborne, ["id"]) is None:
        # All steps before the per-cell totals reuse this shuffle.
        airborne = airborne.repartition("id")
    aggregations = {
        "positions": count("*"),
        "altitude_sum": F.sum("altitude"),
        "altitudes": count("altitude"),
    }
    by_degree = airborne.distinct().groupBy("id", *POSITION)
    flight_cell_stats = by_degree.agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )

    # Each flight now has at most one row per one-degree cell, so even a hot key fits in one task.
    # Its rows are then rolled up to every cell size without another shuffle.
    cell_keys = ["cell_degrees", "cell_row", "cell_column"]
    row, column = (
        floor(col(name) / col("cell_degrees")).cast("int") for name in POSITION
    )
    return (
        flight_cell_stats.repartition("id")
        .withColumn("cell_degrees", explode(lit(list(cell_sizes))))
        .withColumns({"cell_row": row, "cell_column": column})
        .groupBy("id", *cell_keys)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .groupBy(*cell_keys)
        .agg(
            F.sum("positions").alias("positions"),
            count("*").alias("flights"),
            try_divide(F.sum("altitude_sum"), F.sum("altitudes")).alias(
                "mean_altitude"
            ),
        )
    )


def find_nearby_traffic(
    positions: DataFrame, radius_km: float = 20, altitude_gap: int = 1000
) -> DataFrame:
    """Find airborne flights within `radius_km` and `altitude_gap` feet of another in their run."""
    airborne = positions.filter(is_airborne() & col("altitude").isNotNull())
    return count_neighbours(airborne, "run_ts", radius_km, altitude_gap)
