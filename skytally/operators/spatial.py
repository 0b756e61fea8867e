"""Geospatial radius searches, implemented as equi-joins on grid cells.

The grid uses 3D Cartesian cells rather than degrees, so it has no discontinuity at the antimeridian
and no singularity at the poles. One side of a join is assigned to its own cell and the other is
replicated to every cell within its radius, so each pair in range matches exactly once. Inputs must
have valid `latitude` and `longitude` columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    when,
)

from skytally.functions.geo import (
    EARTH_RADIUS_KM,
    POSITION,
    Point,
    distance_km,
    to_cartesian,
)
from skytally.operators.crowds import (
    AXES,
    NEIGHBOUR_STATS_SCHEMA,
    compute_neighbour_stats,
)
from skytally.operators.lookup import broadcast_if_small, semi_join
from skytally.operators.ranking import count_by, first_per_group
from skytally.runtime import add_library_to_worker_path, materialize

_OTHER_POSITION = Point("other_latitude", "other_longitude")
# Cell width as a multiple of the search radius; gives a replication factor of 1.5 per axis.
_CELL_SIZE_FACTOR = 4


def find_nearest_site(
    points: DataFrame, keys: Sequence[str], sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return each key's nearest `site` within `radius_km` and its `distance_km`, or nulls.

    Ties are broken by smallest site. Rows of `points` that share a key must be exact duplicates.
    """
    lookup = sites.groupBy(*POSITION).agg(F.min("site").alias("site"))
    lookup = _explode_to_nearby_cells(lookup, radius_km).select(
        "cell", "site", *POSITION
    )
    lookup = broadcast_if_small(lookup.toDF("other_cell", "site", *_OTHER_POSITION))
    join_condition = (col("cell") == col("other_cell")) & _is_within_radius(radius_km)
    candidates = (
        _with_grid_cell(points, radius_km)
        .join(lookup, join_condition, "left")
        .select(
            *keys, "site", distance_km(POSITION, _OTHER_POSITION).alias("distance_km")
        )
    )
    return first_per_group(candidates, keys, ["distance_km", "site"])


def count_neighbours(
    points: DataFrame,
    group_col: str,
    radius_km: float,
    altitude_gap: int,
    dense_threshold: int = 512,
    block_rows: int = 100_000,
) -> DataFrame:
    """Return the `neighbours` count and `nearest_km` for each `id` and group that has neighbours.

    Neighbours share a group, are at most `radius_km` apart, and differ in `altitude` by less than
    `altitude_gap`. Rows that share an id and a group must be exact duplicates. Points with
    identical coordinates are compared as one weighted location. Cells with more than
    `dense_threshold` locations are split into blocks of about `block_rows` instead of being joined.
    Matches are aggregated in the task that finds them.
    """
    location_keys = [group_col, *POSITION, "altitude"]
    weight = col("weight")
    points = points.select("id", group_col, *POSITION, col("altitude").cast("long"))
    locations = materialize(
        points.groupBy(*location_keys)
        .agg(count_distinct("id").alias("weight"))
        .withColumn("spot", monotonically_increasing_id())
        .withColumns(dict(zip(AXES, to_cartesian(POSITION))))
    )
    cell_keys = [group_col, "cell", "layer"]
    altitude = col("altitude")
    probes = _explode_to_nearby_cells(locations.drop("weight"), radius_km).drop(
        *POSITION
    )
    probes = probes.withColumn(
        "layer", explode(_cell_indexes_in_range(altitude, altitude_gap))
    )
    targets = _with_grid_cell(locations, radius_km).drop(*POSITION)
    targets = targets.withColumn("layer", _cell_index(altitude, altitude_gap))

    reach = (
        2 * EARTH_RADIUS_KM * math.sin(radius_km / 2 / EARTH_RADIUS_KM),
        altitude_gap,
    )
    cell_counts = count_by(targets, cell_keys, "size")
    dense_cells = materialize(
        cell_counts.filter(col("size") > dense_threshold).select(cell_keys)
    )
    if dense_cells.isEmpty():
        stats = _count_sparse_cell_pairs(probes, targets, cell_keys, *reach)
    else:
        sparse_targets = targets.join(
            broadcast_if_small(dense_cells), cell_keys, "left_anti"
        )
        dense_inputs = semi_join(probes, dense_cells), semi_join(targets, dense_cells)
        stats = _count_sparse_cell_pairs(probes, sparse_targets, cell_keys, *reach)
        stats = stats.union(
            _count_dense_cell_pairs(*dense_inputs, cell_keys, block_rows, *reach)
        )

    totals = stats.groupBy("spot").agg(
        (F.sum(weight) - 1).alias("neighbours"), sqrt(F.min("nearest")).alias("chord")
    )
    arc_km = 2 * EARTH_RADIUS_KM * asin(col("chord") / (2 * EARTH_RADIUS_KM))
    matched_locations = locations.join(totals.filter("neighbours > 0"), "spot").select(
        *location_keys,
        "neighbours",
        when(weight > 1, 0.0).otherwise(arc_km).alias("nearest_km"),
    )
    matched_points = points.join(
        broadcast_if_small(materialize(matched_locations)), location_keys
    )
    return matched_points.select("id", group_col, "neighbours", "nearest_km").distinct()


def _count_sparse_cell_pairs(
    probes: DataFrame,
    targets: DataFrame,
    cell_keys: list[str],
    max_chord: float,
    altitude_gap: int,
) -> DataFrame:
    """Return one row per in-range pair in sparse cells, in the `compute_neighbour_stats` schema."""
    shared_cols = ("spot", "altitude", *AXES)
    renamed_targets = targets.withColumnsRenamed(
        {name: f"other_{name}" for name in shared_cols}
    )
    offsets = (col(f"other_{axis}") - col(axis) for axis in AXES)
    chord_sq = sum(offset * offset for offset in offsets)
    within_gap = F.abs(col("other_altitude") - col("altitude")) < altitude_gap
    nearest = when(col("spot") != col("other_spot"), chord_sq).alias("nearest")
    pairs = probes.join(renamed_targets, cell_keys).filter(
        within_gap & (chord_sq <= max_chord**2)
    )
    return pairs.select("spot", "weight", nearest)


def _count_dense_cell_pairs(
    probes: DataFrame,
    targets: DataFrame,
    cell_keys: list[str],
    block_rows: int,
    *reach: float,
) -> DataFrame:
    """Split both sides of each cell into blocks; run `compute_neighbour_stats` per block pair."""
    block_counts = probes.groupBy(cell_keys).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    block_counts = broadcast_if_small(materialize(block_counts))
    block_id = pmod(F.hash("spot"), "blocks")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    probes = (
        probes.join(block_counts, cell_keys)
        .withColumn("row", block_id)
        .withColumn("column", all_blocks)
    )
    targets = (
        targets.join(block_counts, cell_keys)
        .withColumn("row", all_blocks)
        .withColumn("column", block_id)
    )
    add_library_to_worker_path(probes.sparkSession)
    blocks = probes.unionByName(targets, allowMissingColumns=True).groupBy(
        *cell_keys, "row", "column"
    )
    return blocks.applyInArrow(
        lambda table: compute_neighbour_stats(table, *reach), NEIGHBOUR_STATS_SCHEMA
    )


def _is_within_radius(radius_km: float) -> Column:
    # Prefilter on latitude to rule out most of a cell without any trigonometry.
    max_degrees = 1.001 * math.degrees(radius_km / EARTH_RADIUS_KM)
    in_lat_range = (
        F.abs(col(_OTHER_POSITION.latitude) - col(POSITION.latitude)) <= max_degrees
    )
    return in_lat_range & (distance_km(POSITION, _OTHER_POSITION) <= radius_km)


def _with_grid_cell(points: DataFrame, radius_km: float) -> DataFrame:
    indexes = [_cell_index(axis, radius_km) for axis in to_cartesian(POSITION)]
    return points.withColumn("cell", _cell_id(indexes, radius_km))


def _explode_to_nearby_cells(points: DataFrame, radius_km: float) -> DataFrame:
    axes = ("_x", "_y", "_z")
    points = points.withColumns(dict(zip(axes, to_cartesian(POSITION))))
    for axis in axes:
        points = points.withColumn(
            axis, explode(_cell_indexes_in_range(col(axis), radius_km))
        )
    return points.withColumn("cell", _cell_id([*map(col, axes)], radius_km)).drop(*axes)


def _cell_index(coordinate: Column, reach: float) -> Column:
    return floor(coordinate / (reach * _CELL_SIZE_FACTOR))


def _cell_indexes_in_range(coordinate: Column, reach: float) -> Column:
    return sequence(
        _cell_index(coordinate - reach, reach), _cell_index(coordinate + reach, reach)
    )


def _cell_id(indexes: Sequence[Column], radius_km: float) -> Column:
    """Encode a cell's three indexes as one integer, which is cheaper to shuffle and sort."""
    x, y, z = indexes
    cells_per_axis = (
        2 * math.ceil(EARTH_RADIUS_KM / (radius_km * _CELL_SIZE_FACTOR)) + 3
    )
    return (x * cells_per_axis + y) * cells_per_axis + z
