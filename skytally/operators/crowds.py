"""Neighbour counting for a dense cell within a single task, without an all-pairs comparison.

Probes and targets are partitioned into small bounding boxes. A box fully in range contributes its
total weight, and a box fully out of range is pruned. Individual points are compared only in boxes
that cross the range boundary or could contain a nearest neighbour.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

AXES = ("x", "y", "z")
NEIGHBOUR_STATS_SCHEMA = "spot long, weight long, nearest double"

_BOX_POINTS = 64
_BOX_BATCH_SIZE = 8


def compute_neighbour_stats(
    rows: pa.Table, max_chord: float, altitude_gap: int
) -> pa.Table:
    """Compute each probe's `weight` in range and squared chord to the `nearest` other `spot`.

    Rows with a non-null `weight` are targets; the rest are probes.
    """
    is_target = pc.is_valid(rows["weight"]).to_numpy()
    spot_ids = rows["spot"].to_numpy()
    weights = rows["weight"].fill_null(0).to_numpy()
    coords = np.stack([rows[name].to_numpy() for name in (*AXES, "altitude")])
    reach = np.array([max_chord] * len(AXES) + [altitude_gap])

    def squared_chords_in_range(offsets: np.ndarray) -> np.ndarray:
        squared_chords = np.einsum("i...,i...->...", offsets[:-1], offsets[:-1])
        in_altitude_range = abs(offsets[-1]) < altitude_gap
        return np.where(
            in_altitude_range & (squared_chords <= max_chord**2), squared_chords, np.inf
        )

    boxes = list(_split_into_boxes(np.flatnonzero(is_target), coords, reach))
    box_weights = np.array([weights[box].sum() for box in boxes], np.int64)
    box_mins, box_maxs = (
        np.reshape(
            [reducer(coords[:, box], axis=1) for box in boxes], (-1, len(reach))
        ).T
        for reducer in (np.min, np.max)
    )
    totals = np.zeros(len(rows), np.int64)
    nearest = np.full(len(rows), np.inf)

    def scan_boxes(probes: np.ndarray, box_indices: np.ndarray) -> np.ndarray:
        targets = np.concatenate([boxes[index] for index in box_indices])
        squared_chords = squared_chords_in_range(
            coords[:, probes, None] - coords[:, None, targets]
        )
        excluding_self = np.where(
            spot_ids[probes, None] == spot_ids[targets], np.inf, squared_chords
        )
        nearest[probes] = np.minimum(nearest[probes], excluding_self.min(axis=1))
        return np.isfinite(squared_chords) @ weights[targets]

    for probes in _split_into_boxes(np.flatnonzero(~is_target), coords, reach):
        probe_min, probe_max = (
            reducer(coords[:, probes], axis=1)[:, None] for reducer in (np.min, np.max)
        )
        lower_bounds = squared_chords_in_range(
            np.maximum(box_mins - probe_max, probe_min - box_maxs).clip(min=0)
        )
        is_contained = np.isfinite(
            squared_chords_in_range(
                np.maximum(box_maxs - probe_min, probe_max - box_mins)
            )
        )
        totals[probes] = box_weights[is_contained].sum()
        for batch in _batch_boxes(
            np.flatnonzero(np.isfinite(lower_bounds) & ~is_contained)
        ):
            totals[probes] += scan_boxes(probes, batch)
        contained_boxes = np.flatnonzero(is_contained)
        for batch in _batch_boxes(
            contained_boxes[np.argsort(lower_bounds[contained_boxes])]
        ):
            if lower_bounds[batch[0]] >= nearest[probes].max():
                break
            scan_boxes(probes, batch)
    return pa.table({"spot": spot_ids, "weight": totals, "nearest": nearest}).filter(
        totals > 0
    )


def _split_into_boxes(
    indices: np.ndarray, coords: np.ndarray, reach: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively bisect `indices` into small boxes along the widest axis relative to `reach`."""
    if len(indices) > _BOX_POINTS:
        split_axis = np.argmax(np.ptp(coords[:, indices], axis=1) / reach)
        for half in np.array_split(indices[np.argsort(coords[split_axis, indices])], 2):
            yield from _split_into_boxes(half, coords, reach)
    elif len(indices):
        yield indices


def _batch_boxes(boxes: np.ndarray) -> Iterator[np.ndarray]:
    return (
        boxes[start : start + _BOX_BATCH_SIZE]
        for start in range(0, len(boxes), _BOX_BATCH_SIZE)
    )
