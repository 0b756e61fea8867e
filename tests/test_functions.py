"""Tests for the text, time and geospatial column expressions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from skytally.functions import geo, text, times
from tests.builders import to_epoch_seconds
from tests.comparing import great_circle_km


def values(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def make_point(latitude, longitude):
    return geo.Point(lit(latitude).cast("double"), lit(longitude).cast("double"))


def test_is_known_rejects_only_null_and_exact_placeholders(spark):
    inputs = [None, "", "N/A", "n/a", " ", "N/A "]
    known = values(
        spark, *(text.is_known(lit(value).cast("string")) for value in inputs)
    )
    assert known == [False, False, False, True, True, True]


def test_first_word_splits_on_space_only(spark):
    cases = {
        "Alfa A1": "Alfa",
        "Alfa": "Alfa",
        " Alfa": "",
        "Alfa\tA1": "Alfa\tA1",
        "": "",
    }
    assert values(spark, *(text.first_word(lit(model)) for model in cases)) == [
        *cases.values()
    ]


def test_replace_values_does_not_chain_replacements(spark):
    replaced = (
        text.replace_values(lit(old), {"a": "b", "b": "c"}) for old in ("a", "b", "ab")
    )
    assert values(spark, *replaced) == ["b", "c", "ab"]


def test_parse_decimal_is_strict(spark):
    cases = {
        " -1.5 ": -1.5,
        ".5": 0.5,
        "1,5": None,
        "Infinity": None,
        "1d": None,
        "1\n": None,
    }
    assert values(spark, *(text.parse_decimal(lit(case)) for case in cases)) == [
        *cases.values()
    ]


@pytest.mark.parametrize(
    "moment", [datetime(2024, 2, 29), datetime(1969, 12, 31, 23, 59, 59)]
)
def test_timestamp_conversions_round_trip_in_utc(spark, moment):
    timestamp = times.timestamp_literal(moment)
    seconds = times.epoch_seconds(timestamp)
    formatted = times.format_compact_timestamp(timestamp)
    hour_start = times.from_epoch_seconds(times.floor_to(seconds, times.HOUR))
    assert values(spark, seconds, times.hour_of_day(seconds)) == [
        to_epoch_seconds(moment),
        moment.hour,
    ]
    assert values(spark, hour_start) == [moment.replace(minute=0, second=0)]
    assert values(spark, formatted, times.parse_compact_timestamp(formatted)) == [
        f"{moment:%Y%m%d%H%M%S}",
        moment,
    ]


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ((10, 179.9), (10, -179.9)),
        ((89.9, 0), (89.9, 180)),
        ((8, 0), (-8, 180)),
        ((1, 2), (1, 2)),
    ],
    ids=["date line", "pole", "antipodes", "same spot"],
)
def test_distance_km_matches_great_circle_distance(spark, start, end):
    distance = values(spark, geo.distance_km(make_point(*start), make_point(*end)))
    assert distance == [pytest.approx(great_circle_km(start, end))]


def test_destination_point_wraps_at_antimeridian(spark):
    destination = geo.destination_point(
        make_point(0, 179), lit(90), lit(great_circle_km((0, 0), (0, 2)))
    )
    assert values(spark, *destination) == pytest.approx([0, -179], abs=1e-9)


def test_computes_along_and_cross_track_distances(spark):
    along_track, cross_track = geo.along_and_cross_track_km(
        make_point(0, 0), make_point(0, 40), make_point(-1, 10)
    )
    expected = [great_circle_km((0, 0), (0, 10)), great_circle_km((0, 0), (1, 0))]
    assert values(spark, along_track, cross_track) == pytest.approx(expected)
