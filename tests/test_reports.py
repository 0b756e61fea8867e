"""Tests for report queries, using small synthetic inputs and hand-calculated expected results."""

import math
import random
from collections import defaultdict
from datetime import date, datetime
from itertools import pairwise

import pytest

from skytally.plans import tracks, warehouse
from skytally.plans.entities import has_position_fix
from skytally.queries import etl, flights, headline, quality, storage, traffic
from skytally.queries.sql import load_statements
from skytally.sources.tables import Tables
from tests.builders import (
    DEFAULT_RUN_TS,
    create_df,
    create_input_df,
    make_time_details,
    write_tables,
)
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    great_circle_km,
    collect_rows,
)
from tests.dozen_flights import FLIGHTS, make_flight_detail, make_landed_records

SNAPSHOT_TIMESTAMPS = [datetime(2024, 3, day) for day in (1, 2, 3)]
SECONDS_PER_DAY = 86_400


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a query on them."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def make_flight_leg(
    flight_id, route, scheduled=(None, None), actual=(None, None), **columns
):
    origin, destination = route.split("-")
    columns |= {"origin_airport_iata": origin, "destination_airport_iata": destination}
    return {
        "id": flight_id,
        "run_ts": DEFAULT_RUN_TS,
        "time_details": make_time_details(scheduled, actual),
        **columns,
    }


def make_airline_snapshots():
    snapshots = [
        {"AA": "Alfa", "BB": "Beta"},
        {"AA": "Alfa"},
        {"AA": "Alfa Air", "BB": "Beta"},
    ]
    return [
        entry
        for index, (snapshot_ts, names_by_code) in enumerate(
            zip(SNAPSHOT_TIMESTAMPS, snapshots)
        )
        for entry in make_landed_records(
            "entry_id",
            snapshot_ts,
            [{"Code": code, "Name": name} for code, name in names_by_code.items()],
            10 * index,
            feed="Airlines",
        )
    ]


def test_connections_require_45_min_to_4_hour_layover_and_exclude_round_trips(run):
    legs = [
        make_flight_leg("in-1", "AAA-HUB", (1, 1000), airline_iata="Q0"),
        make_flight_leg("in-2", "BBB-HUB", (1, 1001), airline_iata="N/A"),
        make_flight_leg("too-soon", "HUB-CCC", (3699, 9000), airline_iata="Q0"),
        make_flight_leg("just-for-1", "HUB-CCC", (3700, 9000), airline_iata="Q0"),
        make_flight_leg("back-for-1", "HUB-AAA", (5000, 9000), airline_iata="Q0"),
        make_flight_leg("last-for-2", "HUB-DDD", (15_401, 20_000), airline_iata="N/A"),
    ]
    assert_rows_equal(
        run(traffic.hub_connection_counts, flights_detailed=legs * 2),
        [("HUB", 3, 1, 2)],
    )


def test_connections_match_sql_with_ties_missing_codes_and_duplicates(spark, tmp_path):
    choose = random.Random(5).choice
    missing_codes = [None, "", "N/A"]
    airports = ["HUB"] * 4 + ["AAA", "BBB", "hub", *missing_codes]
    timestamps = [
        None,
        *(step * 900 + offset for step in range(50) for offset in (0, 1)),
    ]
    legs = [
        {
            "id": f"f{index}",
            "run_ts": DEFAULT_RUN_TS,
            "origin_airport_iata": choose(airports),
            "destination_airport_iata": choose(airports),
            "airline_iata": choose(["Q0", "Q1", *missing_codes]),
            "time_details": make_time_details((choose(timestamps), choose(timestamps))),
        }
        for index in range(3000)
    ]
    data_dir = write_tables(tmp_path, flights_detailed=legs * 2)
    counts_df = traffic.hub_connection_counts(spark, data_dir)
    assert_matches_sql(counts_df, load_statements()["hub_connection_counts"], data_dir)


def test_punctuality_uses_discrete_delay_percentiles(run):
    legs = [
        make_flight_leg(
            f"f{delay}", "AAA-BBB", (1, 5000), (1, 5000 + delay), airline_iata="Q0"
        )
        for delay in (-100, 900, 901, 4299, -5000)
    ]
    expected = [("Q0", 4, 0.5, 1500.0, 900, 4299)]
    assert_rows_equal(run(traffic.airline_punctuality, flights_detailed=legs), expected)


def test_knock_on_delay_is_traced_to_root_of_unbroken_chain(run):
    rotation = [
        ("root", "AAA-BBB", (1000, 2000), (1000, 2901)),
        ("first", "BBB-CCC", (3000, 4000), (3901, 5000)),
        ("second", "CCC-DDD", (5000, 6000), (6000, 7000)),
        ("elsewhere", "EEE-FFF", (7000, 8000), (8000, 9000)),
        ("anew", "FFF-GGG", (9000, 11_000), (10_000, 11_900)),
        ("own-fault", "GGG-AAA", (12_000, 13_000), (13_000, 14_000)),
    ]
    legs = [make_flight_leg(*flight, registration="X") for flight in rotation]
    expected = [("first", "X", "root", 1), ("second", "X", "root", 2)]
    expected.append(("anew", "X", "elsewhere", 1))
    assert_rows_equal(
        run(flights.knock_on_delay_chains, flights_detailed=legs), expected
    )


def test_airline_name_is_valid_until_changed_or_missing_from_snapshot(run):
    first_ts, second_ts, third_ts = SNAPSHOT_TIMESTAMPS
    assert_rows_equal(
        run(storage.airline_name_history, landed_directories=make_airline_snapshots()),
        [
            ("AA", first_ts, third_ts, "Alfa"),
            ("AA", third_ts, None, "Alfa Air"),
            ("BB", first_ts, second_ts, "Beta"),
            ("BB", third_ts, None, "Beta"),
        ],
    )


def test_positions_join_to_point_in_time_airline_name(run):
    bodies = [{"id": "f1", "airline_iata": "AA"}, {"id": "f2", "airline_iata": "BB"}]
    runs = enumerate([datetime(2024, 2, 1), *SNAPSHOT_TIMESTAMPS])
    flight_rows = [
        row
        for index, run_ts in runs
        for row in make_landed_records("line_id", run_ts, bodies, 2 * index)
    ]
    tables = {
        "landed_flights": flight_rows,
        "landed_directories": make_airline_snapshots(),
    }
    expected = [("AA", None, 1), ("AA", "Alfa", 2), ("AA", "Alfa Air", 1)]
    expected += [("BB", None, 2), ("BB", "Beta", 2)]
    assert_rows_equal(run(storage.landed_positions_by_airline_name, **tables), expected)


def test_imbalance_ranking_includes_inbound_only_airports(run):
    details = [
        {**make_flight_detail(*flight), "run_ts": DEFAULT_RUN_TS} for flight in FLIGHTS
    ]
    airports = [{"iata": "BCN", "name": "Barcelona"}, {"iata": "CDG", "name": "Paris"}]
    query = headline.airport_imbalance_with_inbound_only
    ranking_df = run(query, flights_detailed=details, airports=airports)
    assert collect_rows(ranking_df) == [("Paris", 4, 2, 2), ("Barcelona", 0, 1, 1)]


def test_every_quarantined_record_has_a_reason(run):
    flight_rows = make_landed_records(
        "line_id", DEFAULT_RUN_TS, [{"id": "sound"}, {"id": 1}, {}, []]
    )
    unknown_feed_rows = make_landed_records(
        "entry_id", DEFAULT_RUN_TS, [{"Code": "AA"}], feed="airlines"
    )
    assert_rows_equal(
        run(
            etl.rejected_record_reasons,
            landed_flights=flight_rows,
            landed_directories=unknown_feed_rows,
        ),
        [
            ("Flights", DEFAULT_RUN_TS.date(), "no string id", "object", 2),
            ("Flights", DEFAULT_RUN_TS.date(), "not a JSON object", "other", 1),
            ("Unknown_directories", DEFAULT_RUN_TS.date(), "unknown feed", "object", 1),
        ],
    )


def test_unmatched_registrations_are_grouped_by_prefix(run):
    registrations = ["ZZZ-B", "ZZZ-A", "ZZZ-A", "QQ123", "F-GKXA", "N/A", None]
    tables = {
        "flights": [
            {"id": "f1", "run_ts": DEFAULT_RUN_TS, "registration": registration}
            for registration in registrations
        ],
        "registration_prefixes": [{"prefix": "F", "nation": "France"}],
    }
    expected = [("ZZZ", 2, 3, "ZZZ-A"), ("QQ", 1, 1, "QQ123")]
    assert_rows_equal(run(quality.registrations_missing_country, **tables), expected)


def test_country_conflict_is_reported_only_when_no_airport_entry_matches(run):
    details = [
        {**make_flight_detail(*flight), "run_ts": DEFAULT_RUN_TS} for flight in FLIGHTS
    ]
    airport_countries = [
        ("MAD", "Portugal"),
        ("RUN", "Réunion"),
        ("CDG", "Belgium"),
        ("CDG", "France"),
    ]
    airports = [
        {"iata": code, "country": country} for code, country in airport_countries
    ]
    conflicts_df = run(
        quality.airport_country_conflicts, flights_detailed=details, airports=airports
    )
    assert_rows_equal(conflicts_df, [("MAD", "Spain", "Portugal", 3)])


def test_utilization_merges_intervals_splits_at_midnight_and_fills_idle_days(run):
    intervals = [
        (100, 400),
        (150, 200),
        (400, 500),
        (SECONDS_PER_DAY - 60, SECONDS_PER_DAY + 40),
        (4 * SECONDS_PER_DAY - 5, 4 * SECONDS_PER_DAY),
    ]
    legs = [
        make_flight_leg(
            f"f{departure}", "A-B", actual=(departure, arrival), registration="X"
        )
        for departure, arrival in intervals
    ]
    legs.append(
        make_flight_leg(
            "too-long", "A-B", actual=(1, SECONDS_PER_DAY + 2), registration="X"
        )
    )
    daily_metrics = [(460, 2), (40, 0), (0, 0), (5, 1)]
    expected = [
        ("X", date(1970, 1, day), *metrics)
        for day, metrics in enumerate(daily_metrics, 1)
    ]
    assert_rows_equal(
        run(flights.aircraft_daily_utilization, flights_detailed=legs), expected
    )


def test_resampling_skips_outliers_and_does_not_interpolate_across_gaps(spark):
    points_by_flight = {
        "date-line": [
            (0, 0, 179, 0),
            (450, 50, 50, 9),
            (900, 0, -178, 900),
            (1000, 0, -178, None),
        ],
        "arc": [
            (SECONDS_PER_DAY - 900, 60, -2, 100),
            (SECONDS_PER_DAY + 300, 60, 2, None),
            (2 * SECONDS_PER_DAY, 60, 2, 0),
        ],
        "parked": [(299, 5, 6, 0), (301, 5, 6, 1), (600, 40, 6, 0)],
    }
    columns = ("position_time", "latitude", "longitude", "altitude")
    rows = [
        {"id": flight_id, "run_ts": DEFAULT_RUN_TS, **dict(zip(columns, point))}
        for flight_id, track in points_by_flight.items()
        for point in track
    ]
    resampled_df = tracks.resample_tracks(create_input_df(spark, "flights", rows * 2))
    samples = {row[:2]: row[2:] for row in collect_rows(resampled_df)}
    peak_latitude = math.degrees(
        math.atan(math.tan(math.radians(60)) / math.cos(math.radians(2)))
    )
    assert len(samples) == resampled_df.count() == 4 + 5 + 1
    assert samples["date-line", 0] == (0, 179, 0) and samples["date-line", 900] == (
        0,
        -178,
        900,
    )
    assert samples["date-line", 600] == pytest.approx((0, -179, 600))
    assert samples["arc", SECONDS_PER_DAY - 300] == (
        pytest.approx(peak_latitude),
        pytest.approx(0),
        None,
    )
    assert samples["arc", SECONDS_PER_DAY - 900] == (60, -2, 100)
    assert samples["parked", 300] == (5, 6, 0.5)


def test_resampling_matches_python_reference_on_edge_cases(spark, awkward_dir):
    def distance_km(start, end):
        return great_circle_km(
            *((point.latitude, point.longitude) for point in (start, end))
        )

    def exceeds_max_speed(start, end):
        return (
            distance_km(start, end) / (end.position_time - start.position_time) * 3600
            > 1500
        )

    points_by_flight = defaultdict(dict)
    segments_by_sample = {}
    for position in (
        Tables(spark, awkward_dir)["flights"]
        .filter(has_position_fix())
        .orderBy("run_ts")
        .collect()
    ):
        points_by_flight[position.id][position.position_time] = position
    for flight_id, points_by_time in points_by_flight.items():
        track = [points_by_time[time] for time in sorted(points_by_time)]
        overspeed_flags = [
            False,
            *(exceeds_max_speed(*segment) for segment in pairwise(track)),
            False,
        ]
        valid_points = [
            point
            for point, adjacent_flags in zip(track, pairwise(overspeed_flags))
            if not all(adjacent_flags)
        ]
        for start, end in pairwise(valid_points):
            timestamps = range(start.position_time, end.position_time + 1)
            if len(timestamps) <= 3601 and not exceeds_max_speed(start, end):
                segments_by_sample |= {
                    (flight_id, ts): (start, end) for ts in timestamps if ts % 300 == 0
                }

    resampled_rows = flights.resample_flight_tracks(spark, awkward_dir).collect()
    assert segments_by_sample and sorted(row[:2] for row in resampled_rows) == sorted(
        segments_by_sample
    )
    for row in resampled_rows:
        start, end = segments_by_sample[row[:2]]
        fraction = (row.ts - start.position_time) / (
            end.position_time - start.position_time
        )
        expected_distances = fraction * distance_km(start, end), (
            1 - fraction
        ) * distance_km(start, end)
        assert (distance_km(start, row), distance_km(row, end)) == pytest.approx(
            expected_distances, abs=1e-6
        )


def test_trip_uses_latest_known_values_across_linked_flight_ids(run):
    trip_fields = {"route": "AAA-BBB", "scheduled": (50, 90), "registration": "X"}
    tables = {
        "flights_detailed": [
            make_flight_leg(
                "f1",
                **trip_fields,
                actual=(55, 0),
                airline_iata="Q0",
                aircraft_model="Alfa",
            ),
            make_flight_leg(
                "f2",
                **trip_fields,
                actual=(None, 95),
                airline_iata="Q1",
                aircraft_model="N/A",
            ),
        ],
        "flights": [
            {"id": "f1", "run_ts": DEFAULT_RUN_TS, "airline_iata": "Q2"},
            {"id": "f2", "run_ts": DEFAULT_RUN_TS},
            {
                "id": "f2",
                "run_ts": SNAPSHOT_TIMESTAMPS[2],
                "airline_iata": "",
                "destination_airport_iata": "CCC",
            },
            {"id": "unknown", "run_ts": DEFAULT_RUN_TS},
        ],
        "airlines": [{"code": "Q0", "name": "Zed"}, {"code": "Q0", "name": "Quick"}],
        "airports": [{"iata": "AAA", "name": "Aa"}],
    }
    merged_trip = (
        "f1",
        "Q0",
        "Quick",
        "X",
        "Alfa",
        "AAA",
        "Aa",
        "CCC",
        None,
        55,
        95,
        2,
    )
    assert_rows_equal(
        run(storage.build_trip_warehouse, **tables),
        [merged_trip, ("unknown", *[None] * 10, 1)],
    )


@pytest.mark.parametrize("codes", [[], ["Q0", "Q0"]])
def test_missing_or_duplicate_dimension_key_raises(spark, codes):
    facts_df = create_df(spark, "airline_iata string", [("Q0",), (None,)])
    with pytest.raises(ValueError, match=f"{len(codes)} rows for 'Q0'"):
        warehouse.validate_referential_integrity(
            facts_df, {"airline": create_df(spark, "code string", zip(codes))}
        )
