"""Twelve synthetic flights in every input format, with seven hand-computed expected results."""

import csv
import json
from datetime import datetime
from pathlib import Path

from tests.builders import DEFAULT_RUN_TS, make_time_details

BATCH_TIME = datetime(2024, 3, 2, 6, 7, 8)

# id, airline, model, registration, scheduled times, origin, destination, origin country, destination country
FLIGHTS = [
    (
        "f01",
        "AF",
        "Alfa A320",
        "F-GKXA",
        (1000, 4600),
        "CDG",
        "NCE",
        "France",
        "France",
    ),
    ("f02", "AF", "Alfa A320", "F-GKXB", (1000, 8200), "CDG", "MAD", "France", "Spain"),
    (
        "f03",
        "AF",
        "Alfa A321",
        "F-GKXC",
        (5000, 5000),
        "NCE",
        "CDG",
        "France",
        "France",
    ),
    ("f04", "IB", "Alfa A320", "EC-MAA", (9000, 8000), "MAD", "CDG", "Spain", "France"),
    ("f05", "IB", "Beta 737", "EC-MAB", (1000, None), "MAD", "BCN", "Spain", "Spain"),
    ("f06", "N/A", "Beta 737", "N/A", (0, 3600), "JFK", "LAX", "Canada", "Canada"),
    ("f07", "ZZ", "Beta 777", "F-OREU", (0, 40000), "CDG", "RUN", "France", "Reunion"),
    ("f08", "HX", "N/A", "B-HKA", (100, 500), "PEK", "HKG", "China", "Hong Kong"),
    ("f09", "CA", "Beta 737", "B-1234", (100, 900), "PEK", "PVG", "China", "China"),
    (
        "f10",
        None,
        "Alfa A320",
        "F-GKXD",
        (1000, 2000),
        "CDG",
        "NCE",
        "France",
        "Atlantis",
    ),
    ("f11", "CA", None, "B-1235", (100, 900), "PEK", "PVG", "China", "China"),
    (
        "f12",
        "AF",
        "Gamma 1",
        "F-GKXE",
        (100, 200),
        "CDG",
        "XXX",
        "France",
        "Antarctica",
    ),
]
AIRLINES = [
    ("AF", 'Air "F", Inc.'),
    ("IB", "Ibero"),
    ("IB", "Ibero Cargo"),
    ("CA", None),
]
AIRPORTS = {
    "CDG": "Paris",
    "NCE": "Nice\nCôte d'Azur",
    "BCN": "Barcelona",
    "PEK": "Beijing",
}
COUNTRY_TO_CONTINENT = {
    "France": "Europe",
    "Spain": "Europe",
    "Canada": "North America",
    "Réunion": "Africa",
    "China": "Asia",
    "Hong Kong": "Asia",
    "Antarctica": None,
}
REGISTRATION_PREFIXES = {
    "F": "France",
    "EC": "Spain",
    "N": "Canada",
    "B": "China",
    "B-H": "Hong Kong",
}

EXPECTED_ORDERED_RESULTS = {
    "most_active_airline": [
        ['Air "F", Inc.', "4"],
        ["Ibero", "2"],
        ["Ibero Cargo", "2"],
        ["", "1"],
    ],
    "top_regional_airline_per_continent": [
        ["Asia", "CA", "1"],
        ["Europe", "AF", "3"],
        ["North America", "N/A", "1"],
    ],
    "longest_ongoing_flight": [["f07", "40000", "", "France", "Réunion"]],
    "most_active_aircraft_manufacturer": [["Alfa", "4"], ["Beta", "4"], ["Gamma", "1"]],
    "airport_with_max_diff_departure_arrival": [
        ["Beijing", "2", "0", "2"],
        ["Paris", "4", "2", "2"],
        ["Nice\nCôte d'Azur", "1", "1", "0"],
    ],
}
EXPECTED_UNORDERED_RESULTS = {
    "average_flight_duration_per_continent": [
        ["Asia", "600.0"],
        ["Europe", "5400.0"],
        ["North America", "3600.0"],
    ],
    "top_3_aircrafts_per_country": [
        ["China", "Beta 737", "1", "1"],
        ["France", "Alfa A320", "2", "1"],
        ["France", "Alfa A321", "1", "2"],
        ["France", "Beta 777", "1", "3"],
        ["Hong Kong", "N/A", "1", "1"],
        ["Spain", "Alfa A320", "1", "1"],
        ["Spain", "Beta 737", "1", "2"],
    ],
}


def make_flight_detail(
    flight_id, airline, model, registration, scheduled, *route_fields
):
    row = {
        "id": flight_id,
        "airline_iata": airline,
        "aircraft_model": model,
        "registration": registration,
        "time_details": make_time_details(scheduled),
    }
    for prefix, airport, country in zip(
        ("origin", "destination"), route_fields, route_fields[2:]
    ):
        row[f"{prefix}_airport_iata"] = airport
        row[f"{prefix}_airport_country_code"] = country[:2]
        row[f"{prefix}_airport_country_name"] = country
    return row


def make_landed_records(id_column, run_ts, bodies, first_id=0, **extra_columns):
    return [
        {
            id_column: record_id,
            "run_ts": run_ts,
            "body": json.dumps(body),
            **extra_columns,
        }
        for record_id, body in enumerate(bodies, first_id)
    ]


def make_input_tables(flights=FLIGHTS, run_ts=DEFAULT_RUN_TS):
    details = [make_flight_detail(*flight) for flight in flights]
    airlines = [{"Code": code, "Name": name} for code, name in AIRLINES]
    airports = [{"iata": code, "name": name} for code, name in AIRPORTS.items()]
    return {
        "flights_detailed": [{**row, "run_ts": run_ts} for row in details],
        "landed_flights": make_landed_records(
            "line_id", run_ts, [{"id": "f01"}, {"id": 2}]
        ),
        "landed_details": make_landed_records(
            "response_id", run_ts, [*details, []], outcome="ok"
        )
        * 2,
        "landed_directories": [
            *make_landed_records("entry_id", run_ts, airlines, feed="Airlines"),
            *make_landed_records("entry_id", run_ts, airports, 10, feed="Airports"),
            *make_landed_records(
                "entry_id", datetime(2024, 1, 1), airlines, 20, feed="Airlines"
            ),
            *make_landed_records(
                "entry_id", datetime(2025, 1, 1), ["unreadable"], 30, feed="Airlines"
            ),
        ],
        "countries": [
            {"country": name, "alpha2": name[:2], "continent": continent}
            for name, continent in COUNTRY_TO_CONTINENT.items()
        ],
        "registration_prefixes": [
            {"prefix": p, "nation": name} for p, name in REGISTRATION_PREFIXES.items()
        ],
    }


def read_csv_rows(output_dir):
    contents = (
        path.read_text(encoding="utf-8")
        for path in sorted(Path(output_dir).glob("part-*"))
    )
    return list(csv.reader("".join(contents).splitlines(keepends=True)))


def assert_published(paths):
    assert {
        name: read_csv_rows(paths[name]) for name in EXPECTED_ORDERED_RESULTS
    } == EXPECTED_ORDERED_RESULTS
    assert {
        name: sorted(read_csv_rows(paths[name])) for name in EXPECTED_UNORDERED_RESULTS
    } == EXPECTED_UNORDERED_RESULTS
