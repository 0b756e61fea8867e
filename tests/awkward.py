"""Small synthetic input tables that cover the edge cases the schemas allow.

Values have low cardinality, so ties and boundary values are common. The data is skewed: one
airline, airport, aircraft and duplicated row each account for about a third of the rows. Positions
cluster around the antimeridian, the North Pole and (0, 0). Some JSON bodies are deliberately malformed.
"""

import json
import random
from datetime import datetime, timedelta

from tests.builders import to_epoch_seconds, make_time_details

MISSING_VALUES = [None, "", "N/A"]
RUNS = [
    start + timedelta(seconds=offset)
    for start in (
        datetime(2024, 2, 28, 23),
        datetime(2024, 2, 29, 23),
        datetime(2024, 3, 2, 23),
    )
    for offset in (0, 900, 1800, 3000, 3599, 3600, 4801, 5400, 5401, 14400)
]
PULLS = [
    datetime(2024, 2, 29),
    datetime(2024, 3, 1),
    datetime(2024, 3, 2),
    datetime(2024, 3, 3),
]

_AIRLINES = ["Q0"] * 6 + ["A1", "A1", "B2", "B2", "C3", "q0", " Q0", *MISSING_VALUES]
_AIRPORTS = (
    ["HUB"] * 8
    + ["AAA", "BBB", "CCC", "DDD"] * 2
    + ["EEE", "hub", "AAA ", *MISSING_VALUES]
)
_REGISTRATIONS = ["X-KZA"] * 5 + [
    "X-KAB",
    "X-ABC",
    "X",
    "N123",
    "x-kza",
    "??-1",
    "ZZ9",
    *MISSING_VALUES,
]
_MODELS = ["Alfa A1"] * 4 + [
    "Alfa A2",
    "ALFA A1",
    " Beta",
    "Beta  B",
    "Beta B",
    *MISSING_VALUES,
]
_COUNTRIES = ["Norland"] * 5 + [
    "Suland",
    "Reunion",
    "Réunion",
    "Curacao",
    "Floe",
    "norland",
    " ",
]
_NAMES = [
    "Plain",
    'Comma, "quoted"',
    "Two\nlines",
    "Back\\",
    " padded ",
    "～",
    "🛫",
    "",
    None,
]
_CENTRES = [
    (0.0, 0.0),
    (10.0, 179.95),
    (10.0, -179.95),
    (89.95, 0.0),
    (89.95, 170.0),
    (-30.0, 5.0),
]
_INVALID_COORDINATES = [(91.0, 0.0), (0.0, 181.0), (None, 5.0), (float("nan"), 5.0)]
_MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    "<html></html>",
    '{"id":"cut',
    '{"id":"a"} x',
]
_WRONG_TYPE_VALUES = [None, "N/A", "17", 17, 2.5, True, [1, "a"], {"k": 1}]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate rows for every input table, in arbitrary order."""
    rng = random.Random(seed)
    flight_keys = [
        (f"f{n:03}", run_ts)
        for n in range(120)
        for run_ts in rng.sample(RUNS, 1 + n % 9)
    ]
    flight_keys += [("everywhere", run_ts) for run_ts in RUNS]
    detail_keys = [*rng.sample(flight_keys, 300), ("unlisted", RUNS[3])]
    positions = [_random_position(rng, *key) for key in flight_keys]
    details = [_random_detail(rng, *key) for key in detail_keys]
    directory_entries = [
        {"run_ts": run_ts, "feed": feed, "body": _random_body(rng, make_row(rng))}
        for run_ts in PULLS
        for feed, make_row in (
            ("Airports", _random_airport),
            ("Airlines", _random_airline),
            ("airports", _random_airport),
        )
        for _ in range(14)
    ]
    return {
        "flights": _shuffle_with_duplicates(rng, positions),
        "flights_detailed": _shuffle_with_duplicates(rng, details),
        "airports": _shuffle_with_duplicates(
            rng, [_random_airport(rng) for _ in range(20)] + [{}]
        ),
        "airlines": [
            {key.lower(): value for key, value in _random_airline(rng).items()}
            for _ in range(12)
        ],
        "countries": [
            {"country": "Norland", "alpha2": "NL", "continent": "Europe"},
            {"country": "Suland", "alpha2": "SU", "continent": "Europe"},
            {"country": "Réunion", "alpha2": "RE", "continent": "Africa"},
            {"country": "Floe", "alpha2": "FL", "continent": None},
        ],
        "registration_prefixes": [
            {"prefix": "X", "nation": "Norland"},
            {"prefix": "X-K", "nation": "Suland"},
            {"prefix": "X-KZA", "nation": "Floe"},
            {"prefix": "N", "nation": "Norland"},
        ],
        "landed_flights": [
            {
                "line_id": line_id,
                "run_ts": row["run_ts"],
                "body": _random_body(rng, row),
            }
            for line_id, row in enumerate(rng.choices(positions, k=150))
        ],
        "landed_details": _shuffle_with_duplicates(
            rng,
            [
                _random_response(rng, response_id, *rng.choice(flight_keys))
                for response_id in range(250)
            ],
        ),
        "landed_directories": [
            {"entry_id": entry_id, **row}
            for entry_id, row in enumerate(directory_entries)
        ],
    }


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[1]] * (len(rows) // 2)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_coordinates(rng: random.Random, prefix: str = "") -> dict:
    latitude, longitude = rng.choice(_CENTRES)
    jittered = (
        round(latitude - rng.random() / 4, 3),
        round(longitude + rng.uniform(-0.05, 0.05), 3),
    )
    coordinates = rng.choice(
        [jittered] * 6
        + [(latitude, longitude)] * 3
        + [rng.choice(_INVALID_COORDINATES)]
    )
    return dict(zip((f"{prefix}latitude", f"{prefix}longitude"), coordinates))


def _random_position(rng: random.Random, flight_id: str, run_ts: datetime) -> dict:
    age_seconds = rng.choice([0, 0, 0, 300, 301, 900, 2700, 90_000, None])
    return {
        "id": flight_id,
        "run_ts": run_ts,
        "position_time": (
            None if age_seconds is None else to_epoch_seconds(run_ts) - age_seconds
        ),
        **_random_coordinates(rng),
        "altitude": rng.choice([-50, 3000, 3001, 3999, 4000, 4000, 4999, None]),
        "vertical_speed": rng.choice([-500, 0, None]),
        "heading": rng.choice([0, 90, 359, None]),
        "on_ground": rng.choice([0, 0, 0, 0, 1, 1, 2, None]),
        "registration": rng.choice(_REGISTRATIONS),
        "airline_iata": rng.choice(_AIRLINES),
        "origin_airport_iata": rng.choice(_AIRPORTS),
        "destination_airport_iata": rng.choice(_AIRPORTS),
    }


def _random_detail(rng: random.Random, flight_id: str, run_ts: datetime) -> dict:
    departure = to_epoch_seconds(
        run_ts.replace(minute=0, second=0)
    ) + 900 * rng.randrange(-8, 8)
    scheduled = [
        departure,
        departure + rng.choice([-900, 0, 900, 1800, 3600, 3600, 7200]),
    ]
    actual = [
        time + rng.choice([-60, 0, 900, 901, 901, 1800, 1800, 90_000])
        for time in scheduled
    ]
    times_with_missing = [
        [rng.choice([t] * 14 + [0, None]) for t in pair] for pair in (scheduled, actual)
    ]
    trail_points = [
        {
            "ts": rng.choice([to_epoch_seconds(rng.choice(RUNS[::4])), None]),
            "lat": rng.random(),
            "alt": index,
        }
        for index in range(rng.randrange(6))
    ]
    row = {
        "id": flight_id,
        "run_ts": run_ts,
        "airline_iata": rng.choice(_AIRLINES),
        "aircraft_model": rng.choice(_MODELS),
        "registration": rng.choice(_REGISTRATIONS),
        **_random_coordinates(rng),
        "time_details": rng.choice(
            [make_time_details(*times_with_missing)] * 14 + [{}, None]
        ),
        "trail": rng.choice([trail_points, trail_points, [None, *trail_points], None]),
    }
    for prefix in ("origin_airport_", "destination_airport_"):
        row[f"{prefix}iata"] = rng.choice(_AIRPORTS)
        row[f"{prefix}country_code"] = rng.choice(["NL"] * 9 + MISSING_VALUES)
        row[f"{prefix}country_name"] = rng.choice(_COUNTRIES + MISSING_VALUES)
        row.update(_random_coordinates(rng, prefix))
    return row


def _random_airport(rng: random.Random) -> dict:
    formatters = [
        str,
        str,
        str,
        " {} ".format,
        lambda value: str(value).replace(".", ","),
    ]
    return {
        **{
            name: rng.choice(formatters)(value)
            for name, value in _random_coordinates(rng).items()
        },
        "name": rng.choice(_NAMES),
        "iata": rng.choice(_AIRPORTS),
        "country": rng.choice(_COUNTRIES + MISSING_VALUES),
    }


def _random_airline(rng: random.Random) -> dict:
    return {"Code": rng.choice(_AIRLINES), "Name": rng.choice(_NAMES), "ICAO": "ABC"}


def _random_response(
    rng: random.Random, response_id: int, flight_id: str, run_ts: datetime
) -> dict:
    return {
        "response_id": response_id,
        "flight_id": flight_id[:3],
        "run_ts": run_ts,
        "attempt": rng.randrange(7),
        "outcome": rng.choice(["ok"] * 8 + ["blocked", "OK"]),
        "body": _random_body(rng, _random_detail(rng, flight_id, run_ts)),
    }


def _random_body(rng: random.Random, row: dict) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(_MALFORMED_BODIES)
    # `value == value` filters out NaN, which JSON cannot represent.
    fields = {
        key: value for key, value in row.items() if key != "run_ts" and value == value
    }
    fields[rng.choice(list(fields))] = rng.choice(_WRONG_TYPE_VALUES)
    fields[rng.choice(["extra", "Extra", "run_ts", "a.b"])] = rng.choice(
        _WRONG_TYPE_VALUES
    )
    shuffled = dict(rng.sample(list(fields.items()), len(fields)))
    return json.dumps(
        shuffled, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
