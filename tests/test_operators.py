"""Tests for the reusable operators against brute-force reference implementations."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, floor

from skytally.functions import raw_json
from skytally.operators import harmonize, ordered, spatial
from skytally.operators.fuzzy import find_closest_matches
from skytally.operators.lookup import look_up_longest_prefix
from skytally.operators.pruning import covering_ranges, overlaps
from skytally.queries import quality
from skytally.runtime import materialize
from skytally.sources.tables import Tables
from tests.builders import create_df
from tests.comparing import (
    assert_rows_equal,
    great_circle_km,
    get_physical_plan,
    collect_rows,
)

TIME_SERIES_SCHEMA = "key string, time long, value long"


@pytest.fixture(scope="module")
def series():
    """Return sorted (key, time, value) rows, skewed towards one hot key."""
    rng = random.Random(3)
    sizes = {"hot": 200, "lone": 1, "sparse": 6}
    key_times = [
        (key, time) for key in sizes for time in rng.sample(range(-99, 400), sizes[key])
    ]
    return [(key, time, rng.randrange(-5, 9)) for key, time in sorted(key_times)]


def time_bucket(width):
    return floor(col("time") / width)


@pytest.mark.parametrize("width", [None, 1, 7, 10_000])
def test_previous_rows_and_running_aggregates_do_not_depend_on_bucket_width(
    spark, series, width
):
    df = create_df(spark, TIME_SERIES_SCHEMA, series)
    value = col("value")
    by_time = ordered.Ordering(["key"], ["time"], time_bucket(width) if width else None)
    df = ordered.with_previous(df, by_time, ["time"])
    df = ordered.with_running_sum(df, by_time, value, "total")
    df = ordered.with_running_max(df, by_time, value, "peak")

    expected = []
    for key in {row[0] for row in series}:
        keys, times, values = zip(*(row for row in series if row[0] == key))
        running_sums = accumulate(values)
        running_maxes = accumulate(values, max)
        expected += zip(keys, times, (None, *times), running_sums, running_maxes)
    assert_rows_equal(
        df.select("key", "time", "previous.time", "total", "peak"), expected
    )


@pytest.mark.parametrize("width", [None, 1, 7, 10_000])
def test_next_rows_do_not_depend_on_bucket_width(spark, series, width):
    by_time = ordered.Ordering(["key"], ["time"], time_bucket(width) if width else None)
    df = ordered.with_next(
        create_df(spark, TIME_SERIES_SCHEMA, series), by_time, ["time"]
    )
    expected = [
        (
            key,
            time,
            min((t for k, t, _ in series if k == key and t > time), default=None),
        )
        for key, time, _ in series
    ]
    assert_rows_equal(df.select("key", "time", "next.time"), expected)


def test_as_of_join_ignores_future_rows_and_preserves_nulls(spark, series):
    history = [(key, time, value or None) for key, time, value in series[5::9]]
    df = create_df(spark, TIME_SERIES_SCHEMA, series).drop("value")
    joined_df = ordered.as_of_join(
        df,
        create_df(spark, TIME_SERIES_SCHEMA, history),
        ["key"],
        "time",
        time_bucket(7),
    )

    def find_as_of_match(key, time):
        candidates = [row[1:] for row in history if row[0] == key and row[1] <= time]
        return candidates[-1] if candidates else None

    assert_rows_equal(
        joined_df, [(key, time, find_as_of_match(key, time)) for key, time, _ in series]
    )


@pytest.mark.parametrize(("start", "end"), [(0, 0), (0, 9), (3, 20)])
def test_forward_sum_bounds_are_inclusive(spark, series, start, end):
    df = create_df(spark, TIME_SERIES_SCHEMA, series)
    expected = [
        (
            key,
            time,
            value,
            sum(v for k, t, v in series if k == key and start <= t - time <= end),
        )
        for key, time, value in series
    ]
    assert_rows_equal(
        ordered.with_forward_sum(df, ["key"], "time", "value", "sum", start, end),
        expected,
    )


def test_forward_sum_with_subtotals_uses_single_shuffle(spark, series):
    rows = [
        (key, time, value or None, time % 3 or None) for key, time, value in series * 2
    ]
    df = create_df(spark, f"{TIME_SERIES_SCHEMA}, part long", rows)
    result_df = ordered.with_forward_sum(
        df, ["key"], "time", "value", "sum", 3, 20, {"own": "part"}
    )

    def compute_expected_sums(key, time, _, part):
        window_rows = [
            (v or 0, p) for k, t, v, p in rows if k == key and 3 <= t - time <= 20
        ]
        return sum(v for v, _ in window_rows), sum(
            v for v, p in window_rows if p == part
        )

    assert get_physical_plan(result_df).count("Exchange") == 1
    assert_rows_equal(result_df, [(*row, *compute_expected_sums(*row)) for row in rows])


def test_prefix_lookup_returns_longest_match_without_fan_out(spark):
    prefixes = ["X", "X-K", "X-KZ", "X-KZ-LONGER", "%", "é🛫"]
    texts = [
        "X",
        "X-",
        "X-KA",
        "X-KZ",
        "X-KZ",
        "X-KZ-LONGER1",
        "x-k",
        " X",
        "é🛫1",
        "",
        None,
    ]
    result_df = look_up_longest_prefix(
        create_df(spark, "text string", zip(texts)),
        col("text"),
        create_df(spark, "prefix string", zip(prefixes)),
    )
    expected_prefixes = [
        max(filter((text or "").startswith, prefixes), default=None) for text in texts
    ]
    assert_rows_equal(result_df, list(zip(texts, expected_prefixes)))


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_fuzzy_matching_finds_closest_word_within_max_edits(spark, max_edits):
    rng = random.Random(4)
    texts, words = (
        {"".join(rng.choices("abAcé🛫 ", k=rng.randrange(12))) for _ in range(size)}
        for size in (250, 60)
    )
    nearest = [
        (t, *min((edit_distance(t.lower(), w.lower()), w) for w in words))
        for t in texts
    ]
    result_df = find_closest_matches(
        create_df(spark, "text string", zip(texts)),
        create_df(spark, "word string", zip(words)),
        max_edits,
    )
    assert_rows_equal(
        result_df,
        [(t, word, edits) for t, edits, word in nearest if edits <= max_edits],
    )


def test_suggests_closest_standard_name_for_unresolved_countries(spark, sample_dir):
    standard_names = [
        row.country for row in Tables(spark, sample_dir)["countries"].collect()
    ]
    suggestions = quality.suggest_country_corrections(spark, sample_dir).collect()
    assert {row.suggestion is None for row in suggestions} == {True, False}
    for name, _, suggestion, edits in suggestions:
        nearest = min(
            (edit_distance(name.lower(), word.lower()), word) for word in standard_names
        )
        assert (edits, suggestion) == (nearest if nearest[0] <= 3 else (None, None))


def generate_edge_case_positions(rng, count):
    """Generate positions near both poles, the antimeridian and (0, 0), with many exact duplicates."""
    positions = []
    for _ in range(count):
        dlat = rng.uniform(0, 0.6)
        dlon = rng.uniform(0, 0.6)
        choices = [
            (90 - dlat, 300 * dlon),
            (dlat - 90, -300 * dlon),
            (dlat, dlon),
            (0.0, 0.0),
        ]
        positions.append(rng.choice([*choices, (dlat, 180 - dlon), (dlat, dlon - 180)]))
    return positions


def test_find_nearest_site_handles_poles_and_antimeridian(spark):
    rng = random.Random(5)
    points = [
        (point_id, *coords)
        for point_id, coords in enumerate(generate_edge_case_positions(rng, 300))
    ]
    sites = [
        (f"s{index:02}", *coords)
        for index, coords in enumerate(generate_edge_case_positions(rng, 25))
    ]
    result_df = spatial.find_nearest_site(
        create_df(
            spark, "id int, latitude double, longitude double", points + points[:9]
        ),
        ["id"],
        create_df(spark, "site string, latitude double, longitude double", sites),
        radius_km=25,
    )
    expected = []
    for point_id, *coords in points:
        km, site = min(
            (great_circle_km(coords, site_coords), name) for name, *site_coords in sites
        )
        expected.append(
            (point_id, site, pytest.approx(km)) if km <= 25 else (point_id, None, None)
        )
    assert collect_rows(result_df.orderBy("id")) == expected


@pytest.mark.parametrize("sizes", [(3, 9), (512, 100_000)])
def test_count_neighbours_is_exact_in_dense_cells(spark, sizes):
    rng = random.Random(6)
    points = [
        (
            point_id,
            rng.randrange(2),
            *coords,
            rng.choice([-1, 0, 999, 1000, 3500, 4000, 2**31 - 1]),
        )
        for point_id, coords in enumerate(generate_edge_case_positions(rng, 400))
    ]
    schema = "id int, run int, latitude double, longitude double, altitude int"
    result_df = spatial.count_neighbours(
        create_df(spark, schema, points * 2), "run", 20, 1000, *sizes
    )

    expected = []
    for point_id, run, *coords, altitude in points:
        others = [other for other in points if other[0] != point_id and other[1] == run]
        candidates = [other for other in others if abs(other[4] - altitude) < 1000]
        if distances := [
            km for p in candidates if (km := great_circle_km(coords, p[2:4])) <= 20
        ]:
            expected.append(
                (point_id, run, len(distances), pytest.approx(min(distances)))
            )
    assert collect_rows(result_df.orderBy("id")) == expected


def test_count_neighbours_is_exact_for_dense_cluster_on_antimeridian(spark):
    rng = random.Random(7)
    points = [
        (
            point_id,
            0,
            rng.uniform(0, 0.2),
            (rng.uniform(-0.1, 0.1) % 360) - 180,
            rng.randrange(1500),
        )
        for point_id in range(20_000)
    ]
    schema = "id int, run int, latitude double, longitude double, altitude int"
    rows = collect_rows(
        spatial.count_neighbours(create_df(spark, schema, points), "run", 20, 1000)
    )
    assert len(rows) == len(points)
    for point_id, _, neighbour_count, nearest_km in rng.sample(rows, 15):
        _, _, *coords, altitude = points[point_id]
        candidates = (
            p for p in points if p[0] != point_id and abs(p[4] - altitude) < 1000
        )
        distances = [
            km
            for other in candidates
            if (km := great_circle_km(coords, other[2:4])) <= 20
        ]
        assert (neighbour_count, nearest_km) == (
            len(distances),
            pytest.approx(min(distances)),
        )


def parse_json_records(spark, bodies):
    df = create_df(spark, "number int, body string", enumerate(bodies))
    return df.select("number", raw_json.parse_members(col("body")).alias("members"))


def test_harmonize_falls_back_to_string_for_conflicting_types(spark):
    records_df = parse_json_records(
        spark,
        [
            '{"mixed": 1, "whole": 1, "flag": true, "Number": 1.5, "huge": 99999999999999999999}',
            '{"mixed": 1.50, "whole": null, "flag": false, "number": "x"}',
            '{"mixed": null}',
        ],
    )
    fields = harmonize.discover_fields(records_df)
    harmonized_df = harmonize.harmonize(records_df, fields)
    assert [field.key for field in fields if field.conflicting] == ["mixed"]
    assert harmonized_df.columns == [
        "number",
        "Number_",
        "flag",
        "huge",
        "mixed",
        "number__",
        "whole",
    ]
    assert collect_rows(harmonized_df) == [
        (0, 1.5, True, "99999999999999999999", "1", None, 1),
        (1, None, False, None, "1.50", "x", None),
        (2, None, None, None, None, None, None),
    ]


def test_discover_fields_returns_all_keys_unless_max_columns_is_exceeded(spark):
    records_df = parse_json_records(
        spark, [f'{{"key{index}": 1}}' for index in range(10_500)]
    )
    assert len(harmonize.discover_fields(records_df)) == 10_500
    with pytest.raises(ValueError, match="different keys"):
        harmonize.discover_fields(records_df, max_columns=2)


def test_covering_ranges_isolates_outlier_key(spark):
    keys_df = create_df(
        spark, "key long", [(key,) for key in [3, *range(90_000, 91_000)]]
    )
    buckets = [floor(col("key") / width) for width in (10_000, 500, 1)]
    ranges = covering_ranges(keys_df, "key", "key", buckets)
    assert ranges == [(3, 3), (90_000, 90_499), (90_500, 90_999)]
    filtered_df = materialize(spark.range(100_000)).filter(overlaps("id", "id", ranges))
    assert filtered_df.count() == 1001 and "PushedFilters: [Or(" in get_physical_plan(
        filtered_df
    )
    assert covering_ranges(keys_df.limit(0), "key", "key", buckets) == []
