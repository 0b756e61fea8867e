"""Tests for the models: accuracy on held-out days and absence of label leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from skytally.functions.times import timestamp_literal
from skytally.models import departures, destinations, timing, unusual_tracks
from skytally.queries import dated, predictions
from skytally.sources.tables import Tables
from tests.builders import (
    DEFAULT_RUN_TS,
    to_epoch_seconds,
    create_input_df,
    make_time_details,
)
from tests.comparing import collect_rows, fetch_sql_rows

CUTOFF = dated.CUTOFF
FLIGHTS_SQL = """
    SELECT
        id,
        run_ts < DATE '2024-03-02' AS is_early,
        origin_airport_iata AS origin,
        abs(origin_airport_latitude) <= 90 AND abs(destination_airport_latitude) <= 90
            AND abs(origin_airport_longitude) <= 180 AND abs(destination_airport_longitude) <= 180
            AS is_placed,
        time_details.scheduled.departure AS departure,
        time_details.scheduled.arrival AS arrival,
        time_details.actual.departure AS takeoff,
        time_details.actual.arrival AS landing
    FROM flights_detailed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC) = 1
"""


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def select(statement, data_dir):
    return fetch_sql_rows(f"WITH latest AS ({FLIGHTS_SQL}) {statement}", data_dir)


def assert_beats_median_baseline_3x(pairs, training_labels):
    assert all(math.isfinite(predicted) and predicted >= 0 for _, predicted in pairs)
    labelled = [(label, predicted) for label, predicted in pairs if label is not None]
    baseline = median(label for (label,) in training_labels)
    mae = fmean(abs(label - predicted) for label, predicted in labelled)
    assert mae <= fmean(abs(label - baseline) for label, _ in labelled) / 3


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (
            dated.predict_flight_duration,
            """
            SELECT id, if(0 < departure AND departure < arrival, arrival - departure, NULL) AS span
            FROM latest
            WHERE is_placed AND (span IS NULL OR NOT is_early)
            """,
        ),
        (
            dated.predict_late_arrival,
            """
            SELECT id, landing - arrival > 900 FROM latest
            WHERE NOT is_early
                AND departure > 0 AND arrival > departure AND takeoff > 0 AND landing > 0
            """,
        ),
        (
            dated.predict_time_to_landing,
            """
            SELECT DISTINCT id, run_ts, nullif(greatest(landing - epoch(run_ts), 0), 0) AS span
            FROM flights_detailed JOIN latest USING (id)
            WHERE time_details.actual.departure > 0 AND time_details.actual.arrival IS NULL
                AND abs(latitude) <= 90 AND abs(destination_airport_latitude) <= 90
                AND abs(longitude) <= 180 AND abs(destination_airport_longitude) <= 180
                AND (span IS NULL OR NOT is_early)
            """,
        ),
        (
            dated.infer_unknown_destinations,
            """
            SELECT id, nullif(nullif(destination_airport_iata, ''), 'N/A') AS destination
            FROM flights
            WHERE on_ground = 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC) = 1
                AND (destination IS NULL OR run_ts >= DATE '2024-03-02')
            """,
        ),
    ],
    ids=["duration", "late arrival", "time to landing", "destination"],
)
def test_predicts_all_eligible_rows_outside_training_set(
    spark, awkward_dir, query, statement
):
    rows = collect_rows(query(spark, awkward_dir))
    assert Counter(row[:-1] for row in rows) == Counter(select(statement, awkward_dir))
    assert None not in {row[-1] for row in rows}


def test_duration_model_beats_median_baseline(spark, data_dir):
    predictions_df = dated.predict_flight_duration(spark, data_dir).drop("id")
    is_training = "is_early AND departure > 0 AND arrival > departure"
    training_labels = select(
        f"SELECT arrival - departure FROM latest WHERE {is_training}", data_dir
    )
    assert_beats_median_baseline_3x(collect_rows(predictions_df), training_labels)


def test_time_to_landing_model_beats_median_baseline(spark, data_dir):
    predictions_df = dated.predict_time_to_landing(spark, data_dir).drop("id", "run_ts")
    training_labels = select(
        """
        SELECT landing - epoch(run_ts) AS seconds_left
        FROM (SELECT DISTINCT id, run_ts, time_details.actual FROM flights_detailed)
        JOIN latest USING (id)
        WHERE is_early AND actual.departure > 0 AND actual.arrival IS NULL AND seconds_left > 0
        """,
        data_dir,
    )
    assert_beats_median_baseline_3x(collect_rows(predictions_df), training_labels)


def test_late_arrival_model_beats_base_rate_baseline(spark, data_dir):
    rows = dated.predict_late_arrival(spark, data_dir).collect()
    [(base_rate,)] = select(
        """
        SELECT avg((landing - arrival > 900)::INTEGER) FROM latest
        WHERE is_early AND departure > 0 AND arrival > departure AND takeoff > 0 AND landing > 0
        """,
        data_dir,
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    brier_score = fmean((row.probability - row.late) ** 2 for row in rows)
    assert brier_score <= fmean((base_rate - row.late) ** 2 for row in rows) / 2


def test_destination_model_beats_origin_only_baseline(spark, data_dir):
    examples = select(
        """
        SELECT id, run_ts < DATE '2024-03-02', origin_airport_iata, destination_airport_iata
        FROM flights
        WHERE on_ground = 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC) = 1
            AND destination_airport_iata NOT IN ('', 'N/A')
        ORDER BY destination_airport_iata
        """,
        data_dir,
    )
    route_counts = defaultdict(Counter)
    for _, is_training, origin, destination in examples:
        route_counts[origin][destination] += is_training
    predictions_df = dated.infer_unknown_destinations(spark, data_dir)
    predicted = dict(collect_rows(predictions_df.drop("destination")))
    assert set(predicted.values()) <= set(sum(route_counts.values(), Counter()))

    baseline = {
        origin: max(+counts, key=counts.get, default=None)
        for origin, counts in route_counts.items()
    }
    held_out = [
        (flight_id, origin, label)
        for flight_id, is_training, origin, label in examples
        if not is_training
    ]
    accuracy = fmean(predicted[flight_id] == label for flight_id, _, label in held_out)
    assert (
        accuracy
        >= fmean(baseline[origin] == label for _, origin, label in held_out) + 0.1
    )


def count_departures_by_hour(data_dir):
    is_valid = "origin NOT IN ('', 'N/A') AND departure > 0"
    airport_hours = select(
        f"SELECT origin, departure // 3600 FROM latest WHERE {is_valid}", data_dir
    )
    return Counter(airport_hours)


def test_departure_forecast_beats_previous_day_baseline(spark, data_dir):
    counts = count_departures_by_hour(data_dir)
    start_hour = to_epoch_seconds(datetime(2024, 3, 3)) // 3600
    history = {
        key: n
        for key, n in counts.items()
        if start_hour - 6 * 24 <= key[1] < start_hour
    }
    rows = dated.forecast_airport_departures(spark, data_dir).collect()
    airport_hours = [
        (row.airport, to_epoch_seconds(row.hour_start) // 3600) for row in rows
    ]

    assert sorted(airport_hours) == sorted(
        {(code, start_hour + h) for code, _ in history for h in range(24)}
    )
    assert [row.departures for row in rows] == [counts[key] for key in airport_hours]
    assert min(row.forecast for row in rows) >= 0
    assert sum(row.forecast for row in rows) == pytest.approx(sum(history.values()) / 6)
    mse = fmean((row.forecast - row.departures) ** 2 for row in rows)
    assert mse < fmean(
        (counts[code, h - 24] - counts[code, h]) ** 2 for code, h in airport_hours
    )


def test_airports_are_assigned_to_nearest_centroid(spark, data_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for (airport, hour), count in count_departures_by_hour(data_dir).items():
        hourly_counts[airport][hour % 24] += count
    rows = predictions.cluster_airports_by_daily_rhythm(spark, data_dir).collect()
    expected_totals = {
        airport: counts.sum()
        for airport, counts in hourly_counts.items()
        if counts.sum() >= 5
    }
    assert {row.airport: row.departures for row in rows} == expected_totals

    profiles = np.array([hourly_counts[row.airport] / row.departures for row in rows])
    clusters = np.array([row.cluster_id for row in rows])
    assert set(clusters) == set(range(6))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    within_cluster_sse = ((profiles - centroids[clusters]) ** 2).sum()
    assert within_cluster_sse <= 0.9 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    details = [
        {
            "id": f"{code}{n}",
            "origin_airport_iata": code,
            "time_details": make_time_details([hour * 3600]),
        }
        for code, hour in (("AAA", 6), ("BBB", 6), ("CCC", 18))
        for n in range(5)
    ]
    clustered_df = departures.cluster_by_hourly_profile(
        create_input_df(spark, "flights_detailed", details)
    )
    cluster_ids = dict(collect_rows(clustered_df.drop("departures")))
    assert cluster_ids["AAA"] == cluster_ids["BBB"] != cluster_ids["CCC"]


@pytest.mark.parametrize(
    ("predict", "table", "answer"),
    [
        (
            timing.scheduled_durations,
            "flights_detailed",
            "time_details.scheduled.arrival",
        ),
        (timing.late_arrivals, "flights_detailed", "time_details.actual.arrival"),
        (timing.times_to_landing, "flights_detailed", "time_details.actual.arrival"),
        (destinations.inferred_destinations, "flights", "destination_airport_iata"),
    ],
)
def test_predictions_have_no_label_leakage(spark, sample_dir, predict, table, answer):
    def collect_predictions(input_df):
        return {row[:-2]: row[-1] for row in collect_rows(predict(input_df, CUTOFF))}

    df = Tables(spark, sample_dir)[table]
    column, _, field = answer.partition(".")
    corrupted = col(column).withField(field, col(answer) * 2) if field else lit("ZZZ")
    is_held_out = col("run_ts") >= timestamp_literal(CUTOFF)
    after_corruption = collect_predictions(
        df.withColumn(column, when(is_held_out, corrupted).otherwise(col(column)))
    )
    assert collect_predictions(df) == (
        pytest.approx(after_corruption) if field else after_corruption
    )


@pytest.mark.parametrize(
    "predict",
    [timing.scheduled_durations, timing.late_arrivals, timing.times_to_landing],
)
def test_predicts_with_empty_training_set(spark, awkward_dir, predict):
    rows = collect_rows(
        predict(Tables(spark, awkward_dir)["flights_detailed"], date(2000, 1, 1))
    )
    assert rows and all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)


def test_track_scores_flag_detour_from_curved_route_but_not_position_glitches(spark):
    def make_track(flight_id, amplitude):
        return [
            {
                "id": flight_id,
                "run_ts": DEFAULT_RUN_TS + timedelta(minutes=15 * step),
                "position_time": to_epoch_seconds(DEFAULT_RUN_TS) + 900 * step,
                "latitude": 10 + amplitude * math.sin(math.pi * step / 12),
                "longitude": (170 + 1.7 * step + 180) % 360 - 180,
                "altitude": 35_000 if 0 < step < 12 else 0,
                "origin_airport_iata": "AAA",
                "destination_airport_iata": "BBB",
            }
            for step in range(13)
        ]

    glitch_rows = make_track("glitch", 2.0)
    for step in (0, 5, 12):
        glitch_rows[step]["latitude"] = 60.0
    normal_rows = [
        row for n in range(10) for row in make_track(f"usual{n}", 2 + n / 100)
    ]
    positions_df = create_input_df(
        spark, "flights", normal_rows + glitch_rows + make_track("detour", -1.0)
    )
    scores = dict(
        collect_rows(unusual_tracks.track_scores(positions_df).select("id", "score"))
    )
    assert scores.pop("detour") > 3
    assert len(scores) == 11 and max(scores.values()) < 1
