"""Tests that streams reach the same final state regardless of batching, order, duplicates or restarts."""

import os
import random
from contextlib import suppress
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skytally.queries import get_queries_by_name, streams
from skytally.queries.sql import load_statements
from skytally.sources.keyed import KeyedTable
from skytally.sources.tables import Tables
from skytally.streaming import flight_state, matching, runner, sessions, zones
from tests.awkward import generate_edge_case_tables
from tests.builders import DEFAULT_RUN_TS, write_table, write_tables
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    snapshot_files,
    get_physical_plan,
)

STREAMING_QUERY_NAMES = [
    name
    for name, query in get_queries_by_name().items()
    if query.__module__ == streams.__name__
]
STREAMED_TABLES = ("flights", "flights_detailed", "landed_details")


def at(minutes):
    return DEFAULT_RUN_TS + timedelta(minutes=minutes)


@pytest.fixture(scope="module")
def shuffled_dir(tmp_path_factory):
    """Write the edge-case tables, splitting each feed randomly into files with late and duplicate rows."""
    data_dir = tmp_path_factory.mktemp("shuffled")
    tables = generate_edge_case_tables(seed=12)
    for name, rows in tables.items():
        num_files = 3 if name in STREAMED_TABLES else 1
        for index in range(num_files):
            write_table(
                data_dir / f"{name}.parquet" / f"{index}.parquet",
                name,
                rows[index::num_files],
            )
    return str(data_dir)


@pytest.fixture
def crash_after_second_batch(monkeypatch):
    """Fail a query after its second micro-batch is written but before the checkpoint commit."""
    original_start = runner.start
    processed_batches = []

    def start_with_crash(updates_df, process_batch, *args):
        def process_batch_and_crash(batch_df):
            processed_batches.append(process_batch(batch_df))
            if len(processed_batches) == 2:
                raise InterruptedError

        return original_start(updates_df, process_batch_and_crash, *args)

    for module in (runner, flight_state, sessions, zones):
        monkeypatch.setattr(module, "start", start_with_crash)
    return processed_batches


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a table as a new file and returns the table's stream."""

    def append_file(table_name, *rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        write_table(
            table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table_name, rows
        )
        return Tables(spark, str(tmp_path)).inbox(table_name).stream()

    return append_file


@pytest.fixture
def track(lake, deliver):
    """Return a function that sessionizes (id, run_ts, registration, time) rows and returns all sessions."""

    def sessionize(*reports):
        rows = [
            dict(zip(sessions.SESSIONS_INPUT_COLUMNS, report)) for report in reports
        ]
        sessions.track_sessions(deliver("flights", *rows), lake).awaitTermination()
        return sessions.tracking_sessions_table(lake).read()

    return sessionize


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to a keyed table."""
    original_write, plans = KeyedTable._write, []

    def capture_plan_and_write(table, df, *args):
        plans.append(get_physical_plan(df))
        return original_write(table, df, *args)

    monkeypatch.setattr(KeyedTable, "_write", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_stream_matches_sql_despite_late_rows_duplicates_and_crash(
    spark, shuffled_dir, lake, crash_after_second_batch, name
):
    query = get_queries_by_name()[name]
    with suppress(StreamingQueryException):
        query(spark, shuffled_dir, lake.root)
    assert len(crash_after_second_batch) == 2
    assert_matches_sql(
        query(spark, shuffled_dir, lake.root), load_statements()[name], shuffled_dir
    )
    assert len(crash_after_second_batch) == 4


def test_single_file_is_replayed_in_multiple_micro_batches(spark, lake, tmp_path):
    rows = [
        {"id": "f1", "run_ts": at(minutes), "airline_iata": "Q0"}
        for minutes in range(9)
    ]
    data_dir = write_tables(tmp_path, flights=rows)
    counts_df = streams.stream_airline_hourly_activity(spark, data_dir, lake.root)
    assert_rows_equal(counts_df, [(DEFAULT_RUN_TS, "Q0", None, 1, 9)])
    commits = snapshot_files(f"{lake.checkpoint('count_hourly_activity')}/commits")
    assert {"0", "1", "2"} <= {file.name for file in commits}


@pytest.mark.parametrize(
    "parts", [["."], ["0"], ["0", "1"], ["0", "1", "2"]], ids="+".join
)
def test_restart_with_unchanged_input_writes_nothing(spark, lake, tmp_path, parts):
    position = {"latitude": 1.0, "longitude": 2.0, "position_time": 1}
    for part in parts:
        rows = [{"id": part, "run_ts": DEFAULT_RUN_TS, **position}]
        write_table(tmp_path / "flights.parquet" / part, "flights", rows)
    streams.stream_latest_positions(spark, str(tmp_path), lake.root)
    files_before = snapshot_files(lake.root)
    assert streams.stream_latest_positions(
        spark, str(tmp_path), lake.root
    ).count() == len(parts)
    assert snapshot_files(lake.root) == files_before


def test_file_with_old_modification_time_is_still_read(lake, deliver, tmp_path):
    position = {
        "run_ts": DEFAULT_RUN_TS,
        "latitude": 1.0,
        "longitude": 2.0,
        "position_time": 1,
    }
    positions_df = deliver("flights", {"id": "new", **position})
    flight_state.track_positions(positions_df, lake).awaitTermination()
    deliver("flights", {"id": "restored", **position})
    restored_file = tmp_path / "flights.parquet" / "1.parquet"
    os.utime(
        restored_file,
        (0, restored_file.stat().st_mtime - timedelta(days=30).total_seconds()),
    )
    flight_state.track_positions(positions_df, lake).awaitTermination()
    assert_rows_equal(
        flight_state.latest_positions_table(lake).read().select("id"),
        [("new",), ("restored",)],
    )


def test_only_groups_with_new_facts_are_refreshed(lake, deliver):
    hourly_windows = runner.Windows(3600)
    refreshed_ids = []

    def process_flights(*flight_ids):
        rows = [
            {"id": flight_id, "airline_iata": flight_id[0], "run_ts": DEFAULT_RUN_TS}
            for flight_id in flight_ids
        ]
        facts_df = deliver("flights", *rows).select(
            hourly_windows.step_of_run(), "airline_iata", "id"
        )

        def record_refresh(group_facts_df):
            refreshed_ids.append(sorted(fact.id for fact in group_facts_df.collect()))

        query = runner.start_windowed_query(
            facts_df,
            hourly_windows,
            ["airline_iata"],
            record_refresh,
            lake,
            "job",
            None,
        )
        query.awaitTermination()

    process_flights("a1", "b1", "c1")
    process_flights("a2", "b1")
    assert refreshed_ids == [["a1", "b1", "c1"], ["a1", "a2"]]


def test_late_report_merges_two_sessions(lake, deliver):
    def process_reports(*timestamps):
        rows = [
            {
                "id": f"f{time % 2}",
                "run_ts": at(time),
                "registration": "X-A",
                "position_time": time,
            }
            for time in timestamps
        ]
        sessions.track_sessions(deliver("flights", *rows), lake).awaitTermination()
        return sessions.tracking_sessions_table(lake).read().drop("registration")

    last_session = (8101, 8101, 1, 1)
    assert_rows_equal(
        process_reports(-1, 0, 5400, 8101),
        [(-1, 0, 2, 2), (5400, 5400, 1, 1), last_session],
    )
    assert_rows_equal(process_reports(2700, 0), [(-1, 5400, 4, 2), last_session])


def test_sessionization_shuffles_reports_once(track, written_plans):
    reports = [
        (f"f{n}", at(minutes), f"X-{n}", minutes * 60)
        for n in range(1000)
        for minutes in (0, 15)
    ]
    assert_rows_equal(
        track(*reports * 2), [(f"X-{n}", 0, 900, 2, 1) for n in range(1000)]
    )
    reports_plan, sessions_plan = written_plans
    assert "Exchange" not in reports_plan
    assert sessions_plan.count("Join") == 1
    assert sessions_plan.rpartition("HashAggregate")[2].count("Exchange") == 1


def test_hot_key_is_deduplicated_before_state_is_written(track, written_plans):
    assert_rows_equal(
        track(*[("f1", DEFAULT_RUN_TS, "X-A", 0)] * 1000), [("X-A", 0, 0, 1, 1)]
    )
    assert "HashAggregate" in written_plans[0].rpartition("Exchange")[2]


def test_reappearing_flight_is_counted_once_per_session(track):
    reports = [("f1", at(time), "X-A", time) for time in (2699, 5400, 8101)]
    assert_rows_equal(
        track(*reports), [("X-A", time, time, 1, 1) for time in (2699, 5400, 8101)]
    )
    merged_sessions_df = track(("f2", DEFAULT_RUN_TS, "X-A", 4000))
    assert_rows_equal(
        merged_sessions_df, [("X-A", 2699, 5400, 3, 2), ("X-A", 8101, 8101, 1, 1)]
    )


def test_sessions_match_sql_with_nulls_duplicates_and_overlapping_flights(
    track, tmp_path
):
    choose = random.Random(7).choice
    registrations = [None, "", "N/A", *(f"X-{n}" for n in range(30))]
    timestamps = [step * 900 + offset for step in range(-150, 150) for offset in (0, 1)]
    column_choices = (
        [None, "f1", "f2"],
        [None, DEFAULT_RUN_TS],
        registrations,
        timestamps,
    )
    reports = [tuple(map(choose, column_choices)) for _ in range(6000)]
    for batch in (reports[:3000] * 2, [], reports[2000:5900], reports[5800:]):
        sessions_df = track(*batch)
    assert_matches_sql(
        sessions_df, load_statements()["stream_tracking_sessions"], str(tmp_path)
    )


def test_recovers_from_crash_between_session_and_report_commits(track, monkeypatch):
    original_commit = KeyedTable._commit

    def commit_only_sessions(table, version):
        if "session_end" not in table.key:
            raise InterruptedError
        original_commit(table, version)

    track(("f1", at(0), "X-A", 0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "_commit", commit_only_sessions)
        track(("f1", at(15), "X-A", 900))
    assert_rows_equal(track(("f2", at(30), "X-A", 1800)), [("X-A", 0, 1800, 3, 2)])


def test_late_listing_updates_takeoff_time(lake, deliver):
    def process_listings(on_ground_by_minute):
        rows = [
            {"id": "f1", "run_ts": at(minutes), "on_ground": flag}
            for minutes, flag in on_ground_by_minute.items()
        ]
        flight_state.detect_runway_events(
            deliver("flights", *rows), lake
        ).awaitTermination()
        return (
            flight_state.runway_events_table(lake)
            .read()
            .select("previous_run_ts", "run_ts", "event")
        )

    assert_rows_equal(process_listings({0: 1, 30: 0}), [(at(0), at(30), "takeoff")])
    assert_rows_equal(process_listings({15: 0, 20: None}), [(at(0), at(15), "takeoff")])


def test_late_detail_joins_to_previously_unmatched_listing(lake, deliver):
    positions_df = deliver("flights", {"id": "f1", "run_ts": at(10)})

    def process_detail(minutes):
        details_df = deliver("flights_detailed", {"id": "f1", "run_ts": at(minutes)})
        matching.match_details(positions_df, details_df, lake).awaitTermination()
        return matching.read_listing_matches(lake).select("run_ts", "detail_run_ts")

    assert_rows_equal(process_detail(41), [(at(10), None)])
    assert_rows_equal(process_detail(40), [(at(10), at(40))])


def test_query_with_trigger_interval_keeps_processing_new_files(lake, deliver):
    def make_position(minutes, position_time):
        coordinates = {"latitude": 1.0, "longitude": 2.0}
        return {
            "id": "f1",
            "run_ts": at(minutes),
            "position_time": position_time,
            **coordinates,
        }

    query = flight_state.track_positions(
        deliver("flights", make_position(0, 10)), lake, "100 milliseconds"
    )
    try:
        for row in (make_position(15, 20), make_position(30, 5)):
            query.processAllAvailable()
            deliver("flights", row)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    latest_df = flight_state.latest_positions_table(lake).read()
    assert_rows_equal(latest_df.select("run_ts", "position_time"), [(at(15), 20)])
