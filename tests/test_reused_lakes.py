"""Tests for jobs run against an already populated lake, using the batch tests' synthetic flights."""

import logging
from datetime import date, timedelta

import pytest

from skytally.cli import main
from skytally.functions.times import now
from skytally.plans import batch, cleaning, ingest, publishing, upkeep
from skytally.queries import etl, streams
from skytally.schemas import TEXT, record
from skytally.sources.lake import DETAILS
from skytally.sources.tables import Tables
from tests.builders import DEFAULT_RUN_TS, create_df, write_tables
from tests.comparing import assert_rows_equal, snapshot_files
from tests.dozen_flights import (
    BATCH_TIME,
    FLIGHTS,
    assert_published,
    read_csv_rows,
    make_flight_detail,
    make_input_tables,
    make_landed_records,
)

MANUFACTURER_RESULT_NAME = "most_active_aircraft_manufacturer"


def get_manufacturer_results(report_df):
    return report_df.filter(report_df.result_name == MANUFACTURER_RESULT_NAME).drop(
        "result_name", "item"
    )


def test_cleaning_after_partial_load_writes_each_row_exactly_once(
    spark, sample_dir, lake
):
    tables = Tables(spark, sample_dir)
    details_df = tables["flights_detailed"]
    stale_lookups = tables["countries"].limit(9), tables["registration_prefixes"]
    cleaning.clean_new_runs(details_df.sample(0.5, seed=1), *stale_lookups, lake)
    cleaned_df = etl.clean_flight_details(spark, sample_dir, lake.root)
    assert cleaned_df.count() == cleaning.filter_complete_rows(details_df).count()
    files_before = snapshot_files(lake.root)
    etl.clean_flight_details(spark, sample_dir, lake.root)
    assert snapshot_files(lake.root) == files_before


def test_batch_completes_runs_partially_processed_by_stream(spark, lake, tmp_path):
    partial_dir = write_tables(tmp_path / "1", **make_input_tables(FLIGHTS[:3]))
    full_dir = write_tables(tmp_path / "2", **make_input_tables(FLIGHTS + FLIGHTS[:1]))
    streams.stream_clean_details(spark, partial_dir, lake.root)
    runs_df = etl.resume_cleaning(spark, full_dir, lake.root)
    assert_rows_equal(runs_df.select("row_count", "flights"), [(11, 10)])


def test_late_second_response_for_same_flight_is_counted(spark, lake, tmp_path):
    tables = make_input_tables(FLIGHTS[:1])
    etl.full_batch_run(spark, write_tables(tmp_path / "1", **tables), lake.root)
    tables["landed_details"] = make_landed_records(
        "response_id",
        DEFAULT_RUN_TS,
        [make_flight_detail(*FLIGHTS[0])],
        50,
        outcome="ok",
    )
    late_data_dir = write_tables(tmp_path / "2", **tables)
    assert_rows_equal(
        get_manufacturer_results(etl.full_batch_run(spark, late_data_dir, lake.root)),
        [("Alfa", 2.0)],
    )
    reconciliation_df = ingest.reconcile(Tables(spark, late_data_dir), lake)
    assert_rows_equal(
        reconciliation_df.filter(reconciliation_df.dataset == DETAILS),
        [(DETAILS, DEFAULT_RUN_TS, 1, 1, 0)],
    )


def test_republishing_writes_new_results_unless_run_ts_exists(
    spark, lake, tmp_path, caplog
):
    first_dir, second_dir = (
        write_tables(tmp_path / str(n), **make_input_tables(FLIGHTS[:n]))
        for n in (1, 3)
    )
    etl.publish_results(spark, first_dir, lake.root)
    assert_rows_equal(
        get_manufacturer_results(etl.publish_results(spark, second_dir, lake.root)),
        [("Alfa", 3.0)],
    )

    earlier, later = (
        get_manufacturer_results(publishing.read_report(lake))
        .orderBy("run_ts")
        .collect()
    )
    assert earlier.value == 1 and earlier.run_ts < later.run_ts <= now()
    caplog.clear()
    with caplog.at_level(logging.INFO, "skytally"):
        republish_result = publishing.publish(
            {MANUFACTURER_RESULT_NAME: None}, lake, earlier.run_ts
        )
    assert (
        republish_result.written == []
        and "Skipped" in caplog.text
        and "Published" not in caplog.text
    )


def test_backfill_matches_batch_output_and_delivery_reprocesses_only_its_run(
    spark, lake, tmp_path
):
    tables = make_input_tables(FLIGHTS[:6])
    tables["flights_detailed"] += make_input_tables(FLIGHTS, BATCH_TIME)[
        "flights_detailed"
    ]
    tables["landed_details"] = make_input_tables()["landed_details"]
    ingest.extract(
        Tables(spark, write_tables(tmp_path, **tables)), lake, ingest.DIRECTORY_FEEDS
    )
    for name in ("airlines", "airports"):
        tables[name] = [
            row.asDict() for row in Tables(spark, lake.root)[name].collect()
        ]
    data_dir = write_tables(tmp_path, **tables)

    def find_result_dirs(run_ts):
        result_names = publishing.RESULT_LAYOUTS
        return {
            name: publishing.result_table(lake, name).find_run(run_ts)
            for name in result_names
        }

    etl.reprocess_stored_runs(spark, data_dir, lake.root)
    unaffected_dirs = find_result_dirs(BATCH_TIME)
    assert_published(unaffected_dirs)
    assert read_csv_rows(
        find_result_dirs(DEFAULT_RUN_TS)[MANUFACTURER_RESULT_NAME]
    ) == [["Alfa", "4"], ["Beta", "2"]]

    main(["deliver", data_dir, lake.root, "7"], spark)
    assert_published(find_result_dirs(DEFAULT_RUN_TS))
    assert find_result_dirs(BATCH_TIME) == unaffected_dirs
    beta_df = get_manufacturer_results(batch.read_current_report(lake)).filter(
        "label = 'Beta'"
    )
    assert_rows_equal(
        beta_df, [(DEFAULT_RUN_TS, "Beta", 4.0, 7), (BATCH_TIME, "Beta", 4.0, 0)]
    )

    main(["deliver", data_dir, lake.root, "8"], spark)
    assert_rows_equal(batch.last_deliveries_table(lake).read(), [(DEFAULT_RUN_TS, 7)])
    assert lake.ingest(DETAILS).read().count() == 24
    assert ingest.quarantine_table(lake, ingest.DETAIL_FEED).read().count() == 1

    upkeep.maintain(lake, {"result": 0}, BATCH_TIME.date())
    assert set(find_result_dirs(DEFAULT_RUN_TS).values()) == {None}
    etl.reprocess_stored_runs(spark, data_dir, lake.root)
    assert_published(find_result_dirs(DEFAULT_RUN_TS))


def test_reads_any_dataset_by_date_without_modifying_lake(spark, lake, tmp_path):
    rows = [("a,b", None, now()), ("old", "", DEFAULT_RUN_TS)]
    names_table = lake.snapshots("result", "Names", record(name=TEXT, note=TEXT), "csv")
    names_table.append(
        create_df(spark, "name string, note string, run_ts timestamp_ntz", rows)
    )
    files_before = snapshot_files(lake.root)

    output_path = str(tmp_path / "output")
    main(
        [
            "read",
            lake.root,
            "result",
            "Names",
            "--format",
            "csv",
            "--output",
            output_path,
        ],
        spark,
    )
    assert_rows_equal(spark.read.parquet(output_path), rows[:1])
    historical_df = lake.read_day("result", "Names", DEFAULT_RUN_TS.date(), "csv")
    assert_rows_equal(historical_df, rows[1:])
    assert all(
        "snapshot_date=2024-03-01" in file for file in historical_df.inputFiles()
    )
    assert_rows_equal(lake.read_day("result", "Names", date(2000, 1, 1), "csv"), [])
    assert snapshot_files(lake.root) == files_before
    with pytest.raises(ValueError, match="not 'orc'"):
        lake.read_day("result", "Names", file_format="orc")
    with pytest.raises(FileNotFoundError):
        lake.read_day("ingest", "Names")


def test_maintenance_applies_zone_retention_and_compaction_preserves_duplicates(
    spark, lake
):
    run_ts_by_age = {age: DEFAULT_RUN_TS - timedelta(days=age) for age in (0, 1, 2)}
    df = create_df(
        spark,
        "id string, run_ts timestamp_ntz",
        [("a", run_ts) for run_ts in run_ts_by_age.values()],
    )
    short_ttl_table, long_ttl_table = (
        lake.snapshots(zone, "Flights", record(id=TEXT)) for zone in ("short", "long")
    )
    for table in (short_ttl_table, short_ttl_table, long_ttl_table):
        table.append(df)
    open_partition_files = short_ttl_table.read_day(DEFAULT_RUN_TS.date()).inputFiles()

    report_df = upkeep.maintain(lake, {"short": 1, "long": 2}, DEFAULT_RUN_TS.date())
    assert_rows_equal(
        report_df.drop("dataset", "snapshot_date"),
        [
            ("short", "open", 2, 2, 1, 1),
            ("short", "compacted", 2, 2, 1, 1),
            ("short", "expired", 2, 0, 0, 0),
            ("long", "open", 1, 1, 1, 1),
            *[("long", "compacted", 1, 1, 1, 1)] * 2,
        ],
    )
    assert (
        short_ttl_table.read_day(DEFAULT_RUN_TS.date()).inputFiles()
        == open_partition_files
    )
    assert len(short_ttl_table.read_run(run_ts_by_age[1]).inputFiles()) == 1
    unused_folder_dates = {
        folder.rpartition("=")[2] for folder in short_ttl_table.unused_folders()
    }
    assert unused_folder_dates == {
        str(run_ts_by_age[1].date()),
        str(run_ts_by_age[2].date()),
    }

    files_before = snapshot_files(lake.root)
    upkeep.maintain(lake, {"short": 1, "long": 2}, DEFAULT_RUN_TS.date())
    main(["upkeep", lake.root, "--ingest-days", "1"], spark)
    assert snapshot_files(lake.root) == files_before
