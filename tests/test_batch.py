"""End-to-end tests for the batch job, using twelve synthetic flights with hand-computed results."""

import json
import logging
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from skytally.cli import main
from skytally.plans import ingest, publishing
from skytally.plans.batch import run_batch
from skytally.queries import etl, headline, storage
from skytally.sources.lake import DETAILS
from skytally.sources.tables import Tables
from tests.builders import DEFAULT_RUN_TS, write_tables
from tests.comparing import assert_rows_equal, snapshot_files, collect_rows
from tests.dozen_flights import (
    BATCH_TIME,
    FLIGHTS,
    assert_published,
    read_csv_rows,
    make_input_tables,
)


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "inputs", **make_input_tables())


def test_batch_publishes_results_without_overwriting_earlier_runs(
    spark, data_dir, lake, caplog
):
    with caplog.at_level(logging.INFO, "skytally"):
        paths = run_batch(spark, data_dir, lake.root, BATCH_TIME)
    assert_published(paths)
    partition_path = (
        "snapshot_month=2024-03/snapshot_date=2024-03-02/run_id=20240302060708"
    )
    assert all(
        path.endswith(partition_path) and path in caplog.text for path in paths.values()
    )
    assert "Ibero Cargo" in caplog.text

    first_run_files = snapshot_files(lake.root)
    next_day = datetime(2024, 3, 3)
    next_dir = write_tables(
        Path(data_dir, "next"), **make_input_tables(FLIGHTS[:1], next_day)
    )
    next_paths = run_batch(spark, next_dir, lake.root, next_day)
    assert read_csv_rows(next_paths["most_active_aircraft_manufacturer"]) == [
        ["Alfa", "1"]
    ]
    assert snapshot_files(lake.root).items() > first_run_files.items()


def test_rerun_completes_failed_batch(spark, data_dir, lake, monkeypatch):
    def fail_publish(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "publish", fail_publish)
        run_batch(spark, data_dir, lake.root, BATCH_TIME)

    assert_published(run_batch(spark, data_dir, lake.root, BATCH_TIME))
    assert lake.ingest(DETAILS).read().count() == 12
    assert lake.enhanced().read().count() == 10
    ingest_counts_df = etl.extract_landed_feeds(spark, data_dir, lake.root)
    assert_rows_equal(
        ingest_counts_df.filter("dataset LIKE 'Flights%'"),
        [
            ("Flights", DEFAULT_RUN_TS, 2, 1, 1),
            ("Flights_detailed", DEFAULT_RUN_TS, 13, 12, 1),
        ],
    )


def test_reports_read_ingested_lake_tables(spark, data_dir, lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        headline.most_active_airline(spark, lake.root)
    ingest.extract(
        Tables(spark, data_dir), lake, (ingest.DETAIL_FEED, ingest.AIRLINE_FEED)
    )
    ranking = collect_rows(headline.most_active_airline(spark, lake.root))
    assert ranking == [
        ('Air "F", Inc.', 4),
        ("Ibero", 2),
        ("Ibero Cargo", 2),
        (None, 1),
    ]


def test_each_directory_entry_is_either_accepted_or_quarantined(
    spark, awkward_dir, lake
):
    landed_df = Tables(spark, awkward_dir)["landed_directories"].select(
        "entry_id", "body"
    )
    accepted_df = etl.ingest_directories(spark, awkward_dir, lake.root)
    quarantine_tables = [
        ingest.quarantine_table(lake, feed) for feed in ingest.DIRECTORY_FEEDS
    ]
    rejected_rows = [
        row
        for table in (*quarantine_tables, ingest.unknown_entries_table(lake))
        for row in collect_rows(table.read().select("entry_id", "body"))
    ]
    assert_rows_equal(
        landed_df.join(accepted_df, "entry_id", "left_anti"), rejected_rows
    )


def test_backfill_reports_unmapped_countries(spark, data_dir, lake):
    etl.reprocess_stored_runs(spark, data_dir, lake.root)
    audit_df = spark.read.parquet(f"{lake.root}/audit/Country_names/data")
    assert_rows_equal(
        audit_df.select("run_ts", "country_name", "problem"),
        [
            (DEFAULT_RUN_TS, "Atlantis", "unresolved"),
            (DEFAULT_RUN_TS, "Antarctica", "no continent"),
        ],
    )


def test_upsert_updates_current_flight_only_for_later_run(spark, lake, tmp_path):
    def upsert_flight(run_ts, airline):
        flights = [("f01", airline, *FLIGHTS[0][2:])]
        data_dir = write_tables(
            tmp_path / str(airline), **make_input_tables(flights, run_ts)
        )
        merged_df = storage.upsert_current_flights(spark, data_dir, lake.root)
        return merged_df.select("action", "airline_iata")

    assert_rows_equal(upsert_flight(DEFAULT_RUN_TS, "AF"), [("kept", "AF")])
    assert_rows_equal(upsert_flight(BATCH_TIME, None), [("updated", None)])
    assert_rows_equal(upsert_flight(BATCH_TIME, "replayed"), [("kept", None)])


def test_cli_runs_batch_on_json_lines_input(spark, lake, tmp_path, capsys):
    for name, rows in make_input_tables().items():
        lines = (json.dumps(row, default=datetime.isoformat) for row in rows)
        (tmp_path / f"{name}.json").write_text("\n".join(lines))
    options = ["--input-format", "json", "--batch-time", "2024-03-02T01:00:00+01:00"]
    main(["batch", str(tmp_path), lake.root, *options], spark)
    paths = dict(line.split("\t") for line in capsys.readouterr().out.splitlines())
    assert_published(paths)
    assert all(path.endswith("run_id=20240302000000") for path in paths.values())


def test_cli_runs_query_with_options(spark, data_dir, lake, tmp_path):
    output_path = str(tmp_path / "output")
    options = ["--day", "2024-03-01", "--lake-root", lake.root, "--output", output_path]
    main(["read_day_snapshots", data_dir, *options], spark)
    assert (
        spark.read.parquet(output_path).count()
        == lake.ingest(DETAILS).read().count()
        == 12
    )
