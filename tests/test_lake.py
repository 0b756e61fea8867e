"""Tests for snapshot and keyed tables: round trips, idempotency and interrupted writes."""

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    input_file_name,
    lit,
    raise_error,
    sequence,
    when,
)

from skytally.schemas import LONG, TEXT, record
from skytally.sources import files
from skytally.sources.keyed import KeyedTable
from skytally.sources.snapshots import SnapshotTable
from tests.builders import create_df
from tests.comparing import (
    assert_rows_equal,
    snapshot_files,
    get_physical_plan,
    collect_rows,
)

EVENING = datetime(2024, 2, 29, 23, 59, 59)
MIDNIGHT = datetime(2024, 3, 1)
AFTERNOON = datetime(2024, 3, 1, 13, 5, 9)
STORED_ROWS = [
    ("a", EVENING),
    ("a", MIDNIGHT),
    ("b", MIDNIGHT),
    ("b", MIDNIGHT),
    (None, AFTERNOON),
]
HOURLY_ROWS = [
    (f"f{n}", MIDNIGHT + timedelta(hours=hour)) for hour in range(12) for n in range(10)
]


@pytest.fixture
def snapshots(lake):
    return lake.snapshots("ingest", "Flights", record(id=TEXT))


@pytest.fixture
def table(lake):
    return lake.current("Totals", record(id=TEXT, total=LONG), ["id"])


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames passed to `SnapshotTable._writer`."""
    original_writer = SnapshotTable._writer
    captured_dfs = []

    def recording_writer(table, df):
        captured_dfs.append(df)
        return original_writer(table, df)

    monkeypatch.setattr(SnapshotTable, "_writer", recording_writer)
    return captured_dfs


def create_listings_df(spark, rows):
    return create_df(spark, "id string, run_ts timestamp_ntz", rows)


def create_hourly_listings_df(spark, run_sizes):
    """Create hourly runs starting at `MIDNIGHT`, with `run_sizes[i]` distinct flights in run `i`."""
    runs = [
        (MIDNIGHT + timedelta(hours=hour), size) for hour, size in enumerate(run_sizes)
    ]
    ids = explode(sequence(lit(1), "size").cast("array<string>")).alias("id")
    return create_df(spark, "run_ts timestamp_ntz, size int", runs).select(
        ids, "run_ts"
    )


def count_rows_per_file(df):
    counts_df = df.select(input_file_name().alias("file")).groupBy("file").count()
    return [row["count"] for row in counts_df.collect()]


def create_totals_df(spark, **totals):
    return create_df(spark, "id string, total long", totals.items())


@pytest.mark.parametrize("folder_per_run", [False, True])
@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_reads_snapshots_by_day_and_by_run(spark, lake, file_format, folder_per_run):
    snapshots = lake.snapshots(
        "ingest", "Flights", record(callsign=TEXT, id=TEXT), file_format
    )
    df = create_listings_df(spark, STORED_ROWS).withColumn("callsign", col("id"))
    snapshots.append_runs(df, folder_per_run)

    expected = [(flight_id, flight_id, run_ts) for flight_id, run_ts in STORED_ROWS]
    assert_rows_equal(snapshots.read(), expected)
    assert_rows_equal(snapshots.read_day(date(2024, 3, 1)), expected[1:])
    assert_rows_equal(snapshots.read_day(date(2024, 3, 2)), [])
    assert_rows_equal(snapshots.read_run(MIDNIGHT), expected[1:4])
    assert_rows_equal(snapshots.read_latest_run(), expected[4:])
    assert_rows_equal(
        snapshots.read_runs(create_listings_df(spark, STORED_ROWS[::4]).drop("id")),
        expected[::4],
    )
    expected_path = (
        f"ingest/Flights/2024-03/2024-03-01/flights_20240301130509.{file_format}"
    )
    assert max(collect_rows(snapshots.catalogue())) == (AFTERNOON, expected_path, 1)


def test_read_run_prunes_partitions_and_pushes_down_filter(spark, snapshots):
    snapshots.append_runs(create_listings_df(spark, STORED_ROWS))
    run_df = snapshots.read_run(EVENING)
    assert all("snapshot_date=2024-02-29" in file for file in run_df.inputFiles())
    assert "GreaterThanOrEqual(run_ts" in get_physical_plan(run_df)


def test_read_day_defaults_to_today(spark, snapshots):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    snapshots.append_runs(create_listings_df(spark, [("old", EVENING), ("new", now)]))
    assert_rows_equal(snapshots.read_day(), [("new", now)])


def test_unwritten_table_reads_as_empty(snapshots):
    for df in (snapshots.read(), snapshots.read_latest_run(), snapshots.catalogue()):
        assert_rows_equal(df, [])


def test_rejects_unsupported_format_and_single_column_csv(snapshots):
    with pytest.raises(ValueError, match="parquet or csv"):
        replace(snapshots, file_format="orc")
    with pytest.raises(ValueError, match="two columns"):
        replace(snapshots, file_format="csv")


def test_existing_run_is_not_overwritten_or_duplicated(spark, snapshots):
    snapshots.append_runs(create_listings_df(spark, STORED_ROWS[1:4]))
    files_before = snapshot_files(snapshots.path)
    snapshots.append_runs(create_listings_df(spark, [("other", MIDNIGHT)]))
    snapshots.write_snapshot(create_listings_df(spark, STORED_ROWS), MIDNIGHT)
    assert snapshot_files(snapshots.path) == files_before

    snapshots.append_runs(
        create_listings_df(spark, [*STORED_ROWS, ("other", MIDNIGHT)])
    )
    assert snapshot_files(snapshots.path).items() > files_before.items()
    assert_rows_equal(snapshots.read(), STORED_ROWS)


def test_append_rows_deduplicates_overlapping_batches(spark, snapshots):
    snapshots.append_rows(create_listings_df(spark, STORED_ROWS[1:2]), key=["id"])
    snapshots.append_rows(create_listings_df(spark, STORED_ROWS[:3]), key=["id"])
    assert_rows_equal(snapshots.read(), STORED_ROWS[:3])


def test_complete_runs_backfills_partial_runs_and_preserves_duplicates(
    spark, snapshots
):
    for batch in (STORED_ROWS[2:3], STORED_ROWS[1:2], STORED_ROWS):
        snapshots.complete_runs(create_listings_df(spark, batch), ["id"])
    files_before = snapshot_files(snapshots.path)
    for batch in (STORED_ROWS, STORED_ROWS[:2]):
        snapshots.complete_runs(create_listings_df(spark, batch), ["id"])
    assert_rows_equal(snapshots.read(), STORED_ROWS)
    assert snapshot_files(snapshots.path) == files_before


def test_replace_runs_hides_superseded_rows_in_shared_files(spark, snapshots):
    snapshots.append_runs(create_listings_df(spark, STORED_ROWS))
    revised_df = create_listings_df(spark, [("revised", MIDNIGHT)])
    load = snapshots.stage(revised_df)
    assert_rows_equal(snapshots.read(), STORED_ROWS)
    snapshots.replace_runs(revised_df.drop("id"), load)
    assert_rows_equal(
        snapshots.read(), [STORED_ROWS[0], ("revised", MIDNIGHT), STORED_ROWS[4]]
    )


def test_uncommitted_load_is_invisible_and_rewritten_on_retry(spark, snapshots):
    snapshots.append_runs(create_listings_df(spark, STORED_ROWS[:1]))
    uncommitted_load = snapshots.stage(create_listings_df(spark, STORED_ROWS[1:2]))
    assert_rows_equal(snapshots.read(), STORED_ROWS[:1])

    snapshots.append_runs(create_listings_df(spark, STORED_ROWS))
    assert_rows_equal(snapshots.read(), STORED_ROWS)
    assert snapshots.unused_folders() == [
        f"{snapshots.path}/data/load={uncommitted_load.name}"
    ]


def test_compaction_deduplicates_and_skips_compacted_partitions(spark, snapshots):
    snapshots.append_runs(create_listings_df(spark, STORED_ROWS), folder_per_run=True)
    assert len(snapshots.read().inputFiles()) == 3
    snapshots.compact(key=["id"])
    assert len(snapshots.read().inputFiles()) == 2
    assert_rows_equal(snapshots.read_run(MIDNIGHT), STORED_ROWS[1:3])

    compacted_files = snapshot_files(snapshots.path)
    snapshots.compact(key=["id"])
    assert snapshot_files(snapshots.path) == compacted_files

    march_files = snapshots.read_day(date(2024, 3, 1)).inputFiles()
    snapshots.append_rows(create_listings_df(spark, [("late", EVENING)]), key=["id"])
    snapshots.compact(key=["id"])
    assert snapshots.read_day(date(2024, 3, 1)).inputFiles() == march_files
    assert_rows_equal(snapshots.read(), [*set(STORED_ROWS), ("late", EVENING)])


def test_compaction_sorts_once_without_shuffle(spark, snapshots, written):
    snapshots.append_runs(
        create_listings_df(spark, HOURLY_ROWS * 2), folder_per_run=True
    )
    snapshots.compact(key=["id"])
    plan = get_physical_plan(written[-1])
    assert (plan.count("Exchange"), plan.count("Sort [")) == (0, 1)
    assert_rows_equal(snapshots.read(), HOURLY_ROWS)


@pytest.mark.parametrize("folder_per_run", [False, True])
def test_compaction_splits_large_partition_across_tasks(
    spark, snapshots, written, folder_per_run
):
    df = create_hourly_listings_df(spark, [10_000] * 6)
    snapshots.append_runs(df.union(df), folder_per_run)
    snapshots.compact(key=["id"])
    assert "Exchange" not in get_physical_plan(written[-1])
    assert count_rows_per_file(snapshots.read()) == [20_000] * 3
    assert_rows_equal(snapshots.read(), collect_rows(df))


def test_compaction_shuffles_and_sorts_oversized_run_once(spark, snapshots, written):
    df = create_hourly_listings_df(spark, [60_000])
    snapshots.append_runs(df.union(df), folder_per_run=True)
    snapshots.compact(key=["id"])
    plan = get_physical_plan(written[-1])
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert len(count_rows_per_file(snapshots.read())) == 3
    assert_rows_equal(snapshots.read(), collect_rows(df))


def test_compaction_handles_run_sizes_skewed_by_duplicates(spark, snapshots, written):
    duplicates_df = create_listings_df(spark, [HOURLY_ROWS[50]] * 60_000)
    snapshots.append_runs(
        create_listings_df(spark, HOURLY_ROWS * 2).union(duplicates_df),
        folder_per_run=True,
    )
    snapshots.compact(key=["id"])
    _, shuffle, before_shuffle = get_physical_plan(written[-1]).rpartition("Exchange")
    assert shuffle and "WindowGroupLimit" in before_shuffle
    assert_rows_equal(snapshots.read(), HOURLY_ROWS)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_compaction_keeps_null_keys_and_excludes_superseded_rows(
    spark, lake, file_format
):
    def create_df_with_callsign(rows):
        return create_listings_df(spark, rows).withColumn("callsign", lit("Q0"))

    snapshots = lake.snapshots(
        "ingest", "Flights", record(id=TEXT, callsign=TEXT), file_format
    )
    snapshots.append_runs(create_df_with_callsign(STORED_ROWS * 2))
    revised_df = create_df_with_callsign([("", MIDNIGHT), (None, MIDNIGHT)] * 2)
    snapshots.replace_runs(revised_df.select("run_ts"), snapshots.stage(revised_df))
    snapshots.compact(key=["id"])
    expected = [STORED_ROWS[0], ("", MIDNIGHT), (None, MIDNIGHT), STORED_ROWS[4]]
    assert_rows_equal(snapshots.read().drop("callsign"), expected)


def test_compaction_deduplicates_hot_key_before_shuffle(spark, snapshots, written):
    snapshots.append_runs(
        create_listings_df(spark, HOURLY_ROWS + HOURLY_ROWS[:1] * 30),
        folder_per_run=True,
    )
    snapshots.compact(key=["id"])
    assert (
        "WindowGroupLimit" in get_physical_plan(written[-1]).rpartition("Exchange")[2]
    )
    assert_rows_equal(snapshots.read(), HOURLY_ROWS)


def test_compaction_deduplicates_across_loads_including_null_keys(spark, snapshots):
    rows = [*HOURLY_ROWS, (None, MIDNIGHT), ("", MIDNIGHT), (None, EVENING)]
    snapshots.append_runs(create_listings_df(spark, rows), folder_per_run=True)
    snapshots.append(create_listings_df(spark, rows * 2))
    snapshots.compact(key=["id"])
    assert_rows_equal(snapshots.read(), rows)


def test_compaction_handles_empty_snapshot(spark, snapshots):
    snapshots.write_snapshot(create_listings_df(spark, []), MIDNIGHT)
    snapshots.compact(key=["id"])
    assert_rows_equal(snapshots.read(), [])


def test_interrupted_compaction_leaves_table_unchanged(spark, snapshots, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    snapshots.append_runs(create_listings_df(spark, STORED_ROWS))
    monkeypatch.setattr(KeyedTable, "revise", raise_interrupted)
    with pytest.raises(InterruptedError):
        snapshots.compact(key=["id"])
    assert_rows_equal(snapshots.read(), STORED_ROWS)


def test_csv_round_trip_preserves_edge_case_strings_and_row_order(spark, lake):
    texts = [
        "\ufeffname",
        "\uffff",
        "#1",
        'a,"b"',
        '"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
        "\\",
    ]
    texts += ['\\"', " a ", "007"]
    rows = [
        (text, text)
        for text in (*texts, "N/A", "null", "Δ🛫", "long" * 50_000, "", None)
    ]
    csv_table = lake.snapshots("result", "Names", record(name=TEXT, again=TEXT), "csv")
    csv_table.write_snapshot(
        create_df(spark, "name string, again string", rows).coalesce(1), MIDNIGHT
    )
    assert collect_rows(csv_table.read_day(MIDNIGHT.date()).drop("run_ts")) == rows


def test_merges_change_only_given_keys_with_snapshot_isolation(spark, table):
    assert not table.exists()
    table.upsert(create_totals_df(spark, a=1, b=2))
    before_merge_df = table.read()
    table.upsert(create_totals_df(spark, b=None, c=3))
    assert_rows_equal(table.read(), [("a", 1), ("b", None), ("c", 3)])
    assert_rows_equal(before_merge_df, [("a", 1), ("b", 2)])

    table.revise(
        table.read(create_totals_df(spark, b=0, c=0).select("id")),
        create_totals_df(spark, c=3, d=None),
    )
    assert_rows_equal(table.read(), [("a", 1), ("c", 3), ("d", None)])
    table.replace(create_totals_df(spark, z=9))
    assert_rows_equal(table.read(), [("z", 9)])


def test_failed_upsert_leaves_table_unchanged(spark, table):
    table.upsert(create_totals_df(spark, a=1))
    failing_df = spark.range(2, numPartitions=2).select(
        lit("a"),
        when(col("id") == 0, 2).otherwise(raise_error("disk gone")).cast("long"),
    )
    with pytest.raises(Exception, match="disk gone"):
        table.upsert(failing_df.toDF("id", "total"))
    assert_rows_equal(table.read(), [("a", 1)])
    table.upsert(create_totals_df(spark, b=2))
    assert_rows_equal(table.read(), [("a", 1), ("b", 2)])


def test_keyed_compaction_limits_versions_read_and_preserves_deletes(spark, table):
    table = replace(table, fold_after=2)
    table.replace(create_totals_df(spark, gone=0, kept=0))
    table.revise(create_totals_df(spark, gone=0), create_totals_df(spark))
    for total in range(6):
        table.upsert(create_totals_df(spark, counter=total))
        assert_rows_equal(table.read(), [("kept", 0), ("counter", total)])
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_folders) <= 3
    assert active_folders.isdisjoint(
        Path(folder).name for folder in table.unused_folders()
    )


def test_long_commit_history_needs_no_directory_listing(spark, table, monkeypatch):
    table.upsert(create_totals_df(spark, a=1))
    commits_dir = Path(table.path, "commits")
    for version in range(2, 3001):
        (commits_dir / str(version)).write_bytes((commits_dir / "1").read_bytes())
        Path(table.path, f"version={version:08d}-superseded").mkdir()
    monkeypatch.delattr(files, "names_in")
    table.upsert(create_totals_df(spark, a=2, b=3))
    assert table.commit_count() == 3001
    assert_rows_equal(table.read(), [("a", 2), ("b", 3)])
