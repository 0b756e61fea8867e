"""Append-only datasets of timestamped snapshots, readable by day and by run.

    <dataset>/data/load=00000001-.../snapshot_month=2024-03/snapshot_date=2024-03-04/[run_id=.../]part-...
    <dataset>/catalogue/
    <dataset>/layout.json

Each write is a *load* with its own folder, so data is never overwritten or deleted. A load is
committed once its runs are in the catalogue, a small table with one row per run and load. Readers
resolve paths through the catalogue, so they never see partial output from an interrupted job and
scan only the loads and days that contain the requested runs. Concurrent writers are not supported.
"""

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    desc,
    every,
    lit,
    struct,
    substring_index,
    to_date,
    xxhash64,
)
from pyspark.sql.types import StructType

from skytally.functions.columns import ColumnOrName
from skytally.functions.times import (
    format_month,
    parse_compact_timestamp,
    format_compact_timestamp,
    timestamp_literal,
    today,
)
from skytally.operators.lookup import semi_join
from skytally.operators.ranking import count_by, deduplicate_by_key
from skytally.operators.skew import MAX_TASK_ROWS
from skytally.runtime import (
    run_concurrently,
    empty_frame,
    materialize,
    session_defaults,
)
from skytally.schemas import BOOLEAN, LONG, RUN, TEXT, record
from skytally.sources import files
from skytally.sources.keyed import KeyedTable

# `day_runs` is the number of runs the load wrote for the day, including any since superseded.
_ENTRY_SCHEMA = record(
    RUN,
    load=TEXT,
    folder_per_run=BOOLEAN,
    compacted=BOOLEAN,
    row_count=LONG,
    day_runs=LONG,
)
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# By default Spark runs a union of single-partition DataFrames as one task.
_DISABLE_UNION_PARTITIONING = {"spark.sql.unionOutputPartitioning": "false"}
# Minimum target rows per file during compaction, regardless of the available parallelism.
_MIN_FILE_ROWS = 50_000

LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class StagedLoad:
    """A load whose files are written but not visible to readers until it is committed."""

    name: str
    folder_per_run: bool


class _RunRange(NamedTuple):
    """An inclusive range of consecutive runs and its total row count."""

    first: datetime
    last: datetime
    size: int


@dataclass(frozen=True)
class SnapshotTable:
    """A snapshot dataset with the columns of `schema` plus `run_ts`.

    The optional `label` is included in each load name to identify the job that wrote it.
    """

    spark: SparkSession
    root: str
    zone: str
    dataset: str
    schema: StructType
    file_format: str = "parquet"
    label: str = ""

    def __post_init__(self) -> None:
        if self.file_format not in files.WRITE_OPTIONS:
            raise ValueError(f"Snapshots are parquet or csv, not {self.file_format!r}.")
        if self.file_format == "csv" and len(self.schema) < 2:
            raise ValueError(
                "CSV needs two columns: a lone null would be read as a blank line."
            )

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, zone: str, dataset: str
    ) -> "SnapshotTable":
        """Open an existing dataset using the schema and format in its layout file."""
        layout_file = f"{root}/{zone}/{dataset}/{LAYOUT_FILE}"
        if not files.exists(spark, layout_file):
            raise FileNotFoundError(
                f"The lake at {root} has no dataset {zone}/{dataset}."
            )
        layout = json.loads(files.read_text(spark, layout_file))
        schema = StructType.fromJson(layout["schema"])
        return cls(spark, root, zone, dataset, schema, layout["format"])

    @property
    def path(self) -> str:
        """The base path of the dataset."""
        return f"{self.root}/{self.zone}/{self.dataset}"

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._entries.exists()

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read_entries(self._entries.read())

    def read_day(self, day: date | None = None) -> DataFrame:
        """Read the snapshots of one UTC day, today by default. Empty if the day has none."""
        return self._read_entries(
            self._entries.read().filter(_run_date() == (day or today()))
        )

    def read_run(self, run_ts: datetime) -> DataFrame:
        """Read the snapshot for `run_ts`."""
        return self._read_entries(
            self._entries.read().filter(_run_between(run_ts, run_ts))
        )

    def read_latest_run(self) -> DataFrame:
        """Read the snapshot with the latest `run_ts`. Empty if there are no snapshots."""
        latest_entry = self._entries.read().orderBy(desc("run_ts")).first()
        return self.read_run(latest_entry.run_ts) if latest_entry else self._no_rows()

    def read_runs(self, runs: DataFrame) -> DataFrame:
        """Read the snapshots listed in `runs`, a DataFrame of `run_ts` values."""
        return self._read_entries(self._entries.read(matching=runs))

    def catalogue(self) -> DataFrame:
        """Return one row per stored run with its `run_ts`, `snapshot_name` and `row_count`."""
        snapshot_name = concat(
            lit(f"{self.zone}/{self.dataset}/"),
            concat_ws("/", format_month("run_ts"), _run_date()),
            lit(f"/{self.dataset.lower()}_"),
            substring_index(format_compact_timestamp("run_ts"), ".", 1),
            lit(f".{self.file_format}"),
        )
        by_run = self._entries.read().groupBy(
            "run_ts", snapshot_name.alias("snapshot_name")
        )
        return by_run.agg(F.sum("row_count").alias("row_count"))

    def find_run(self, run_ts: datetime) -> str | None:
        """Return a folder containing the snapshot for `run_ts`, or None if it is not stored."""
        entries = self._entries.read().filter(_run_between(run_ts, run_ts))
        entry = entries.first() if self.exists() else None
        return entry and self._run_folder(
            StagedLoad(entry.load, entry.folder_per_run), run_ts
        )

    def lacking(self, df: DataFrame, key: Sequence[str]) -> DataFrame | None:
        """Return the rows of `df` missing from the dataset, or None if all are stored.

        Duplicates are counted, as in `exceptAll`. `df` may have a subset of the dataset's columns.
        Runs are first compared by a checksum of `key`, so only partially stored runs are shuffled.
        """
        if not self.exists():
            return df

        def compute_checksums(runs_df: DataFrame, alias: str) -> DataFrame:
            checksum = struct(count("*"), F.sum(xxhash64(*key).cast("decimal(20)")))
            return runs_df.groupBy("run_ts").agg(checksum.alias(alias))

        input_checksums = materialize(compute_checksums(df, "given"))
        stored_checksums = compute_checksums(
            self.read_runs(input_checksums.select("run_ts")), "held"
        )
        mismatched = materialize(
            input_checksums.join(stored_checksums, "run_ts", "left").filter(
                "NOT given <=> held"
            )
        )
        min_ts, max_ts = mismatched.agg(F.min("run_ts"), F.max("run_ts")).first()
        if min_ts is None:
            return None
        # The range filter is pushed down to the scan of `df`, skipping files of fully stored runs.
        df = df.filter(_run_between(min_ts, max_ts))
        new_runs = mismatched.filter("held IS NULL").select("run_ts")
        partial_runs = mismatched.filter("held IS NOT NULL").select("run_ts")
        remaining_df = semi_join(df, partial_runs).exceptAll(
            self.read_runs(partial_runs).select(df.columns)
        )
        return (
            None
            if new_runs.isEmpty() and remaining_df.isEmpty()
            else semi_join(df, new_runs).union(remaining_df)
        )

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose `key` is not yet stored for their run."""
        if not self.exists():
            return df
        return df.join(
            self.read_runs(get_distinct_runs(df)), ["run_ts", *key], "left_anti"
        )

    def append(self, df: DataFrame) -> None:
        """Append all rows of `df`, keeping any rows already stored for the same runs."""
        self.commit(self.stage(df))

    def append_runs(self, df: DataFrame, folder_per_run: bool = False) -> None:
        """Append the runs in `df` that are not yet stored. Runs must always arrive complete."""
        if self.exists():
            new_runs = materialize(
                get_distinct_runs(df).join(self._entries.read(), "run_ts", "left_anti")
            )
            min_ts, max_ts = new_runs.agg(F.min("run_ts"), F.max("run_ts")).first()
            if min_ts is None:
                return
            df = semi_join(df.filter(_run_between(min_ts, max_ts)), new_runs)
        self.commit(self.stage(df, folder_per_run))

    def append_rows(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose `key` is new within their run. Use for runs that arrive in parts."""
        self.append(self.unseen(df, key))

    def complete_runs(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the missing rows of `df`, if any, including duplicates. See `lacking`."""
        if (missing_df := self.lacking(df, key)) is not None:
            self.append(missing_df)

    def append_where(self, df: DataFrame, condition: Column) -> DataFrame:
        """Append the rows matching `condition` and return the rest, evaluating `df` only once."""
        load = self._next_load(folder_per_run=False)
        staging_path = f"{self.path}/sorting/{load.name}"
        partition_cols = {"is_kept": condition, **_partition_columns()}
        sorted_df = df.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, "run_ts"
        )
        self._writer(sorted_df).partitionBy(*partition_cols).save(staging_path)
        if files.exists(self.spark, f"{staging_path}/is_kept=true"):
            files.move(
                self.spark, f"{staging_path}/is_kept=true", self._load_folder(load.name)
            )
            self.commit(load)
        return (
            self.spark.read.schema(df.schema).parquet(staging_path).select(df.columns)
        )

    def replace_runs(self, runs: DataFrame, load: StagedLoad) -> None:
        """Atomically replace the snapshots listed in `runs` with a staged `load`."""
        if self.exists():
            self._entries.revise(
                self._entries.read(matching=runs), self._entries_of(load)
            )
        else:
            self.commit(load)

    def write_snapshot(self, df: DataFrame, run_ts: datetime) -> str:
        """Write `df`, in order, as the snapshot for `run_ts` unless it exists. Return its path."""
        if existing_path := self.find_run(run_ts):
            return existing_path
        load = self._next_load(folder_per_run=True)
        self._writer(df.select(*self.schema.names)).save(self._run_folder(load, run_ts))
        # Unlike `commit`, this also registers an empty snapshot in the catalogue.
        run_ts_col = timestamp_literal(run_ts).alias("run_ts")
        run_counts = self._scan_load(load).agg(
            run_ts_col, count("*").alias("row_count")
        )
        self._entries.upsert(_to_catalogue_entries(run_counts, load))
        return self._run_folder(load, run_ts)

    def stage(
        self,
        df: DataFrame,
        folder_per_run: bool = False,
        order: Sequence[ColumnOrName] = (),
        key: Sequence[str] = (),
    ) -> StagedLoad:
        """Write `df` as a new, uncommitted load, deduplicating each run by `key` if given.

        By default the runs of a day share files, sorted by run so Parquet statistics allow data
        skipping. This avoids a shuffle and keeps a backfill of many runs from creating small files.
        With `folder_per_run`, reading a run's files in name order yields rows sorted by `order`.
        """
        load = self._next_load(folder_per_run)
        partition_cols = _partition_columns()
        df = df.select(*self.schema.names, "run_ts").withColumns(partition_cols)
        if key:
            # Put the partition columns first so the writer can reuse the deduplication sort.
            df = deduplicate_by_key(df, [*partition_cols, "run_ts", *key])
        if folder_per_run:
            partition_cols["run_id"] = format_compact_timestamp("run_ts")
            df = df.withColumn("run_id", partition_cols["run_id"]).drop("run_ts")
            # Unlike a repartition, both of these split a run that is too large for one task.
            df = (
                df.orderBy(*partition_cols, *order)
                if order
                else df.hint("rebalance", "run_id")
            )
        else:
            df = df.sortWithinPartitions(*partition_cols, "run_ts")
        options = files.WITHOUT_LOCAL_CHECKSUMS if folder_per_run else {}
        self._writer(df).partitionBy(*partition_cols).save(
            self._load_folder(load.name), **options
        )
        return load

    def commit(self, load: StagedLoad) -> None:
        """Count the rows written by `load` and register its runs in the catalogue."""
        if files.list_partition_values(
            self.spark, self._load_folder(load.name), "snapshot_month"
        ):
            self._entries.upsert(self._entries_of(load))

    def compact(self, key: Sequence[str] = (), before: date = date.max) -> None:
        """Compact each day earlier than `before` that has new loads into a few large files.

        If `key` is given, each run is deduplicated by it; otherwise all rows are kept. Readers
        switch to the new files atomically. See `unused_folders` for cleaning up the old ones.
        """
        is_compacted = every("compacted").over(Window.partitionBy(_run_date()))
        entries = self._entries.read().filter(_run_date() < before)
        pending_entries = entries.withColumn("is_compact", is_compacted).filter(
            "NOT is_compact"
        )
        if pending_entries.isEmpty():
            return
        if key:
            load = self._stage_without_copies(pending_entries, key)
        else:
            df = self._read_entries(pending_entries).withColumns(_partition_columns())
            load = self.stage(df.hint("rebalance", "snapshot_date"))
        self._entries.revise(pending_entries, self._entries_of(load, compacted=True))

    def expire(self, before: date) -> None:
        """Atomically remove all days earlier than `before` from the catalogue."""
        expired_entries = self._entries.read().filter(_run_date() < before)
        if not expired_entries.isEmpty():
            self._entries.revise(expired_entries, expired_entries.limit(0))

    def unused_folders(self) -> list[str]:
        """List folders that can be deleted: expired, compacted away, replaced or never committed.

        Call this only while no job is writing, because an in-progress load is also uncommitted.
        """
        load_days = (
            self._entries.read().select("load", _run_date()).distinct().collect()
        )
        active_loads = {load_name for load_name, _ in load_days}
        active_day_folders = {self._day_folder(*load_day) for load_day in load_days}

        def list_partitions(folder: str, column: str) -> list[str]:
            values = files.list_partition_values(self.spark, folder, column)
            return [f"{folder}/{column}={value}" for value in values]

        unused = [f"{self.path}/sorting"] * files.exists(
            self.spark, f"{self.path}/sorting"
        )
        for load_name in files.list_partition_values(
            self.spark, f"{self.path}/data", "load"
        ):
            if load_name not in active_loads:
                unused.append(self._load_folder(load_name))
                continue
            for month_folder in list_partitions(
                self._load_folder(load_name), "snapshot_month"
            ):
                unused += [
                    path
                    for path in list_partitions(month_folder, "snapshot_date")
                    if path not in active_day_folders
                ]
        return unused

    @property
    def _entries(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/catalogue", _ENTRY_SCHEMA, ["run_ts", "load"]
        )

    def _read_entries(self, entries: DataFrame) -> DataFrame:
        """Read the rows for the given catalogue `entries` from their loads' day partitions."""
        has_all_runs = (count("*") == F.max("day_runs")).alias("is_whole")
        partitions = (
            entries.groupBy("load", "folder_per_run", _run_date().alias("day"))
            .agg(
                F.min("run_ts").alias("first"),
                F.max("run_ts").alias("last"),
                has_all_runs,
            )
            .collect()
        )
        if not partitions:
            return self._no_rows()
        paths_by_layout: dict[bool, list[str]] = {}
        for partition in sorted(partitions):
            paths_by_layout.setdefault(partition.folder_per_run, []).append(
                self._day_folder(partition.load, partition.day)
            )
        scans = (
            self._scan(paths, folder_per_run)
            for folder_per_run, paths in paths_by_layout.items()
        )
        in_range = _run_between(
            min(p.first for p in partitions), max(p.last for p in partitions)
        )
        df = reduce(DataFrame.unionByName, scans).filter(in_range)
        if not all(p.is_whole for p in partitions):
            df = semi_join(df, entries.select("run_ts", "load"))
        return df.drop("load")

    def _stage_without_copies(
        self, entries: DataFrame, key: Sequence[str]
    ) -> StagedLoad:
        """Stage the days in `entries` as a new load in run order, deduplicating each run by `key`.

        Each day runs as a separate job, so a plan has no more union branches than a day has runs.
        """
        run_counts = entries.groupBy("run_ts").agg(F.sum("row_count")).collect()
        runs = sorted(
            _RunRange(run_ts, run_ts, row_count) for run_ts, row_count in run_counts
        )
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows_per_task = min(
            max(sum(run.size for run in runs) // num_partitions, _MIN_FILE_ROWS),
            MAX_TASK_ROWS,
        )
        load = self._next_load(folder_per_run=False)

        def rewrite_day(day: date, day_runs: list[_RunRange]) -> None:
            range_dfs = _partition_by_run_range(
                self.read_day(day), day_runs, key, rows_per_task
            )
            deduplicated_dfs = (
                deduplicate_by_key(df, ["run_ts", *key]) for df in range_dfs
            )
            self._writer(reduce(DataFrame.union, deduplicated_dfs)).save(
                self._day_folder(load.name, day)
            )

        runs_by_day = groupby(runs, lambda run: run.first.date())
        with session_defaults(self.spark, _DISABLE_UNION_PARTITIONING):
            run_concurrently(
                self.spark,
                [partial(rewrite_day, day, list(group)) for day, group in runs_by_day],
            )
        return load

    def _entries_of(self, load: StagedLoad, compacted: bool = False) -> DataFrame:
        run_counts = count_by(self._scan_load(load), ["run_ts"], "row_count")
        return _to_catalogue_entries(run_counts, load, compacted)

    def _scan_load(self, load: StagedLoad) -> DataFrame:
        return self._scan([self._load_folder(load.name)], load.folder_per_run)

    def _scan(self, folders: list[str], folder_per_run: bool) -> DataFrame:
        options = {
            "basePath": f"{self.path}/data",
            **files.READ_OPTIONS[self.file_format],
        }
        reader = self.spark.read.format(self.file_format).options(**options)
        if folder_per_run:
            # By default Spark starts a task per folder, which costs more than the listing itself.
            parallelism = str(self.spark.sparkContext.defaultParallelism)
            with session_defaults(self.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
                df = reader.schema(record(self.schema, load=TEXT, run_id=TEXT)).load(
                    folders
                )
            df = df.withColumn("run_ts", parse_compact_timestamp("run_id"))
        else:
            df = reader.schema(record(self.schema, RUN, load=TEXT)).load(folders)
        return df.select(*self.schema.names, "run_ts", "load")

    def _no_rows(self) -> DataFrame:
        return empty_frame(self.spark, record(self.schema, RUN))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            **files.WRITE_OPTIONS[self.file_format]
        )

    def _next_load(self, folder_per_run: bool) -> StagedLoad:
        layout_file = f"{self.path}/{LAYOUT_FILE}"
        if not files.exists(self.spark, layout_file):
            layout = {"format": self.file_format, "schema": self.schema.jsonValue()}
            files.create_text_atomically(self.spark, layout_file, json.dumps(layout))
        name_parts = (
            f"{self._entries.commit_count() + 1:08d}",
            self.label,
            uuid.uuid4().hex[:8],
        )
        return StagedLoad("-".join(filter(None, name_parts)), folder_per_run)

    def _load_folder(self, load_name: str) -> str:
        return f"{self.path}/data/load={load_name}"

    def _day_folder(self, load_name: str, day: date) -> str:
        return f"{self._load_folder(load_name)}/snapshot_month={day:%Y-%m}/snapshot_date={day}"

    def _run_folder(self, load: StagedLoad, run_ts: datetime) -> str:
        day_folder = self._day_folder(load.name, run_ts.date())
        run_id = f"{run_ts:%Y%m%d%H%M%S.%f}".removesuffix(".000000")
        return f"{day_folder}/run_id={run_id}" if load.folder_per_run else day_folder


def get_distinct_runs(df: DataFrame) -> DataFrame:
    """Return the distinct `run_ts` values in `df`."""
    return df.select("run_ts").distinct()


def _partition_by_run_range(
    df: DataFrame, runs: Sequence[_RunRange], key: Sequence[str], rows_per_task: int
) -> list[DataFrame]:
    """Split `df` by run range, targeting `rows_per_task` and keeping duplicates in one partition.

    Duplicates never span runs, so a task that reads whole runs needs no shuffle. Only runs too
    large for one task are range-partitioned by `key`. Range partitioning cannot split a hot key
    (one with over half of `rows_per_task` rows), so runs containing one are deduplicated first.
    """
    small_ranges = [
        run_range
        for run_range in _merge_run_ranges(runs, rows_per_task)
        if run_range.size <= rows_per_task
    ]
    range_dfs = [
        df.filter(_run_between(first, last)).coalesce(1)
        for first, last, _ in small_ranges
    ]
    if large_runs := [run for run in runs if run.size > rows_per_task]:
        dedup_key = ["run_ts", *key]
        df = df.filter(
            col("run_ts").isin([timestamp_literal(run.first) for run in large_runs])
        )
        hot_keys = count_by(df, dedup_key, "size").filter(
            col("size") > rows_per_task / 2
        )
        skewed_runs = [
            timestamp_literal(run.run_ts)
            for run in get_distinct_runs(hot_keys).collect()
        ]
        is_skewed = col("run_ts").isin(skewed_runs)
        df = df.filter(~is_skewed).union(
            deduplicate_by_key(df.filter(is_skewed), dedup_key)
        )
        num_partitions = math.ceil(sum(run.size for run in large_runs) / rows_per_task)
        range_dfs.append(df.repartitionByRange(num_partitions, *dedup_key))
    return range_dfs


def _merge_run_ranges(runs: Sequence[_RunRange], max_rows: int) -> list[_RunRange]:
    """Merge consecutive `runs` while their combined row count is at most `max_rows`."""
    merged: list[_RunRange] = []
    for run in runs:
        if merged and merged[-1].size + run.size <= max_rows:
            merged[-1] = _RunRange(
                merged[-1].first, run.last, merged[-1].size + run.size
            )
        else:
            merged.append(run)
    return merged


def _to_catalogue_entries(
    run_counts: DataFrame, load: StagedLoad, compacted: bool = False
) -> DataFrame:
    load_metadata = {
        "load": load.name,
        "folder_per_run": load.folder_per_run,
        "compacted": compacted,
    }
    entries = run_counts.withColumns(
        {name: lit(value) for name, value in load_metadata.items()}
    )
    return entries.coalesce(1).withColumn(
        "day_runs", count("*").over(Window.partitionBy(_run_date()))
    )


def _partition_columns() -> dict[str, Column]:
    return {"snapshot_month": format_month("run_ts"), "snapshot_date": _run_date()}


def _run_date() -> Column:
    return to_date("run_ts")


def _run_between(first: datetime, last: datetime) -> Column:
    return col("run_ts").between(timestamp_literal(first), timestamp_literal(last))
