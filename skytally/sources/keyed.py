"""Merge-on-read Parquet tables with one current row per key, for jobs that upsert stored state.

    <table>/version=00000001-<id>/part-*.parquet
    <table>/commits/1

A merge writes only the changed rows as a new version; readers select the latest row per key. A
version is visible only once committed, so an interrupted job leaves the table unchanged. The latest
commit records all live versions, so reads and writes never list the table's history. Files are
never overwritten or deleted. Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from skytally.operators.lookup import semi_join
from skytally.operators.ranking import latest_per_key
from skytally.runtime import empty_frame
from skytally.schemas import BOOLEAN, INT, record
from skytally.sources import files


class _Version(NamedTuple):
    """A table version. Supersedes all earlier lower-level versions; regular merges use level 0."""

    name: str
    level: int


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table with the given `schema` and primary `key`.

    Once `fold_after` versions accumulate at a level, they are compacted into one at the next level.
    Readers therefore open few versions, and each row is rewritten only once per level. If keys are
    never written twice, set `insert_only` to skip deduplication on read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    fold_after: int = 10
    insert_only: bool = False

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.commit_count() > 0

    def commit_count(self) -> int:
        """Return the number of committed versions."""
        return files.count_numbered_files(self.spark, f"{self.path}/commits")

    def read(
        self, matching: DataFrame | None = None, on: Column | None = None
    ) -> DataFrame:
        """Read the current table snapshot. Later merges do not affect the returned DataFrame.

        `matching` and `on` define a `semi_join` on key columns, applied before any shuffle. Filters
        on key columns are pushed down to the files, which are sorted by key.
        """
        versions = self._live_versions()
        if not versions:
            return empty_frame(self.spark, self.schema)
        df = self._scan(versions)
        if matching is not None:
            df = semi_join(df, matching, on)
        if len(versions) > 1 and not self.insert_only:
            df = latest_per_key(df, self.key, ["written_in"])
        return df.filter(~col("removed")).select(*self.schema.names)

    def replace(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with `df`."""
        max_level = max((version.level for version in self._live_versions()), default=0)
        self._commit(self._write(df.withColumn("removed", lit(False)), max_level + 1))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df` by key and return the written rows."""
        with self.upserting(df) as written_df:
            return written_df

    @contextmanager
    def upserting(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage an upsert, yield its rows, and commit only if the block exits without an error."""
        version = self._write(df.withColumn("removed", lit(False)))
        yield self._scan([version]).select(*self.schema.names)
        self._commit(version)

    def revise(self, existing_df: DataFrame, updated_df: DataFrame) -> None:
        """Replace `existing_df`, a subset of the table, with `updated_df`, writing only changes."""
        values = struct(*(name for name in self.schema.names if name not in self.key))
        old, new = col("old"), col("new")
        changes_df = (
            existing_df.select(*self.key, values.alias("old"))
            .join(
                updated_df.select(*self.key, values.alias("new")),
                list(self.key),
                "full",
            )
            .filter(~old.eqNullSafe(new))
            .select(*self.key, "new.*", new.isNull().alias("removed"))
        )
        self._commit(self._write(changes_df))

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted version directories, which the table owner may delete."""
        live_names = {version.name for version in self._live_versions()}
        names = files.list_partition_values(self.spark, self.path, "version")
        return [self._folder(name) for name in names if name not in live_names]

    def _write(self, df: DataFrame, level: int = 0) -> _Version:
        commit_number = self.commit_count() + 1
        version = _Version(f"{commit_number:08d}-{uuid.uuid4().hex[:8]}", level)
        df = df.select(
            *self.schema.names, "removed", lit(commit_number).alias("written_in")
        )
        writer = df.sortWithinPartitions(*self.key).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(self._folder(version.name))
        return version

    def _commit(self, version: _Version) -> None:
        live_versions = [
            version,
            *(v for v in self._live_versions() if v.level >= version.level),
        ]
        files.create_text_atomically(
            self.spark,
            self._commit_file(self.commit_count() + 1),
            json.dumps(live_versions),
        )
        same_level_versions = [v for v in live_versions if v.level == version.level]
        if len(same_level_versions) >= self.fold_after:
            partitioned_df = self._scan(same_level_versions).repartitionByRange(
                *self.key
            )
            compacted_df = latest_per_key(partitioned_df, self.key, ["written_in"])
            self._commit(self._write(compacted_df, version.level + 1))

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        reader = self.spark.read.schema(
            record(self.schema, removed=BOOLEAN, written_in=INT)
        )
        return reader.parquet(*(self._folder(version.name) for version in versions))

    def _live_versions(self) -> list[_Version]:
        """Return the committed versions that have not been superseded, newest first."""
        last_commit = self.commit_count()
        entries = (
            json.loads(files.read_text(self.spark, self._commit_file(last_commit)))
            if last_commit
            else []
        )
        return [_Version(*entry) for entry in entries]

    def _commit_file(self, commit_number: int) -> str:
        return f"{self.path}/commits/{commit_number}"

    def _folder(self, version_name: str) -> str:
        return f"{self.path}/version={version_name}"
