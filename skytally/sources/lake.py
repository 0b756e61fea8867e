"""Data lake layout: the root directory, its zones, and the datasets shared across jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.runtime import new_scratch_path
from skytally.schemas import AIRLINE, AIRPORT, DETAIL, ENHANCED, LONG, POSITION, record
from skytally.sources import files
from skytally.sources.keyed import KeyedTable
from skytally.sources.snapshots import LAYOUT_FILE, SnapshotTable

FLIGHTS = "Flights"
DETAILS = "Flights_detailed"
AIRPORTS = "Airports"
AIRLINES = "Airlines"

# Each ingested row retains the ID of its landed source record, if any.
_INGEST_SCHEMAS = {
    FLIGHTS: record(POSITION, line_id=LONG),
    DETAILS: record(DETAIL, response_id=LONG),
    AIRPORTS: record(AIRPORT, entry_id=LONG),
    AIRLINES: record(AIRLINE, entry_id=LONG),
}


@dataclass(frozen=True)
class Lake:
    """A data lake at `root`. Snapshots written through it include `label` in their path."""

    spark: SparkSession
    root: str
    label: str = ""

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at `root`, or a new one in shared scratch storage if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "lake"))

    def ingest(self, dataset: str) -> SnapshotTable:
        """Return the typed, uncleaned ingest table for one of the four feeds."""
        return self.snapshots("ingest", dataset, _INGEST_SCHEMAS[dataset])

    def enhanced(self) -> SnapshotTable:
        """Return the table of cleaned and enriched flight details."""
        return self.snapshots("enhanced", DETAILS, ENHANCED)

    def snapshots(
        self, zone: str, dataset: str, schema: StructType, file_format: str = "parquet"
    ) -> SnapshotTable:
        """Return the table of timestamped snapshots for `dataset` in `zone`."""
        return SnapshotTable(
            self.spark, self.root, zone, dataset, schema, file_format, self.label
        )

    def datasets(self, zone: str) -> list[SnapshotTable]:
        """List the existing snapshot tables in `zone`."""
        return [
            SnapshotTable.open(self.spark, self.root, zone, name)
            for name in files.names_in(self.spark, f"{self.root}/{zone}")
            if files.exists(self.spark, f"{self.root}/{zone}/{name}/{LAYOUT_FILE}")
        ]

    def read_day(
        self,
        zone: str,
        dataset: str,
        day: date | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read all stored columns of `dataset` for one UTC day (default: today). Writes nothing."""
        table = SnapshotTable.open(self.spark, self.root, zone, dataset)
        if file_format != table.file_format:
            raise ValueError(
                f"{zone}/{dataset} is {table.file_format}, not {file_format!r}."
            )
        return table.read_day(day)

    def new_folder(self, zone: str, dataset: str) -> str:
        """Return the next `edition` partition path for a dataset whose schema varies by edition."""
        dataset_dir = f"{self.root}/{zone}/{dataset}"
        return f"{dataset_dir}/edition={files.next_partition_number(self.spark, dataset_dir, 'edition'):08d}"

    def current(self, name: str, schema: StructType, key: Sequence[str]) -> KeyedTable:
        """Return a current-state table that is maintained by merges."""
        return KeyedTable(self.spark, f"{self.root}/current/{name}", schema, key)

    def state(
        self, job_name: str, schema: StructType, key: Sequence[str]
    ) -> KeyedTable:
        """Return the state table that tracks the records a streaming job has seen."""
        return KeyedTable(
            self.spark, f"{self.root}/streams/{job_name}/seen", schema, key
        )

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/streams/{job_name}/checkpoint"

    def deliveries(self, job_name: str) -> str:
        """Return a streaming job's staging directory for single-file inputs split into batches."""
        return f"{self.root}/streams/{job_name}/deliveries"
