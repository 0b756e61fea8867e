"""The input tables: stored snapshots, landed feeds, reference data and lookups."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skytally.schemas import INPUT_TABLES
from skytally.sources import files
from skytally.sources.inbox import Inbox
from skytally.sources.lake import AIRLINES, AIRPORTS, DETAILS, FLIGHTS, Lake

# Tables that can also be read from a lake, mapped to their datasets in its ingest zone.
_DATASET_BY_TABLE = {
    "flights": FLIGHTS,
    "flights_detailed": DETAILS,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
}


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored in a folder as `<name>.parquet` or `<name>.json` (JSON Lines).

    The folder may also be a lake. If a table's file is missing, reads fall back to the ingest zone:
    all stored runs for the two flight tables, and the latest snapshot for airports and airlines.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"

    def __getitem__(self, name: str) -> DataFrame:
        path = f"{self.folder}/{name}.{self.file_format}"
        schema = INPUT_TABLES[name]
        if name in _DATASET_BY_TABLE and not files.exists(self.spark, path):
            ingest_table = Lake(self.spark, self.folder).ingest(_DATASET_BY_TABLE[name])
            if ingest_table.exists():
                df = (
                    ingest_table.read()
                    if "run_ts" in schema.names
                    else ingest_table.read_latest_run()
                )
                return df.select(*schema.names)
        return self.spark.read.load(path, self.file_format, schema, mode="FAILFAST")

    def inbox(self, name: str, columns: Sequence[str] | None = None) -> Inbox:
        """Return a streaming source for a Parquet table, optionally limited to `columns`."""
        schema = INPUT_TABLES[name]
        read_schema = StructType([schema[column] for column in columns or schema.names])
        return Inbox(self.spark, f"{self.folder}/{name}.parquet", read_schema)
