"""Streaming source for Parquet files in a landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark ignores files over a week older than the latest file, such as restored files.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A Parquet source that reads `path` with `schema`, up to `files_per_batch` per micro-batch."""

    spark: SparkSession
    path: str
    schema: StructType
    files_per_batch: int = 10_000

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads each file once on arrival, regardless of age."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.path
        )

    def read(self) -> DataFrame:
        """Read all currently available files as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.path)
