"""Helpers that build small test inputs from plain Python values. Omitted columns default to null."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.schemas import INPUT_TABLES

DEFAULT_RUN_TS = datetime(2024, 3, 1, 12)


def to_epoch_seconds(timestamp: datetime) -> int:
    """Convert a naive UTC datetime to epoch seconds."""
    return int(timestamp.replace(tzinfo=timezone.utc).timestamp())


def make_time_details(
    scheduled: Sequence = (None, None), actual: Sequence = (None, None)
) -> dict:
    """Build a `time_details` struct from scheduled and actual (departure, arrival) pairs."""
    events = ("departure", "arrival")
    return {
        "scheduled": dict(zip(events, scheduled)),
        "actual": dict(zip(events, actual)),
    }


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(_to_arrow(records, struct_type), struct_type)


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the input table `table_name`."""
    return spark.createDataFrame(
        _to_arrow(rows, INPUT_TABLES[table_name]), INPUT_TABLES[table_name]
    )


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Write `rows` as one Parquet file with the schema of the input table `table_name`."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, INPUT_TABLES[table_name]), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to `data_dir`. Omitted tables are written empty."""
    for table_name in INPUT_TABLES:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def _to_arrow(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
