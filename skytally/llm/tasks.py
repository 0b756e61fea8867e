"""Helpers for running Python functions on executors over size-bounded Arrow slices."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm.arrays import slice_by_size
from skytally.runtime import add_library_to_worker_path

# Intermediate arrays are tens of times larger than their text slice and should fit in CPU cache.
SLICE_BYTES = 1 << 20


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string").cast("binary"), lit(b""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to filter rows or edit text, keeping exactly the columns of `docs`."""
    aliases = [
        name if name in ("doc_id", "text") else temp_column_name()
        for name in docs.columns
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def text_slices(texts: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice `texts` on row boundaries into chunks of about `target_size` bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    return slice_by_size(length_fn(texts).fill_null(0).to_numpy(), target_size)


def add_columns(
    df: DataFrame,
    func: Callable[..., Iterable],
    schema: str,
    *input_cols: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing any with the same name.

    `func` takes one Arrow array per input column (only `text_bytes()` by default) and returns one
    sequence per output column. All other columns stay in the JVM.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = (
            _record_batch(
                func(*(column[row_slice] for column in columns)), arrow_schema
            )
            for row_slice in text_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    add_library_to_worker_path(df.sparkSession)
    # Mark the UDF nondeterministic so the optimizer does not copy it into filters on its output.
    batch_udf = arrow_udf(process_batch, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    return (
        df.withColumn(result_col, batch_udf(*(input_cols or [text_bytes()])))
        .withColumns({name: col(result_col)[name] for name in spark_schema.names})
        .drop(result_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable]],
    schema: str,
) -> DataFrame:
    """Apply `func` to the Arrow batches of each partition.

    `func` yields each output batch as one sequence per column of `schema`.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_record_batch(columns, arrow_schema) for columns in func(batches))

    add_library_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _record_batch(columns: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
