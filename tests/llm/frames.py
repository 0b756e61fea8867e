"""Helper for creating DataFrames from test rows."""

from pyspark.sql import DataFrame, SparkSession

from tests import builders


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a two-partition DataFrame, to exercise cross-partition logic with few Python workers."""
    return builders.create_df(spark, schema, rows).coalesce(2)
