"""Key skew detection and partition sizing."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.operators.ranking import count_by

# Upper bound on the average rows per partition, used to choose the partition count.
MAX_TASK_ROWS = 1_000_000


class KeyDistribution(NamedTuple):
    """Statistics for partitioning a table by key.

    `partitions` is the required partition count, or None if the session's shuffle setting suffices.
    `hot_rows` is the largest key's row count if it exceeds half the mean rows per task, else None.
    """

    partitions: int | None
    hot_rows: int | None


def measure_key_distribution(df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Measure how the rows of `df` are distributed across `keys`.

    This triggers a lightweight Spark job that needs only the key columns and shuffles only counts.
    """
    spark = df.sparkSession
    max_key_rows, total_rows = (
        count_by(df, keys, "size").agg(F.max("size"), F.sum("size")).first()
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = math.ceil((total_rows or 0) / MAX_TASK_ROWS)
    num_tasks = max(
        shuffle_partitions, required_partitions, spark.sparkContext.defaultParallelism
    )
    return KeyDistribution(
        partitions=num_tasks if required_partitions > shuffle_partitions else None,
        hot_rows=(
            max_key_rows
            if total_rows and max_key_rows > total_rows / num_tasks / 2
            else None
        ),
    )


def get_hot_key_size(df: DataFrame, keys: Sequence[str]) -> int | None:
    """Return the largest key's row count if it exceeds half the mean rows per task, else None."""
    return measure_key_distribution(df, keys).hot_rows
