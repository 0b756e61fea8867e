"""Group counts, top-N selection and deduplication.

Spark plans a filter on `row_number` as a group limit that it applies in every task before the
shuffle. The ranking functions below therefore shuffle only a few rows per key from each task, even
for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, struct, when

from skytally.functions.columns import ColumnOrName


def count_by(df: DataFrame, keys: Sequence[ColumnOrName], output_col: str) -> DataFrame:
    """Group by `keys` and return each group's row count as `output_col`."""
    return df.groupBy(*keys).agg(count("*").alias(output_col))


def most_frequent_value(value_col: str, count_col: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    return F.min(sort_key)[value_col]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per group by `order_by`, numbered from 1 in `rank_col`."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per group by `order_by`, or the first overall if `keys` is empty."""
    if not keys:
        return df.orderBy(*order_by).limit(1)
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Tied rows must be exact duplicates."""
    return first_per_group(df, keys, [desc(column) for column in order_by])


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. On wide rows this is faster than `dropDuplicates`."""
    return first_per_group(df, keys, keys[:1])
