"""Skew-resistant window operations that never send a hot key to a single task.

`Window.partitionBy(key)` sorts all of a key's rows in one task, which is cheapest when every key
is small. For skewed data, the sort order is split into *slices*, such as days, that are processed
independently, and only per-slice summaries are combined across a key. `partition_for_ordering`
measures the key distribution and picks a strategy; both give the same results.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from skytally.functions.columns import ColumnOrName
from skytally.functions.times import floor_to
from skytally.operators.ranking import deduplicate_by_key
from skytally.operators.skew import measure_key_distribution
from skytally.runtime import materialize


@dataclass(frozen=True)
class Ordering:
    """A window's partition `keys` and sort `order`, optionally subpartitioned by `slice_by`.

    A slice is a contiguous range of the sort order. Keys and slices must not be null.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    slice_by: Column | None

    def window(self, *extra_keys: ColumnOrName) -> WindowSpec:
        """Return an ordered window partitioned by `keys` and any `extra_keys`."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


def partition_for_ordering(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column | None = None,
) -> tuple[DataFrame, Ordering]:
    """Prepare `df` for window operations and return it with the `Ordering` to use.

    Without a hot key, `df` is repartitioned by key and all later steps reuse that shuffle. Large
    tables get more partitions than the session default to keep task size bounded.
    With a hot key, rows are sliced by `slice_by` or, by default, into evenly sized ranges, which
    suits data in which any number of rows can share a timestamp.
    """
    num_partitions, hot_key_size = measure_key_distribution(df, keys)
    if hot_key_size is None:
        by_key = (
            df.repartition(num_partitions, *keys)
            if num_partitions
            else df.repartition(*keys)
        )
        return by_key, Ordering(keys, order_by, slice_by=None)
    if slice_by is None:
        # About sqrt(hot_key_size) rows per range keeps both range size and range count small.
        range_id = shiftright(
            monotonically_increasing_id(), hot_key_size.bit_length() // 2
        )
        # The IDs are nondeterministic, so materialize them to give all consumers the same values.
        df = materialize(df.orderBy(*keys, *order_by).withColumn("_range", range_id))
        slice_by = col("_range")
    return df, Ordering(keys, order_by, slice_by)


def with_previous(
    df: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the key's preceding row, null for its first."""
    return _with_neighbour(df, ordering, columns, "previous", rows_back=1)


def with_next(df: DataFrame, ordering: Ordering, columns: Sequence[str]) -> DataFrame:
    """Add `next`: a struct of `columns` from the key's following row, null for its last."""
    return _with_neighbour(df, ordering, columns, "next", rows_back=-1)


def with_running_sum(
    df: DataFrame, ordering: Ordering, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`: the running sum of the non-null `value` per key, including ties."""

    def add_prior_sum(slice_sum: Column, prior_sum: Column) -> Column:
        return slice_sum + coalesce(prior_sum, lit(0))

    return _with_running_aggregate(
        df, ordering, F.sum, add_prior_sum, value, output_col
    )


def with_running_max(
    df: DataFrame, ordering: Ordering, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`: the running maximum of `value` per key, including ties."""
    return _with_running_aggregate(df, ordering, F.max, greatest, value, output_col)


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    slice_by: Column,
) -> DataFrame:
    """Add `match`: the key's latest `history` row at or before each row's `time_col`.

    The tables are unioned and sorted by time rather than joined, so the work is linear in both. In
    either table, rows with the same `keys` and `time_col` must be exact duplicates and count once.
    """
    value_cols = [name for name in history.columns if name not in (*keys, time_col)]
    versions = history.select(
        *keys, time_col, struct(time_col, *value_cols).alias("_version")
    )
    merged = df.unionByName(versions, allowMissingColumns=True)
    merged = merged.withColumn("_is_row", col("_version").isNull())
    merged, ordering = partition_for_ordering(merged, keys, [time_col], slice_by)
    merged = deduplicate_by_key(merged, [*keys, time_col, "_is_row"])
    matched = with_running_max(merged, ordering, col("_version"), "match")
    return matched.filter("_is_row").drop("_version", "_is_row")


def with_forward_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    start: int,
    end: int,
    subtotals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add `output_col`: the per-key sum of `value_col` from `start` to `end` seconds ahead.

    `subtotals` maps additional output columns to an extra partition column for each sum. All sums
    share one shuffle.

    Both bounds are inclusive and non-negative. Time is split into slices as long as the look-ahead,
    and each row with a nonzero value is replicated into the preceding slice. With one row per key
    and second, a task therefore sorts at most `2 * (end + 1)` rows of a key.
    """
    slice_width = end + 1
    original_slice = floor_to(time_col, slice_width)
    is_original = col("_slice") == original_slice
    replicated = df.withColumn(
        "_slice", explode(array(original_slice, original_slice - slice_width))
    )
    replicated = replicated.filter(is_original | (col(value_col) != 0))

    def cumulative_sum(offset: int, extra_keys: Sequence[str]) -> Column:
        slice_window = Window.partitionBy(*keys, "_slice", *extra_keys)
        time_window = slice_window.orderBy(col(time_col) - col("_slice"))
        total = F.sum(value_col).over(
            time_window.rangeBetween(Window.unboundedPreceding, offset)
        )
        return coalesce(total, lit(0))

    # Two expanding frames cost one pass each, whereas a sliding frame is recomputed for every row.
    def forward_sum(*extra_keys: str) -> Column:
        return cumulative_sum(end, extra_keys) - cumulative_sum(start - 1, extra_keys)

    summed = replicated.withColumn(output_col, forward_sum())
    for subtotal_col, partition_col in (subtotals or {}).items():
        summed = summed.withColumn(subtotal_col, forward_sum(partition_col))
    return summed.filter(is_original).drop("_slice")


def _with_neighbour(
    df: DataFrame,
    ordering: Ordering,
    columns: Sequence[str],
    output_col: str,
    rows_back: int,
) -> DataFrame:
    """Add a lag or lead struct. Both directions use the same order so they can share a sort."""
    lagged = lag(struct(*columns), rows_back)
    if ordering.slice_by is None:
        return df.withColumn(output_col, lagged.over(ordering.window()))
    slice_window = ordering.window("_slice")
    df = df.withColumn("_slice", ordering.slice_by).withColumns(
        {
            output_col: lagged.over(slice_window),
            "_opposite": lead("_slice", rows_back).over(slice_window),
        }
    )
    # The first and last rows of each slice go to the key's null subpartition, where they are next
    # to the boundary rows of adjacent slices. Other rows are resolved and stay in their own slices.
    boundary_window = ordering.window(
        when(col(output_col).isNotNull(), col("_opposite"))
    )
    df = df.withColumn(output_col, coalesce(output_col, lagged.over(boundary_window)))
    return df.drop("_slice", "_opposite")


def _with_running_aggregate(
    df: DataFrame,
    ordering: Ordering,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add a running aggregate. `combine` merges a slice's result with that of any prior slices."""
    if ordering.slice_by is None:
        return df.withColumn(output_col, aggregate(value).over(ordering.window()))
    slice_keys = [*ordering.keys, "_slice"]
    df = df.withColumn("_slice", ordering.slice_by)
    # The join would add these null filters to one side only, so the sides could not share a scan.
    for column in slice_keys:
        df = df.filter(col(column).isNotNull())
    key_window = Window.partitionBy(*ordering.keys).orderBy("_slice")
    prior_total = aggregate("total").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        df.groupBy(*slice_keys)
        .agg(aggregate(value).alias("total"))
        .select(*slice_keys, prior_total.alias("_before_slice"))
        .filter(col("_before_slice").isNotNull())
    )
    return (
        df.withColumn(output_col, aggregate(value).over(ordering.window("_slice")))
        .join(prefix_aggregates, slice_keys, "left")
        .withColumn(output_col, combine(col(output_col), col("_before_slice")))
        .drop("_slice", "_before_slice")
    )
