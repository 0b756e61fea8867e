"""Summarize a batch's keys as a few ranges so Parquet statistics can prune unrelated files."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode

Range = tuple[object, object]


def covering_ranges(
    df: DataFrame,
    low_col: str,
    high_col: str,
    buckets: Sequence[Column],
    max_ranges: int = 48,
) -> list[Range]:
    """Return at most `max_ranges` ranges that cover every row's [`low_col`, `high_col`] interval.

    `buckets` are grouping expressions ordered from coarsest to finest. The finest one within the
    limit yields one range per bucket, so an outlier does not widen the range of the other rows.
    """
    groupings = posexplode(array(lit(None), *buckets)).alias("fineness", "bucket")
    ranges = (
        df.select(col(low_col).alias("low"), col(high_col).alias("high"), groupings)
        .groupBy("fineness", "bucket")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .orderBy("fineness", "bucket")
        .take(max_ranges + 1)
    )
    finest_level = ranges[-1].fineness - 1 if len(ranges) > max_ranges else len(buckets)
    return [(row.low, row.high) for row in ranges if row.fineness == finest_level]


def overlaps(low_col: str, high_col: str, ranges: Sequence[Range]) -> Column:
    """Return whether a row's [`low_col`, `high_col`] interval overlaps any of `ranges`."""
    predicates = (
        (col(high_col) >= start) & (col(low_col) <= end) for start, end in ranges
    )
    return reduce(or_, predicates, lit(False))
