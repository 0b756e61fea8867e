"""Join helpers for enriching a large table from a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    struct,
    substring,
)

from skytally.runtime import estimate_size_bytes

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024


def broadcast_if_small(
    table: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to `table` only if Spark's size estimate is within `limit_bytes`.

    Larger tables and tables of unknown size use a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    return broadcast(table) if estimate_size_bytes(table) <= limit_bytes else table


def look_up(rows: DataFrame, lookup: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left join `lookup`, which must be unique on the join key `on`. Unmatched rows get nulls."""
    return rows.join(broadcast_if_small(lookup), on, "left")


def semi_join(
    rows: DataFrame, lookup: DataFrame, on: Column | None = None
) -> DataFrame:
    """Return the rows with a match in `lookup`, joining on all its columns unless `on` is given."""
    condition = lookup.columns if on is None else on
    return rows.join(broadcast_if_small(lookup), condition, "left_semi").select(
        rows.columns
    )


def look_up_longest_prefix(
    rows: DataFrame, text: Column, prefixes: DataFrame
) -> DataFrame:
    """Add the columns of `prefixes` to `rows` using a longest `prefix` match on `text`.

    Uses one hash lookup per distinct prefix length, which avoids row fan-out and reaggregation.
    Prefixes must be unique.
    """
    lengths = prefixes.agg(collect_set(F.length("prefix"))).first()[0] or [0]
    match_columns = []
    for length in sorted(lengths, reverse=True):
        match_column = f"_match_{length}"
        lookup = prefixes.select(struct(*prefixes.columns).alias(match_column))
        matches_prefix = substring(text, 1, length) == col(f"{match_column}.prefix")
        rows = rows.join(broadcast_if_small(lookup), matches_prefix, "left")
        match_columns.append(match_column)
    longest_match = coalesce(*match_columns)
    return rows.withColumns(
        {name: longest_match[name] for name in prefixes.columns}
    ).drop(*match_columns)
