"""Join live flight listings to the details fetched within the following 30 minutes.

Spark's stream-stream outer join requires a watermark, so it drops late rows and delays unmatched
ones. Here the stored result is the complete outer join after every micro-batch, and a late row on
either side causes the affected windows to be recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    inline_outer,
    lit,
    make_dt_interval,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from skytally.schemas import TEXT, TIMESTAMP, record
from skytally.sources.keyed import KeyedTable
from skytally.sources.lake import Lake
from skytally.streaming.runner import Windows, start_windowed_query

MATCH_WINDOW_SECONDS = 1800

POSITIONS_INPUT_COLUMNS = ("id", "run_ts")
DETAILS_INPUT_COLUMNS = ("id", "run_ts", "aircraft_model")


def read_listing_matches(lake: Lake) -> DataFrame:
    """Return one row per listing and matching detail fetch, with nulls for unmatched listings."""
    return (
        _listing_details_table(lake)
        .read()
        .select("id", "run_ts", inline_outer("matches"))
    )


def match_details(
    positions: DataFrame, details: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains the table read by `read_listing_matches`."""

    def upsert_matches(df: DataFrame) -> None:
        _listing_details_table(lake).upsert(_match_listings_to_details(df))

    windows = Windows(MATCH_WINDOW_SECONDS, steps=2)
    listings = positions.select(*POSITIONS_INPUT_COLUMNS, lit(False).alias("is_fetch"))
    fetches = details.select(*DETAILS_INPUT_COLUMNS, lit(True).alias("is_fetch"))
    facts = listings.unionByName(fetches, allowMissingColumns=True).select(
        windows.step_of_run(), "*"
    )
    return start_windowed_query(
        facts, windows, ["id"], upsert_matches, lake, "match_details", interval
    )


def _match_listings_to_details(df: DataFrame) -> DataFrame:
    """Join the listings in each window's first half to the detail fetches in the whole window.

    A flight is fetched at most once per run, so the number of matches per listing is bounded by
    the number of runs in half an hour.
    """
    match_interval = make_dt_interval(secs=lit(MATCH_WINDOW_SECONDS))
    run_ts = col("run_ts")
    is_fetch = col("is_fetch")
    listings = df.filter(~is_fetch & (run_ts < col("window_start") + match_interval))
    fetch_struct = struct(run_ts.alias("detail_run_ts"), "aircraft_model")
    fetches = df.filter(is_fetch).select(
        "id", "window_start", fetch_struct.alias("fetch")
    )
    matched_fetch = when(
        col("fetch.detail_run_ts").between(run_ts, run_ts + match_interval),
        col("fetch"),
    )
    return (
        listings.join(fetches, ["id", "window_start"], "left")
        .groupBy("id", "window_start", "run_ts")
        .agg(collect_list(matched_fetch).alias("matches"))
    )


def _listing_details_table(lake: Lake) -> KeyedTable:
    matches_type = ArrayType(record(detail_run_ts=TIMESTAMP, aircraft_model=TEXT))
    schema = record(id=TEXT, run_ts=TIMESTAMP, matches=matches_type)
    return lake.current("Listing_details", schema, ["run_ts", "id"])
