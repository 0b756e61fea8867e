"""Streaming jobs that load the ingest and enhanced zones using the same logic as the batch jobs.

These jobs are stateless. Each micro-batch is deduplicated against the lake's existing rows for
its runs, so a row is stored once no matter how late, or through which job, it is redelivered.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from skytally.operators.ranking import deduplicate_by_key
from skytally.plans.cleaning import clean
from skytally.plans.ingest import (
    DETAIL_FEED,
    ingest,
    quarantine_table,
    is_successful,
    get_successful_responses,
)
from skytally.runtime import run_concurrently
from skytally.schemas import DETAIL, INT, LONG, TEXT, record
from skytally.sources.lake import DETAILS, Lake
from skytally.sources.snapshots import SnapshotTable
from skytally.streaming.runner import start

CLEANING_INPUT_COLUMNS = ("run_ts", *(name for name in DETAIL.names if name != "trail"))


def failed_requests_table(lake: Lake) -> SnapshotTable:
    """Return the audit table of failed flight detail requests."""
    schema = record(response_id=LONG, flight_id=TEXT, attempt=INT, outcome=TEXT)
    return lake.snapshots("audit", "Failed_requests", schema)


def ingest_details(
    responses: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write each detail response once, as a parsed row, a quarantined record or a failed request."""
    key_columns = ["response_id"]

    def write_batch(batch_df: DataFrame) -> None:
        failed_df = deduplicate_by_key(batch_df.filter(~is_successful()), key_columns)
        run_concurrently(
            batch_df.sparkSession,
            [
                partial(ingest, get_successful_responses(batch_df), DETAIL_FEED, lake),
                partial(
                    failed_requests_table(lake).append_rows, failed_df, key_columns
                ),
            ],
        )

    return start(responses, write_batch, lake, "ingest_details", interval)


def read_response_statuses(lake: Lake) -> DataFrame:
    """Return every response in the lake with its `status`, plus the parsed details if 'stored'."""
    responses_df = lake.ingest(DETAILS).read().withColumn("status", lit("stored"))
    error_tables = {
        "quarantined": quarantine_table(lake, DETAIL_FEED),
        "failed": failed_requests_table(lake),
    }
    for status, table in error_tables.items():
        status_df = table.read().select(
            "response_id", "run_ts", lit(status).alias("status")
        )
        responses_df = responses_df.unionByName(status_df, allowMissingColumns=True)
    return responses_df


def clean_details(
    details: DataFrame,
    countries: DataFrame,
    prefixes: DataFrame,
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Clean incoming details and append one row per flight and run to the enhanced zone."""

    def write_batch(cleaned_df: DataFrame) -> None:
        lake.enhanced().append_rows(
            deduplicate_by_key(cleaned_df, ["id", "run_ts"]), key=["id"]
        )

    return start(
        clean(details, countries, prefixes),
        write_batch,
        lake,
        "clean_details",
        interval,
    )
