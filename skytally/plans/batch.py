"""End-to-end jobs: batch processing of landed feeds, backfills and incremental lake updates."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from skytally.functions.times import wait_for_next_timestamp
from skytally.operators.lookup import look_up, semi_join
from skytally.operators.ranking import count_by
from skytally.plans import cleaning, country_audits, ingest, publishing
from skytally.plans.results import build_all_results
from skytally.runtime import run_concurrently, materialize
from skytally.schemas import INT, LONG, RUN, record
from skytally.sources.keyed import KeyedTable
from skytally.sources.lake import AIRLINES, AIRPORTS, DETAILS, Lake
from skytally.sources.snapshots import get_distinct_runs
from skytally.sources.tables import Tables

log = logging.getLogger(__name__)

_RUN_SIZES_SCHEMA = record(RUN, details=LONG, row_count=LONG)


def run_batch(
    spark: SparkSession,
    input_folder: str,
    lake_root: str,
    batch_time: datetime | None = None,
    input_format: str = "parquet",
) -> dict[str, str]:
    """Extract, clean, analyse and publish the landed data. Return the path of each result.

    Results cover the runs that have details in this batch, use the latest airline and airport
    snapshots, and are stamped with `batch_time` (default: now). Each stage reads the previous
    stage's stored output and skips completed work, so a batch is safe to retry after any failure.
    """
    batch_time = batch_time or wait_for_next_timestamp()
    log.info("Batch %s starts: %s -> %s", batch_time, input_folder, lake_root)
    inputs = Tables(spark, input_folder, input_format)
    lake = Lake(spark, lake_root, label=f"{batch_time:%Y%m%d%H%M%S}")
    runs = materialize(
        get_distinct_runs(inputs["landed_details"].filter(ingest.is_successful()))
    )

    ingest.extract(inputs, lake)

    details = lake.ingest(DETAILS).read_runs(runs)
    cleaning.clean_new_runs(
        details, inputs["countries"], inputs["registration_prefixes"], lake
    )

    results = build_all_results(
        flights=lake.enhanced().read_runs(runs),
        airlines=lake.ingest(AIRLINES).read_latest_run(),
        airports=lake.ingest(AIRPORTS).read_latest_run(),
    )
    paths = publishing.publish(results, lake, batch_time).paths
    log.info("Batch %s ends with %d results published", batch_time, len(paths))
    return paths


def backfill(details: DataFrame, lookups: Tables, lake: Lake) -> None:
    """Clean and audit stored `details`, and publish the seven results for each of their runs.

    All runs are computed together, using the reference tables in `lookups`. Runs with no new rows
    since they were published are skipped, so use a new lake to recompute history with updated
    lookups.
    """
    countries = lookups["countries"]
    enhanced = cleaning.clean_new_runs(
        details, countries, lookups["registration_prefixes"], lake
    )

    published = lake.current("Published_runs", _RUN_SIZES_SCHEMA, ["run_ts"])
    run_sizes = count_by(details, ["run_ts"], "details").join(
        enhanced.catalogue(), "run_ts", "left"
    )
    stale_runs = materialize(_find_stale_runs(run_sizes, published.read(), lake))
    if published.exists() and stale_runs.isEmpty():
        return
    runs = stale_runs.select("run_ts")
    flights = enhanced.read_runs(runs)
    results = build_all_results(
        flights, lookups["airlines"], lookups["airports"], per=["run_ts"]
    )
    details_to_audit = semi_join(details, runs)
    run_concurrently(
        lake.spark,
        [
            partial(
                country_audits.report_country_problems,
                details_to_audit,
                countries,
                lake,
            ),
            partial(publishing.publish_runs, results, runs, lake),
        ],
    )
    published.upsert(stale_runs)


def last_deliveries_table(lake: Lake) -> KeyedTable:
    """Return the table where `apply_delivery` records the `last_delivery` to add rows to a run."""
    return lake.current("Last_deliveries", record(RUN, last_delivery=INT), ["run_ts"])


def apply_delivery(
    responses: DataFrame, delivery_number: int, lookups: Tables, lake: Lake
) -> None:
    """Incrementally load detail `responses` for new, late, split or redelivered runs into `lake`.

    A response is skipped if it is already stored or its flight and run were in the initial load.
    Only runs with new rows are recomputed, so reapplying a delivery, after a failure or by
    mistake, is idempotent.
    """
    feed = ingest.DETAIL_FEED
    table = lake.ingest(DETAILS)
    runs = materialize(get_distinct_runs(responses))
    new_responses = table.unseen(
        ingest.get_successful_responses(responses), [feed.record_id]
    )
    parsed = materialize(ingest.parse(new_responses, feed))
    ingest.quarantine_records(parsed.filter(col("reason").isNotNull()), feed, lake)

    initial_load = table.read_runs(runs).filter(col(feed.record_id).isNull())
    new_rows = parsed.filter(col("reason").isNull()).join(
        initial_load, ["id", "run_ts"], "left_anti"
    )
    updated_runs = materialize(get_distinct_runs(new_rows))
    if not updated_runs.isEmpty():
        last_deliveries_table(lake).upsert(
            updated_runs.withColumn("last_delivery", lit(delivery_number))
        )
        table.append(new_rows)
    backfill(table.read_runs(runs), lookups, lake)


def read_current_report(lake: Lake) -> DataFrame:
    """Read each run's current results with the `last_delivery` that added rows, or 0 if none."""
    report = publishing.read_report(lake)
    return look_up(report, last_deliveries_table(lake).read(), "run_ts").fillna(
        0, ["last_delivery"]
    )


def _find_stale_runs(
    run_sizes: DataFrame, published: DataFrame, lake: Lake
) -> DataFrame:
    """Return runs that have new rows since they were `published`, or whose results have expired."""
    # Every run with cleaned rows has a longest flight.
    available_runs = (
        publishing.result_table(lake, "longest_ongoing_flight")
        .catalogue()
        .drop("row_count")
    )
    is_current = col("row_count").isNull() | col("snapshot_name").isNotNull()
    current = published.join(available_runs, "run_ts", "left").filter(is_current)
    return run_sizes.select(*_RUN_SIZES_SCHEMA.names).subtract(
        current.select(*_RUN_SIZES_SCHEMA.names)
    )
