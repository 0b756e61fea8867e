"""ETL jobs that move data between lake zones. Each returns rows read back from its output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.functions.times import wait_for_next_timestamp
from skytally.plans import batch, cleaning, detail_types, ingest, monitoring, publishing
from skytally.plans.results import build_all_results
from skytally.schemas import DETAIL, ENHANCED, POSITION
from skytally.sources.lake import DETAILS, FLIGHTS, Lake
from skytally.sources.snapshots import SnapshotTable
from skytally.sources.tables import Tables


def full_batch_run(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch_time: datetime | None = None,
) -> DataFrame:
    """Run the pipeline from landed feeds to the seven published results.

    `batch_time` defaults to the current time.
    """
    lake = Lake.at(spark, lake_root)
    batch_time = batch_time or wait_for_next_timestamp()
    batch.run_batch(spark, data_dir, lake.root, batch_time)
    return publishing.read_report(lake, batch_time)


def extract_landed_feeds(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest all four landed feeds and reconcile record counts by dataset and run."""
    landing_tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    ingest.extract(landing_tables, lake)
    return ingest.reconcile(landing_tables, lake)


def rejected_record_reasons(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest all four landed feeds and count quarantined records by day and reason."""
    lake = Lake.at(spark, lake_root)
    ingest.extract(Tables(spark, data_dir), lake)
    return ingest.summarize_rejections(lake)


def ingest_flight_list(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the landed live flight list as typed position records."""
    lake = Lake.at(spark, lake_root)
    ingest.extract(Tables(spark, data_dir), lake, (ingest.FLIGHT_FEED,))
    return lake.ingest(FLIGHTS).read().select("line_id", "run_ts", *POSITION.names)


def ingest_flight_details(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the successful detail responses as typed, nested rows."""
    lake = Lake.at(spark, lake_root)
    ingest.extract(Tables(spark, data_dir), lake, (ingest.DETAIL_FEED,))
    return lake.ingest(DETAILS).read().select("response_id", "run_ts", *DETAIL.names)


def ingest_directories(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest every landed snapshot of the airport and airline directories as string columns."""
    lake = Lake.at(spark, lake_root)
    ingest.extract(Tables(spark, data_dir), lake, ingest.DIRECTORY_FEEDS)
    return ingest.read_directory_entries(lake)


def harmonize_detail_types(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the detail feed with an inferred schema and return the values coerced to strings."""
    responses = Tables(spark, data_dir)["landed_details"]
    return detail_types.write_harmonized(responses, Lake.at(spark, lake_root))


def split_flights_by_detail(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write listed flights that have details separately from those that need to be refetched."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    matched, unmatched = monitoring.split_by_detail(
        tables["flights"], tables["flights_detailed"], lake
    )
    return matched.unionByName(unmatched)


def clean_flight_details(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Clean and enrich the stored details into the 20-column schema of the enhanced zone."""
    return (
        _clean_details(Tables(spark, data_dir), Lake.at(spark, lake_root))
        .read()
        .select(*ENHANCED.names)
    )


def resume_cleaning(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Incrementally clean runs missing from the enhanced zone, then summarize every run in it."""
    enhanced_table = _clean_details(Tables(spark, data_dir), Lake.at(spark, lake_root))
    return cleaning.summarize_enrichment_by_run(enhanced_table.read())


def quarantine_rejected_details(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Quarantine detail rows rejected by cleaning, recording the missing columns for each."""
    details = Tables(spark, data_dir)["flights_detailed"]
    quarantine_table = cleaning.quarantine_incomplete_rows(
        details, Lake.at(spark, lake_root)
    )
    return quarantine_table.read().select("id", "run_ts", "missing_columns")


def publish_results(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    batch_time: datetime | None = None,
) -> DataFrame:
    """Compute the seven results over the entire enhanced zone and publish them as CSV.

    `batch_time` defaults to the current time.
    """
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    results = build_all_results(
        _clean_details(tables, lake).read(), tables["airlines"], tables["airports"]
    )
    return publishing.read_report(
        lake, publishing.publish(results, lake, batch_time).stamp
    )


def reprocess_stored_runs(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Backfill all stored runs: clean, audit and publish the seven results per run."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    details_table = ingest.store_typed(tables["flights_detailed"], DETAILS, lake)
    batch.backfill(details_table.read(), tables, lake)
    return publishing.read_report(lake)


def _clean_details(tables: Tables, lake: Lake) -> SnapshotTable:
    lookups = tables["countries"], tables["registration_prefixes"]
    return cleaning.clean_new_runs(tables["flights_detailed"], *lookups, lake)
