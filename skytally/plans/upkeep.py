"""Nightly lake maintenance: expire old daily partitions and compact completed ones.

Each step becomes visible to readers in a single commit per dataset. Neither deletes files:
unreferenced folders are logged, and must be removed by the lake's owner or a lifecycle rule.
"""

import logging
from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, to_date, when

from skytally.functions.times import today
from skytally.runtime import run_concurrently, empty_frame
from skytally.schemas import DATE, LONG, TEXT, record
from skytally.sources.lake import Lake
from skytally.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

RETENTION_DAYS = {"ingest": 3, "enhanced": 5, "quarantine": 5, "audit": 5, "result": 5}

_REPORT_SCHEMA = record(
    record(zone=TEXT, dataset=TEXT, snapshot_date=DATE, action=TEXT),
    record(rows_before=LONG, rows_after=LONG, runs_after=LONG, flights_after=LONG),
)


def maintain(
    lake: Lake,
    retention_days: Mapping[str, int] = RETENTION_DAYS,
    current_day: date | None = None,
) -> DataFrame:
    """Expire and compact the datasets in each zone of `retention_days`, and return a per-day report.

    `action` is 'open' on or after `current_day` (default: today) and 'expired' for days older than
    the zone's retention period. Days in between are 'compacted' without dropping rows, or 'kept' for
    CSV datasets, whose published layout is one folder per run. The operation is idempotent.
    """
    current_day = current_day or today()
    tasks = [
        partial(_maintain_dataset, table, current_day - timedelta(days), current_day)
        for zone, days in retention_days.items()
        for table in lake.datasets(zone)
    ]
    reports = run_concurrently(lake.spark, tasks)
    return reduce(
        DataFrame.unionByName, reports, empty_frame(lake.spark, _REPORT_SCHEMA)
    )


def _maintain_dataset(
    table: SnapshotTable, oldest_day: date, current_day: date
) -> DataFrame:
    snapshot_date = to_date("run_ts").alias("snapshot_date")
    stats_before = (
        table.catalogue()
        .groupBy(snapshot_date)
        .agg(F.sum("row_count").alias("rows_before"))
    )

    is_compactable = table.file_format == "parquet"
    table.expire(before=oldest_day)
    if is_compactable:
        table.compact(before=current_day)
    if log.isEnabledFor(logging.INFO):
        for folder in table.unused_folders():
            log.info("No longer in use: %s", folder)

    flight_id = col("id") if "id" in table.schema.names else lit(None).cast(TEXT)
    metrics = {
        "rows_after": count("*"),
        "runs_after": count_distinct("run_ts"),
        "flights_after": count_distinct(flight_id),
    }
    stats_after = (
        table.read()
        .groupBy(snapshot_date)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    action = (
        when(col("snapshot_date") >= current_day, "open")
        .when(col("snapshot_date") < oldest_day, "expired")
        .otherwise("compacted" if is_compactable else "kept")
    )
    metadata_cols = {
        "zone": lit(table.zone),
        "dataset": lit(table.dataset),
        "action": action,
    }
    return (
        stats_before.join(stats_after, "snapshot_date", "left")
        .fillna(0)
        .withColumns(metadata_cols)
    )
