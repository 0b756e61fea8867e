"""Write the seven results to the result zone as CSV, and read them back as one report."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, lit
from pyspark.sql.types import StructType

from skytally.functions.times import wait_for_next_timestamp
from skytally.runtime import run_concurrently
from skytally.schemas import DOUBLE, INT, LONG, TEXT, record
from skytally.sources.lake import Lake
from skytally.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class ResultLayout:
    """The schema, sort order and report column mapping for a result's headerless CSV files.

    Rankings sort by `value` descending, then by `label`. Other results sort by `label` first.
    """

    schema: StructType
    label: str
    value: str
    item: str | None = None
    is_ranking: bool = False

    def order(self) -> list[Column]:
        label = asc(self.label)
        value = desc(self.value)
        return (
            [value, label]
            if self.is_ranking
            else [label, value, asc(self.item or self.label)]
        )


RESULT_LAYOUTS = {
    "most_active_airline": ResultLayout(
        record(name=TEXT, number_of_flights=LONG),
        label="name",
        value="number_of_flights",
        is_ranking=True,
    ),
    "top_regional_airline_per_continent": ResultLayout(
        record(origin_continent=TEXT, airline_iata=TEXT, number_of_flights=LONG),
        label="origin_continent",
        item="airline_iata",
        value="number_of_flights",
    ),
    "longest_ongoing_flight": ResultLayout(
        record(
            id=TEXT,
            estimated_flight_duration=LONG,
            name=TEXT,
            origin_airport_country_name=TEXT,
            destination_airport_country_name=TEXT,
        ),
        label="id",
        item="name",
        value="estimated_flight_duration",
    ),
    "average_flight_duration_per_continent": ResultLayout(
        record(origin_continent=TEXT, average_flight_duration=DOUBLE),
        label="origin_continent",
        value="average_flight_duration",
    ),
    "most_active_aircraft_manufacturer": ResultLayout(
        record(aircraft_manufacturer=TEXT, number_of_flights=LONG),
        label="aircraft_manufacturer",
        value="number_of_flights",
        is_ranking=True,
    ),
    "top_3_aircrafts_per_country": ResultLayout(
        record(aircraft_country=TEXT, aircraft_model=TEXT, count=LONG, rank=INT),
        label="aircraft_country",
        item="aircraft_model",
        value="count",
    ),
    "airport_with_max_diff_departure_arrival": ResultLayout(
        record(name=TEXT, departures=LONG, arrivals=LONG, diff=LONG),
        label="name",
        value="diff",
        is_ranking=True,
    ),
}


@dataclass(frozen=True)
class Publication:
    """A published batch's timestamp, output paths and the names of its newly written results."""

    stamp: datetime
    paths: dict[str, str]
    written: list[str]


def result_table(lake: Lake, name: str) -> SnapshotTable:
    """Return the CSV snapshot table for a result."""
    return lake.snapshots("result", name, RESULT_LAYOUTS[name].schema, "csv")


def publish(
    results: Mapping[str, DataFrame], lake: Lake, batch_time: datetime | None = None
) -> Publication:
    """Write each result as a snapshot at `batch_time`, preserving its row order.

    `batch_time` defaults to a new, current timestamp. Results already published for that
    timestamp are left unchanged and logged as skipped.
    """
    batch_ts = batch_time or wait_for_next_timestamp()

    def publish_result(name: str) -> tuple[str, bool]:
        table = result_table(lake, name)
        if path := table.find_run(batch_ts):
            log.warning(
                "Skipped %s: it is already published for %s at %s", name, batch_ts, path
            )
            return path, False
        path = table.write_snapshot(results[name], batch_ts)
        if log.isEnabledFor(logging.INFO):
            preview = table.read_run(batch_ts).drop("run_ts").take(PREVIEW_ROWS)
            lines = "".join(f"\n  {row}" for row in preview)
            log.info("Published %s for %s to %s%s", name, batch_ts, path, lines)
        return path, True

    paths, is_new = zip(
        *run_concurrently(
            lake.spark, [partial(publish_result, name) for name in results]
        )
    )
    return Publication(
        batch_ts, dict(zip(results, paths)), list(compress(results, is_new))
    )


def publish_runs(results: Mapping[str, DataFrame], runs: DataFrame, lake: Lake) -> None:
    """Write results computed per `run_ts`, overwriting any existing output for `runs`.

    Each run gets its own folder, with the same schema and sort order as batch output.
    """

    def publish_result(name: str) -> None:
        table = result_table(lake, name)
        order = RESULT_LAYOUTS[name].order()
        table.replace_runs(
            runs, table.stage(results[name], folder_per_run=True, order=order)
        )

    run_concurrently(lake.spark, [partial(publish_result, name) for name in results])


def read_report(lake: Lake, batch_time: datetime | None = None) -> DataFrame:
    """Read published results as one report for `batch_time`, or for every `run_ts` if omitted."""

    def read_result(name: str) -> DataFrame:
        table = result_table(lake, name)
        if batch_time is None:
            return to_report_rows(name, table.read(), ["run_ts"])
        return to_report_rows(name, table.read_run(batch_time), [])

    report_dfs = run_concurrently(
        lake.spark, [partial(read_result, name) for name in RESULT_LAYOUTS]
    )
    return reduce(DataFrame.unionByName, report_dfs)


def to_report_rows(name: str, result: DataFrame, per: Sequence[str]) -> DataFrame:
    """Project a result to the `per` columns plus `result_name`, `label`, `item` and `value`."""
    layout = RESULT_LAYOUTS[name]
    return result.select(
        *per,
        lit(name).alias("result_name"),
        col(layout.label).alias("label"),
        (col(layout.item) if layout.item else lit(None)).cast(TEXT).alias("item"),
        col(layout.value).cast(DOUBLE).alias("value"),
    )
