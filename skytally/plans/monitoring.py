"""Feed quality metrics: run health, detail request outcomes, completeness and unknown codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    nvl2,
    struct,
    to_date,
    trim,
    when,
)

from skytally.functions.text import NOT_AVAILABLE, is_known
from skytally.functions.times import epoch_seconds
from skytally.operators.lookup import look_up
from skytally.operators.ranking import count_by
from skytally.plans.cleaning import COUNTRY_CODE_COLUMNS, COUNTRY_NAME_COLUMNS
from skytally.plans.entities import ROUTE, with_previous_run, with_previous_observation
from skytally.plans.ingest import is_successful
from skytally.runtime import cached
from skytally.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, record
from skytally.sources.lake import Lake

# The fetcher tries this many times, and waits BACKOFF_BASE ** attempt seconds after a failure.
MAX_ATTEMPTS = 5
BACKOFF_BASE = 2

# Runs are 15 minutes apart, so a gap above this threshold indicates a missed run.
OUTAGE_SECONDS = 1200
# A position older than this at the time of its run is stale.
STALE_SECONDS = 300

PROFILED_COLUMNS = (
    "airline_iata",
    "aircraft_model",
    "registration",
    *ROUTE,
    *COUNTRY_CODE_COLUMNS,
    *COUNTRY_NAME_COLUMNS,
)

_COVERAGE_SCHEMA = record(
    id=TEXT, has_details=BOOLEAN, listed_runs=LONG, last_run_ts=TIMESTAMP
)


def compute_detail_coverage(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Return each listed flight's run count, latest run and whether any run fetched its details."""
    listed = positions.groupBy("id").agg(
        count_distinct("run_ts").alias("listed_runs"),
        F.max("run_ts").alias("last_run_ts"),
    )
    fetched = details.select("id", lit(True).alias("has_details")).distinct()
    coverage = listed.join(fetched, "id", "left").fillna({"has_details": False})
    return coverage.select(*_COVERAGE_SCHEMA.names)


def split_by_detail(
    positions: DataFrame, details: DataFrame, lake: Lake
) -> tuple[DataFrame, DataFrame]:
    """Write flights with details and flights to refetch to separate tables, and return both."""
    matched_table = lake.current("Flights_with_details", _COVERAGE_SCHEMA, ["id"])
    unmatched_table = lake.current("Flights_without_details", _COVERAGE_SCHEMA, ["id"])
    with cached(compute_detail_coverage(positions, details)) as coverage:
        matched_table.replace(coverage.filter(col("has_details")))
        unmatched_table.replace(coverage.filter(~col("has_details")))
    return matched_table.read(), unmatched_table.read()


def summarize_fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Summarize detail request outcomes and total retry backoff seconds per run."""
    is_failed = ~is_successful()
    backoff = when(
        is_failed, F.pow(lit(BACKOFF_BASE), "attempt").cast("long")
    ).otherwise(0)
    requests = (
        responses.filter(col("attempt").between(1, MAX_ATTEMPTS))
        .drop("body")
        .distinct()
        .groupBy("run_ts", "flight_id")
        .agg(
            bool_or(is_successful()).alias("is_fetched"),
            count_if(is_failed).alias("failures"),
            F.sum(backoff).alias("waited"),
        )
    )
    return requests.groupBy("run_ts").agg(
        F.count("*").alias("requests"),
        count_if("is_fetched").alias("fetched"),
        count_if(~col("is_fetched")).alias("missing"),
        F.sum("failures").alias("failures"),
        F.sum("waited").alias("backoff_seconds"),
    )


def compute_run_health(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Compute time since the previous run, duplicates, staleness and detail coverage per run."""
    is_fresh = col("position_time") >= epoch_seconds("run_ts") - STALE_SECONDS
    listed = positions.withColumns({"listings": lit(1), "is_fresh": is_fresh})
    fetched = details.select("id", "run_ts", lit(True).alias("is_detailed"))
    flights = (
        listed.unionByName(fetched, allowMissingColumns=True)
        .groupBy("id", "run_ts")
        .agg(
            F.count("listings").alias("listings"),
            (count_if("is_fresh") == 0).alias("is_stale"),
            bool_or("is_detailed").alias("is_detailed"),
        )
        .filter(col("listings") > 0)
    )
    counts = {
        "flights": F.count("*"),
        "repeated_rows": F.sum(col("listings") - 1),
        "stale_flights": count_if("is_stale"),
        "detailed_flights": count_if("is_detailed"),
    }
    runs = flights.groupBy("run_ts").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    gap = (col("run_ts") - col("previous.run_ts")).cast("long")
    return with_previous_run(runs, ["run_ts"]).select(
        "run_ts",
        gap.alias("gap_seconds"),
        coalesce(gap > OUTAGE_SECONDS, lit(False)).alias("after_outage"),
        *counts,
    )


def count_run_changes(positions: DataFrame) -> DataFrame:
    """Count flights that stayed, appeared, returned or vanished between consecutive runs."""
    observations = with_previous_observation(positions, ["run_ts"])
    cohorts = count_by(
        observations, ["run_ts", col("previous.run_ts").alias("last_seen")], "size"
    )
    runs = cohorts.groupBy("run_ts").agg(
        F.sum("size").alias("listed"),
        F.sum(nvl2("last_seen", "size", lit(0))).alias("seen_before"),
        F.max(struct("last_seen", "size")).alias("latest_cohort"),
    )
    # Only the most recently seen cohort can have been in the previous run.
    is_consecutive = col("latest_cohort.last_seen") == col("previous.run_ts")
    retained_count = when(is_consecutive, col("latest_cohort.size")).otherwise(0)
    return with_previous_run(runs, ["run_ts", "listed"]).select(
        "run_ts",
        "listed",
        retained_count.alias("stayed"),
        (col("listed") - retained_count).alias("appeared"),
        (col("seen_before") - retained_count).alias("returned"),
        (coalesce("previous.listed", lit(0)) - retained_count).alias("vanished"),
    )


def profile_completeness(details: DataFrame) -> DataFrame:
    """Count null, 'N/A', blank and other distinct values per day and profiled column."""
    dated = details.withColumn("snapshot_date", to_date("run_ts"))
    unpivoted = dated.unpivot("snapshot_date", PROFILED_COLUMNS, "column_name", "value")
    value = col("value")
    missing_checks = {
        "null_values": value.isNull(),
        "sentinel_values": value == NOT_AVAILABLE,
        "blank_values": trim(value) == "",
    }
    return (
        count_by(unpivoted, unpivoted.columns, "rows")
        .groupBy("snapshot_date", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            *(
                F.sum(when(check, col("rows")).otherwise(0)).alias(name)
                for name, check in missing_checks.items()
            ),
            count_if(
                ~missing_checks["sentinel_values"] & ~missing_checks["blank_values"]
            ).alias("distinct_values"),
        )
    )


def find_directory_mismatches(
    positions: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count `flights` for each code that is missing from or duplicated in its directory.

    The rankings drop codes with no `listings` and double-count those with several.
    """
    kind_by_column = {
        "airline_iata": "airline",
        "origin_airport_iata": "airport",
        "destination_airport_iata": "airport",
    }
    codes = [
        struct(lit(k).alias("kind"), col(c).alias("code"))
        for c, k in kind_by_column.items()
    ]
    used_codes = positions.select("id", inline(array(*codes))).filter(is_known("code"))
    directory = airlines.select(lit("airline").alias("kind"), "code").union(
        airports.select(lit("airport"), "iata")
    )
    # Nearly all codes are listed once, so they are dropped before the shuffle that counts flights.
    return (
        look_up(
            used_codes,
            count_by(directory, ["kind", "code"], "listings"),
            ["kind", "code"],
        )
        .fillna({"listings": 0})
        .filter(col("listings") != 1)
        .groupBy("kind", "code", "listings")
        .agg(count_distinct("id").alias("flights"))
    )
