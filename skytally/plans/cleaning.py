"""Clean and enrich flight details for the enhanced zone.

Every step works row by row or against a small lookup, so the details are never shuffled. The
steps are separate functions because most reports need only some of them.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    try_subtract,
    when,
)

from skytally.functions.columns import ColumnOrName
from skytally.functions.text import NOT_AVAILABLE, first_word, replace_values
from skytally.operators.lookup import look_up, look_up_longest_prefix
from skytally.schemas import DETAIL, ENHANCED, TEXT, record
from skytally.sources.lake import Lake
from skytally.sources.snapshots import SnapshotTable

SIDES = ("origin", "destination")
COUNTRY_CODE_COLUMNS = tuple(f"{side}_airport_country_code" for side in SIDES)
COUNTRY_NAME_COLUMNS = tuple(f"{side}_airport_country_name" for side in SIDES)

# Maps the feed's country names to their standard spellings.
COUNTRY_CORRECTIONS = {
    "Antigua And Barbuda": "Antigua and Barbuda",
    "Curacao": "Curaçao",
    "Democratic Republic Of The Congo": "Congo, The Democratic Republic of the",
    "Reunion": "Réunion",
    "Saint Vincent And The Grenadines": "Saint Vincent and the Grenadines",
}

# Rows with a null in any of these columns are excluded from the enhanced zone.
REQUIRED_COLUMNS = ("airline_iata", *COUNTRY_CODE_COLUMNS, "aircraft_model")


def correct_country_name(name: ColumnOrName) -> Column:
    """Replace the feed's known country name misspellings with the standard spelling."""
    return replace_values(name, COUNTRY_CORRECTIONS)


def filter_complete_rows(details: DataFrame) -> DataFrame:
    """Return rows with no nulls in required columns. 'N/A', '' and duplicates are kept."""
    return details.filter(_is_complete())


def filter_incomplete_rows(details: DataFrame) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in `missing_columns`."""
    missing = [when(col(name).isNull(), name) for name in REQUIRED_COLUMNS]
    return details.filter(~_is_complete()).withColumn(
        "missing_columns", concat_ws(",", *missing)
    )


def with_manufacturer(details: DataFrame) -> DataFrame:
    """Add `aircraft_manufacturer`, the first word of the model."""
    return details.withColumn("aircraft_manufacturer", first_word("aircraft_model"))


def with_estimated_duration(details: DataFrame) -> DataFrame:
    """Add `estimated_flight_duration` in seconds, from the schedule. It may be zero or negative."""
    scheduled = col("time_details.scheduled")
    duration = try_subtract(scheduled.arrival, scheduled.departure)
    return details.withColumn("estimated_flight_duration", duration)


def with_corrected_countries(details: DataFrame) -> DataFrame:
    """Replace the origin and destination country names with their corrected spellings."""
    return details.withColumns(
        {name: correct_country_name(name) for name in COUNTRY_NAME_COLUMNS}
    )


def with_continents(details: DataFrame, countries: DataFrame) -> DataFrame:
    """Correct both country names and add their continents, or null if missing from `countries`."""
    details = with_corrected_countries(details)
    for side, country_col in zip(SIDES, COUNTRY_NAME_COLUMNS):
        lookup = countries.select("country", "continent").toDF(
            country_col, f"{side}_continent"
        )
        details = look_up(details, lookup, country_col)
    return details


def with_aircraft_country(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add `prefix` and `aircraft_country` by longest prefix match on `registration`."""
    # 'N/A' would otherwise match the prefix 'N'.
    registration = nullif(col("registration"), lit(NOT_AVAILABLE))
    lookup = prefixes.select("prefix", col("nation").alias("aircraft_country"))
    return look_up_longest_prefix(rows, registration, lookup)


def clean(details: DataFrame, countries: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Enrich the complete rows of `details` and select the 20 enhanced columns, then `run_ts`."""
    return (
        filter_complete_rows(details)
        .transform(with_manufacturer)
        .transform(with_estimated_duration)
        .transform(with_continents, countries)
        .transform(with_aircraft_country, prefixes)
        .select(*ENHANCED.names, "run_ts")
    )


def clean_new_runs(
    details: DataFrame, countries: DataFrame, prefixes: DataFrame, lake: Lake
) -> SnapshotTable:
    """Clean and append the full or partial runs of `details` missing from the enhanced zone.

    Safe to retry after any failure: finished runs are skipped and unfinished ones are completed.
    Rows are matched on source columns only, so changes to the lookups do not create duplicates.
    """
    enhanced = lake.enhanced()
    source_cols = [name for name in ENHANCED.names if name in DETAIL.names]
    complete_rows = with_corrected_countries(filter_complete_rows(details)).select(
        *source_cols, "run_ts"
    )
    if (missing_rows := enhanced.lacking(complete_rows, ["id"])) is not None:
        enhanced.append(clean(missing_rows, countries, prefixes))
    return enhanced


def summarize_enrichment_by_run(enhanced: DataFrame) -> DataFrame:
    """Return the row count, distinct flight count and lookup coverage of each enhanced run."""
    has_continents = reduce(
        and_, (col(f"{side}_continent").isNotNull() for side in SIDES)
    )
    return enhanced.groupBy("run_ts").agg(
        count("*").alias("row_count"),
        count_distinct("id").alias("flights"),
        count_if(has_continents).alias("with_continents"),
        count("aircraft_country").alias("with_aircraft_country"),
    )


def quarantine_incomplete_rows(
    details: DataFrame, lake: Lake, dataset: str = "Incomplete_details"
) -> SnapshotTable:
    """Write incomplete rows to the quarantine zone with all columns and the rejection reason."""
    schema = record(DETAIL, missing_columns=TEXT)
    quarantine = lake.snapshots("quarantine", dataset, schema)
    incomplete_rows = filter_incomplete_rows(details).select(*schema.names, "run_ts")
    quarantine.complete_runs(incomplete_rows.hint("rebalance", "run_ts"), ["id"])
    return quarantine


def _is_complete() -> Column:
    # Unlike `dropna`, separate null checks are pushed down to the Parquet reader.
    return reduce(and_, (col(name).isNotNull() for name in REQUIRED_COLUMNS))
