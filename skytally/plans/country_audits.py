"""Data quality audits of the airport and aircraft countries that several results depend on.

Names are counted first, so corrections and lookups run once per spelling rather than once per row.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    nvl2,
    struct,
    substring,
    substring_index,
    when,
)

from skytally.functions.text import is_known
from skytally.operators.fuzzy import find_closest_matches
from skytally.operators.lookup import broadcast_if_small, look_up
from skytally.operators.ranking import count_by
from skytally.plans.cleaning import (
    COUNTRY_NAME_COLUMNS,
    SIDES,
    filter_complete_rows,
    correct_country_name,
    with_aircraft_country,
)
from skytally.plans.entities import ROUTE
from skytally.runtime import materialize
from skytally.schemas import LONG, TEXT, record
from skytally.sources.lake import Lake
from skytally.sources.snapshots import SnapshotTable, get_distinct_runs

log = logging.getLogger(__name__)


def count_country_spellings(
    details: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count `uses` per `raw_name` and add its `corrected_name`. `group_cols` may include `side`."""
    by_side = details.withColumnsRenamed(dict(zip(COUNTRY_NAME_COLUMNS, SIDES)))
    unpivoted = by_side.unpivot(
        [name for name in group_cols if name != "side"], SIDES, "side", "raw_name"
    )
    counts = count_by(
        unpivoted.filter(col("raw_name").isNotNull()), [*group_cols, "raw_name"], "uses"
    )
    corrected = correct_country_name("raw_name").alias("corrected_name")
    return counts.select(*group_cols, "raw_name", corrected, "uses")


def find_names_without_continent(details: DataFrame, countries: DataFrame) -> DataFrame:
    """Return corrected country names, by side, that get no continent in the enhanced table."""
    with_continent = countries.filter(col("continent").isNotNull())
    unmatched = _filter_unlisted_countries(
        _count_corrected_names(filter_complete_rows(details), ["side"]), with_continent
    )
    return unmatched.select("side", "country_name", col("uses").alias("row_count"))


def find_unresolved_names(details: DataFrame, countries: DataFrame) -> DataFrame:
    """Return corrected names missing from `countries`, with their `uses` across all rows."""
    return _filter_unlisted_countries(_count_corrected_names(details), countries)


def suggest_corrections(
    details: DataFrame, countries: DataFrame, max_edits: int = 3
) -> DataFrame:
    """Fuzzy match each unresolved name to the closest standard name within `max_edits`, or null."""
    unresolved = materialize(
        find_unresolved_names(details, countries).filter(is_known("country_name"))
    )
    matches = find_closest_matches(
        unresolved.select(col("country_name").alias("text")),
        countries.select(col("country").alias("word")),
        max_edits,
    )
    suggestions = matches.toDF("country_name", "suggestion", "edit_distance")
    return unresolved.join(suggestions, "country_name", "left")


def find_airport_country_mismatches(
    details: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return (`airport`, `feed_country`) pairs that match no airport directory entry, with `uses`.

    Both spellings are corrected first. `directory_country` is the alphabetically first country
    listed for the airport; airports with no country in the directory are excluded.
    """
    endpoints = [
        struct(col(airport_col).alias("airport"), col(country_col).alias("country"))
        for airport_col, country_col in zip(ROUTE, COUNTRY_NAME_COLUMNS)
    ]
    feed_pairs = details.select(inline(array(*endpoints))).filter(is_known("country"))
    country = correct_country_name("country")
    directory = airports.filter(is_known("iata") & is_known("country")).select(
        "iata", country
    )
    directory = directory.toDF("airport", "feed_country")
    country_lookup = directory.groupBy("airport").agg(
        F.min("feed_country").alias("directory_country")
    )
    return (
        count_by(feed_pairs, ["airport", "country"], "uses")
        .groupBy("airport", country.alias("feed_country"))
        .agg(F.sum("uses").alias("uses"))
        .join(broadcast_if_small(directory), directory.columns, "left_anti")
        .join(broadcast_if_small(country_lookup), "airport")
        .select("airport", "feed_country", "directory_country", "uses")
    )


def find_unmatched_registration_marks(
    positions: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Count `aircraft` and `positions` with no matching country, grouped by registration `mark`.

    The mark is the text before the first hyphen, or the first two characters if there is no hyphen.
    """
    registration = col("registration")
    aircraft = count_by(
        positions.filter(is_known(registration)), [registration], "positions"
    )
    mark = when(registration.contains("-"), substring_index(registration, "-", 1))
    return (
        with_aircraft_country(aircraft, prefixes)
        .filter(col("aircraft_country").isNull())
        .groupBy(mark.otherwise(substring(registration, 1, 2)).alias("mark"))
        .agg(
            count("*").alias("aircraft"),
            F.sum("positions").alias("positions"),
            F.min(registration).alias("example"),
        )
    )


def report_country_problems(
    details: DataFrame, countries: DataFrame, lake: Lake
) -> SnapshotTable:
    """Write a per-run audit of country names flagged as 'unresolved' or 'no continent'."""
    lookup = countries.select(
        col("country").alias("country_name"), "alpha2", "continent"
    )
    problems = (
        look_up(_count_corrected_names(details, ["run_ts"]), lookup, "country_name")
        .filter(col("continent").isNull())
        .withColumn("problem", nvl2("alpha2", lit("no continent"), lit("unresolved")))
    )
    schema = record(country_name=TEXT, problem=TEXT, uses=LONG)
    report = lake.snapshots("audit", "Country_names", schema)
    report.replace_runs(
        get_distinct_runs(details), report.stage(problems.hint("rebalance", "run_ts"))
    )
    log.info(
        "Country names that are unresolved or lack a continent are listed in %s",
        report.path,
    )
    return report


def _count_corrected_names(
    details: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    by_name = count_country_spellings(details, group_cols).groupBy(
        *group_cols, col("corrected_name").alias("country_name")
    )
    return by_name.agg(F.sum("uses").alias("uses"))


def _filter_unlisted_countries(names: DataFrame, countries: DataFrame) -> DataFrame:
    known_names = countries.select(col("country").alias("country_name"))
    return names.join(broadcast_if_small(known_names), "country_name", "left_anti")
