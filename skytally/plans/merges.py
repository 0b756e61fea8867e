"""Merge incoming data into the current-state flight and directory tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lag,
    max_by,
    struct,
    to_date,
    when,
)

from skytally.functions import raw_json
from skytally.functions.text import is_known
from skytally.operators.lookup import look_up
from skytally.operators.ordered import Ordering, with_previous
from skytally.operators.ranking import first_per_group, latest_per_key
from skytally.plans.ingest import AIRLINE_FEED
from skytally.runtime import cached
from skytally.schemas import DETAIL, RUN, TEXT, TIMESTAMP, record
from skytally.sources.keyed import KeyedTable
from skytally.sources.lake import Lake

# Airport attributes, in tie-breaking order for deduplicating entries with the same code.
AIRPORT_VALUE_COLUMNS = ("name", "icao", "country", "latitude", "longitude", "altitude")


def current_flights_table(lake: Lake) -> KeyedTable:
    """Return the table of each flight's latest details."""
    return lake.current("Flights", record(DETAIL, RUN), ["id"])


def airport_directory_table(lake: Lake) -> KeyedTable:
    """Return the airport table, keyed by code, with each row's `action` from the last refresh."""
    schema = record(
        iata=TEXT, action=TEXT, **dict.fromkeys(AIRPORT_VALUE_COLUMNS, TEXT)
    )
    return lake.current("Airports", schema, ["iata"])


def airline_history_table(lake: Lake) -> KeyedTable:
    """Return the SCD Type 2 table of airline names, each valid over [`valid_from`, `valid_to`)."""
    schema = record(code=TEXT, valid_from=TIMESTAMP, valid_to=TIMESTAMP, name=TEXT)
    return lake.current("Airline_names", schema, ["code", "valid_from"])


def initialize_current_flights(details: DataFrame, lake: Lake) -> None:
    """Create the current flights table from stored details if it does not exist."""
    table = current_flights_table(lake)
    if not table.exists():
        table.replace(latest_per_key(details, ["id"], ["run_ts"]))


def merge_current_flights(incoming: DataFrame, lake: Lake) -> DataFrame:
    """Upsert ingested details into the current flights; only a strictly later run replaces a row.

    Returns the merged table with an `action` for each row: 'inserted', 'updated' or 'kept'.
    """
    table = current_flights_table(lake)
    run_ts = col("run_ts")
    stored_run_ts = col("stored_run_ts")
    existing = table.read().select("id", run_ts.alias("stored_run_ts"))
    latest = latest_per_key(incoming, ["id"], ["run_ts", "response_id"])
    table.upsert(
        latest.join(existing, "id", "left").filter(
            stored_run_ts.isNull() | (run_ts > stored_run_ts)
        )
    )
    action = when(stored_run_ts.isNull(), "inserted").when(
        run_ts > stored_run_ts, "updated"
    )
    merged = table.read().join(existing, "id", "left")
    return merged.withColumn("action", action.otherwise("kept")).drop("stored_run_ts")


def refresh_airport_directory(
    stored: DataFrame, snapshots: DataFrame, lake: Lake
) -> DataFrame:
    """Merge the latest snapshot into the airport directory, then write and return the result.

    Airports missing from that snapshot are marked 'retired'.
    """
    latest = snapshots.filter(col("run_ts") == snapshots.agg(F.max("run_ts")).scalar())
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retired")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined = _deduplicate_airports(stored, "old").join(
        _deduplicate_airports(latest, "new"), "iata", "full"
    )
    merged = joined.select(
        "iata", action.alias("action"), coalesce(new, old).alias("entry")
    )
    table = airport_directory_table(lake)
    table.replace(merged.select("iata", "action", "entry.*"))
    return table.read()


def rebuild_airline_history(entries: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite and return the airline name history, built from landed directory `entries`.

    Each validity period spans consecutive snapshots in which a code had the same name.
    """

    def decode_entry(tokens: Column) -> list[Column]:
        fields = [
            raw_json.as_string(tokens[key]).alias(key.lower())
            for key in ("Code", "Name")
        ]
        return [*fields, tokens.isNotNull().alias("is_readable")]

    values = raw_json.project_tokens(
        raw_json.parse_object(col("body"), AIRLINE_FEED.body), decode_entry
    )
    table = airline_history_table(lake)
    with cached(
        entries.select("run_ts", values).filter("is_readable")
    ) as parsed_entries:
        table.replace(_build_name_validity_periods(parsed_entries))
    return table.read()


def with_airline_name_as_of(
    df: DataFrame, history: DataFrame, as_of_ts: Column
) -> DataFrame:
    """Add the `name` valid at `as_of_ts` for each row's `airline_iata`, or null if none was."""
    # A code has at most one period per directory snapshot, and only a few in practice.
    periods = history.groupBy(col("code").alias("airline_iata")).agg(
        collect_list(struct("valid_from", "valid_to", "name")).alias("periods")
    )

    def is_valid_as_of(period: Column) -> Column:
        has_not_ended = period.valid_to.isNull() | (as_of_ts < period.valid_to)
        return (period.valid_from <= as_of_ts) & has_not_ended

    name = get(F.filter("periods", is_valid_as_of), 0)["name"]
    return look_up(df, periods, "airline_iata").withColumn("name", name).drop("periods")


def _deduplicate_airports(airports: DataFrame, struct_name: str) -> DataFrame:
    order = [asc_nulls_last(column) for column in AIRPORT_VALUE_COLUMNS]
    entries = first_per_group(airports.filter(is_known("iata")), ["iata"], order)
    return entries.select("iata", struct(*AIRPORT_VALUE_COLUMNS).alias(struct_name))


def _build_name_validity_periods(entries: DataFrame) -> DataFrame:
    newest_first = Ordering([], [desc("run_ts")], to_date("run_ts"))
    runs = with_previous(entries.select("run_ts").distinct(), newest_first, ["run_ts"])
    names = (
        entries.filter(is_known("code") & col("name").isNotNull())
        .groupBy("code", "run_ts")
        .agg(F.min("name").alias("name"))
        .join(
            runs.select("run_ts", col("previous.run_ts").alias("next_pull")), "run_ts"
        )
    )
    # Each code now has one row per snapshot, so the snapshot count bounds each window partition.
    window = Window.partitionBy("code", "name").orderBy("run_ts")
    follows_gap = ~lag("next_pull").over(window).eqNullSafe(col("run_ts"))
    period_start = F.max(when(col("follows_gap"), col("run_ts"))).over(window)
    return (
        names.withColumn("follows_gap", follows_gap)
        .withColumn("valid_from", period_start)
        .groupBy("code", "name", "valid_from")
        .agg(max_by("next_pull", "run_ts").alias("valid_to"))
    )
