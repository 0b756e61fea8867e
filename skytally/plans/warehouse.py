"""Reporting star schema: one fact row per trip, with airline, airport and aircraft dimensions."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
)

from skytally.functions.text import is_known
from skytally.functions.times import epoch_seconds
from skytally.operators.lookup import look_up
from skytally.operators.ranking import count_by
from skytally.plans.entities import (
    ROUTE,
    get_airline_names,
    get_airport_names,
    with_flat_times,
)
from skytally.plans.flight_history import assign_trip_ids
from skytally.runtime import run_concurrently, materialize
from skytally.sources.lake import Lake

# Maps each dimension to the fact table columns that reference it.
FOREIGN_KEYS = {
    "airline": ("airline_iata",),
    "aircraft": ("registration",),
    "airport": ROUTE,
}

_CODE_COLUMNS = ("airline_iata", "registration", *ROUTE)
_TIME_COLUMNS = ("actual_departure", "actual_arrival")


def build_warehouse(
    positions: DataFrame,
    details: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    lake: Lake,
) -> DataFrame:
    """Validate and write the fact and dimension tables, then read them back denormalized."""
    facts = materialize(build_trip_facts(positions, details))
    latest_model = _latest_valid_value(
        "aircraft_model", is_known("aircraft_model"), lit(False)
    )
    lookups = {
        "airline": get_airline_names(airlines),
        "aircraft": details.groupBy("registration").agg(latest_model),
        "airport": get_airport_names(airports),
    }

    def build_dimension(dim_name: str) -> DataFrame:
        codes = _get_referenced_codes(facts, dim_name)
        return materialize(
            look_up(codes, lookups[dim_name].toDF("code", "name"), "code")
        )

    def write_table(name: str, df: DataFrame) -> DataFrame:
        table = lake.current(f"Trip_{name}", df.schema, df.columns[:1])
        table.replace(df)
        return table.read()

    dimension_dfs = run_concurrently(
        lake.spark, (partial(build_dimension, dim_name) for dim_name in lookups)
    )
    dimensions = dict(zip(lookups, dimension_dfs))
    validate_referential_integrity(facts, dimensions)
    tables = {"facts": facts, **dimensions}
    facts, dim_airline, dim_aircraft, dim_airport = run_concurrently(
        lake.spark, (partial(write_table, *table) for table in tables.items())
    )

    label_cols = ("airline_name", "aircraft_model", "origin_name", "destination_name")
    for join_key, label_col, dimension in zip(
        _CODE_COLUMNS, label_cols, (dim_airline, dim_aircraft, dim_airport, dim_airport)
    ):
        facts = look_up(facts, dimension.toDF(join_key, label_col), join_key)
    dimension_cols = (
        column for pair in zip(_CODE_COLUMNS, label_cols) for column in pair
    )
    return facts.select("trip_id", *dimension_cols, *_TIME_COLUMNS, "listed_runs")


def build_trip_facts(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Return each trip's latest known codes and actual times, and the number of runs listing it."""
    position_rows = positions.select(
        "id", "run_ts", *_CODE_COLUMNS, lit(True).alias("is_listing")
    )
    detail_rows = with_flat_times(details).withColumn("is_listing", lit(False))
    trip_id_mapping = materialize(
        assign_trip_ids(details).filter("trip_id != id").select("id", "trip_id")
    )
    observations = (
        position_rows.unionByName(
            detail_rows.select(*position_rows.columns, *_TIME_COLUMNS),
            allowMissingColumns=True,
        )
        .transform(look_up, trip_id_mapping, "id")
        .withColumn("trip_id", coalesce("trip_id", "id"))
    )

    is_listing = col("is_listing")
    latest_values = observations.groupBy("trip_id").agg(
        *(
            _latest_valid_value(name, is_known(name), is_listing)
            for name in _CODE_COLUMNS
        ),
        *(
            _latest_valid_value(name, col(name) > 0, is_listing)
            for name in _TIME_COLUMNS
        ),
    )
    trip_runs = observations.filter(is_listing).select("trip_id", "run_ts").distinct()
    run_counts = count_by(trip_runs, ["trip_id"], "listed_runs")
    return latest_values.join(run_counts, "trip_id", "left").fillna(0, ["listed_runs"])


def validate_referential_integrity(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise ValueError if a dimension has a duplicate `code` or lacks one that `facts` references."""

    def validate_dimension(dim_name: str) -> None:
        key_counts = count_by(dimensions[dim_name], ["code"], "entries")
        joined = (
            _get_referenced_codes(facts, dim_name)
            .join(key_counts, "code", "full")
            .fillna(0)
        )
        if violation := joined.filter("entries != 1").first():
            raise ValueError(
                f"The {dim_name} dimension has {violation.entries} rows for {violation.code!r}."
            )

    run_concurrently(
        facts.sparkSession,
        (partial(validate_dimension, dim_name) for dim_name in dimensions),
    )


def _get_referenced_codes(facts: DataFrame, dim_name: str) -> DataFrame:
    codes = array_compact(array(*FOREIGN_KEYS[dim_name]))
    return facts.select(explode(codes).alias("code")).distinct()


def _latest_valid_value(col_name: str, is_valid: Column, is_listing: Column) -> Column:
    """Build an aggregate expression for the latest valid value by `run_ts`.

    Ties are broken by preferring detail rows over listings, then the lowest `id`.
    """
    candidate = struct(
        -epoch_seconds("run_ts"), is_listing, "id", col(col_name).alias("value")
    )
    return F.min(when(is_valid, candidate))["value"].alias(col_name)
