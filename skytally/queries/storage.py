"""Queries that write, read, compact and merge data in the lake."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, to_date

from skytally.functions.times import wait_for_next_timestamp
from skytally.operators.ranking import count_by
from skytally.plans import ingest, merges, warehouse
from skytally.plans.entities import ROUTE, with_flat_times
from skytally.schemas import AIRPORT, RUN, record
from skytally.sources.lake import AIRPORTS, DETAILS, FLIGHTS, Lake
from skytally.sources.tables import Tables


def write_run_snapshots(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write flight positions as one immutable snapshot per run and return the catalogue."""
    positions_df = Tables(spark, data_dir)["flights"]
    snapshots = ingest.store_typed(positions_df, FLIGHTS, Lake.at(spark, lake_root))
    return snapshots.catalogue()


def read_day_snapshots(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write the flight details, then read back the snapshots for `day` (default: today)."""
    details_df = Tables(spark, data_dir)["flights_detailed"]
    snapshots = ingest.store_typed(details_df, DETAILS, Lake.at(spark, lake_root))
    aircraft_cols = ("airline_iata", "aircraft_model", "registration")
    return snapshots.read_day(day).select(
        "id", "run_ts", *aircraft_cols, *ROUTE, "time_details"
    )


def read_exact_snapshot(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Write flight positions, then read back the run at `run_ts` (default: the latest run)."""
    positions_df = Tables(spark, data_dir)["flights"]
    snapshots = ingest.store_typed(positions_df, FLIGHTS, Lake.at(spark, lake_root))
    run_df = snapshots.read_run(run_ts) if run_ts else snapshots.read_latest_run()
    position_cols = ("position_time", "latitude", "longitude", "altitude", "on_ground")
    return run_df.select("id", "run_ts", *position_cols, "airline_iata", *ROUTE)


def csv_snapshot_round_trip(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Export the airport directory as a CSV snapshot, with '' as null, and read back that day."""
    run_ts = run_ts or wait_for_next_timestamp()
    csv_table = Lake.at(spark, lake_root).snapshots("result", AIRPORTS, AIRPORT, "csv")
    csv_table.write_snapshot(
        Tables(spark, data_dir)["airports"].replace("", None), run_ts
    )
    return csv_table.read_day(run_ts.date()).drop("run_ts")


def compact_daily_snapshots(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write flight positions per run, compact each day, and return row counts before and after."""
    positions_df = Tables(spark, data_dir)["flights"]
    lake = Lake.at(spark, lake_root)
    snapshots = lake.ingest(FLIGHTS)
    snapshots.append_runs(
        positions_df.to(record(snapshots.schema, RUN)), folder_per_run=True
    )
    snapshot_date = to_date("run_ts").alias("snapshot_date")
    before_df = (
        snapshots.catalogue()
        .groupBy(snapshot_date)
        .agg(F.sum("row_count").alias("rows_before"))
    )
    snapshots.compact(key=["id"])
    after_df = (
        snapshots.read()
        .groupBy(snapshot_date)
        .agg(
            count("*").alias("rows_after"),
            count_distinct("run_ts").alias("runs"),
            count_distinct("id").alias("flights"),
        )
    )
    return before_df.join(after_df, "snapshot_date")


def upsert_current_flights(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Upsert landed details into each flight's latest state, ignoring late and replayed records."""
    tables = Tables(spark, data_dir)
    lake = Lake.at(spark, lake_root)
    merges.initialize_current_flights(tables["flights_detailed"], lake)
    merged_df = merges.merge_current_flights(
        ingest.read_valid_records(tables, ingest.DETAIL_FEED), lake
    )
    flight_cols = ("airline_iata", "registration", "destination_airport_iata")
    time_cols = ("scheduled_arrival", "actual_arrival")
    return with_flat_times(merged_df).select(
        "id", "action", "run_ts", *flight_cols, *time_cols
    )


def merge_airport_directory(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Refresh the airport directory from the latest landed pull and flag the changes."""
    tables = Tables(spark, data_dir)
    landed_airports_df = ingest.read_valid_records(tables, ingest.AIRPORT_FEED)
    return merges.refresh_airport_directory(
        tables["airports"], landed_airports_df, Lake.at(spark, lake_root)
    )


def build_trip_warehouse(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write one fact row per real trip, with validated airline, airport and aircraft dimensions."""
    tables = Tables(spark, data_dir)
    source_dfs = (
        tables[name] for name in ("flights", "flights_detailed", "airlines", "airports")
    )
    return warehouse.build_warehouse(*source_dfs, Lake.at(spark, lake_root))


def airline_name_history(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Build and store the name history of each airline code across directory pulls."""
    entries_df = ingest.read_landed_records(
        Tables(spark, data_dir), ingest.AIRLINE_FEED
    )
    return merges.rebuild_airline_history(entries_df, Lake.at(spark, lake_root))


def landed_positions_by_airline_name(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Count landed positions by airline, using the airline's name as of each run."""
    positions_df = ingest.read_valid_records(
        Tables(spark, data_dir), ingest.FLIGHT_FEED
    )
    history_df = airline_name_history(spark, data_dir, lake_root)
    enriched_df = merges.with_airline_name_as_of(
        positions_df, history_df, col("run_ts")
    )
    return count_by(enriched_df, ["airline_iata", "name"], "positions")
