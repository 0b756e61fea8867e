"""Streaming jobs that track each flight's position, takeoffs and landings from the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, substring, to_date, when
from pyspark.sql.streaming import StreamingQuery

from skytally.operators.ordered import Ordering, with_previous
from skytally.operators.pruning import covering_ranges, overlaps
from skytally.plans.entities import ROUTE, has_position_fix
from skytally.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, record
from skytally.sources.keyed import KeyedTable
from skytally.sources.lake import Lake
from skytally.streaming.runner import start

_POSITION_FIX_SCHEMA = record(
    id=TEXT,
    position_time=LONG,
    run_ts=TIMESTAMP,
    latitude=DOUBLE,
    longitude=DOUBLE,
    altitude=INT,
    on_ground=INT,
)

LATEST_POSITIONS_INPUT_COLUMNS = tuple(_POSITION_FIX_SCHEMA.names)
RUNWAY_EVENTS_INPUT_COLUMNS = ("id", "run_ts", "on_ground", *ROUTE)


def latest_positions_table(lake: Lake) -> KeyedTable:
    """Return the table of each flight's most recently measured position."""
    return lake.current("Latest_positions", _POSITION_FIX_SCHEMA, ["id"])


def track_positions(
    positions: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `latest_positions_table`.

    A stale position in a later run does not overwrite a more recent measurement.
    """
    # Structs compare field by field, so the max is ordered by `position_time`, then `run_ts`.
    latest_fix = F.max(struct(*_POSITION_FIX_SCHEMA.names[1:])).alias("fix")
    latest_df = (
        positions.filter(has_position_fix())
        .groupBy("id")
        .agg(latest_fix)
        .select("id", "fix.*")
    )
    return start(
        latest_df,
        latest_positions_table(lake).upsert,
        lake,
        "track_positions",
        interval,
    )


def runway_events_table(lake: Lake) -> KeyedTable:
    """Return the table of takeoffs and landings: `on_ground` changes between a flight's listings."""
    schema = record(
        id=TEXT, run_ts=TIMESTAMP, previous_run_ts=TIMESTAMP, event=TEXT, airport=TEXT
    )
    return lake.current("Runway_events", schema, ["id", "run_ts"])


def detect_runway_events(
    positions: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains `runway_events_table`.

    A late listing can shift or invalidate an event, so the job persists every listing's `on_ground`
    flag and recomputes events for only the flights in each micro-batch.
    """
    job = "detect_runway_events"
    on_ground = col("on_ground")
    events_table = runway_events_table(lake)
    origin, destination = map(col, ROUTE)
    airport = when(on_ground == 1, destination).otherwise(origin).alias("airport")
    listings = positions.filter(on_ground.isin(0, 1)).select(
        "id", "run_ts", on_ground, airport
    )
    state_table = lake.state(job, listings.schema, ["id", "run_ts"])

    def process_batch(batch_df: DataFrame) -> None:
        upserted_df = state_table.upsert(batch_df.distinct())
        flight_ids = upserted_df.select("id").distinct()
        id_prefixes = [substring("id", 1, length) for length in (2, 4, 5, 6, 8)]
        in_range = overlaps(
            "id", "id", covering_ranges(upserted_df, "id", "id", id_prefixes)
        )
        stored_events, history = (
            table.read(flight_ids).filter(in_range)
            for table in (events_table, state_table)
        )
        events_table.revise(stored_events, _detect_on_ground_changes(history))

    return start(listings, process_batch, lake, job, interval)


def _detect_on_ground_changes(listings: DataFrame) -> DataFrame:
    by_run = Ordering(["id"], ["run_ts"], slice_by=to_date("run_ts"))
    return (
        with_previous(listings, by_run, ["run_ts", "on_ground"])
        .filter(col("on_ground") != col("previous.on_ground"))
        .select(
            "id",
            "run_ts",
            col("previous.run_ts").alias("previous_run_ts"),
            when(col("on_ground") == 1, "landing").otherwise("takeoff").alias("event"),
            "airport",
        )
    )
