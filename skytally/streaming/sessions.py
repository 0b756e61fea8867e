"""Sessionize position reports per aircraft. Arbitrarily late reports can extend or merge sessions.

The job stores every report in time order. Each micro-batch recomputes only the sessions that its
reports can affect, and reads only the time ranges that cover those sessions.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, lit, sequence, when
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.text import is_known
from skytally.functions.times import DAY, HOUR, floor_to
from skytally.operators.lookup import semi_join
from skytally.operators.pruning import Range, covering_ranges, overlaps
from skytally.operators.skew import get_hot_key_size
from skytally.runtime import materialize
from skytally.schemas import LONG, TEXT, record
from skytally.sources.keyed import KeyedTable
from skytally.sources.lake import Lake
from skytally.streaming.runner import start

# A gap between reports longer than this ends a session.
SESSION_GAP_SECONDS = 2700

SESSIONS_INPUT_COLUMNS = ("id", "run_ts", "registration", "position_time")

_SESSION_SCHEMA = record(
    registration=TEXT, session_start=LONG, session_end=LONG, reports=LONG, flights=LONG
)


def tracking_sessions_table(lake: Lake) -> KeyedTable:
    """Return the table of tracking sessions per aircraft, including open sessions."""
    return lake.current(
        "Tracking_sessions", _SESSION_SCHEMA, ["session_end", "registration"]
    )


def track_sessions(
    positions: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that keeps `tracking_sessions_table` up to date."""
    job_name = "track_sessions"
    event_time = col("position_time")
    sessions_table = tracking_sessions_table(lake)
    valid_df = positions.filter(
        is_known("registration") & event_time.isNotNull()
    ).select(*SESSIONS_INPUT_COLUMNS)
    key_columns = ["position_time", "registration", "id", "run_ts"]
    # Reports are immutable, so there is no latest version to resolve. `_sessionize` drops duplicates.
    reports_table = replace(
        lake.state(job_name, valid_df.schema, key_columns), insert_only=True
    )

    def update_sessions(batch_df: DataFrame) -> None:
        # Deduplicating here is worth the extra shuffle only if a hot flight id could overload its task.
        with reports_table.upserting(
            batch_df.distinct() if get_hot_key_size(batch_df, ["id"]) else batch_df
        ) as new_df:
            affected_df = materialize(
                _find_affected_sessions(sessions_table.read(), new_df)
            )
            sessions_table.revise(
                affected_df,
                _sessionize(
                    new_df.union(_get_session_reports(affected_df, reports_table))
                ),
            )

    return start(valid_df, update_sessions, lake, job_name, interval)


def _find_affected_sessions(sessions: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the `sessions` that `reports` may extend or merge."""
    event_time = col("position_time")
    bounds = ("session_start", "session_end")
    daily_groups = reports.groupBy(
        col("registration").alias("aircraft"), floor_to(event_time, DAY)
    )
    intervals_df = daily_groups.agg(
        (F.min(event_time) - SESSION_GAP_SECONDS).alias("first"),
        (F.max(event_time) + SESSION_GAP_SECONDS).alias("last"),
    ).select("aircraft", "first", "last")
    candidates_df = _explode_by_day(
        sessions.filter(overlaps(*bounds, _get_covering_ranges(intervals_df))), *bounds
    )
    join_condition = _overlaps_interval(col("day"), *bounds)
    return (
        semi_join(
            candidates_df, _explode_intervals_by_day(intervals_df), join_condition
        )
        .drop("day")
        .distinct()
    )


def _get_session_reports(sessions: DataFrame, reports: KeyedTable) -> DataFrame:
    """Return the stored `reports` that belong to `sessions`."""
    bounds_df = sessions.select("registration", "session_start", "session_end")
    intervals_df = bounds_df.toDF("aircraft", "first", "last")
    time_col = "position_time"
    history_df = reports.read(
        _explode_intervals_by_day(intervals_df),
        _overlaps_interval(floor_to(time_col, DAY), time_col, time_col),
    )
    return history_df.filter(
        overlaps(time_col, time_col, _get_covering_ranges(intervals_df))
    )


def _get_covering_ranges(intervals: DataFrame) -> list[Range]:
    """Return a few time ranges that cover `intervals`, given as (`aircraft`, `first`, `last`) rows."""
    buckets = [
        floor_to("first", width) for width in (360 * DAY, 30 * DAY, DAY, 3 * HOUR)
    ]
    return covering_ranges(intervals, "first", "last", buckets)


def _explode_by_day(
    df: DataFrame, start_col: str, end_col: str, name: str = "day"
) -> DataFrame:
    days = sequence(floor_to(start_col, DAY), floor_to(end_col, DAY), lit(DAY))
    return df.withColumn(name, explode(days))


def _explode_intervals_by_day(intervals: DataFrame) -> DataFrame:
    return _explode_by_day(intervals, "first", "last", "stretch_day")


def _overlaps_interval(day: Column, start: str, end: str) -> Column:
    keys_match = (col("registration") == col("aircraft")) & (day == col("stretch_day"))
    return keys_match & (col(end) >= col("first")) & (col(start) <= col("last"))


def _sessionize(reports: DataFrame) -> DataFrame:
    """Group reports into sessions without sorting all of an aircraft's reports.

    A session cannot be split within a span, or within a time bucket as wide as the session gap. It
    is therefore enough to pre-aggregate spans by start bucket and merge the aggregates into sessions.
    """
    last_seen_slot = floor_to("last_seen", SESSION_GAP_SECONDS).alias("last_seen_slot")
    buckets_df = (
        _with_spans(reports)
        .groupBy(
            "registration", floor_to("span_start", SESSION_GAP_SECONDS), last_seen_slot
        )
        .agg(
            F.min("position_time").alias("first"),
            F.max("position_time").alias("last"),
            count("*").alias("reports"),
            count(when(col("opens_span"), col("id"))).alias("flights"),
        )
    )
    aircraft_window = Window.partitionBy("registration").orderBy("first")
    prev_end = F.max("last").over(
        aircraft_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # A flight that resumes after a gap is counted again only if it was last seen before this session.
    is_already_counted = col("last_seen_slot") >= floor_to(
        "session_start", SESSION_GAP_SECONDS
    )
    session_window = Window.partitionBy("registration", "session_start")
    session_totals = {
        "session_end": F.max("last").over(session_window),
        "reports": F.sum("reports").over(session_window),
        "flights": F.sum(when(is_already_counted, 0).otherwise(col("flights"))).over(
            session_window
        ),
    }
    return (
        buckets_df.withColumn("opens", _follows_gap(col("first"), prev_end))
        .withColumn(
            "session_start",
            F.max(when(col("opens"), col("first"))).over(aircraft_window),
        )
        .withColumns(session_totals)
        .filter("opens")
        .select(*_SESSION_SCHEMA.names)
    )


def _with_spans(reports: DataFrame) -> DataFrame:
    """Deduplicate reports and assign each to a span: a flight's consecutive reports with no session gap.

    Adds `opens_span`, `span_start` and `last_seen` (the end of the flight's previous span, if any).
    """
    event_time = col("position_time")
    run_ts = col("run_ts")
    opens_span = col("opens_span")
    flight_window = Window.partitionBy("registration", "id").orderBy(event_time, run_ts)
    prev_time = col("time_before")
    prev_run_ts = col("run_before")
    lag_columns = {
        "time_before": lag(event_time).over(flight_window),
        "run_before": lag(run_ts).over(flight_window),
    }
    span_columns = {
        "span_start": F.max(when(opens_span, event_time)).over(flight_window),
        "last_seen": F.max(when(opens_span, prev_time)).over(flight_window),
    }
    return (
        reports.withColumns(lag_columns)
        .filter(~(event_time.eqNullSafe(prev_time) & run_ts.eqNullSafe(prev_run_ts)))
        .withColumn("opens_span", _follows_gap(event_time, prev_time))
        .withColumns(span_columns)
    )


def _follows_gap(time: Column, prev_time: Column) -> Column:
    return prev_time.isNull() | (prev_time < time - SESSION_GAP_SECONDS)
