"""UTC time arithmetic that is independent of the session time zone."""

import time
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    pmod,
    regexp_replace,
    substring_index,
    to_date,
    translate,
)

from skytally.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = date(1970, 1, 1)


def now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def today() -> date:
    """Return the current UTC date."""
    return now().date()


def wait_for_next_timestamp() -> datetime:
    """Sleep until the next whole second and return it.

    The result is later than every previous timestamp but never in the future.
    """
    next_second = now().replace(microsecond=0) + timedelta(seconds=1)
    while (wait_seconds := (next_second - now()).total_seconds()) > 0:
        time.sleep(wait_seconds)
    return next_second


def timestamp_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal from a naive UTC datetime, or from a date at midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - _EPOCH).days * DAY


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz`, interpreted as UTC, to whole epoch seconds."""
    return (as_column(timestamp) - timestamp_literal(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`."""
    return timestamp_literal(_EPOCH) + as_column(seconds).cast("interval second")


def floor_to(seconds: ColumnOrName, interval_seconds: int) -> Column:
    """Round `seconds` down to a multiple of `interval_seconds`."""
    seconds = as_column(seconds)
    return seconds - pmod(seconds, lit(interval_seconds))


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return (pmod(as_column(seconds), lit(DAY)) / HOUR).cast("int")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a `timestamp_ntz` as `YYYY-MM`."""
    return substring_index(to_date(timestamp).cast("string"), "-", 2)


def format_compact_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a `timestamp_ntz` as `YYYYMMDDhhmmss`, with fractional seconds only if nonzero."""
    return translate(as_column(timestamp).cast("string"), "-: ", "")


def parse_compact_timestamp(value: ColumnOrName) -> Column:
    """Parse the output of `format_compact_timestamp` back into a `timestamp_ntz`."""
    pattern = r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)"
    return regexp_replace(value, pattern, "$1-$2-$3 $4:$5:").cast("timestamp_ntz")
