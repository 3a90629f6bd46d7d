"""Match clock and timestamp helpers. All calculations use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, timestamp_micros, when

# Aggregation window duration and micro-batch interval of the live feed.
WINDOW = timedelta(minutes=5)
BATCH_INTERVAL = timedelta(seconds=10)

_CLOCK_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{3}\z"


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def has_valid_clock(clock_col: str = "timestamp") -> Column:
    """Check whether the clock matches ``HH:MM:SS.mmm`` exactly. Return null for null input."""
    return col(clock_col).rlike(_CLOCK_PATTERN)


def parse_clock_millis(clock_col: str = "timestamp") -> Column:
    """Parse the clock into milliseconds since the start of the period, or null if it is invalid."""
    millis = expr(
        f"""bigint(substr(`{clock_col}`, 1, 2)) * 3600000 + bigint(substr(`{clock_col}`, 4, 2)) * 60000
            + bigint(substr(`{clock_col}`, 7, 2)) * 1000 + bigint(substr(`{clock_col}`, 10, 3))"""
    )
    return when(has_valid_clock(clock_col), millis)


def event_time(
    kickoff_col: str = "kickoff",
    period_col: str = "period",
    millis_col: str = "clock_ms",
) -> Column:
    """Return the absolute event timestamp, or null if any input is null.

    The clock resets each period. Offsetting periods by a full hour keeps stoppage time from overlapping the next one.
    """
    return expr(
        f"timestamp_micros(unix_micros({kickoff_col}) + (bigint({period_col}) - 1) * 3600000000 + {millis_col} * 1000)"
    )


def window_start(time_col: str, duration: timedelta = WINDOW) -> Column:
    """Return the start of the epoch-aligned window containing ``time_col``. Unlike ``F.window``, this keeps nulls."""
    return expr(
        f"timestamp_micros(unix_micros({time_col}) - pmod(unix_micros({time_col}), {to_micros(duration)}))"
    )


def window_end(start_col: str = "window_start", duration: timedelta = WINDOW) -> Column:
    return expr(f"timestamp_micros(unix_micros({start_col}) + {to_micros(duration)})")


def utc_date(time_col: str) -> Column:
    return expr(f"date_from_unix_date(int(floor(unix_seconds({time_col}) / 86400)))")


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Return a timestamp literal that allows predicate pushdown to the Parquet scan."""
    return timestamp_micros(lit(epoch_micros).cast("long"))
