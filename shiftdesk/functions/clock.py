"""Column expressions for dates and wall-clock times.

Timestamps are time-zone-naive (`timestamp_ntz`). Nothing here uses the session time zone, so its daylight
saving transitions cannot affect results.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MINUTE_S = 60
HALF_HOUR_S = 1_800
HOUR_S = 3_600
DAY_S = 86_400

_EPOCH = datetime(1970, 1, 1)
_SPREADSHEET_EPOCH = "1899-12-30"


def timestamp_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. A date is treated as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def add_seconds(start: Column, seconds: Column | int) -> Column:
    """Add seconds to a wall-clock timestamp. A date is treated as midnight."""
    return start.cast("timestamp_ntz") + F.expr("INTERVAL 1 SECOND") * seconds


def to_inclusive_end(exclusive_end: Column) -> Column:
    """Convert an exclusive end timestamp to an inclusive one by subtracting a microsecond."""
    return exclusive_end - F.expr("INTERVAL 1 MICROSECOND")


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, negative if `end` is before `start`."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def duration_minutes(start: Column, end: Column) -> Column:
    """Return the elapsed fractional minutes: null if `end` is null, negative if it is before `start`."""
    return micros_between(start, end) / (MINUTE_S * MICROS_PER_SECOND)


def second_of_day(timestamp: Column) -> Column:
    """Return the whole seconds since midnight."""
    return (
        F.hour(timestamp) * HOUR_S
        + F.minute(timestamp) * MINUTE_S
        + F.second(timestamp)
    )


def period_index(timestamp: Column, seconds: int) -> Column:
    """Return the index of the period of length `seconds` that contains the timestamp, counted from the Unix epoch."""
    return floor_div(
        F.unix_date(timestamp.cast("date")).cast("long") * DAY_S
        + second_of_day(timestamp),
        seconds,
    )


def period_start(index: Column, seconds: int) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return add_seconds(timestamp_literal(_EPOCH), index * seconds)


def to_event_time(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to an event time for watermarks and windows, mapping midnight to UTC midnight.

    Structured Streaming treats event times before 1970 as late data, so the result is shifted to count from year 1.
    """
    return F.timestamp_micros(
        micros_between(timestamp_literal(datetime.min), timestamp)
    )


def from_event_time(event_time: Column) -> Column:
    """Convert a `to_event_time` result back to a wall-clock timestamp, truncated to whole seconds."""
    return add_seconds(timestamp_literal(datetime.min), F.unix_seconds(event_time))


def week_start(date_col: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(date_col.cast("date"), "week")


def is_weekend(date_col: Column) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict `yyyy-MM-dd` format, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_sheet_date(text: Column) -> Column:
    """Parse a spreadsheet date (`yyyy-MM-dd`, `dd.MM.yyyy` or a five-digit serial), returning null if it is invalid."""
    serial_date = F.date_add(
        F.lit(_SPREADSHEET_EPOCH).cast("date"), text.try_cast("int")
    )
    iso_text = F.regexp_replace(
        text, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1"
    )
    return F.when(text.rlike(r"\A[0-9]{5}\z"), serial_date).otherwise(
        parse_iso_date(iso_text)
    )
