"""Multi-format timestamp parsing that is stricter than Spark's parser and independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftdesk.functions.clock import HOUR_S, MINUTE_S, add_seconds

# Regex for each supported format field. `Z` is a UTC offset of up to 18 hours.
FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[0-9]{2}",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "SSS": "[0-9]{3}",
    "Z": "[+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)",
}


def parse_time(text: Column, formats: Sequence[str], utc_offset_s: int) -> Column:
    """Return a struct of `format_no` (1-based) and `parsed_at` for the first matching format, or null if none matches.

    A format consists of `FIELD_PATTERNS` keys and literal characters, such as `dd.MM.yyyy HH:mm`. The entire string
    must match and represent a valid timestamp. Timestamps with an offset are converted to `utc_offset_s`.
    """
    timestamps = (
        _parse_with_format(text, time_format, utc_offset_s) for time_format in formats
    )
    candidates = (
        F.struct(F.lit(i).alias("format_no"), ts.alias("parsed_at"))
        for i, ts in enumerate(timestamps, 1)
    )
    return F.get(
        F.filter(
            F.array(*candidates), lambda candidate: candidate.parsed_at.isNotNull()
        ),
        0,
    )


def _parse_with_format(text: Column, time_format: str, utc_offset_s: int) -> Column:
    parts = re.split(f"({'|'.join(FIELD_PATTERNS)})", time_format)
    fields = parts[1::2]
    if not {"yyyy", "MM", "dd"} <= set(fields):
        raise ValueError(f"The format {time_format!r} lacks yyyy, MM or dd.")
    pattern = (
        r"\A"
        + "".join(
            f"({FIELD_PATTERNS[part]})" if part in FIELD_PATTERNS else re.escape(part)
            for part in parts
        )
        + r"\z"
    )

    def extract_int(field: str) -> Column:
        return (
            F.regexp_extract(text, pattern, fields.index(field) + 1).try_cast("int")
            if field in fields
            else F.lit(0)
        )

    seconds = extract_int("ss") + extract_int("SSS").cast("decimal(3,0)") / 1000
    timestamp = F.try_make_timestamp_ntz(
        *map(extract_int, ("yyyy", "MM", "dd", "HH", "mm")), seconds
    )
    if "Z" in fields:
        offset_hours = (extract_int("Z") / 100).cast("int")
        offset_minutes = extract_int("Z") % 100
        timestamp = add_seconds(
            timestamp, utc_offset_s - offset_hours * HOUR_S - offset_minutes * MINUTE_S
        )
    return F.when(text.rlike(pattern), timestamp)
