"""Parse string columns into timestamps, quarantining or rejecting values that match no format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.time_formats import parse_time
from shiftdesk.operators.relational import with_columns_once
from shiftdesk.session import materialize
from shiftdesk.settings import HEAD_OFFICE_UTC_OFFSET_S
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.tables import Source

# The tracker's timestamp formats, most common first, and the columns that use them.
TRACKER_TIME_FORMATS = (
    "yyyy-MM-ddTHH:mm:ss.SSSZ",
    "yyyy-MM-dd HH:mm:ss",
    "dd.MM.yyyy HH:mm",
    "yyyy-MM-dd",
)
TRACKER_TIME_COLUMNS = ("issue.created", "issue.resolutiondate")

_RAW_TEXT_SCHEMA = "row_id string, field string, raw string"


class TimeParseError(ValueError):
    """Raised when a timestamp string matches none of the formats."""


def parsed_times(table: str) -> Table:
    """Return the table of a source table's timestamp strings, each with its matched format and parsed value, if any."""
    return Table(
        f"parsed_times/{table}",
        f"{_RAW_TEXT_SCHEMA}, format_no int, parsed_at timestamp_ntz",
    )


def unfit_times(table: str) -> Table:
    """Return the quarantine table for a source table's unparseable timestamp strings."""
    return Table(f"unfit_times/{table}", _RAW_TEXT_SCHEMA)


def parse_time_columns(
    df: DataFrame, columns: Sequence[str], formats: Sequence[str], utc_offset_s: int
) -> DataFrame:
    """Parse the non-null values of `columns` into `parsed_times` rows. The first column of `df` is the row id."""
    raw_values = (
        F.struct(
            F.lit(name.rpartition(".")[2]).alias("field"), F.col(name).alias("raw")
        )
        for name in columns
    )
    raw_values = df.select(
        df[0].cast("string").alias("row_id"), F.inline(F.array(*raw_values))
    ).dropna(subset="raw")
    parsed = with_columns_once(
        raw_values, time=parse_time(F.col("raw"), formats, utc_offset_s)
    )
    return parsed.select(*raw_values.columns, "time.*")


def parse_table_times(
    source: Source,
    warehouse: Warehouse,
    table: str,
    columns: Sequence[str] = TRACKER_TIME_COLUMNS,
    formats: Sequence[str] = TRACKER_TIME_FORMATS,
    strict: bool = False,
    utc_offset_s: int = HEAD_OFFICE_UTC_OFFSET_S,
) -> None:
    """Parse a table's timestamp strings, each with the first matching format, and store the results.

    Unparseable values are quarantined. In strict mode they fail the job instead, and nothing is written. Nulls are
    allowed in both modes.
    """
    parsed = materialize(
        parse_time_columns(source[table], columns, formats, utc_offset_s)
    )
    invalid = parsed.where(F.isnull("format_no"))
    if strict and (bad_row := invalid.first()):
        raise TimeParseError(
            f"{bad_row.field} of {table} row {bad_row.row_id} is {bad_row.raw!r}, which fits no format"
        )
    with warehouse.update() as txn:
        txn.replace(parsed_times(table), parsed)
        txn.replace(unfit_times(table), invalid)
