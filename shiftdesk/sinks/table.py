"""Output table definitions and their file layout."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftdesk.dates import ALL_DATES, DateRange

# Lossless CSV options: escape quotes by doubling, and preserve line breaks, whitespace and microseconds.
# Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, so a NUL next to a quote would be treated as an escape character.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
# The reader converts any value equal to `nullValue` to null, so use a sentinel that never occurs in the data.
_READ_OPTIONS = {
    "parquet": {},
    "csv": _CSV_OPTIONS
    | {"multiLine": "true", "mode": "FAILFAST", "nullValue": uuid.uuid4().hex},
}

# Lookups read whole row groups (whole pages for the first lookup column), so keep both small.
LOOKUP_ROW_GROUP_ROWS = 2_048
_LOOKUP_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": LOOKUP_ROW_GROUP_ROWS,
    "parquet.page.row.count.limit": 512,
}
# Use a low false positive rate so a row group can still be skipped when probed with thousands of keys at once.
_BLOOM_FILTER_OPTIONS = {
    "enabled": True,
    "expected.ndv": LOOKUP_ROW_GROUP_ROWS,
    "fpp": 1e-5,
}

# In a `stamped` table, this column holds the version number that added each row.
VERSION_COLUMN = "added_in_version"
# Spark's partition name for rows with a null date.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Partition filter: a date range, or a set of partition values as returned by `Table.periods_of`.
DateFilter = DateRange | frozenset[str]


@dataclass(frozen=True)
class Table:
    """A named output table with a declared schema.

    With `dated_by`, the table is partitioned by `period` of that column, so individual dates can be read and
    overwritten. With `order`, rows are globally sorted by those columns in file name order; `-name` means descending.
    `headings` maps column names to CSV headers. A `stamped` table can be read incrementally from a given version.
    A table with a `key` is unpartitioned and supports replacing individual keys without a full rewrite.

    `lookups` are the columns used for point lookups. Each file is sorted by them, and Parquet stores a Bloom filter
    per column and row group. Rows with the same value in the first lookup column are clustered by the `kinds` columns.
    """

    name: str
    schema: str
    dated_by: str | None = None
    period: Literal["day", "week", "month"] = "day"
    order: tuple[str, ...] = ()
    format: Literal["parquet", "csv"] = "parquet"
    headings: Mapping[str, str] = field(default_factory=dict)
    stamped: bool = False
    key: str | None = None
    lookups: tuple[str, ...] = ()
    kinds: tuple[str, ...] = ()

    @property
    def changes(self) -> Table:
        """The change log of upserts and deletes for this table; the highest `change_no` per key takes precedence."""
        schema = (
            f"{self.schema}, change_no struct<version: int, step: int>, removed boolean"
        )
        return Table(
            f"{self.name}.changes", schema, lookups=self.lookups, kinds=self.kinds
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write the declared columns of `df` to `path`, which must not exist yet."""
        schema = StructType.fromDDL(self._stored_schema())
        df = df.selectExpr(
            *(
                f"CAST(`{column.name}` AS {column.dataType.simpleString()})"
                for column in schema
            )
        )
        partition_columns = []
        if self.dated_by:
            df = df.withColumn(self.period, self._period())
            partition_columns = [self.period]
        if self.order:
            df = df.orderBy(
                *partition_columns,
                *(F.desc(name[1:]) if name[0] == "-" else name for name in self.order),
            )
        elif partition_columns:
            df = df.hint("rebalance", *partition_columns)
        elif self.lookups:
            df = df.sortWithinPartitions(
                self.lookups[0], *self.kinds, *self.lookups[1:]
            )
        if self.format == "csv":
            df = df.toDF(*(self.headings.get(name, name) for name in df.columns))
        df.write.save(
            path, self.format, partitionBy=partition_columns, **self._write_options()
        )

    def load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        """Read the given folders, or return an empty DataFrame if there are none."""
        schema = self._stored_schema()
        if not paths:
            return spark.sql(
                f"SELECT inline(from_json('[]', 'array<struct<{schema}>>'))"
            ).limit(0)
        return spark.read.load(paths, self.format, schema, **_READ_OPTIONS[self.format])

    def periods_of(self, df: DataFrame) -> frozenset[str]:
        """Collect the partition values of `df`. There is at most one per calendar period, so the result is small."""
        return frozenset(df.agg(self.periods()).first()[0])

    def periods(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return F.collect_set(
            F.coalesce(self._period().cast("string"), F.lit(_DEFAULT_PARTITION))
        )

    def periods_at(self, dates: Iterable[date]) -> frozenset[str]:
        """Return the partition values for the given dates."""
        return frozenset(self._period_start(day).isoformat() for day in dates)

    def may_hold(self, folder: str, date_filter: DateFilter) -> bool:
        """Return whether a folder of this table may contain rows matching `date_filter`."""
        if self.dated_by is None or date_filter == ALL_DATES:
            return True
        if isinstance(date_filter, DateRange):
            return (
                self._period_start(date_filter.first).isoformat()
                <= parse_partition_period(folder)
                <= date_filter.last.isoformat()
            )
        return parse_partition_period(folder) in date_filter

    def _write_options(self) -> dict[str, object]:
        options = _WRITE_OPTIONS[self.format] | (
            _LOOKUP_PARQUET_OPTIONS if self.lookups else {}
        )
        for column in self.lookups:
            options |= {
                f"parquet.bloom.filter.{name}#{column}": value
                for name, value in _BLOOM_FILTER_OPTIONS.items()
            }
        return options

    def _stored_schema(self) -> str:
        return (
            f"{self.schema}, {VERSION_COLUMN} bigint" if self.stamped else self.schema
        )

    def _period(self) -> Column:
        day = F.col(self.dated_by).cast("date")
        return day if self.period == "day" else F.trunc(day, self.period)

    def _period_start(self, day: date) -> date:
        return day - timedelta(
            days={"day": 0, "week": day.weekday(), "month": day.day - 1}[self.period]
        )


def parse_partition_period(folder: str) -> str:
    """Return a folder's partition value (the period's start date), or an empty string for an unpartitioned table."""
    return folder.rpartition("/")[2].partition("=")[2]
