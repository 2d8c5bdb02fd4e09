"""Date ranges for reporting windows and for limiting which part of a table a job processes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`. Omitting either leaves that end unbounded."""

    first: date = date.min
    last: date = date.max

    def holds(self, date_col: Column) -> Column:
        """Check whether a date, or the date part of a timestamp, is within the range."""
        return date_col.cast("date").between(*self.bounds())

    def bounds(self) -> tuple[Column, Column]:
        """Return the lower and upper bounds as date literals."""
        return F.lit(self.first.isoformat()).cast("date"), F.lit(
            self.last.isoformat()
        ).cast("date")


ALL_DATES = DateRange()


def trailing_window(as_of: date, days: int, lag: int = 0) -> DateRange:
    """Return the range that ends `lag` days before `as_of` and starts `days` days before that end date."""
    end_date = as_of - timedelta(days=lag)
    return DateRange(end_date - timedelta(days=days), end_date)
