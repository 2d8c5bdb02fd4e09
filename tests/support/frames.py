"""Helpers for building small DataFrames from Python rows and comparing results."""

import math
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftdesk.sources.schemas import SCHEMAS
from shiftdesk.sources.tables import FileSource, Source

at = datetime.fromisoformat
day = date.fromisoformat


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts (missing columns are null), given a DDL schema or source table name."""
    struct_type = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct_type))


def frame(schema, rows=()):
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


class InMemorySource(Source):
    """A source backed by in-memory rows. Tables that are not provided are empty."""

    def __init__(self, **rows):
        self.rows = rows

    def as_stored(self, name):
        return frame(name, self.rows.get(name, []))


class FileStreamSource:
    """A streaming source table that tests feed by adding Parquet files."""

    def __init__(self, folder, name):
        self.name = name
        self.path = Path(folder) / f"{name}.parquet"
        self.path.mkdir(parents=True)
        self.stream = FileSource(SparkSession.active(), str(folder)).stream(name)

    def add(self, rows):
        pq.write_table(
            make_arrow_table(self.name, rows),
            self.path / f"{len(list(self.path.iterdir()))}.parquet",
        )


def database(folder):
    """Return a DuckDB connection with a view for each source table in the folder."""
    connection = duckdb.connect()
    # Otherwise DuckDB underestimates the row count of a rule's slots and plans the as-of join as a nested loop join.
    connection.execute("SET asof_loop_join_threshold = 0")
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def lookup(df, key, *columns):
    """Return a dict mapping each value of a unique key to one column's value, or to a tuple for multiple columns."""
    rows = collect_sorted_rows(df, key, *columns)
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def sort_rows(rows):
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert _is_close(left, right), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, connection, sql):
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return True, [_sort_key(item) for item in value]
    # Scaling by an irrational factor keeps short decimal fractions away from the sort key's rounding boundaries.
    return value is not None, (
        float(f"{value * math.e:.9g}") if isinstance(value, float) else value
    )


def _is_close(left, right):
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
