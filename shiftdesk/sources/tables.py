"""File and JDBC source tables. Jobs read both through the same interface: `source["incidents"]`."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftdesk.files import HadoopDirectory
from shiftdesk.sources.parameters import Value, get_used_parameters, inline_parameters
from shiftdesk.sources.schemas import SCHEMAS
from shiftdesk.sources.splitting import build_quantile_query, build_range_predicates

# Columns used to range-partition each database table for parallel JDBC reads.
SPLIT_COLUMNS = {
    "fact_queue": ("date_id", "interval_id", "queue_id"),
    "fact_plan": ("date_id", "interval_id", "skill_id"),
    "queue_skills": ("skill_id", "queue_id"),
    "incidents": ("incident_id",),
    "sheet_rows": ("row_no", "file_path"),
    "messages": ("message_id",),
    "issues": ("snapshot_id",),
    "mail_issues": ("snapshot_id",),
    "ticket_archive": ("ticket_id",),
    "schedules": ("schedule_id",),
    "run_log": ("logged_at", "task_name"),
}
# Fallback column types for partitioning a query result that has none of the split columns.
_SPLIT_TYPES = r"(tiny|small|big)?int|decimal\(.*\)|date|timestamp_ntz"
# Maps each declared type to the other stored types that can be upcast to it.
_NARROWER_TYPES = {
    "int": "tinyint|smallint",
    "bigint": r"tinyint|smallint|int|decimal\((1[0-8]|[1-9]),0\)",
    "double": r"tinyint|smallint|int|float|decimal\(.*\)",
    "string": r"(var)?char\(.*\)",
}


class SchemaMismatchError(ValueError):
    """Raised when a source table does not match its declared schema."""


class Source(ABC):
    """A set of named tables. The returned DataFrames support predicate pushdown and column pruning."""

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return _conform_to_schema(self.as_stored(name), name)

    @abstractmethod
    def as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema reported by the underlying storage."""

    def checked(self, name: str) -> DataFrame:
        """Read a table, validating that it has exactly the declared columns (ignoring case) with compatible types."""
        df = self.as_stored(name)
        stored = {column.lower(): dtype for column, dtype in df.dtypes}
        declared = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(SCHEMAS[name])
        }
        invalid = [
            column
            for column, dtype in declared.items()
            if not _is_compatible_type(stored.get(column, ""), dtype)
        ]
        _raise_on_schema_mismatch(name, invalid, stored.keys() - declared.keys())
        return _conform_to_schema(df, name)

    def query(
        self,
        statement: str,
        parameters: Mapping[str, Value] | None = None,
        split_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Run a SELECT over the source tables. `:name` parameters are bound, never interpolated.

        `split_by` lists the result columns to partition by, for sources that Spark cannot partition automatically.
        """
        bind_values = {
            name: (
                F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
                if isinstance(value, datetime)
                else value
            )
            for name, value in get_used_parameters(statement, parameters or {}).items()
        }
        tables = {
            name: self[name]
            for name in SCHEMAS
            if name in _extract_table_names(statement)
        }
        if not tables:
            raise ValueError("The query reads none of the source tables.")
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
        escaped_sql = statement.replace("{", "{{").replace("}", "}}")
        return next(iter(tables.values())).sparkSession.sql(
            f"WITH {ctes} ({escaped_sql}\n)", bind_values, **tables
        )


@dataclass(frozen=True)
class FileSource(Source):
    """A directory with one file or subdirectory per table, such as `incidents.parquet` or `issues.json`."""

    spark: SparkSession
    folder: str
    format: str = "parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.load(
            self._path(name), self.format, SCHEMAS[name], mode="FAILFAST"
        )

    def as_stored(self, name: str) -> DataFrame:
        return self.spark.read.load(self._path(name), self.format)

    def checked(self, name: str) -> DataFrame:
        if self.format != "json":
            return super().checked(name)
        # JSON has no schema and omits nulls, so only check for unknown columns. Type mismatches fail at read time.
        _raise_on_schema_mismatch(
            name, [], set(self.as_stored(name).columns) - set(self[name].columns)
        )
        return self[name]

    def has(self, name: str) -> bool:
        """Return whether the table exists in the directory."""
        return (
            f"{name}.{self.format}" in HadoopDirectory(self.spark, self.folder).names()
        )

    def stream(self, name: str) -> DataFrame:
        """Stream the files arriving under a table's directory, recursively. Source files are left in place."""
        return self.spark.readStream.load(
            self._path(name),
            self.format,
            SCHEMAS[name],
            mode="FAILFAST",
            recursiveFileLookup=True,
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.format}"


@dataclass(frozen=True)
class JdbcSource(Source):
    """Database tables read over JDBC. `options` holds the `url` and any credentials, so it is excluded from `repr`."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    connections: int = 16
    split_columns: Mapping[str, Sequence[str]] = field(
        default_factory=SPLIT_COLUMNS.copy
    )

    def as_stored(self, name: str) -> DataFrame:
        return self._in_ranges(name, self.split_columns.get(name, ()))

    def query(
        self,
        statement: str,
        parameters: Mapping[str, Value] | None = None,
        split_by: Sequence[str] | None = None,
    ) -> DataFrame:
        """Push a query down to the database and read the result in evenly sized range partitions.

        By default, partition by the queried tables' split columns that appear in the result, falling back to its first
        integer, decimal, date or timestamp columns. Each connection reruns the query for its own range, so pass an
        empty `split_by` for a non-deterministic query to read it over a single connection.
        """
        relation = f"({inline_parameters(statement, parameters or {})}\n) selected"
        if split_by is None:
            dtypes = {
                name.lower(): dtype
                for name, dtype in self._reader()
                .jdbc(self.options["url"], relation)
                .dtypes
            }
            preferred = [
                name
                for table in _extract_table_names(statement)
                for name in self.split_columns.get(table, ())
            ]
            fallback = [
                name
                for name, dtype in dtypes.items()
                if name.isidentifier() and re.fullmatch(_SPLIT_TYPES, dtype)
            ]
            split_by = [
                name for name in dict.fromkeys(preferred) if name in dtypes
            ] or fallback[:3]
        return self._in_ranges(relation, split_by)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(
            **{"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        )

    def _in_ranges(self, relation: str, columns: Sequence[str]) -> DataFrame:
        predicates = []
        if columns and self.connections > 1:
            quantiles = f"({build_quantile_query(relation, columns, self.connections)}) quantiles"
            predicates = build_range_predicates(
                columns, self._reader().jdbc(self.options["url"], quantiles).collect()
            )
        return self._reader().jdbc(
            self.options["url"], relation, predicates=predicates or None
        )


def _extract_table_names(statement: str) -> list[str]:
    """Return candidate table names: the identifiers that follow FROM, JOIN or a comma."""
    return re.findall(r"(?:\bfrom|\bjoin|,)\s*`?(\w+)", statement.lower())


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[name])
    return df.select(*schema.names).to(schema)


def _is_compatible_type(stored: str, declared: str) -> bool:
    return stored == declared or (
        declared in _NARROWER_TYPES
        and bool(re.fullmatch(_NARROWER_TYPES[declared], stored))
    )


def _raise_on_schema_mismatch(
    name: str, invalid: Collection[str], unknown: Collection[str]
) -> None:
    if invalid or unknown:
        raise SchemaMismatchError(
            f"{name} has missing or unfit columns {sorted(invalid)} and unknown ones {sorted(unknown)}"
        )
