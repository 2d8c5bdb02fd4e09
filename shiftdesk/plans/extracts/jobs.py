"""Jobs that copy source tables or query results into a landing folder."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.operators.relational import replace_where
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.parameters import Value, get_used_parameters
from shiftdesk.sources.schemas import SCHEMAS
from shiftdesk.sources.tables import Source

PULL_LOG = Table(
    "pull_log",
    "extract string, pull_no int, parameters string, columns string, landed_rows bigint",
)


class RowCountMismatchError(RuntimeError):
    """Raised when a landed table's row count differs from that of its source."""


def get_landing_table(name: str) -> Table:
    """Return the landing table definition for a source table."""
    return Table(f"landed/{name}", SCHEMAS[name])


def extract_tables(source: Source, warehouse: Warehouse, tables: Sequence[str]) -> None:
    """Overwrite the landing tables atomically. A schema or row count mismatch leaves all of them unchanged."""
    with warehouse.update() as txn:
        for name in tables:
            df = source.checked(name)
            txn.replace(get_landing_table(name), df)
            source_count, landed_count = (
                df.count(),
                txn.read(get_landing_table(name)).count(),
            )
            if landed_count != source_count:
                raise RowCountMismatchError(
                    f"{name} has {source_count} rows, but {landed_count} were landed"
                )


def land_pull(
    source: Source,
    warehouse: Warehouse,
    extract: str,
    pull_no: int,
    statement: str,
    parameters: Mapping[str, Value] | None = None,
    split_by: Sequence[str] | None = None,
) -> None:
    """Land a source query's result as a numbered pull of an extract, and log its parameter values.

    Rerunning a pull overwrites its own rows. Other pulls are unaffected, whether it succeeds or fails. Database reads
    are partitioned into ranges of equal row count on the `split_by` columns, or on the tables' default split columns.
    """
    used_parameters = get_used_parameters(statement, parameters or {})
    df = source.query(statement, used_parameters, split_by).withColumn(
        "pull_no", F.lit(pull_no)
    )
    pull_table = Table(
        f"pulls/{extract}/{pull_no}",
        ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes),
    )
    log_values = [
        extract,
        pull_no,
        json.dumps(used_parameters, default=str),
        pull_table.schema,
    ]
    is_same_pull = (F.col("extract") == extract) & (F.col("pull_no") == pull_no)
    with warehouse.update() as txn:
        txn.replace(pull_table, df)
        log_entry = txn.read(pull_table).agg(*map(F.lit, log_values), F.count("*"))
        txn.rewrite(
            PULL_LOG,
            lambda log: replace_where(log, log_entry.toDF(*log.columns), is_same_pull),
        )


def read_landed_pulls(warehouse: Warehouse, extract: str) -> DataFrame:
    """Read all pulls of an extract using the latest pull's schema. Each row includes its `pull_no`."""
    tables = warehouse.latest()
    latest_pull = (
        tables.read(PULL_LOG)
        .where(F.col("extract") == extract)
        .orderBy(F.desc("pull_no"))
        .first()
    )
    if latest_pull is None:
        raise ValueError(f"No pull of {extract!r} has been landed.")
    pull_paths = (
        paths
        for name, paths in tables.listing().items()
        if name.rpartition("/")[0] == f"pulls/{extract}"
    )
    return Table(extract, latest_pull["columns"]).load(
        warehouse.spark, [path for paths in pull_paths for path in paths]
    )
