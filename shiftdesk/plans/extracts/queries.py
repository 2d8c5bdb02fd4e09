"""Predefined extracts over a folder of tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftdesk.plans.extracts.jobs import (
    extract_tables,
    land_pull,
    read_landed_pulls,
    get_landing_table,
)
from shiftdesk.plans.extracts.totals import compute_control_totals
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.tables import FileSource

DATABASE_TABLES = ("incidents", "ticket_archive", "desk_rules")
PULL_TIMES = (datetime(2025, 1, 10, 12, 5), datetime(2025, 1, 20, 12, 5))
NEWLY_LOADED_FACTS = """
    SELECT * FROM fact_queue
    WHERE (:after IS NULL OR loaded_at > :after) AND (:until IS NULL OR loaded_at <= :until)
"""


def source_table_extract(
    spark: SparkSession, folder: str, tables: Sequence[str] = DATABASE_TABLES
) -> DataFrame:
    """Extract the desk's database tables and return control totals for the landed copies."""
    warehouse = Warehouse.scratch(spark)
    extract_tables(FileSource(spark, folder), warehouse, tables)
    return reduce(
        DataFrame.union,
        (
            compute_control_totals(warehouse.read(get_landing_table(name)), name)
            for name in tables
        ),
    )


def source_incremental_extract(
    spark: SparkSession, folder: str, runs: Sequence[int] = (1, 2, 2, 3)
) -> DataFrame:
    """Land call facts in three incremental pulls and return control totals. Pull 2 runs twice to simulate a retry."""
    warehouse = Warehouse.scratch(spark)
    windows = list(pairwise([None, *PULL_TIMES, None]))
    for pull_no in runs:
        bounds = dict(zip(("after", "until"), windows[pull_no - 1]))
        land_pull(
            FileSource(spark, folder),
            warehouse,
            "call_facts",
            pull_no,
            NEWLY_LOADED_FACTS,
            bounds,
        )
    return (
        read_landed_pulls(warehouse, "call_facts")
        .groupBy("pull_no", "switch_id", "date_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("answered").alias("answered"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
