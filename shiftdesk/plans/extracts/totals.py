"""Control totals for reconciling a copy of a table with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_control_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Compute exact row, null and distinct counts for each column in a single scan."""
    column_stats = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(df[name].isNull()).alias("null_count"),
            F.count_distinct(df[name]).alias("distinct_count"),
        )
        for name in df.columns
    )
    return df.agg(F.array(*column_stats).alias("figures")).select(F.inline("figures"))
