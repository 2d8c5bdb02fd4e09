"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid column name collisions. Null text becomes an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"))


def document_key() -> Column:
    """Build a non-null join key that is equal for duplicate rows and distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("digest")
    ).alias("key")


def hash_sample(df: DataFrame, key: str, size: int, population: int) -> DataFrame:
    """Sample up to `size` rows with the smallest key hashes, independently of partitioning.

    `population` is the approximate row count. It is used to prefilter to about twice `size` rows, keeping the sort small.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key), 11) / 2.0**53
    return (
        df.where(normalized_hash * population < 2 * size + 100)
        .orderBy(normalized_hash, key)
        .limit(size)
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so that reading it needs no Python workers."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))
    )
