"""A semi-join whose strategy is chosen at run time, so a small batch reads only the relevant part of a large table.

Spark applies a join after the scan. When the batch has few keys, they are pushed down as a scan filter instead, which
lets Parquet skip every row group whose statistics, dictionary or Bloom filter exclude all of them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.operators.relational import semi_join

# Limits on the number and size of keys that are collected to the driver or broadcast.
MAX_PUSHDOWN_KEYS = 20_000
MAX_PUSHDOWN_KEY_BYTES = 1_024


class Keys:
    """The non-null values of a string or integer key `column`, collected once and cached for reuse."""

    def __init__(self, df: DataFrame, column: str):
        self.column = column
        self._keys = df.select(column).dropna()

    def keep(
        self, df: DataFrame, pushdown_threshold: int = MAX_PUSHDOWN_KEYS
    ) -> DataFrame:
        """Return rows matching the keys, using an IN filter up to `pushdown_threshold` keys and a semi-join above."""
        if self._spelt is None:
            return semi_join(df, self._keys, [self.column])
        if not self._spelt:
            return df.limit(0)
        key_type = self._keys.dtypes[0][1]
        if len(self._spelt) <= pushdown_threshold:
            literals = ", ".join(
                f"X'{hex_key}'::string::{key_type}" for hex_key in self._spelt
            )
            return df.where(f"`{self.column}` IN ({literals})")
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        hex_keys_df = single_row_df.select(
            F.explode(F.split(F.lit(",".join(self._spelt)), ","))
        )
        keys_df = hex_keys_df.select(
            F.unhex("col").cast("string").cast(key_type).alias(self.column)
        )
        return df.join(F.broadcast(keys_df), self.column, "left_semi").select(
            *df.columns
        )

    @cached_property
    def _spelt(self) -> list[str] | None:
        """The distinct keys, hex-encoded to prevent SQL injection, or `None` if they exceed the count or size limit."""
        key_str = F.col(self.column).cast("string")
        hex_keys_df = self._keys.select(
            F.when(F.octet_length(key_str) <= MAX_PUSHDOWN_KEY_BYTES, F.hex(key_str))
        ).distinct()
        hex_keys = [
            hex_key for (hex_key,) in hex_keys_df.limit(MAX_PUSHDOWN_KEYS + 1).collect()
        ]
        return (
            None if len(hex_keys) > MAX_PUSHDOWN_KEYS or None in hex_keys else hex_keys
        )
