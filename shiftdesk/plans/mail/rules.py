"""Accessors for the desk's lookup lists, which are stored in a single rules table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import null_to_zero


def get_rule_list(rules: DataFrame, list_name: str) -> DataFrame:
    """Return the non-null entries of one list: `allow`, `ignore`, `lexicon`, `route` or `chat_user`."""
    return rules.where((F.col("list_name") == list_name) & F.col("entry").isNotNull())


def build_rule_lookup(
    rules: DataFrame, list_name: str, key_col: str, flag_col: str
) -> DataFrame:
    """Return a list's distinct entries as `key_col`, with `flag_col` set to true to mark matches after an outer join."""
    return (
        get_rule_list(rules, list_name)
        .select(F.col("entry").alias(key_col))
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )


def lexicon(rules: DataFrame) -> DataFrame:
    """Return the latest `weight` (by `seq`) and the number of `versions` for each `token`."""
    return (
        get_rule_list(rules, "lexicon")
        .groupBy(F.col("entry").alias("token"))
        .agg(
            F.max_by(null_to_zero("weight"), "seq").alias("weight"),
            F.count("*").alias("versions"),
        )
    )
