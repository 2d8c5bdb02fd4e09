"""Splitting of LCP (longest common prefix) interval subtrees that are too large for a single task.

One suffix of each oversized subtree is chosen as the pivot, and every other suffix, regardless of its partition,
computes its LCP with the pivot. These depths are the LCP intervals on the pivot's path. Each interval contains all
suffixes that branch off at that depth or deeper, so running aggregates over the depths identify the left-diverse ones.
Suffixes that branch off at the same depth with the same byte form a smaller subtree. As in quicksort, random pivots
make the expected number of passes roughly logarithmic in the subtree size.

A suffix is a row of `doc_id`, `start`, `before` (the preceding byte, if any) and `packed` (the suffix bytes).
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.llm.texts import common_prefix
from shiftdesk.operators.joins import join_lookup
from shiftdesk.session import materialize

_SUFFIX_COLUMNS = ("doc_id", "start", "before", "packed")


def assign_subtrees(suffixes: DataFrame, root_depth: Column) -> DataFrame:
    """Assign each suffix a `subtree` key by hashing its first `root_depth` bytes."""
    return suffixes.withColumns(
        {"subtree": _prefix_hash(root_depth), "root_depth": root_depth}
    )


def find_left_diverse_subtrees(suffixes: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return the subtrees that can contain a maximal repeat, with `agg_exprs` computed over their suffixes."""
    is_diverse = _is_left_diverse(F.count("*"), F.min("before"), F.max("before")).alias(
        "diverse"
    )
    return (
        suffixes.groupBy("subtree")
        .agg(is_diverse, *agg_exprs)
        .where("diverse")
        .drop("diverse")
    )


def split_subtrees(
    suffixes: DataFrame, max_bytes: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split the output of `assign_subtrees` into left-diverse subtrees of at most `max_bytes` bytes.

    Also returns one DataFrame per pass with the occurrences (`group_id`, `length`, `doc_id`, `start`) of the maximal
    repeats that are ancestors of those subtrees.
    """
    pivot_key = F.struct(
        F.xxhash64("subtree", "doc_id", "start").alias("draw"), "doc_id", "start"
    )
    agg_exprs = F.min(pivot_key).alias("pivot"), (
        F.sum(F.length("packed")) > max_bytes
    ).alias("too_large")
    bounded_dfs, ancestor_repeat_dfs = [], []
    suffixes = materialize(suffixes)
    while True:
        subtrees = materialize(find_left_diverse_subtrees(suffixes, *agg_exprs))
        small = subtrees.where("NOT too_large")
        large = subtrees.where("too_large")
        bounded_dfs.append(
            join_lookup(suffixes, small, "subtree").select(
                "subtree", "root_depth", *_SUFFIX_COLUMNS
            )
        )
        if large.isEmpty():
            return reduce(DataFrame.union, bounded_dfs), ancestor_repeat_dfs
        pivots = join_lookup(suffixes, large, "subtree").where(
            pivot_key == F.col("pivot")
        )
        depths_df = materialize(_with_pivot_depths(suffixes, pivots))
        ancestor_repeat_dfs.append(_find_pivot_path_repeats(depths_df))
        suffixes = assign_subtrees(
            depths_df.where(F.length("packed") > F.col("depth")), F.col("depth") + 1
        )


def _with_pivot_depths(suffixes: DataFrame, pivots: DataFrame) -> DataFrame:
    """Return the suffixes whose subtree has a pivot, adding their LCP length with that pivot as `depth`."""

    @F.arrow_udf("int")
    def lcp_length(suffix_bytes: pa.Array, pivot_bytes: pa.Array) -> pa.Array:
        return pa.array(
            map(common_prefix, suffix_bytes.to_pylist(), pivot_bytes.to_pylist()),
            pa.int32(),
        )

    joined_df = join_lookup(
        suffixes, pivots.select("subtree", F.col("packed").alias("path")), "subtree"
    )
    pivot_prefix = F.substring("path", F.lit(1), F.length("packed"))
    return joined_df.select(
        "subtree", *_SUFFIX_COLUMNS, lcp_length("packed", pivot_prefix).alias("depth")
    )


def _find_pivot_path_repeats(depths_df: DataFrame) -> DataFrame:
    """Return the occurrences of the maximal repeats on each pivot's path. A path has at most one node per byte."""
    nodes = depths_df.groupBy(
        "subtree", "depth", _prefix_hash(F.col("depth")).alias("group_id")
    )
    nodes = nodes.agg(
        F.count("*").alias("leaving"),
        F.min("before").alias("least"),
        F.max("before").alias("most"),
    )
    by_subtree = Window.partitionBy("subtree")
    bottom_up = by_subtree.orderBy(F.desc("depth"))
    is_maximal = _is_left_diverse(
        F.sum("leaving").over(bottom_up),
        F.min("least").over(bottom_up),
        F.max("most").over(bottom_up),
    )
    nodes = nodes.withColumn("maximal", is_maximal).withColumn(
        "number", F.count_if("maximal").over(by_subtree.orderBy("depth"))
    )
    nodes = materialize(nodes.where("number > 0"))
    # A suffix is an occurrence of every repeat at or above the node where it branches off the pivot's path.
    matches = join_lookup(
        depths_df, nodes.select("subtree", "depth", "number"), ["subtree", "depth"]
    )
    matches = matches.select(
        "subtree",
        "doc_id",
        "start",
        F.explode(F.sequence(F.lit(1), "number")).alias("number"),
    )
    occurrences = join_lookup(matches, nodes.where("maximal"), ["subtree", "number"])
    return occurrences.select(
        "group_id", F.col("depth").cast("long").alias("length"), "doc_id", "start"
    )


def _is_left_diverse(
    count: Column, min_left_byte: Column, max_left_byte: Column
) -> Column:
    return (count > 1) & (
        (min_left_byte != max_left_byte) | (F.length(min_left_byte) == 0)
    )


def _prefix_hash(length: Column) -> Column:
    return F.xxhash64(F.substring("packed", F.lit(1), length))
