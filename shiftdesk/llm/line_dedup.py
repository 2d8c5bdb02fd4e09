"""Deduplicate repeated runs of lines using winnowing.

The minimum hash in each window of `min_lines` line hashes is selected as a fingerprint, so two identical runs of that
length are guaranteed to share one (Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document
Fingerprinting", 2003). A line that is long or frequent in the corpus (the `telling` column) can be a duplicate on its
own and is always a fingerprint.

Occurrences of the same fingerprint form a match, which is extended left and right one line at a time while another
occurrence still matches. Extension stops at the window size, since the next window's fingerprint covers what follows;
the overlapping matches merge into maximal runs. Occurrences are grouped and compared with the earliest in their group
rather than pairwise, so the cost per copy stays constant even for a run that appears in a third of the corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import MAX_BROADCAST_KEYS, with_columns_once
from shiftdesk.session import materialize

MIN_LINES = 3
LONG_LINE_CHARS = 100
FREQUENT_LINE_COUNT = 10
_WHITESPACE_CHARS = " \t\x0b\x0c\r"


def remove_repeated_lines(
    documents: DataFrame,
    min_lines: int = MIN_LINES,
    long_characters: int = LONG_LINE_CHARS,
    frequent_copies: int = FREQUENT_LINE_COUNT,
) -> DataFrame:
    """Remove runs of lines that also start earlier in the corpus.

    A run is removed only if it has at least `min_lines` lines, or contains a line that has at least `long_characters`
    characters or occurs at least `frequent_copies` times in the corpus. This preserves short headings and closing
    braces that merely occurred before. The corpus is ordered by document id, then line number, and runs are matched
    against the original input. Text is split on line feeds, and lines are trimmed and compared by 64-bit hash. Blank
    lines are ignored when matching and are only removed from inside a duplicate run.

    Returns one row per input row, with the remaining `text`, `n_lines`, `removed_lines` (zero-based line numbers) and
    the maximal `removed_runs` (`first`, `last`). The input row is nested in the `document` struct to avoid column name
    collisions. Null text stays null and has zero lines, and long text is never truncated. Duplicate rows count as one
    document and get the same result. Different texts with the same id are separate documents, ordered by hash. Rows
    with a null id are excluded from matching. Empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("A run needs at least one line.")
    text = F.col("text").cast("string")
    keyed_df = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("digest"),
        F.struct("*").alias("document"),
    )
    lines = F.split(F.col("document.text").cast("string"), "\n")
    hashed_df = materialize(
        _hash_lines(keyed_df.dropna(subset="doc_id"), lines, long_characters)
    )
    duplicates_df = _find_duplicate_lines(
        _build_fingerprints(hashed_df, min_lines, frequent_copies), min_lines
    )
    joined_df = with_columns_once(
        join_lookup(keyed_df, duplicates_df, ["doc_id", "digest"], "left"), lines=lines
    )
    retained_numbers = F.array_except(_line_numbers("lines"), "removed_lines")
    deduped_text = F.array_join(
        F.transform(retained_numbers, lambda number: F.col("lines")[number]), "\n"
    )
    return joined_df.select(
        "document",
        F.when(F.isnull("removed_lines"), F.col("document.text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias(
            "removed_lines"
        ),
    ).withColumn("removed_runs", _maximal_runs(F.col("removed_lines")))


def _hash_lines(df: DataFrame, lines: Column, long_characters: int) -> DataFrame:
    """Return the `hashes`, line `numbers` and `long` flags of each document's non-blank lines."""

    def build_line_struct(line: Column, number: Column) -> Column:
        fields = {
            "hashes": F.xxhash64(line),
            "numbers": number,
            "long": F.length(line) >= long_characters,
        }
        return F.when(
            line != "", F.struct(*(value.alias(name) for name, value in fields.items()))
        )

    trimmed = F.transform(lines, lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS)))
    df = with_columns_once(
        df, filled=F.array_compact(F.transform(trimmed, build_line_struct))
    ).where(F.size("filled") > 0)
    return df.select(
        "doc_id", "digest", "filled.hashes", "filled.numbers", "filled.long"
    ).distinct()


def _build_fingerprints(
    hashed_df: DataFrame, window_size: int, frequent_copies: int
) -> DataFrame:
    """Return one row per window minimum, long line or frequent line, with the surrounding `hashes` and `numbers`.

    `left` and `right` are the inclusive bounds of the match in those arrays. Both initially point to the line itself.
    """
    radius = _max_match_lines(window_size)

    def window_argmin(start: Column) -> Column:
        hashes = F.slice("hashes", start + 1, window_size)
        return F.when(
            F.size(hashes) == window_size,
            start + F.array_position(hashes, F.array_min(hashes)) - 1,
        )

    def build_candidate(idx: Column) -> Column:
        def get_context(name: str) -> Column:
            return F.array(
                *(F.get(name, idx + offset) for offset in range(-radius, radius + 1))
            ).alias(name)

        is_minimum = F.array_contains(
            F.array(*(F.get("minima", idx - lag) for lag in range(window_size))), idx
        ).alias("chosen")
        line_fields = F.col("hashes")[idx].alias("hash"), F.col("long")[idx].alias(
            "long"
        )
        return F.struct(
            *line_fields, is_minimum, get_context("hashes"), get_context("numbers")
        )

    lines_df = with_columns_once(
        hashed_df, minima=F.transform(_line_numbers("hashes"), window_argmin)
    )
    lines_df = lines_df.select(
        "doc_id",
        "digest",
        F.inline(F.transform(_line_numbers("hashes"), build_candidate)),
    )
    counts_df = (
        hashed_df.select(F.inline(F.arrays_zip("hashes", "long")))
        .where("NOT long")
        .groupBy("hashes")
        .count()
    )
    frequent_df = materialize(
        counts_df.where(F.col("count") >= frequent_copies).toDF("hash", "copies")
    )
    frequent_df = (
        F.broadcast(frequent_df)
        if frequent_df.count() <= MAX_BROADCAST_KEYS
        else frequent_df
    )
    return (
        lines_df.join(frequent_df, "hash", "left")
        .withColumns(
            {
                "telling": F.col("long") | F.isnotnull("copies"),
                "left": F.lit(radius),
                "right": F.lit(radius),
            }
        )
        .where("chosen OR telling")
        .drop("hash", "long", "chosen", "copies")
    )


def _find_duplicate_lines(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """Return the line numbers to remove for each document that has duplicate lines."""
    matches = [materialize(_matching(fingerprints))]
    for _ in range(_max_match_lines(min_lines) - 1):
        matches.append(materialize(_matching(_extend_matches(matches[-1]))))
    matches.append(_matching(_extend_matches(matches[-1])))
    meets_threshold = F.col("telling") | (
        F.col("right") - F.col("left") + 1 >= min_lines
    )
    duplicates_df = reduce(DataFrame.union, matches).where(
        F.col("later") & meets_threshold
    )
    numbers = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    )
    return duplicates_df.groupBy("doc_id", "digest").agg(
        F.sort_array(numbers).alias("removed_lines")
    )


def _extend_matches(matches: DataFrame) -> DataFrame:
    """Extend each match by one line to the left or right. Left extensions come first so no run is generated twice."""
    return _to_the_left(
        matches.where(2 * F.col("right") + 1 == F.size("hashes"))
    ).union(_to_the_right(matches))


def _to_the_left(matches: DataFrame) -> DataFrame:
    return matches.withColumn("left", F.col("left") - 1).where(
        F.get("hashes", "left").isNotNull()
    )


def _to_the_right(matches: DataFrame) -> DataFrame:
    return matches.withColumn("right", F.col("right") + 1).where(
        F.get("hashes", "right").isNotNull()
    )


def _matching(places: DataFrame) -> DataFrame:
    """Keep occurrences whose lines from `left` to `right` are duplicated, flagging all but the earliest as `later`."""
    run_hash = F.xxhash64(
        F.slice("hashes", F.col("left") + 1, F.col("right") - F.col("left") + 1)
    )
    bounds = {
        "first_line": F.get("numbers", "left"),
        "last_line": F.get("numbers", "right"),
    }
    places = places.withColumns({"run": run_hash, **bounds})
    position = F.struct("doc_id", "digest", "first_line")
    repeated_df = (
        places.groupBy("run")
        .agg(F.min(position).alias("earliest"), F.count("*").alias("places"))
        .where("places > 1")
    )
    matched_df = join_lookup(places, repeated_df.drop("places"), "run")
    return matched_df.withColumn("later", position > F.col("earliest")).drop("earliest")


def _maximal_runs(numbers: Column) -> Column:
    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers,
            lambda number, idx: ~F.get(numbers, idx + step).eqNullSafe(number + step),
        )

    return F.arrays_zip(
        find_boundaries(-1).alias("first"), find_boundaries(1).alias("last")
    )


def _max_match_lines(min_lines: int) -> int:
    """Return the maximum number of lines to extend a match by.

    At least one, because a match must span two lines to cover the blank lines inside a duplicate run.
    """
    return max(min_lines - 1, 1)


def _line_numbers(lines: str) -> Column:
    return F.sequence(F.lit(0), F.size(lines) - 1)
