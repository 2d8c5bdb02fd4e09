"""Tests for suffix-array dedup, substring dedup and their shared partitioning."""

import hashlib
from collections import defaultdict
from itertools import islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftdesk.llm import queries
from shiftdesk.llm.minimisers import WindowedCorpus, WindowConfig
from shiftdesk.llm.substring_dedup import remove_repeated_windows
from shiftdesk.llm.suffix_dedup import SuffixArray, remove_repeats, repeat_groups
from shiftdesk.llm.texts import WordBatch
from tests.llm import corpora
from tests.llm.corpora import documents, make_random_text
from tests.support.frames import lookup, collect_sorted_rows


def digest(data):
    return hashlib.sha256(data).hexdigest()


def maximal_repeats(texts, min_length):
    """Return each maximal repeat's length and its (text index, start) occurrences, computed by brute force."""
    occurrences, repeats = defaultdict(list), []
    for text_index, text in enumerate(texts):
        padded = [("start", text_index), *text, ("end", text_index)]
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                occurrences[text[start:end]].append(
                    ((text_index, start), padded[start], padded[end + 1])
                )
    for repeat, contexts in occurrences.items():
        positions, prev_symbols, next_symbols = zip(*contexts)
        if len(set(prev_symbols)) > 1 and len(set(next_symbols)) > 1:
            repeats.append((len(repeat), list(positions)))
    return sorted(repeats)


def collect_occurrences(groups_df):
    occurrences = F.sort_array(F.collect_list(F.struct("doc_id", "start")))
    return collect_sorted_rows(
        groups_df.groupBy("group_id", "length").agg(occurrences).drop("group_id")
    )


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(st.text("ab", min_size=2, max_size=14), min_size=1, max_size=4))
def test_interval_traversal_finds_all_maximal_repeats_and_occurrences(texts):
    fragments = pa.table(
        {"doc_id": range(len(texts)), "start": [0] * len(texts), "packed": texts}
    )
    index = SuffixArray.of_all_windows(fragments, 2)
    actual = []
    for ranks, lengths, sizes in index.maximal_repeats():
        occurrences = zip(*index.in_corpus(index.places[ranks]).values())
        actual += [
            (length, sorted(islice(occurrences, size)))
            for length, size in zip(lengths, sizes)
        ]
    assert sorted(actual) == maximal_repeats(texts, 2)


@pytest.mark.parametrize("limits", [{}, {"bucket_limit": 2, "subtree_bytes": 600}])
def test_repeat_groups_match_maximal_repeats(limits):
    texts = [
        (text or "")[:400] for _, text in corpora.make_repetitive_corpus(1, size=30)
    ]
    expected = maximal_repeats([text.encode() for text in texts], 30)
    assert (
        collect_occurrences(repeat_groups(documents(enumerate(texts)), 30, **limits))
        == expected
    )


def test_group_split_across_tasks_keeps_all_occurrences():
    passage = make_random_text("hot", 12)
    suffixes = [make_random_text(seed, 4) for seed in range(3)]
    # Only one copy has a different preceding byte, so most splits of the bucket cannot tell the passage is maximal.
    texts = [
        f"{make_random_text('lead', 9)}{'+' if n else '-'}{passage}{suffixes[n % 3]}{n % 7}"
        for n in range(60)
    ]
    groups_df = repeat_groups(
        documents(enumerate(texts)), 30, bucket_limit=8, subtree_bytes=1_000
    ).checkpoint()
    assert collect_occurrences(groups_df) == maximal_repeats(
        [text.encode() for text in texts], 30
    )
    repeated_bytes = F.substring(
        F.lit(texts)[F.col("doc_id").cast("int")].cast("binary"),
        F.col("start") + 1,
        "length",
    )
    assert groups_df.where(F.col("group_id") != F.xxhash64(repeated_bytes)).isEmpty()


@pytest.mark.parametrize(
    "length, bucket_limit", [(100, 16384), (100, 3), (7, 20), (1, 50)]
)
def test_remove_repeats_matches_brute_force(length, bucket_limit):
    rows = corpora.make_repetitive_corpus(length + bucket_limit)
    result = remove_repeats(documents(rows), length, bucket_limit)
    assert lookup(
        result, "doc_id", "n_bytes", "removed", "kept"
    ) == corpora.reference_dedup_bytes(rows, length)


@pytest.mark.parametrize(
    "length, bucket_limit", [(35, 16384), (35, 2), (4, 10), (1, 50)]
)
def test_remove_repeated_windows_matches_brute_force(length, bucket_limit):
    rows = corpora.make_repetitive_corpus(length + bucket_limit)
    result = remove_repeated_windows(documents(rows), length, bucket_limit)
    assert lookup(
        result, "doc_id", "n_words", "removed", "text"
    ) == corpora.reference_dedup_windows(rows, length)


def test_group_covers_full_repeat_and_all_occurrences():
    passage = make_random_text("shared", 3_000)
    extension = make_random_text("more", 40)
    rows = [
        (
            n,
            f"{make_random_text(n, 10 * n)}{n}{passage}{extension * (n < 2)}{n}{make_random_text(n + 0.5, 30)}",
        )
        for n in range(6)
    ]
    starts = [(n, text.encode().index(passage.encode())) for n, text in rows]
    expected = [
        (len(passage.encode()), starts),
        (len(f"{passage}{extension}".encode()), starts[:2]),
    ]
    assert collect_occurrences(repeat_groups(documents(rows))) == expected


def test_very_long_texts_are_not_truncated():
    long_text = make_random_text("long", 80_000)
    tail = make_random_text("tail", 50)
    rows = [
        (1, f"{long_text} {tail}"),
        (2, f"{'z ' * 70_000}{tail}"),
        (3, long_text[-200_000:]),
    ]
    assert lookup(
        remove_repeats(documents(rows)), "doc_id", "n_bytes", "removed", "kept"
    ) == (corpora.reference_dedup_bytes(rows, 100))
    assert lookup(
        remove_repeated_windows(documents(rows)), "doc_id", "n_words", "removed", "text"
    ) == (corpora.reference_dedup_windows(rows, 35))


def test_handles_duplicate_rows_duplicate_ids_and_null_ids():
    first = make_random_text(1, 40)
    second = make_random_text(2, 40)
    docs_df = documents(
        [
            (1, first),
            (1, first),
            (None, first),
            (2, f"a {second}"),
            (2, f"b {second}"),
            (None, None),
        ]
    )
    actual = [
        (doc_id, data.decode())
        for doc_id, data in collect_sorted_rows(
            remove_repeats(docs_df), "doc_id", "kept"
        )
    ]
    assert actual == [
        (None, ""),
        (None, first),
        (1, first),
        (2, f"a {second}"),
        (2, "b"),
    ]
    actual = collect_sorted_rows(remove_repeated_windows(docs_df), "doc_id", "text")
    assert actual == [(None, ""), (None, first), (1, first), (2, "a"), (2, "b")]


@pytest.mark.parametrize(
    "operator", [remove_repeats, repeat_groups, remove_repeated_windows]
)
def test_empty_input_returns_no_rows(operator):
    assert collect_sorted_rows(operator(documents([]))) == []


def test_hot_passage_is_spread_across_buckets_to_avoid_skew():
    def count_by_bucket(fragments):
        yield from fragments.group_by("bucket").aggregate(
            [([], "count_all")]
        ).to_batches()

    rows = [
        (
            doc_id,
            f"{make_random_text(doc_id, 9)} {make_random_text('hot', 50)} {make_random_text(-doc_id - 0.5, 9)}",
        )
        for doc_id in range(600)
    ]
    corpus = WindowedCorpus(
        documents(rows), WindowConfig(WordBatch.of, 35, 7, bucket_limit=30)
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                corpus.examine(count_by_bucket, "bucket long, count_all long")
            )
        )
        < 60
    )


def test_texts_are_shuffled_once(spark, data_dir):
    result = queries.suffix_array_dedup(spark, data_dir)
    result.collect()
    final_plan = result._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert final_plan.count("FileScan") == 1


def test_queries_match_brute_force_on_sample_data(spark, data_dir):
    rows = corpora.load_sample_documents(data_dir)
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, data_dir)) == [
        (doc_id, size, size - len(deduped), len(spans), digest(deduped))
        for doc_id, (size, spans, deduped) in corpora.reference_dedup_bytes(
            rows, 100
        ).items()
    ]
    assert collect_sorted_rows(queries.substring_dedup(spark, data_dir)) == sorted(
        (doc_id, size, sum(length for _, length in spans), digest(deduped.encode()))
        for doc_id, (size, spans, deduped) in corpora.reference_dedup_windows(
            rows, 35
        ).items()
    )
