"""Tests for SimHash fingerprints, Hamming-ball pair search and near-duplicate groups."""

import random

import pytest

from shiftdesk.llm import queries
from shiftdesk.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpora import (
    find_connected_components,
    documents,
    make_random_text,
    load_sample_documents,
    simhash,
)
from tests.support.frames import frame, lookup, collect_sorted_rows

ALL_BITS = (1 << 64) - 1


def distance(left, right):
    return ((left ^ right) & ALL_BITS).bit_count()


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_hamming_ball_pairs_yield_same_components_as_brute_force(max_distance):
    rng, fingerprints = random.Random(max_distance), set()
    for centre in [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(150))]:
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for _ in range(3)
        )
        fingerprints |= {(centre ^ mask) - (1 << 63) for mask in (0, *flip_masks)}
    pairs = set(
        collect_sorted_rows(
            find_near_duplicate_pairs(
                frame("fingerprint long", [[value] for value in fingerprints]),
                max_distance,
            )
        )
    )
    assert all(
        low < high
        and distance(low, high) <= max_distance
        and {low, high} <= fingerprints
        for low, high in pairs
    )
    assert find_connected_components(
        fingerprints, lambda a, b: (min(a, b), max(a, b)) in pairs
    ) == find_connected_components(
        fingerprints, lambda a, b: distance(a, b) <= max_distance
    )


def test_fingerprints_of_short_empty_and_very_long_texts():
    texts = [
        None,
        "",
        " \n",
        "One",
        "ONE\ttwo",
        "a b c",
        "a b c d",
        "É é x  y z",
        "x " * 9,
        make_random_text(1, 270_000),
    ]
    actual = lookup(
        find_near_duplicate_groups(documents(enumerate(texts))),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert [actual[doc_id][0] & ALL_BITS for doc_id in range(len(texts))] == [
        simhash(text) for text in texts
    ]
    assert [actual[doc_id][1] for doc_id in range(4)] == [0, 0, 0, 3]


def test_dedup_keeps_one_document_per_group_and_preserves_columns():
    long_text = make_random_text(1, 3000)
    other_text = make_random_text(2, 50)
    rows = [
        (5, long_text),
        *[(3, f"{long_text} end")] * 2,
        (None, long_text),
        (7, other_text),
        (None, "alone"),
        (9, None),
        (8, ""),
    ]
    deduped_df = drop_near_duplicates(documents(rows))
    assert deduped_df.columns == documents(rows).columns
    assert collect_sorted_rows(deduped_df, "doc_id", "fingerprint") == [
        (None, "other"),
        (3, "other"),
        (7, "other"),
        (8, "other"),
    ]
    groups = collect_sorted_rows(
        find_near_duplicate_groups(documents(rows)), "doc_id", "component_id"
    )
    assert groups == [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
        (5, 3),
        (7, 7),
        (8, 8),
        (9, 8),
    ]


def test_empty_input_returns_no_rows():
    assert collect_sorted_rows(find_near_duplicate_groups(documents([]))) == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in load_sample_documents(data_dir)
    }
    component_ids = find_connected_components(
        fingerprints, lambda a, b: distance(fingerprints[a], fingerprints[b]) <= 3
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, data_dir)) == expected
