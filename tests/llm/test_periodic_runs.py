"""Tests for finding and collapsing periodic runs of words. All repetitive text is synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from shiftdesk.llm.internal_matching import NO_POSITION, WaveletTree, build_suffix_array
from shiftdesk.llm.periodic_runs import collapse_runs, find_runs
from tests.llm.corpora import (
    collapse_periodic_runs,
    documents,
    make_random_text,
    make_repetitive_corpus,
    find_periodic_runs,
    split_words,
)
from tests.support.frames import sort_rows, collect_sorted_rows


def found(symbols, min_repeats, min_length):
    start, end, period = find_runs(np.array(symbols, np.int64), min_repeats, min_length)
    return list(zip(start.tolist(), (end - start).tolist(), period.tolist()))


def make_nested_repeats(rng, depth):
    """Generate randomly trimmed nested repeats whose repeating units are themselves periodic."""
    if not depth:
        return rng.choices(range(3), k=rng.randint(1, 2))
    unit = make_nested_repeats(rng, depth - 1) + rng.choices(
        range(3), k=rng.randint(0, 2)
    )
    repeated = unit * rng.choice([1, 3, 4, 5, 6, 40 if len(unit) < 4 else 4])
    return (
        repeated[rng.randrange(len(unit)) : len(repeated) - rng.randrange(len(unit))]
        or unit
    )


@pytest.mark.parametrize("size", [0, 1, 64, 300])
def test_index_finds_next_occurrence_of_every_repeated_dyadic_block(size):
    text = random.Random(size).choices(range(2), [5, 1], k=size)
    suffixes, blocks = build_suffix_array(np.array(text, np.int64))
    assert suffixes.tolist() == sorted(range(size), key=lambda pos: text[pos:])
    occurrences = {
        (start, width): [
            pos
            for pos in range(size)
            if text[pos : pos + width] == text[start : start + width]
        ]
        for width in (1 << level for level in range(9))
        for start in range(0, size - width + 1, width)
    }
    indexed_blocks = list(zip(blocks.start.tolist(), blocks.width.tolist()))
    assert sorted(indexed_blocks) == sorted(
        block for block in occurrences if len(occurrences[block]) > 1
    )
    successors = [
        next((pos for pos in occurrences[block] if pos >= block[0] + 3), NO_POSITION)
        for block in indexed_blocks
    ]
    assert (
        WaveletTree(suffixes)
        .successor(blocks.low, blocks.high, blocks.start + 3)
        .tolist()
        == successors
    )


@pytest.mark.parametrize("min_repeats, min_length", [(3, 1), (4, 6)])
def test_runs_match_brute_force_on_all_short_binary_texts(min_repeats, min_length):
    texts = list(product(range(2), repeat=13))
    expected = [
        (13 * i + start, *run)
        for i, text in enumerate(texts)
        for start, *run in find_periodic_runs(text, min_repeats, min_length)
    ]
    symbols = [2 * i + bit for i, text in enumerate(texts) for bit in text]
    assert found(symbols, min_repeats, min_length) == expected


@pytest.mark.parametrize("min_repeats, min_length", [(3, 1), (4, 6), (7, 30)])
def test_nested_runs_match_brute_force(min_repeats, min_length):
    rng = random.Random(min_repeats)
    texts = [
        [9] * rng.randrange(9) + make_nested_repeats(rng, rng.randint(1, 4))
        for _ in range(200)
    ]
    texts += [
        [2] * shift + ([0] * zeros + [1]) * 5
        for zeros in range(1, 50, 3)
        for shift in range(0, 32, 5)
    ]
    for text in texts:
        assert found(text, min_repeats, min_length) == find_periodic_runs(
            text, min_repeats, min_length
        )


def test_collapse_requires_min_repeats_and_length_and_keeps_first_period():
    rows = [
        (1, "ha " * 5),
        (2, "so\tha\n" + "ha " * 5),
        (3, "a b a b a b a"),
        (4, "a b a b a b a b a c"),
    ]
    rows.append((5, "ha " * 5))
    assert collect_sorted_rows(
        collapse_runs(documents(rows)), "doc_id", "runs", "text"
    ) == [
        (1, [], "ha ha ha ha ha"),
        (2, [(1, 6, 1)], "so ha"),
        (3, [], "a b a b a b a"),
        (4, [(0, 9, 2)], "a b c"),
        (5, [], "ha ha ha ha ha"),
    ]
    with pytest.raises(ValueError, match="three repeats"):
        collapse_runs(documents(rows), min_repeats=2)


def test_edge_case_rows_match_brute_force():
    rows = [
        *make_repetitive_corpus(1),
        *[(7, "да нет " * 4)] * 2,
        (7, "other"),
        (None, "x\xa0y " * 6),
    ]
    expected = [
        (doc_id, len(split_words(text)), *collapse_periodic_runs(split_words(text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(collapse_runs(documents(rows))) == sort_rows(expected)
    assert collect_sorted_rows(collapse_runs(documents([]))) == []
    assert collect_sorted_rows(collapse_runs(documents([(1, None)]))) == [
        (1, 0, [], "")
    ]


def test_very_long_texts_and_periods_are_not_truncated():
    passage = " ".join(
        f"{word}{i}" for i, word in enumerate(make_random_text(1, 50_000).split())
    )
    rows = [(1, "ha " * 300_000), (2, f"first {' '.join([passage] * 4)} last")]
    assert collect_sorted_rows(collapse_runs(documents(rows)), "runs", "text") == [
        ([(0, 300_000, 1)], "ha"),
        ([(1, 200_000, 50_000)], f"first {passage} last"),
    ]
