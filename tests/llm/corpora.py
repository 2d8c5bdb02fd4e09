"""Small synthetic corpora and reference implementations of the corpus operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from tests.support.frames import frame

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key block bucket start length size kept removed digest document row lines score features good fingerprint
    component_id matches item_id ids names kind identity words family n_lines vector tile""".split()


def documents(rows):
    """Build a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    return (
        frame(DOCUMENT_SCHEMA, rows)
        .repartition(3)
        .withColumns({name: F.lit("other") for name in CONFLICTING_COLUMNS})
    )


def load_sample_documents(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def make_random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghijклмno", k=rng.randint(1, 9)))
        for _ in range(num_words)
    )


def make_repetitive_corpus(seed, size=60):
    """Generate documents from a few shared passages, plus duplicates, periodic text, mixed whitespace and empty rows."""
    rng = random.Random(seed)
    passages = [make_random_text(i, 90) for i in range(5)]
    texts = [
        None,
        "",
        " \t\n",
        "a" * 700,
        "ha " * 200,
        passages[0],
        passages[0],
        f"{passages[1]}\n{passages[1]}",
    ]
    while len(texts) < size:
        parts = [
            rng.choice(passages)[rng.randrange(200) :][: rng.randrange(500)]
            for _ in range(3)
        ]
        texts.append(
            rng.choice([" ", "\n", " \t ", " "]).join(
                [*parts, make_random_text(rng.random(), 20)]
            )
        )
    return list(zip(rng.sample(range(-50, 1000), size), texts))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_flagged_spans(flags):
    return [
        (match.start(), len(match[0])) for match in re.finditer(b"\x01+", bytes(flags))
    ]


def reference_dedup_bytes(rows, length):
    """Map each document ID to its size in bytes, removed spans and remaining bytes."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"\x01" * length
            seen.add(data[start : start + length])
        result[doc_id] = (
            len(data),
            find_flagged_spans(removal_mask),
            bytes(byte for byte, flag in zip(data, removal_mask) if not flag),
        )
    return result


def reference_dedup_windows(rows, length):
    """Map each document ID to its word count, removed spans and remaining text."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in rows}
    windows_by_doc = {
        doc_id: list(zip(*(words[i:] for i in range(length))))
        for doc_id, words in words_by_doc.items()
    }
    counts = Counter(
        window for windows in windows_by_doc.values() for window in windows
    )
    result = {}
    for doc_id, words in words_by_doc.items():
        removal_mask = bytearray(len(words))
        for start, window in enumerate(windows_by_doc[doc_id]):
            if counts[window] > 1:
                removal_mask[start : start + length] = b"\x01" * length
        result[doc_id] = (
            len(words),
            find_flagged_spans(removal_mask),
            " ".join(word for word, flag in zip(words, removal_mask) if not flag),
        )
    return result


def reference_dedup_lines(
    rows, min_lines=3, long_line_chars=100, frequent_line_count=10
):
    """Map each document ID to its removed line numbers and remaining text, by extending every pair of equal lines."""
    corpus, seen_positions, removed_lines = [], defaultdict(list), defaultdict(set)
    for doc_id, text in sorted(rows):
        trimmed = (line.strip(" \t\v\f\r") for line in (text or "").split("\n"))
        corpus += [
            *((doc_id, line_no, line) for line_no, line in enumerate(trimmed) if line),
            (doc_id, None, doc_id),
        ]
    line_counts = Counter(line for *_, line in corpus)
    for pos, (doc_id, line_no, line) in enumerate(corpus):
        for prev_pos in seen_positions[line]:
            size = next(
                size
                for size in count(1)
                if corpus[pos + size][2] != corpus[prev_pos + size][2]
            )
            run = [run_line for *_, run_line in corpus[pos : pos + size]]
            if size >= min_lines or any(
                len(run_line) >= long_line_chars
                or line_counts[run_line] >= frequent_line_count
                for run_line in run
            ):
                removed_lines[doc_id].update(
                    range(line_no, corpus[pos + size - 1][1] + 1)
                )
        seen_positions[line].append(pos)

    def drop_removed_lines(doc_id, text):
        return text and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line_no not in removed_lines[doc_id]
        )

    return {
        doc_id: (sorted(removed_lines[doc_id]), drop_removed_lines(doc_id, text))
        for doc_id, text in rows
    }


def find_periodic_runs(symbols, min_repeats=4, min_length=6):
    """Return the (start, length, period) of every periodic run by checking each period at each position."""
    codes = np.unique(symbols, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(codes) // min_repeats + 1):
        min_matches = max(min_length, min_repeats * period) - period
        for match in re.finditer(
            b"\x01{%d,}" % min_matches, (codes[:-period] == codes[period:]).tobytes()
        ):
            periods.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapse_periodic_runs(words):
    """Return the periodic runs in `words` and the text with each run collapsed to its first period."""
    runs = find_periodic_runs(words)
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return runs, " ".join(
        word for pos, word in enumerate(words) if pos not in removed_positions
    )


def simhash(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, using an all-pairs breadth-first search."""
    labels = {}
    for root in sorted(nodes):
        queue = [] if root in labels else [root]
        labels.setdefault(root, root)
        for node in queue:
            for other in nodes:
                if other not in labels and has_edge(node, other):
                    labels[other] = root
                    queue.append(other)
    return labels
