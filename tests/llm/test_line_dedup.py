"""Tests for deduplicating runs of lines, keeping the first occurrence."""

import random

import duckdb
import pytest

from shiftdesk.llm import line_dedup, queries
from shiftdesk.llm.line_dedup import remove_repeated_lines
from shiftdesk.llm.statements import SQL_STATEMENTS
from tests.llm.corpora import (
    documents,
    make_random_text,
    load_sample_documents,
    reference_dedup_lines,
)
from tests.support.frames import assert_matches_sql, lookup, collect_sorted_rows


@pytest.mark.parametrize(
    "settings", [(3, 99, 999), (5, 4, 999), (4, 99, 160), (1, 99, 999)]
)
def test_winnowing_finds_all_duplicate_runs(settings):
    rng = random.Random(settings[0])
    lines = ["one", "two", " two\r", "три", "four", "", "  "]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(-5, 60)
    ]
    rows += [(70, None), (71, "same\n" * 40)]
    result_df = remove_repeated_lines(documents(rows), *settings)
    assert lookup(
        result_df, "document.doc_id", "removed_lines", "text"
    ) == reference_dedup_lines(rows, *settings)


@pytest.mark.parametrize("without", [None, "_to_the_left", "_to_the_right"])
def test_fingerprints_about_half_of_lines_and_requires_extension_in_both_directions(
    monkeypatch, without
):
    runs = [
        "\n".join(f"line {line_no} of {run}" for line_no in range(10))
        for run in range(20)
    ]
    rows = [
        (-1, "\n".join(runs)),
        *(
            (doc_id, f"top {doc_id}\n{run}\nend {doc_id}")
            for doc_id, run in enumerate(runs)
        ),
    ]
    original_matching = line_dedup._matching
    captured_dfs = []
    monkeypatch.setattr(
        line_dedup,
        "_matching",
        lambda positions_df: captured_dfs.append(positions_df)
        or original_matching(positions_df),
    )
    if without:
        monkeypatch.setattr(line_dedup, without, lambda matches_df: matches_df.limit(0))
    removed_runs = collect_sorted_rows(
        remove_repeated_lines(documents(rows)), "removed_runs"
    )
    assert (removed_runs == [([],), *[([(1, 10)],)] * 20]) == (without is None)
    assert 0.4 < captured_dfs[0].count() / (200 + 20 * 12) < 0.6


def test_removes_long_duplicate_lines_but_keeps_short_rare_lines_unless_min_lines_is_one():
    paragraph = make_random_text(1, 200)
    pair = f"{make_random_text(2, 30)}\n{make_random_text(3, 30)}"
    rows = [
        (1, paragraph),
        (2, paragraph),
        (3, f"{pair}\nEnd."),
        (4, f"own\n{pair}"),
        (5, "End.\nagain\nagain"),
    ]
    rows.append((6, f"{make_random_text(3, 30)}\nEnd.\nmore"))
    expected = {
        1: ([], paragraph),
        2: ([0], ""),
        3: ([], f"{pair}\nEnd."),
        4: ([1, 2], "own"),
        6: ([0, 1], "more"),
    }
    for min_lines, expected_short_lines in {
        line_dedup.MIN_LINES: ([], rows[4][1]),
        1: ([0, 2], "again"),
    }.items():
        result_df = remove_repeated_lines(documents(rows), min_lines)
        assert lookup(
            result_df, "document.doc_id", "removed_lines", "text"
        ) == expected | {5: expected_short_lines}


def test_query_and_sql_remove_blank_lines_only_inside_duplicate_runs(spark, tmp_path):
    a, b, c = (letter * line_dedup.LONG_LINE_CHARS for letter in "abc")
    rows = [
        (1, f"{a}\n{b}\n\n{c}"),
        (2, f"own\n\n{a}\n \n{b}\n\nmore"),
        (3, f"{c}\n\nlast"),
        (4, "\n"),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.line_dedup(spark, str(tmp_path))
    connection = duckdb.connect()
    assert collect_sorted_rows(result_df, "doc_id", "text") == [
        rows[0],
        (2, "own\n\n\nmore"),
        (3, "\nlast"),
        rows[3],
    ]
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").select(
        "doc_id, text"
    ).create_view("documents")
    assert_matches_sql(result_df, connection, SQL_STATEMENTS["line_dedup"])


def test_processes_long_text_without_truncation():
    text = "\n".join(f"line {line_no % 40_000}" for line_no in range(60_000))
    [(n_lines, removed_lines)] = collect_sorted_rows(
        remove_repeated_lines(documents([(1, text)])), "n_lines", "removed_lines"
    )
    assert n_lines == 60_000 and removed_lines == list(range(40_000, 60_000))


def test_handles_edge_case_rows_and_preserves_extra_columns():
    rows = [
        *[(1, "a\nb\nc"), (2, "a\nb\nc\nd")] * 2,
        (None, "a\nb\nc"),
        (2, "e"),
        (3, None),
    ]
    result_df = remove_repeated_lines(documents(rows))
    assert collect_sorted_rows(
        result_df, "document.doc_id", "text", "n_lines", "document.n_lines"
    ) == [
        (None, "a\nb\nc", 3, "other"),
        *[(1, "a\nb\nc", 3, "other")] * 2,
        *[(2, "d", 4, "other")] * 2,
        (2, "e", 1, "other"),
        (3, None, 0, "other"),
    ]
    assert collect_sorted_rows(remove_repeated_lines(documents([]))) == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    expected = reference_dedup_lines(load_sample_documents(data_dir))
    assert lookup(
        queries.line_dedup(spark, data_dir), "doc_id", "n_removed", "text"
    ) == {
        doc_id: (len(removed_lines), text)
        for doc_id, (removed_lines, text) in expected.items()
    }
