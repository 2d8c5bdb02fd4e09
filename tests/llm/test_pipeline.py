"""Tests for the corpus pipeline stages, from raw documents to tokens."""

import hashlib
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shiftdesk.llm.queries import QUALITY_THRESHOLD, fit_quality_model, read_table
from tests.llm.corpora import (
    documents,
    make_random_text,
    simhash,
    reference_dedup_lines,
)
from tests.support.frames import frame, lookup, collect_sorted_rows

STAGES = dict(corpus_pipeline.STAGES)


def write_sample_with_near_duplicates(data_dir, folder):
    """Write the sample data plus synthetic double-spaced copies that line dedup misses but SimHash detects."""
    sample = pq.read_table(f"{data_dir}/documents.parquet")
    copies = sample.slice(0, 10).to_pylist()
    for row in copies:
        text = row["text"].replace(" ", "  ")
        row.update(doc_id=row["doc_id"] + 1_000_000, text=text, n_chars=len(text))
    pq.write_table(
        pa.Table.from_pylist(sample.to_pylist() + copies, sample.schema),
        folder / "documents.parquet",
    )
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    data_dir = write_sample_with_near_duplicates(data_dir, tmp_path)
    tokens_df = corpus_pipeline.run(spark, data_dir)
    output_dir = tokens_df.inputFiles()[0].rsplit("/", 2)[0]
    raw_df = read_table(spark, data_dir, "documents")
    stage_dfs = [read_table(spark, output_dir, name) for name in list(STAGES)[:-1]]
    assert all(df.dtypes == raw_df.dtypes for df in stage_dfs)
    filtered, line_deduped, near_deduped, decontaminated = (
        lookup(df, "doc_id", "text") for df in stage_dfs
    )

    assert (
        0.8 * raw_df.count() < len(filtered) < raw_df.count()
        and filtered.items() <= lookup(raw_df, "doc_id", "text").items()
    )
    expected = reference_dedup_lines(filtered.items())
    assert line_deduped == {
        doc_id: text
        for doc_id, (removed, text) in expected.items()
        if not removed or text.strip()
    }
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_rows(stage_dfs[1], "text", "n_chars")
    )
    assert decontaminated.items() < near_deduped.items() < line_deduped.items()
    fingerprints = [simhash(text) for text in near_deduped.values()]
    assert all(
        (left ^ right).bit_count() > 3
        for i, left in enumerate(fingerprints)
        for right in fingerprints[:i]
    )
    benchmark_items = [
        text
        for (text,) in collect_sorted_rows(
            read_table(spark, data_dir, "benchmark"), "text"
        )
    ]
    assert not any(
        item in text for item in benchmark_items for text in decontaminated.values()
    )
    digests = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in decontaminated.items()
    }
    assert lookup(tokens_df, "doc_id", "decoded_sha256") == digests


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name):
    input_df = documents(
        [
            (1, None),
            (2, ""),
            (3, "Twice."),
            (3, "Twice."),
            (None, "No id."),
            (4, make_random_text(1, 100_000)),
        ]
    )
    result, expected = STAGES[name](spark, input_df, data_dir), collect_sorted_rows(
        input_df
    )
    if name == "byte_bpe":
        digests = [
            (doc_id, hashlib.sha256((text or "").encode()).hexdigest())
            for doc_id, text, *_ in expected
        ]
        assert collect_sorted_rows(result, "doc_id", "decoded_sha256") == digests
    else:
        if name == "quality_classifier":
            expected = collect_sorted_rows(
                input_df.where(
                    fit_quality_model(spark, data_dir).score("text")
                    >= QUALITY_THRESHOLD
                )
            )
        elif name == "simhash_near_dedup":
            expected = [row for row in dict.fromkeys(expected) if row[0] != 2]
        assert (
            result.dtypes == input_df.dtypes and collect_sorted_rows(result) == expected
        )
    assert collect_sorted_rows(STAGES[name](spark, input_df.limit(0), data_dir)) == []


def test_line_dedup_drops_emptied_documents_and_updates_n_chars(spark):
    rows = [
        (1, "a\nb\nc", None),
        (2, "a\nb\nc\n", 6),
        (3, "a\nb\nc\nown", 9),
        (4, "", 0),
        (5, None, None),
    ]
    deduped_df = corpus_pipeline.drop_repeated_lines(
        spark, frame("doc_id long, text string, n_chars long", rows), ""
    )
    assert collect_sorted_rows(deduped_df) == [rows[0], (3, "own", 3), *rows[3:]]


@pytest.mark.parametrize("n_lines", [1, 2])
def test_line_dedup_keeps_only_first_occurrence_of_shared_passage(spark, n_lines):
    passage = "\n".join(
        make_random_text(f"passage {line}", 60 // n_lines) for line in range(n_lines)
    )
    unique_lines = {
        doc_id: (
            make_random_text(f"above {doc_id}", 80),
            make_random_text(f"below {doc_id}", 80),
        )
        for doc_id in (1, 2, 3)
    }
    rows = [
        (doc_id, f"{above}\n{passage}\n{below}")
        for doc_id, (above, below) in unique_lines.items()
    ]
    deduped_df = STAGES["line_dedup"](spark, documents([*rows, (4, passage)]), "")
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[0],
        (2, "\n".join(unique_lines[2])),
        (3, "\n".join(unique_lines[3])),
    ]


def test_decontamination_detects_item_partially_removed_by_line_dedup(spark, tmp_path):
    # Synthetic benchmark items: a question with its answer, and a Chinese question.
    question = make_random_text("question", 30)
    answer = make_random_text("answer", 30)
    chinese_question = "一列火车每小时行驶六十公里三小时后它走了多远"
    rows = [
        (1, f"{make_random_text(1, 50)}\n{question}"),
        (2, f"{question}\n{answer}\n{make_random_text(2, 50)}"),
    ]
    rows += [
        (3, f"{question}\n{answer}\n{make_random_text(3, 50)}"),
        (4, f"老师问{chinese_question}呢"),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = frame(
        "item_id long, text string",
        [(1, f"{question}\n{answer}"), (2, chinese_question)],
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    deduped_df = STAGES["line_dedup"](spark, documents(rows), "")
    assert collect_sorted_rows(
        STAGES["benchmark_decontamination"](spark, deduped_df, str(tmp_path)),
        "doc_id",
        "text",
    ) == [
        rows[0],
        (3, make_random_text(3, 50)),
    ]
