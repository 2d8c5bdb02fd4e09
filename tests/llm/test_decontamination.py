"""Tests for detecting and removing benchmark contamination."""

import random

import pyarrow.parquet as pq
import pytest
import regex

from shiftdesk.llm import queries
from shiftdesk.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import documents, make_random_text, load_sample_documents
from tests.support.frames import frame, collect_sorted_rows
from tests.support.work import recorded_work

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_matches(rows, items, threshold=0.8):
    def make_shingles(words, width):
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    def tokenize(text):
        return regex.findall(r"[\pL\pN]+", (text or "").casefold())

    matches, items = [], [
        (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
    ]
    for doc_id, text in rows:
        doc_words = tokenize(text)
        doc_shingles = {
            width: make_shingles(doc_words, width)
            for width in {min(5, len(words)) for _, words in items}
        }
        for item_id, words in items:
            item_shingles = make_shingles(words, min(5, len(words)))
            if (overlap := len(item_shingles & doc_shingles[min(5, len(words))])) / len(
                item_shingles
            ) >= threshold:
                matches.append(
                    (
                        doc_id,
                        item_id,
                        overlap,
                        len(item_shingles),
                        overlap / len(item_shingles),
                    )
                )
    return sorted(matches)


@pytest.mark.parametrize(
    "threshold, index_bytes", [(0.8, 1 << 20), (0.5, 4000), (1.0, 1 << 20)]
)
def test_sketches_have_no_false_negatives_for_any_item_size(threshold, index_bytes):
    rng = random.Random(1)
    sizes = [3, 4, 5, 6, 9, 20, 39, 70, 300] * 3
    items = [
        (item_id, make_random_text(f"item {item_id}", size))
        for item_id, size in enumerate(sizes)
    ]
    rows = []
    for doc_id in range(300):
        words = [
            word if rng.random() > 0.03 else "changed"
            for word in rng.choice(items)[1].split()
        ]
        words.insert(
            rng.randrange(len(words)), make_random_text(doc_id, rng.choice([0, 0, 400]))
        )
        rows.append((doc_id, f"{make_random_text(doc_id, 20)} {' '.join(words)}"))
    expected = brute_force_matches(rows, items, threshold)
    args = documents(rows), frame(BENCHMARK_SCHEMA, items), 5, threshold, index_bytes
    assert (
        50 < len(expected) < 290
        and collect_sorted_rows(find_contamination(*args)) == expected
    )
    clean_ids = sorted(set(range(300)) - {row[0] for row in expected})
    assert collect_sorted_rows(drop_contaminated(*args), "doc_id", "key") == [
        (doc_id, "other") for doc_id in clean_ids
    ]


def test_ignores_case_and_punctuation_at_end_of_long_text():
    benchmark_df = frame(
        BENCHMARK_SCHEMA, [(1, "Wie heißt der größte Fluss, der durch Köln fließt?")]
    )
    rows = [
        (
            1,
            f"{make_random_text(1, 300_000)} «WIE HEISST der GRÖSSTE Fluss — der durch\nKÖLN fliesst»",
        ),
        (2, make_random_text(1, 99)),
    ]
    assert collect_sorted_rows(find_contamination(documents(rows), benchmark_df)) == [
        (1, 1, 5, 5, 1.0)
    ]


def test_finds_items_in_scripts_without_word_spacing():
    # Synthetic questions in Chinese, Japanese and Thai.
    items = [
        "一列火车每小时行驶60公里，三小时后它走了多远？",
        "りんごが三つあります全部でいくつですか",
        "รถไฟวิ่งได้ไกลเท่าไร",
    ]
    rows = [
        (0, f"é老师问{items[0][:-1]}呢"),
        (1, f"{items[1]}と聞いた"),
        (2, f"ครูถามว่า{items[2]}"),
        (3, "一列火车"),
    ]
    matches_df = find_contamination(
        documents(rows).coalesce(1), frame(BENCHMARK_SCHEMA, enumerate(items))
    )
    assert collect_sorted_rows(matches_df, "doc_id", "item_id", "containment") == [
        (i, i, 1.0) for i in range(3)
    ]


def test_very_short_items_are_reported_without_dropping_documents():
    docs_df = documents([(1, "Yes, of course.")])
    benchmark_df = frame(BENCHMARK_SCHEMA, [(1, "yes"), (2, "Of course")])
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df), "item_id"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df)
    ) == collect_sorted_rows(docs_df)


def test_shared_prefix_does_not_cause_quadratic_shuffle():
    def count_shuffled_rows(num_rows):
        prefix = "which of the following statements is the most accurate"
        items, rows = (
            [
                (i, f"{prefix} {make_random_text(f'{side} {i}', 6)}")
                for i in range(num_rows)
            ]
            for side in "ab"
        )
        with recorded_work() as metrics:
            matches_df = find_contamination(
                documents([*rows, items[7]]),
                frame(BENCHMARK_SCHEMA, items),
                index_bytes=20_000,
            )
            assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [(7, 7)]
        return metrics.shuffled_rows

    assert 0 < count_shuffled_rows(1_000) < 2.3 * count_shuffled_rows(500)


def test_handles_edge_case_rows_in_corpus_and_benchmark():
    item = make_random_text("item", 20)
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!")],
    )
    docs_df = documents(
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "?!"), (4, "?!")]
    )
    assert collect_sorted_rows(
        find_contamination(docs_df, benchmark_df), "doc_id", "item_id"
    ) == [(None, None), (None, 1), (1, None), (1, 1)]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "matches"
    ) == [(doc_id, "other") for doc_id in (2, 3, 4, 4)]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, frame(BENCHMARK_SCHEMA))
    ) == collect_sorted_rows(docs_df)
    assert collect_sorted_rows(find_contamination(documents([]), benchmark_df)) == []


def test_large_benchmark_is_not_collected_and_corpus_is_scanned_at_most_twice(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    items = [
        (item_id, make_random_text(f"item {item_id}", 1 + item_id % 70))
        for item_id in range(200)
    ]
    rows = [
        (item_id, f"{make_random_text(item_id, 20)} {text}")
        for item_id, text in items[::5]
    ]
    rows += [
        (500, " ".join(text for _, text in items)),
        (501, make_random_text(501, 50)),
    ]
    benchmark_df = frame(BENCHMARK_SCHEMA, items)
    rows_read = spark.sparkContext.accumulator(0)
    collected_tables = []
    to_arrow = type(benchmark_df).toArrow

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_to_arrow(df):
        collected_tables.append(to_arrow(df))
        return collected_tables[-1]

    docs_df = documents(rows).mapInArrow(count_rows_read, documents(rows).schema)
    with monkeypatch.context() as patch:
        patch.setattr(type(benchmark_df), "toArrow", spy_to_arrow)
        matches_df = find_contamination(docs_df, benchmark_df, index_bytes=8000)
    assert collect_sorted_rows(matches_df) == brute_force_matches(rows, items)
    assert (
        sum(table.nbytes for table in collected_tables)
        < 20_000
        < sum(len(text) for _, text in items)
    )
    assert rows_read.value <= 2 * len(rows)


def test_edge_case_rows_give_same_results_with_large_benchmark():
    item = make_random_text("item", 20)
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        [
            (1, item),
            (1, item),
            (1, "short"),
            (None, item),
            (2, None),
            (3, ""),
            (4, "?!"),
        ],
    )
    docs_df = documents(
        [
            (1, item),
            (1, item),
            (1, "clean"),
            (None, item),
            (None, "Short!"),
            (2, None),
            (3, ""),
        ]
    )
    for transform in (find_contamination, drop_contaminated):
        assert collect_sorted_rows(
            transform(docs_df, benchmark_df, index_bytes=8)
        ) == collect_sorted_rows(transform(docs_df, benchmark_df))
    assert (
        collect_sorted_rows(
            find_contamination(documents([]), benchmark_df, index_bytes=8)
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_contamination(
                docs_df, frame(BENCHMARK_SCHEMA, [(1, "?!")]), index_bytes=8
            )
        )
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    items = [
        (row["item_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    assert collect_sorted_rows(
        queries.benchmark_contamination(spark, data_dir)
    ) == brute_force_matches(load_sample_documents(data_dir), items)
