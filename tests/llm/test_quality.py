"""Tests for the quality classifier."""

import random
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftdesk.llm import quality, queries
from shiftdesk.llm.quality import (
    FeatureSets,
    dual_coordinate_descent,
    fit_svm,
    train_quality_model,
)
from shiftdesk.llm.texts import TextBatch
from tests.llm.corpora import documents, make_random_text, split_words
from tests.support.frames import frame, lookup, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_spam(seed):
    """Generate synthetic spam text."""
    return make_random_text(seed, 30).upper().replace(" ", "!! ")


def scores(model, texts):
    scored_df = documents(enumerate(texts)).select(
        "doc_id", model.score("text").alias("score")
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


def make_labeled_texts(seed, count):
    """Generate texts and labels. Positives favor the first half of the vocabulary; no n-gram hashes collide."""
    rng = random.Random(seed)
    vocabulary = "the report Shows a café rise, 2024 BUY now!! $$$ click x9".split()
    is_positive = np.arange(count) % 2 == 1
    word_weights = (
        [3] * 6 + [1] * 6 if label else [1] * 6 + [3] * 6 for label in is_positive
    )
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 12)))
        for weights in word_weights
    ], is_positive


def plain_grams(text):
    words = [word.encode() for word in split_words(text)]
    shapes = [word[:1] + (word[:1] + word)[-2:] for word in words]
    for pattern, replacement in (
        (rb"[a-z]", b"a"),
        (rb"[A-Z]", b"A"),
        (rb"[0-9]", b"0"),
        (rb"[\x80-\xff]", b"\x80"),
    ):
        shapes = [re.sub(pattern, replacement, shape) for shape in shapes]
    shapes = [
        (shape, word == prev_word)
        for shape, word, prev_word in zip(shapes, words, [None, *words])
    ]
    ngram_specs = [(words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 3)]
    return {
        tuple(symbols[i : i + n])
        for symbols, n in ngram_specs
        for i in range(len(symbols) - n + 1)
    }


def reference_svm_margins(train_texts, is_positive, test_texts):
    """Return margins from a dense SVM on unhashed n-grams, solving the dual by projected gradient descent."""
    ngrams = [
        ngram
        for ngram, count in Counter(
            g for text in train_texts for g in plain_grams(text)
        ).items()
        if count >= 3
    ]
    indicators = np.array(
        [
            [ngram in text_ngrams for ngram in ngrams]
            for text_ngrams in map(plain_grams, [*train_texts, *test_texts])
        ],
        float,
    )
    pos_counts, neg_counts = (
        indicators[: len(train_texts)][mask].sum(axis=0) + 1
        for mask in (is_positive, ~is_positive)
    )
    scaled = indicators * np.log(
        (pos_counts / pos_counts.sum()) / (neg_counts / neg_counts.sum())
    )
    scaled /= np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-6)
    vectors = np.column_stack([scaled, np.ones(len(scaled))])
    signed = vectors[: len(train_texts)] * np.where(is_positive, 1, -1)[:, None]
    kernel = signed @ signed.T
    multipliers = np.zeros(len(train_texts))
    step = 1 / np.linalg.norm(kernel, 2)
    for _ in range(5000):
        multipliers = np.clip(multipliers - step * (kernel @ multipliers - 1), 0, 1)
    return vectors[len(train_texts) :] @ (multipliers @ signed)


def test_hashed_features_preserve_ngram_overlap():
    texts = [*make_labeled_texts(1, 40)[0], "", None, " a\ta\na "]
    feature_sets = FeatureSets.of(TextBatch.of(pa.array(texts)))
    hashed = [
        set(features)
        for features in np.split(
            feature_sets.features, np.cumsum(feature_sets.counts)[:-1]
        )
    ]
    unhashed = [plain_grams(text) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


def test_margins_and_scores_match_reference_at_convergence(monkeypatch):
    strict_solver = partial(dual_coordinate_descent, tolerance=1e-5, epochs=5000)
    monkeypatch.setattr(quality, "dual_coordinate_descent", strict_solver)
    (train_texts, is_positive), test_texts = make_labeled_texts(1, 150), [
        *make_labeled_texts(2, 60)[0],
        "",
        "Unseen.",
    ]
    expected = reference_svm_margins(train_texts, is_positive, test_texts)
    train_features, test_features = (
        FeatureSets.of(TextBatch.of(pa.array(texts)))
        for texts in (train_texts, test_texts)
    )
    assert fit_svm(train_features, is_positive, 1.0).margins(
        test_features
    ) == pytest.approx(expected, abs=0.005)

    labels_df = frame(LABEL_SCHEMA, list(enumerate(is_positive.astype(int).tolist())))
    probabilities = np.array(
        scores(
            train_quality_model(documents(enumerate(train_texts)), labels_df),
            test_texts,
        )
    )
    log_odds = np.log(probabilities / (1 - probabilities))
    slope, intercept = np.polyfit(expected, log_odds, 1)
    assert slope > 0 and (log_odds - intercept) / slope == pytest.approx(
        expected, abs=0.005
    )


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 3)).astype(np.float32)
    signs = np.sign(points @ [1, -2, 0] + rng.normal(size=80))
    feature_sets = FeatureSets(np.tile([0, 1, 2], 80), np.full(80, 3))
    weights, bias = dual_coordinate_descent(
        feature_sets, points.ravel(), signs, 0.5, tolerance=1e-4, epochs=5000
    )

    def loss(params):
        return (
            params @ params / 2
            + 0.5 * np.maximum(0, 1 - signs * (points @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights[:3], bias)
    assert all(
        loss(solution) <= loss(solution + step) + 1e-3
        for step in rng.normal(0, 0.05, (500, 4))
    )


def test_held_out_labels_are_predicted_without_leakage(spark, data_dir, tmp_path):
    result = lookup(
        queries.quality_scores(spark, data_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    labels_df = queries.read_table(spark, data_dir, "labels")
    assert len(result) == queries.read_table(spark, data_dir, "documents").count()
    for doc_id, (held_out, score, predicted) in result.items():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.7)
    for label in (0, 1):
        predictions = [
            result[key][2]
            for (key,) in collect_sorted_rows(
                labels_df.where(f"quality = {label}"), "doc_id"
            )
            if result[key][0]
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    held_out = F.col("doc_id").isin([doc_id for doc_id in result if result[doc_id][0]])
    flipped_df = labels_df.withColumn(
        "quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    text_only_df = (
        queries.read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .repartition(5)
    )
    text_only_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        lookup(
            queries.quality_scores(spark, str(tmp_path)),
            "doc_id",
            "held_out",
            "score",
            "predicted",
        )
        == result
    )


def test_training_ignores_invalid_and_duplicate_rows_and_any_text_is_scored():
    rows = [
        (doc_id, make_random_text(doc_id, 30) if doc_id % 2 else make_spam(doc_id))
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)]
    dirty_rows = [
        *rows,
        *rows[:9],
        (None, "no id"),
        (70, "both ways"),
        (71, None),
        (72, "other label"),
    ]
    dirty_labels = [
        *labels,
        *labels[:5],
        (None, 0),
        (70, 0),
        (70, 1),
        (71, None),
        (72, 5),
        (99, 1),
    ]
    texts = [
        make_random_text("new", 30),
        make_random_text("long", 200_000),
        make_spam("new"),
        None,
        "",
    ]
    actual = scores(
        train_quality_model(documents(dirty_rows), frame(LABEL_SCHEMA, dirty_labels)),
        texts,
    )
    assert actual == scores(
        train_quality_model(documents(rows), frame(LABEL_SCHEMA, labels)), texts
    )
    assert min(actual[:2]) > 0.7 > actual[2] and 0 < actual[3] == actual[4] < 1


@pytest.mark.parametrize(
    "labels, score",
    [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0), ([(1, 0), (2, 1)], None)],
)
def test_training_returns_model_with_too_few_labels(labels, score):
    [actual] = scores(
        train_quality_model(
            documents([(1, "one"), (2, None)]), frame(LABEL_SCHEMA, labels)
        ),
        ["any"],
    )
    assert 0 < actual < 1 if score is None else actual == score


def test_training_sample_respects_row_and_byte_limits():
    docs_df = documents(
        (doc_id, make_random_text(doc_id, 30) if doc_id % 2 else make_spam(doc_id))
        for doc_id in range(60)
    )
    labels_df = frame(LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(60)])
    assert not train_quality_model(docs_df, labels_df, sample_rows=1).weights.any()
    assert not train_quality_model(docs_df, labels_df, sample_bytes=10).weights.any()
