"""Document quality classifier: a support vector machine on naive Bayes features (NBSVM).

Each text is represented as a set of hashed n-grams, scaled by their log-count ratios between good and bad texts
(Wang and Manning, "Baselines and Bigrams", 2012). A linear model with hinge loss is fitted to these vectors by dual
coordinate descent (Hsieh et al., 2008). Platt scaling on out-of-fold margins calibrates the margins to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    runs,
)
from shiftdesk.llm.documents import hash_sample, select_id_and_text
from shiftdesk.llm.texts import TextBatch, WordBatch, column
from shiftdesk.session import materialize

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
WORD_NGRAM_SIZE = 2
SHAPE_NGRAM_SIZE = 3
SAMPLE_ROWS = 6_000
SAMPLE_BYTES = 32 << 20
# N-grams found in fewer training texts get zero weight, since they would only overfit individual labels.
MIN_DOC_FREQUENCY = 3
NUM_FOLDS = 3

# Byte classes for word shapes: ASCII lowercase, uppercase, digits and non-ASCII bytes each map to a single value.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_CLASSES[_first : _last + 1] = _first


@dataclass(frozen=True)
class FeatureSets:
    """The distinct feature indices of each text in a batch, stored as a flat array with per-text counts."""

    features: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: TextBatch) -> FeatureSets:
        """Extract hashed word n-grams and word-shape n-grams. The latter generalise to unseen words."""
        words = WordBatch(texts)
        row_indices = lengths_to_row_indices(words.lengths)
        hashes = words.gram_hashes(1)
        keys = []
        for symbols, max_n in (
            (hashes, WORD_NGRAM_SIZE),
            (mix64(_word_shapes(words, hashes, row_indices)), SHAPE_NGRAM_SIZE),
        ):
            ngrams = symbols
            for n in range(1, max_n + 1):
                within_text = row_indices[: len(ngrams)] == row_indices[n - 1 :]
                feature_ids = (ngrams >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
                keys.append(
                    (row_indices[: len(ngrams)] << FEATURE_BITS | feature_ids)[
                        within_text
                    ]
                )
                ngrams = mix64(ngrams[:-1]) + symbols[n:]
        keys = np.sort(np.concatenate(keys))
        keys = keys[runs(keys)[0]]
        return FeatureSets(
            (keys % NUM_FEATURES).astype(np.int32),
            np.bincount(keys >> FEATURE_BITS, minlength=len(texts)),
        )

    def take(self, rows: np.ndarray) -> FeatureSets:
        """Return the feature sets of the selected rows."""
        starts = lengths_to_offsets(self.counts)[:-1][rows]
        counts = self.counts[rows]
        return FeatureSets(self.features[concat_ranges(starts, counts)], counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each text's features."""
        return np.bincount(
            lengths_to_row_indices(self.counts), values[self.features], len(self.counts)
        )


@dataclass(frozen=True)
class QualityModel:
    """Linear model whose log odds are `bias` plus the summed feature `weights` over the scaled vector's L2 norm."""

    weights: np.ndarray
    squared_ratios: np.ndarray
    bias: float

    def margins(self, texts: FeatureSets) -> np.ndarray:
        """Return the log odds that each text is good."""
        return (
            texts.sums(self.weights) / _l2_norms(texts, self.squared_ratios) + self.bias
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null text is scored as an empty string."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            margins = np.zeros(len(texts))
            for rows, chunk in TextBatch.of(texts).portions():
                margins[rows] = self.margins(FeatureSets.of(chunk))
            return pa.array(_sigmoid(margins))

        return quality(text)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    cost: float = 1.0,
) -> QualityModel:
    """Train the classifier on the documents that `labels` (`doc_id`, `quality`) marks as good (1) or bad (0).

    The model is fitted on untruncated texts sampled by a hash of their ids, up to `sample_rows` rows and
    `sample_bytes` bytes in total. Each text counts for at most `NUM_FEATURES` bytes of that budget. A higher `cost`
    means weaker regularisation.

    Null ids, other label values and ids with conflicting labels are excluded. Duplicate rows count once, and if an id
    has several different texts, only one is used. Other columns are ignored. With no bad examples every text scores 1;
    with only bad examples every text scores 0.
    """
    features, is_good = _collect_training_sample(
        select_id_and_text(documents), labels, sample_rows, sample_bytes
    )
    if is_good.all() or not is_good.any():
        return QualityModel(
            *np.zeros((2, NUM_FEATURES), np.float32),
            np.inf if is_good.all() else -np.inf,
        )
    # Stratify the folds by class.
    fold_ids = np.argsort(np.argsort(is_good, kind="stable")) % NUM_FOLDS
    margins = np.zeros(len(is_good))
    for held_out in (fold_ids == fold for fold in range(NUM_FOLDS)):
        margins[held_out] = fit_svm(
            features.take(~held_out), is_good[~held_out], cost
        ).margins(features.take(held_out))
    model, (slope, intercept) = fit_svm(features, is_good, cost), _fit_platt_scaling(
        margins, is_good
    )
    return QualityModel(
        model.weights * np.float32(slope),
        model.squared_ratios,
        slope * model.bias + intercept,
    )


def fit_svm(texts: FeatureSets, is_good: np.ndarray, cost: float) -> QualityModel:
    """Fit an uncalibrated linear SVM on features scaled by their naive Bayes log-count ratios."""
    good_counts, bad_counts = (
        np.bincount(texts.take(rows).features, minlength=NUM_FEATURES)
        for rows in (is_good, ~is_good)
    )
    is_frequent = good_counts + bad_counts >= MIN_DOC_FREQUENCY
    good_counts = good_counts[is_frequent] + 1.0
    bad_counts = bad_counts[is_frequent] + 1.0
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[is_frequent] = np.log(good_counts / good_counts.sum()) - np.log(
        bad_counts / bad_counts.sum()
    )
    values = ratios[texts.features] / np.repeat(
        _l2_norms(texts, ratios**2).astype(np.float32), texts.counts
    )
    weights, bias = dual_coordinate_descent(
        texts, values, np.where(is_good, 1.0, -1.0), cost
    )
    return QualityModel(weights * ratios, ratios**2, bias)


def dual_coordinate_descent(
    texts: FeatureSets,
    values: np.ndarray,
    signs: np.ndarray,
    cost: float,
    tolerance: float = 0.1,
    epochs: int = 30,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise half their squared L2 norm plus `cost` times the total hinge loss.

    Each step solves the dual problem exactly for one example's multiplier. A shrinking heuristic skips examples whose
    multiplier is at a bound until the active set converges, after which all examples are checked again.
    """
    split_points = lengths_to_offsets(texts.counts)[1:-1]
    examples = list(
        zip(
            np.split(texts.features, split_points),
            np.split(values, split_points),
            signs.tolist(),
        )
    )
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    alphas = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    active = list(range(len(examples)))
    for _ in range(epochs):
        max_violation, next_active = 0.0, []
        for index in rng.permutation(active).tolist():
            features, vector, sign = examples[index]
            gradient = sign * (float(weights[features] @ vector) + bias) - 1
            old_alpha = alphas[index]
            at_bound = old_alpha == (0.0 if gradient > 0 else cost)
            if not at_bound:
                alphas[index] = min(
                    max(old_alpha - gradient / (float(vector @ vector) + 1), 0.0), cost
                )
                delta = sign * (alphas[index] - old_alpha)
                weights[features] += delta * vector
                bias = bias + delta
                max_violation = max(max_violation, abs(gradient))
            if not at_bound or abs(gradient) < tolerance:
                next_active.append(index)
        if max_violation < tolerance and len(active) == len(examples):
            break
        active = (
            next_active if max_violation >= tolerance else list(range(len(examples)))
        )
    return weights, bias


def _collect_training_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, size: int
) -> tuple[FeatureSets, np.ndarray]:
    """Collect the training sample's features and labels. The sampled ids are broadcast to avoid shuffling text."""

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        feature_batches = (
            FeatureSets.of(chunk) for _, chunk in TextBatch.of(texts).portions()
        )
        return pa.concat_arrays(
            [
                pa.ListArray.from_arrays(
                    lengths_to_offsets(batch.counts), batch.features
                )
                for batch in feature_batches
            ]
        )

    is_good = F.col("quality").cast("double") == 1
    valid_labels = labels.where(F.col("quality").cast("double").isin(0, 1)).groupBy(
        F.col("doc_id").cast("long")
    )
    valid_labels = valid_labels.agg(
        F.min(is_good).alias("good"), F.max(is_good).alias("any_good")
    ).where("good = any_good")
    texts = texts.withColumn("digest", F.xxhash64("text"))
    text_metadata = F.struct(
        "digest", F.least(F.octet_length("text"), F.lit(NUM_FEATURES)).alias("size")
    )
    labelled = materialize(
        texts.groupBy("doc_id")
        .agg(F.min(text_metadata).alias("measured"))
        .join(valid_labels, "doc_id")
    )
    sample_keys = (
        hash_sample(labelled, "doc_id", max_rows, labelled.count())
        .select("doc_id", "measured.*", "good")
        .toArrow()
    )
    sample_keys = texts.sparkSession.createDataFrame(
        sample_keys.filter(np.cumsum(column(sample_keys, "size")) <= size)
    )
    sample = (
        texts.join(F.broadcast(sample_keys), ["doc_id", "digest"])
        .select("doc_id", "good", extract_features("text").alias("features"))
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    features = sample["features"].combine_chunks()
    return FeatureSets(
        features.flatten().to_numpy(), features.value_lengths().to_numpy()
    ), column(sample, "good")


def _word_shapes(words: WordBatch, hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Encode the classes of each word's first byte and last two bytes, and whether it repeats the previous word."""
    first = words.bounds[:-1]
    last = words.bounds[1:] - 2
    data = words.spaced.data
    shapes = (
        _BYTE_CLASSES[data[first]] << 24
        | _BYTE_CLASSES[data[np.maximum(last - 1, first)]] << 16
        | _BYTE_CLASSES[data[last]] << 8
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    return shapes


def _l2_norms(texts: FeatureSets, squared_ratios: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(texts.sums(squared_ratios), 1e-12))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log odds, using Newton's method with a bounded step size."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _sigmoid(inputs @ coefficients)
        hessian = inputs.T * (
            probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
        coefficients -= step / max(1.0, 2 * np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])
