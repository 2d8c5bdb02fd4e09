"""Licence notice detection with a trained paragraph classifier. No step runs Python on the executors.

A multinomial logistic regression on a paragraph's word unigrams and bigrams predicts a licence family or `unknown`.
It is trained on templates augmented with word dropout, plus corpus paragraphs as examples of `unknown`. Probabilities
are then calibrated by fitting a temperature and an `unknown` offset on held-out templates and paragraphs.

A prediction is confirmed if the paragraph also contains most of one of that family's templates. Only discriminative
n-grams count towards this match, not generic ones that could appear in any licence notice. To avoid confirming a mere
mention, the paragraph must also contain a grant phrase or nearly the full template, and clauses that negate a licence
or only compare with it are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.llm.documents import (
    create_literal_df,
    document_key,
    hash_sample,
    select_id_and_text,
)
from shiftdesk.llm.licence_notices import (
    NEGATION_PATTERN,
    GRANT_PHRASES,
    HARD_NEGATIVES,
    held_out_templates,
    licence_templates,
    other_licence_notices,
)
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import with_columns_once
from shiftdesk.session import materialize

UNKNOWN = "unknown"
MAX_SAMPLE_PARAGRAPHS = 1_500
MIN_TEMPLATE_MATCH = 0.6
NEAR_FULL_MATCH = 0.85
COPIES_PER_TEMPLATE = 8
# Augmentation drops about one in this many words from a template copy.
WORD_DROPOUT_ONE_IN = 12
HELD_OUT_ONE_IN = 4
TEMPERATURES = (0.5, 0.65, 0.8, 1.0, 1.25, 1.6, 2.0, 3.0)
UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)

# Unigrams and bigrams made up only of these words are too common to use as features.
STOP_WORDS = "a an and any are as at be by for from in is it of on or that the this to was with".split()
# A paragraph ends at a blank line or at a line that ends a sentence. Other line breaks are treated as line wrapping.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?][ \t\r]{0,3}\n)|[ \t\r]*+\n)\s*+"


class Template(NamedTuple):
    """A licence template's n-grams (`grams`) and the discriminative subset that identifies its family (`telling`)."""

    family: str
    grams: Sequence[str]
    telling: Sequence[str]


@dataclass(frozen=True)
class LicenceModel:
    """A trained licence classifier, where class 0 is `unknown`.

    `weights` has one entry per template n-gram, so the model size is independent of the corpus size.
    """

    classes: Sequence[str]
    intercepts: Sequence[float]
    weights: Mapping[str, Sequence[float]]
    templates: Sequence[Template]
    temperature: float = 1.0
    unknown_offset: float = 0.0

    def logits(self, paragraphs: DataFrame, *keys: str) -> DataFrame:
        """Return the keys, matched `grams` and raw `logits` of each paragraph whose `words` contain a known n-gram."""
        weights = create_literal_df(
            paragraphs.sparkSession,
            "gram string, weight array<double>",
            self.weights.items(),
        )
        vocab_words = sorted(
            {word for gram in self.weights for word in gram.split()} - set(STOP_WORDS)
        )
        # Duplicate rows are summed into the same group, so divide by the number of copies.
        n_copies = F.count("*") / F.size(F.collect_set("gram"))
        logits = (
            F.sum(F.col("weight")[i]) / n_copies + intercept
            for i, intercept in enumerate(self.intercepts)
        )
        return (
            paragraphs.where(F.exists("words", lambda word: word.isin(vocab_words)))
            .select(*keys, F.explode(_extract_ngrams(F.col("words"))).alias("gram"))
            .join(F.broadcast(weights), "gram")
            .groupBy(*keys)
            .agg(F.collect_set("gram").alias("grams"), F.array(*logits).alias("logits"))
        )


def train_licence_model(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    sample_paragraphs: int = MAX_SAMPLE_PARAGRAPHS,
) -> LicenceModel:
    """Train and calibrate a classifier for the families in `templates`, which defaults to `licence_templates()`.

    Negative examples are sampled from the corpus: one paragraph each from at most `sample_paragraphs` documents,
    excluding paragraphs that match a template.
    """
    templates = licence_templates() if templates is None else templates
    classes = [UNKNOWN, *templates]
    class_texts = [[*other_licence_notices(), *HARD_NEGATIVES], *templates.values()]
    labelled = (
        (label, text) for label, texts in enumerate(class_texts) for text in texts
    )
    seeds = create_literal_df(
        documents.sparkSession, "label int, text string", labelled
    )
    seeds = with_columns_once(seeds, words=_words(F.col("text"))).withColumn(
        "grams", _extract_ngrams(F.col("words"))
    )
    generic = (
        seeds.where(F.col("text").isin(other_licence_notices()))
        .agg(F.flatten(F.collect_list("grams")))
        .scalar()
    )
    seeds = materialize(seeds.withColumn("telling", F.array_except("grams", generic)))
    seed_rows = seeds.select("label", "grams", "telling").collect()
    vocabulary = sorted({gram for row in seed_rows for gram in row.grams})
    family_templates = [
        Template(classes[label], grams, key_grams)
        for label, grams, key_grams in seed_rows
        if label and key_grams
    ]

    examples = _augment_templates(seeds).unionByName(
        _sample_negative_paragraphs(documents, seeds, sample_paragraphs)
    )
    examples = materialize(examples.repartition(1).sortWithinPartitions("example"))
    is_held_out = F.col("held_out")
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    )
    lr_model = regression.fit(vectorizer.transform(examples.where(~is_held_out)))
    weights = dict(
        zip(vocabulary, lr_model.coefficientMatrix.toArray().T.round(5).tolist())
    )
    model = LicenceModel(
        classes, lr_model.interceptVector.toArray().tolist(), weights, family_templates
    )
    return _calibrate_model(model, examples.where(is_held_out))


def classify_paragraphs(
    documents: DataFrame, model: LicenceModel, min_match: float = MIN_TEMPLATE_MATCH
) -> DataFrame:
    """Return the paragraphs that the model assigns to a licence family.

    The output columns are the document `key`, the 0-based `paragraph_no`, `family`, `probability`, `template_match`
    (the largest fraction of any of that family's templates found in the paragraph), `confirmed` and `evidence` (the
    matched discriminative n-grams). A paragraph gets an extra row for each other family with a fully matched
    template, as happens with dual licensing.
    """
    paragraphs = select_id_and_text(documents).select(
        document_key(),
        F.posexplode(F.split("text", PARAGRAPH_BREAK)).alias(
            "paragraph_no", "paragraph"
        ),
    )
    scored = model.logits(
        with_columns_once(paragraphs, words=_words(F.col("paragraph"))),
        "key",
        "paragraph_no",
    )
    scored = with_columns_once(
        scored,
        odds=_unnormalized_probabilities(
            F.lit(model.temperature), F.lit(model.unknown_offset)
        ),
    )
    scored = scored.withColumn(
        "predicted", F.array_position("odds", F.array_max("odds")) - 1
    ).where("predicted > 0")
    by_class = [
        [t._asdict() for t in model.templates if t.family == family]
        for family in model.classes
    ]
    schema = "array<array<struct<family: string, grams: array<string>, telling: array<string>>>>"
    has_grant = F.arrays_overlap("grams", F.lit(list(GRANT_PHRASES)))
    is_predicted = F.col("class") == F.col("predicted")

    def is_match(template: Column) -> Column:
        meets_threshold = _ngram_containment(template["telling"]) >= F.when(
            is_predicted, min_match
        ).otherwise(max(min_match, 1.0))
        return meets_threshold & (
            has_grant | (_ngram_containment(template["grams"]) >= NEAR_FULL_MATCH)
        )

    return (
        scored.select(
            "*",
            F.posexplode(F.from_json(F.lit(json.dumps(by_class)), schema)).alias(
                "class", "templates"
            ),
        )
        .transform(with_columns_once, matched=F.filter("templates", is_match))
        .where(is_predicted | (F.size("matched") > 0))
        .select(
            "key",
            "paragraph_no",
            F.lit(list(model.classes))[F.col("class")].alias("family"),
            F.round(F.col("odds")[F.col("class")] / _array_sum("odds"), 6).alias(
                "probability"
            ),
            F.array_max(F.transform("templates.telling", _ngram_containment)).alias(
                "template_match"
            ),
            (F.size("matched") > 0).alias("confirmed"),
            F.array_intersect(F.flatten("matched.telling"), "grams").alias("evidence"),
        )
    )


def scan_licences(
    documents: DataFrame, model: LicenceModel, min_match: float = MIN_TEMPLATE_MATCH
) -> DataFrame:
    """Return each row's `doc_id`, its confirmed `families`, and the `family` with the most evidence (or `unknown`).

    `probability` and `template_match` come from that family's most probable paragraph. `n_unconfirmed` counts the
    predictions that no template confirms, for manual review. Ties on evidence go to the more probable family, then to
    the last by name.

    Null or empty text is `unknown`, and long text is never truncated. Duplicate rows and rows with a null id are
    processed like any other. Other columns are ignored, and empty input returns no rows.
    """
    is_confirmed = F.col("confirmed")
    has_evidence = F.col("evidence") > 0
    sort_key = F.struct(
        "evidence", "likeliest.probability", "family", "likeliest.template_match"
    )
    detections = (
        classify_paragraphs(documents, model, min_match)
        .groupBy("key", "family")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_set("evidence")))).alias(
                "evidence"
            ),
            F.max(
                F.when(is_confirmed, F.struct("probability", "template_match"))
            ).alias("likeliest"),
            F.count_if(~is_confirmed).alias("n_unconfirmed"),
        )
        .groupBy("key")
        .agg(
            F.max(F.when(has_evidence, sort_key)).alias("best"),
            F.sort_array(F.collect_set(F.when(has_evidence, F.col("family")))).alias(
                "families"
            ),
            F.sum("n_unconfirmed").alias("n_unconfirmed"),
        )
    )
    return join_lookup(
        select_id_and_text(documents).select(document_key()), detections, "key", "left"
    ).select(
        "key.doc_id",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"),
        "best.probability",
        "best.template_match",
        F.coalesce("families", F.array()).alias("families"),
        F.coalesce("n_unconfirmed", F.lit(0)).alias("n_unconfirmed"),
    )


def _words(text: Column) -> Column:
    """Tokenize text into lowercase words. A negated or comparative clause becomes one out-of-vocabulary token."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"(?:{NEGATION_PATTERN})[^.,;]*+|[\p{{L}}\p{{N}}]+"), 0
    )


def _extract_ngrams(words: Column) -> Column:
    """Return the distinct unigrams and bigrams, excluding those made up only of stop words."""

    def make_bigram(first: Column, second: Column) -> Column:
        return F.when(
            ~first.isin(STOP_WORDS) | ~second.isin(STOP_WORDS),
            F.concat(first, F.lit(" "), second),
        )

    bigrams = F.array_compact(
        F.zip_with(words, F.slice(words, 2, F.size(words)), make_bigram)
    )
    return F.array_union(F.array_except(words, F.lit(STOP_WORDS)), bigrams)


def _ngram_containment(wanted: Column) -> Column:
    return F.try_divide(F.size(F.array_intersect(wanted, "grams")), F.size(wanted))


def _unnormalized_probabilities(temperature: Column, unknown_offset: Column) -> Column:
    """Return the softmax numerators, which are proportional to the calibrated class probabilities."""

    def scaled_exp(logit: Column, idx: Column) -> Column:
        return F.exp(
            (
                logit
                - F.array_max("logits")
                + F.when(idx == 0, unknown_offset).otherwise(0)
            )
            / temperature
        )

    return F.transform("logits", scaled_exp)


def _array_sum(col_name: str) -> Column:
    return F.aggregate(col_name, F.lit(0.0), lambda acc, x: acc + x)


def _augment_templates(seeds: DataFrame) -> DataFrame:
    """Replicate each template and apply word dropout to all but one copy. All copies share the same `held_out` flag.

    Copies of a family's template that lose too many discriminative n-grams are dropped.
    """
    is_original = F.col("example") % COPIES_PER_TEMPLATE == 1
    kept_words = F.filter(
        "words",
        lambda _, idx: is_original
        | (F.xxhash64("example", idx) % WORD_DROPOUT_ONE_IN != 0),
    )
    base_id = (
        F.shiftrightunsigned(F.xxhash64("label", "text"), 16) * COPIES_PER_TEMPLATE
    )
    return (
        seeds.withColumn(
            "example", F.explode(F.sequence(base_id, base_id + COPIES_PER_TEMPLATE - 1))
        )
        .transform(with_columns_once, left=kept_words)
        .withColumns({"words": F.col("left"), "grams": _extract_ngrams(F.col("left"))})
        .where(
            (F.col("label") == 0)
            | is_original
            | (_ngram_containment(F.col("telling")) >= MIN_TEMPLATE_MATCH)
        )
        .select(
            "example",
            "label",
            "words",
            "grams",
            F.col("text").isin(held_out_templates()).alias("held_out"),
        )
    )


def _sample_negative_paragraphs(
    documents: DataFrame, seeds: DataFrame, size: int
) -> DataFrame:
    texts = select_id_and_text(documents).withColumn(
        "example", F.xxhash64("doc_id", "text")
    )
    paragraphs = F.split("text", PARAGRAPH_BREAK)
    words = _words(paragraphs[F.pmod("example", F.size(paragraphs)).cast("int")])
    sample = with_columns_once(
        hash_sample(texts, "example", size, documents.count()), words=words
    )
    sample = materialize(
        sample.select(
            "example", "words", _extract_ngrams(F.col("words")).alias("grams")
        ).distinct()
    )
    min_overlap = (F.size("telling") * MIN_TEMPLATE_MATCH).alias("needed")
    templates = F.broadcast(
        seeds.where("label > 0").select(
            "text", min_overlap, F.explode("telling").alias("gram")
        )
    )
    shared_grams = sample.select("example", F.explode("grams").alias("gram")).join(
        templates, "gram"
    )
    matches = (
        shared_grams.groupBy("example", "text", "needed")
        .count()
        .where(F.col("count") >= F.col("needed"))
    )
    label_cols = {
        "label": F.lit(0),
        "held_out": F.col("example") % HELD_OUT_ONE_IN == 0,
    }
    return sample.join(matches, "example", "left_anti").withColumns(label_cols)


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Return the model with the temperature and offset that maximize held-out log-likelihood, found by grid search."""
    param_grid = F.explode(
        F.lit([list(params) for params in product(TEMPERATURES, UNKNOWN_OFFSETS)])
    )
    trials = model.logits(held_out, "example", "label").withColumn(
        "setting", param_grid
    )
    trials = with_columns_once(
        trials,
        odds=_unnormalized_probabilities(F.col("setting")[0], F.col("setting")[1]),
    )
    scores = trials.groupBy("setting").agg(
        F.sum(F.log(F.col("odds")[F.col("label")] / _array_sum("odds"))).alias("fit")
    )
    temperature, unknown_offset = scores.agg(F.max_by("setting", "fit")).first()[0]
    return replace(model, temperature=temperature, unknown_offset=unknown_offset)
