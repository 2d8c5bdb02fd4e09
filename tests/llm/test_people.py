"""Tests for person name detection on names absent from the name lists. All names are fictional."""

import pytest
from pyspark.sql import functions as F

from shiftdesk.llm.name_lists import GIVEN_NAMES
from shiftdesk.llm.people import MIN_PAIR_SCORE, NameModel, character_ngrams
from shiftdesk.llm.surrogates import replace_entities
from tests.llm.corpora import documents
from tests.support.frames import frame, lookup

MODEL = NameModel.learn(" ".join(GIVEN_NAMES).lower().split(), [])
HELD_OUT_NAMES = {
    "Latin": (
        "Bianca Caroline Denise Eleanor Fiona Gloria Joanna Leila Miriam Naomi Veronica Yvonne "
        "Albert Bruno Douglas Emilio Frederick Gustav Ibrahim Leonard Mateo Raymond Simon Vincent",
        "Abernathy Bergstrom Caldwell Delgado Eriksen Gallagher Henderson Jablonski Kaufmann Lombardi Mbeki Watanabe",
    ),
    "Cyrillic": (
        "Вера Галина Ксения Лариса Антон Вадим Григорий Роман",
        "Гусев Карпова Крылов Медведева Фомин Ткаченко",
    ),
    "Greek": (
        "Αγγελική Ευαγγελία Ειρήνη Θανάσης Μιχάλης Σπύρος",
        "Αθανασίου Ιωαννίδης Λαμπρόπουλος Σαμαράς Φραγκάκη",
    ),
}
NON_PERSON_PHRASES = """
    Annual Report, Climate Change, Cookie Settings, Customer Support, Data Structures, Golden Gate, Happy Birthday,
    Indian Ocean, Machine Learning, New Zealand, Operating System, Quantum Physics, Read More, Shopping Cart, Sign In,
    Solar System, The Guardian, United Nations, Красная Площадь, Новые Технологии, Εθνική Οδός
"""


def plain_score(word):
    ngrams = character_ngrams(word.lower())
    return MODEL.words.get(
        word.lower(), sum(MODEL.grams.get(ngram, 0) for ngram in ngrams) / len(ngrams)
    )


def compute_recall(pairs):
    texts_df = frame(
        "pair string, text string",
        [(pair, f"and then {pair} came up") for pair in pairs],
    ).repartition(2)
    detected = lookup(
        texts_df.withColumn("people", MODEL.people(F.col("text"))),
        "pair",
        "people.name",
    )
    assert detected == {
        pair: pair.split() * (sum(map(plain_score, pair.split())) >= MIN_PAIR_SCORE)
        for pair in pairs
    }
    return sum(map(bool, detected.values())) / len(detected)


@pytest.mark.parametrize("script", HELD_OUT_NAMES)
def test_held_out_names_match_reference_with_at_least_90_percent_recall(script):
    given_names, surnames = map(str.split, HELD_OUT_NAMES[script])
    assert not MODEL.words.keys() & set(map(str.lower, given_names + surnames))
    assert (
        compute_recall(
            [f"{given} {surname}" for given in given_names for surname in surnames]
        )
        >= 0.9
    )


def test_false_positive_rate_is_at_most_25_percent_without_corpus():
    assert (
        compute_recall([pair.strip() for pair in NON_PERSON_PHRASES.split(",")]) <= 0.25
    )


def test_words_seen_in_lowercase_in_corpus_are_not_detected_as_names():
    rows = [
        (1, "open Shopping Cart or Cookie Settings now"),
        (2, "put it in the cart and change your settings later"),
    ]
    assert lookup(replace_entities(documents(rows), "key"), "doc_id", "text") == dict(
        rows
    )
