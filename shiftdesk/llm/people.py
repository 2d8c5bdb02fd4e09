"""Detect person names in text and generate fake replacements, using only Spark SQL functions.

Every capitalised word is scored. In-vocabulary words have a fixed score. Other words get the mean log-odds of their
character n-grams, trained on name lists against ordinary words, including the most frequent words in the corpus. Two
adjacent words are classified as a name if their combined score meets a threshold, as is a word that follows an
honorific. Chinese and Arabic are uncased, so names in those scripts are detected only by an adjacent honorific.
"""

from __future__ import annotations

import json
import math
import zlib
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.llm import name_lists as lists
from shiftdesk.llm.documents import hash_sample, select_id_and_text
from shiftdesk.llm.entities import CAPITALISED_WORD, WORD_CHARACTER

FEMALE, MALE, FAMILY = "female", "male", "family"
SAMPLE_DOCUMENTS = 300
MAX_CORPUS_WORDS = 4_000
NGRAM_SIZES = (2, 3, 4)
# The threshold is negative because two consecutive capitalised words are more likely than not to be a person's name.
MIN_PAIR_SCORE = -0.6

_GIVEN_NAME = 3.0
_SURNAME = 1.5
_ORDINARY_WORD = -2.5
_FUNCTION_WORD = -9.0
_SUFFIX_LENGTHS = (1, 2, 3)
_ENTRIES_PER_BUCKET = 8


@dataclass(frozen=True)
class NameModel:
    """Fixed scores for known `words`, name log-odds for n-grams (`grams`), and female-name log-odds for `endings`."""

    words: Mapping[str, float]
    grams: Mapping[str, float]
    endings: Mapping[str, float]

    @staticmethod
    def learn(given_names: Collection[str], corpus_words: Collection[str]) -> NameModel:
        """Train a model on the built-in lists plus `given_names` and ordinary `corpus_words`, both in lowercase."""
        words = dict.fromkeys([*corpus_words, *lists.COMMON_WORDS], _ORDINARY_WORD)
        words |= dict.fromkeys(
            map(str.lower, lists.SURNAMES), _SURNAME
        ) | dict.fromkeys(given_names, _GIVEN_NAME)
        words |= dict.fromkeys(
            [*lists.FUNCTION_WORDS, *map(str.lower, lists.TITLES)], _FUNCTION_WORD
        )
        names, non_names = (
            [word for word, score in words.items() if (score > 0) == is_name]
            for is_name in (True, False)
        )
        female_names, male_names = (
            " ".join(groups).lower().split()
            for groups in (lists.FEMALE_NAMES, lists.MALE_NAMES)
        )
        ngrams = (
            (ngram for word in examples for ngram in character_ngrams(word))
            for examples in (names, non_names)
        )
        suffixes = (
            (word[-size:] for word in examples for size in _SUFFIX_LENGTHS)
            for examples in (female_names, male_names)
        )
        return NameModel(words, _log_odds(*ngrams), _log_odds(*suffixes))

    def score(self, word: Column) -> Column:
        """Score how likely a word is to be part of a name."""
        padded = F.concat(F.lit("<"), F.lower(word), F.lit(">"))
        ngrams = F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?=(.{{{size}}}))"), 1)
                for size in NGRAM_SIZES
            )
        )
        return F.coalesce(
            lookup_in_map(self.words, F.lower(word)),
            _sum_feature_weights(self.grams, ngrams) / F.size(ngrams),
        )

    def people(self, text: Column) -> Column:
        """Extract the distinct person-name tokens in a text as structs of `name` and `role` (null if unknown)."""
        title = rf"(?:{'|'.join(lists.TITLES)})\.? "
        initials = r"(?:\p{Lu}\. )*+"
        next_word = rf"(?: (?!{title}){initials}{CAPITALISED_WORD})"
        pattern = rf"(?:{title})++{initials}{CAPITALISED_WORD}{next_word}*+|(?:\p{{Lu}}{{3,}}+,|{CAPITALISED_WORD}){next_word}++"
        # The ASCII lookahead is only an optimisation: it rejects most positions before the Unicode classes are checked.
        candidates = F.regexp_extract_all(
            text, F.lit(rf"(?![a-z ])(?=\p{{Lu}})(?<!{WORD_CHARACTER})(?:{pattern})"), 0
        )
        tokens = F.transform(F.array_distinct(candidates), _normalize_name_order)
        scored = F.transform(tokens, lambda words: F.transform(words, self._described))
        uncased = F.transform(
            _extract_uncased_names(text),
            lambda name: _person_struct(name, F.lit(None).cast("string")),
        )
        return F.array_union(
            F.array_compact(F.flatten(F.transform(scored, _assign_name_roles))), uncased
        )

    def _described(self, word: Column) -> Column:
        suffixes = F.array(
            *(F.right(F.lower(word), F.lit(size)) for size in _SUFFIX_LENGTHS)
        )
        gender = F.when(
            _sum_feature_weights(self.endings, suffixes) > 0, FEMALE
        ).otherwise(MALE)
        title_gender = F.when(word.isin(lists.FEMALE_TITLES), FEMALE).when(
            word.isin(lists.MALE_TITLES), MALE
        )
        fields = {
            "word": word,
            "score": self.score(word),
            "gender": gender,
            "titled": title_gender,
        }
        return F.struct(
            *(value.alias(name) for name, value in fields.items()),
            word.isin(lists.TITLES).alias("title"),
        )


def collect_common_words(
    documents: DataFrame, sample_size: int = SAMPLE_DOCUMENTS
) -> list[str]:
    """Return the most frequent lowercase words in a bounded sample of the documents."""
    texts_df = select_id_and_text(documents).withColumn(
        "row", F.xxhash64("doc_id", "text")
    )
    sample_df = hash_sample(texts_df, "row", sample_size, documents.count())
    words_df = sample_df.select(
        F.explode(
            F.regexp_extract_all("text", F.lit(r" (\p{Ll}{2,30}+)(?= )"), 1)
        ).alias("word")
    )
    counts_df = (
        words_df.groupBy("word").count().orderBy(F.desc("count"), F.xxhash64("word"))
    )
    return [word for word, _ in counts_df.take(MAX_CORPUS_WORDS)]


def generate_fake_name(
    original: Column,
    role: Column,
    suffix: Column,
    seed: Column,
    num_middle_syllables: int,
) -> Column:
    """Generate a lowercase fake name in the same script as `original`, or null if the script is unsupported.

    Uses `suffix` if given, otherwise picks one for `role`. Each middle syllable multiplies the number of possible names.
    """
    parts = {
        script: {part: text.split() for part, text in raw_parts.items()}
        for script, raw_parts in lists.NAME_PARTS.items()
    }
    script = F.coalesce(
        *(F.when(original.rlike(rf"\A\p{{Is{name}}}"), name) for name in parts)
    )
    script_parts = F.from_json(
        F.lit(json.dumps(parts)), "map<string, map<string, array<string>>>"
    )[script]

    def pick_part(part: Column | str, salt: int) -> Column:
        return script_parts[part][
            F.pmod(F.xxhash64(seed, F.lit(salt)), F.size(script_parts[part])).cast(
                "int"
            )
        ]

    middle_syllables = (pick_part("middle", 2 + i) for i in range(num_middle_syllables))
    return F.concat(
        pick_part("opening", 0),
        *middle_syllables,
        F.when(suffix != "", suffix).otherwise(pick_part(role, 1)),
    )


def lookup_in_map(
    mapping: Mapping[str, object], key: Column, kind: str = "double"
) -> Column:
    """Look up `key` in a constant mapping, returning null if it is missing.

    Spark map lookups are linear scans, so the mapping is split into small hash buckets.
    """
    buckets = [{} for _ in range(len(mapping) // _ENTRIES_PER_BUCKET + 1)]
    for entry_key, value in mapping.items():
        buckets[zlib.crc32(entry_key.encode()) % len(buckets)][entry_key] = value
    buckets_col = F.from_json(
        F.lit(json.dumps(buckets, ensure_ascii=False)), f"array<map<string, {kind}>>"
    )
    return buckets_col[(F.crc32(key.cast("binary")) % len(buckets)).cast("int")][key]


def character_ngrams(word: str) -> list[str]:
    """Return the character n-grams of a word padded with boundary markers."""
    padded = f"<{word}>"
    return [
        padded[i : i + size]
        for size in NGRAM_SIZES
        for i in range(len(padded) - size + 1)
    ]


def _log_odds(positives: Iterable[str], negatives: Iterable[str]) -> dict[str, float]:
    """Compute smoothed log-odds for each feature.

    Counts are scaled to the same total before smoothing, so rare features carry little weight for either class.
    """
    positives, negatives = Counter(positives), Counter(negatives)
    scale = positives.total() / negatives.total()
    weights = {
        feature: math.log(
            (positives[feature] + 0.5) / (scale * negatives[feature] + 0.5)
        )
        for feature in positives | negatives
    }
    return {
        feature: round(weight, 2)
        for feature, weight in weights.items()
        if abs(weight) >= 0.25
    }


def _sum_feature_weights(weights: Mapping[str, float], features: Column) -> Column:
    return F.aggregate(
        features,
        F.lit(0.0),
        lambda acc, x: acc + F.coalesce(lookup_in_map(weights, x), F.lit(0.0)),
    )


def _normalize_name_order(run: Column) -> Column:
    """Tokenise a candidate name, dropping initials and moving a leading surname such as `SMITH,` to the end."""
    with_surname = F.concat_ws(
        " ", run, F.initcap(F.regexp_extract(run, r"\A(\p{Lu}+),", 1))
    )
    return F.regexp_extract_all(with_surname, F.lit(CAPITALISED_WORD), 0)


def _assign_name_roles(words: Column) -> Column:
    def is_name_pair(first: Column, second: Column) -> Column:
        return (first["score"] + second["score"] >= MIN_PAIR_SCORE) & (
            first["word"] != second["word"]
        )

    def classify_token(token: Column, idx: Column) -> Column:
        prev_token = F.get(words, idx - 1)
        next_token = F.get(words, idx + 1)
        role = F.when(
            is_name_pair(token, next_token),
            F.coalesce(prev_token["titled"], token["gender"]),
        ).otherwise(FAMILY)
        is_name = (
            is_name_pair(token, next_token)
            | is_name_pair(prev_token, token)
            | (prev_token["title"] & (token["score"] > _FUNCTION_WORD))
        )
        return F.when(is_name, _person_struct(token["word"], role))

    return F.transform(words, classify_token)


def _extract_uncased_names(text: Column) -> Column:
    han_pattern = (
        rf"[{lists.HAN_SURNAMES}]\p{{IsHan}}{{1,2}}?(?={'|'.join(lists.HAN_TITLES)})"
    )
    arabic_pattern = rf"(?<=(?:{'|'.join(lists.ARABIC_TITLES)}) (?:\p{{IsArabic}}{{3,20}} )?)\p{{IsArabic}}{{3,}}+"
    return F.regexp_extract_all(
        text, F.lit(rf"(?=[^\x00-\x{{5FF}}])(?:{han_pattern}|{arabic_pattern})"), 0
    )


def _person_struct(name: Column, role: Column) -> Column:
    return F.struct(name.alias("name"), role.alias("role"))
