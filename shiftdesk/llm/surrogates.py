"""Pseudonymisation of PII with synthetic values of the same entity type. No step runs Python on the executors.

Mentions are detected by regex, or by a model for person names (see `people`), and normalised to identities. Each
distinct identity in the corpus gets a surrogate derived from a keyed hash, retrying on collision with a real identity
or another surrogate. The surrogate is then written back in the format of each mention. The mapping is therefore
one-to-one and consistent across documents, and a guess at an original value cannot be verified without the key.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.llm.documents import document_key
from shiftdesk.llm.entities import (
    EMAIL,
    GIVEN_NAME,
    NAME,
    SECRET,
    STRUCTURED_ENTITY_TYPES,
    WORD_CHARACTER,
    EntityType,
    normalize_mention,
    apply_mention_format,
    interleave_text,
    is_plain_number,
    scramble_text,
)
from shiftdesk.llm.name_lists import GIVEN_NAMES
from shiftdesk.llm.people import (
    FAMILY,
    SAMPLE_DOCUMENTS,
    NameModel,
    lookup_in_map,
    generate_fake_name,
    collect_common_words,
)
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import with_columns_once
from shiftdesk.session import materialize

# After this many collisions the format is considered exhausted, and each further attempt adds one character.
FORMAT_PRESERVING_ATTEMPTS = 8

_SYNTHESIZED_ENTITY_TYPES = (*STRUCTURED_ENTITY_TYPES, NAME)
# The ASCII letter checks do not affect the result. They reject most positions before the costly Unicode classes run.
_BEFORE = f"(?<![a-zA-Z])(?<!{WORD_CHARACTER})"
_AFTER = f"(?!{WORD_CHARACTER})"
# Rejects most words before any entity pattern is tried: a mention contains a digit, an @ or a colon, or is long.
_STRUCTURED_PREFILTER = (
    r"(?![a-zA-Z]{0,19}+[ ,\n])(?=[\p{L}._%+(-]{0,128}+[\p{N}@:]|[\w.+/-]{20})"
)


def replace_entities(
    documents: DataFrame,
    secret_key: str,
    given_names: Sequence[str] = GIVEN_NAMES,
    sample_size: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Replace PII with surrogates, returning `doc_id`, `text`, the mention count `n_replaced` and their `kinds` per row.

    Email, street, IP and MAC addresses, phone, card, account and national id numbers, access tokens and assigned secrets
    keep their separators, case and script, and have valid check digits. They are also detected in scripts written without
    spaces. IPv6 addresses are matched by spelling, so a compressed address is not linked to its expanded form.

    Once a person is detected, standalone mentions of their names in that document are also replaced. The name model
    learns the corpus's common words from at most `sample_size` texts. Each entry of `given_names` is a whitespace-
    separated group of names with the same script and gender. A listed name maps to another in its group; any other
    maps to a synthetic name with the same script, role and gender. Barring collisions within the corpus, a surrogate
    depends only on the key, the entity and, for a name, its most frequent role. The key is visible in the query plan.

    Null texts stay null, and long texts are never truncated. Duplicate rows and rows with a null id are processed like
    any other. Other columns are dropped because they may also contain PII. Empty input returns no rows.
    """
    name_mapping = _build_given_name_mapping(given_names, secret_key)
    texts = documents.select(document_key(), F.col("text").cast("string"))
    model = NameModel.learn(name_mapping, collect_common_words(documents, sample_size))
    mentions = materialize(_extract_mentions(texts, model, name_mapping))
    entities = (
        mentions.dropna(subset="kind")
        .groupBy("kind", "identity")
        .agg(F.mode("role", True).alias("role"))
    )
    mention = F.col("mention")
    replacement = F.when(F.isnull("kind"), mention).otherwise(
        apply_mention_format(mention, _slot_pattern(), F.col("surrogate"))
    )
    edits = (
        join_lookup(
            mentions,
            _assign_surrogates(entities, name_mapping, secret_key),
            ["kind", "identity"],
            "left",
        )
        .groupBy("key")
        .agg(
            F.max("names").alias("names"),
            F.sort_array(
                F.collect_set(
                    F.struct("position", "kind", replacement.alias("written"))
                )
            ).alias("edits"),
        )
        .select(
            "key",
            "names",
            "edits.written",
            F.array_compact("edits.kind").alias("kinds"),
        )
    )
    rewritten_text = interleave_text(
        F.split("text", _mention_pattern(F.col("names"))), F.col("written")
    )
    return join_lookup(texts, edits, "key", "left").select(
        "key.doc_id",
        F.when(F.isnull("written"), F.col("text"))
        .otherwise(rewritten_text)
        .alias("text"),
        F.coalesce(F.array_size("kinds"), F.lit(0)).alias("n_replaced"),
        F.coalesce(F.sort_array(F.array_distinct("kinds")), F.array()).alias("kinds"),
    )


def _extract_mentions(
    texts: DataFrame, model: NameModel, name_mapping: dict[str, str]
) -> DataFrame:
    """Return one row per mention, with its ordinal `position` in the text. Only the first carries the text's `names`.

    `kind` is null for matches that are not PII, and `role` is set only for names.
    """
    names_df = with_columns_once(texts, people=model.people(F.col("text")))
    # Sort descending so that a compound name precedes its first part in the alternation and is matched in full.
    names_df = with_columns_once(
        names_df,
        names=F.array_join(
            F.sort_array(F.array_distinct("people.name"), asc=False), "|"
        ),
    )
    matches = F.regexp_extract_all("text", _mention_pattern(F.col("names")), 0)
    mention = F.col("mention")
    given_name_case = F.when(
        lookup_in_map(name_mapping, F.lower(mention), "string").isNotNull(),
        GIVEN_NAME.name,
    )
    structured_cases = (
        F.when(mention.rlike(rf"\A(?:{kind.pattern})\z"), kind.name)
        for kind in STRUCTURED_ENTITY_TYPES
        if not kind.context
    )
    is_name = F.exists("people.name", lambda name: mention.isin(name, F.upper(name)))
    kind = F.coalesce(
        given_name_case,
        F.when(is_name, NAME.name),
        *structured_cases,
        F.lit(SECRET.name),
    )
    role = F.array_max(
        F.filter("people", lambda person: person["name"] == mention)["role"]
    )
    return (
        names_df.select(
            "key", "names", "people", F.posexplode(matches).alias("position", "mention")
        )
        .transform(
            with_columns_once, kind=F.when(~is_plain_number(mention), kind), role=role
        )
        .withColumn("names", F.when(F.col("position") == 0, F.col("names")))
        .withColumn("identity", normalize_mention(mention, _slot_pattern()))
        .drop("people")
    )


def _mention_pattern(names: Column) -> Column:
    structured_pattern = "|".join(
        f"{kind.context}(?:{kind.pattern})" for kind in STRUCTURED_ENTITY_TYPES
    )
    names_pattern = F.when(
        names != "", F.concat(F.lit("|"), names, F.lit("|"), F.upper(names))
    )
    return F.concat_ws(
        "",
        F.lit(f"{_BEFORE}(?:{_STRUCTURED_PREFILTER}(?:{structured_pattern})"),
        names_pattern,
        F.lit(f"){_AFTER}"),
    )


def _assign_surrogates(
    entities: DataFrame, name_mapping: dict[str, str], secret_key: str
) -> DataFrame:
    """Assign each entity a unique `surrogate`. Only a given name's surrogate may equal a real identity."""
    entities = materialize(entities)
    is_given_name = F.col("kind") == GIVEN_NAME.name
    assigned = entities.where(is_given_name).withColumn(
        "surrogate", lookup_in_map(name_mapping, F.col("identity"), "string")
    )
    assigned = assigned.drop("role")
    pending = entities.where(~is_given_name)
    for attempt in count():
        candidates = pending.withColumn(
            "surrogate", _generate_surrogate(secret_key, attempt, name_mapping)
        )
        reserved = assigned.select("surrogate").union(entities.select("identity"))
        # Reserved values have a null kind and identity. Nulls sort first, so colliding candidates are rejected.
        by_surrogate = candidates.unionByName(
            reserved, allowMissingColumns=True
        ).groupBy("surrogate")
        accepted = by_surrogate.agg(
            F.min(F.struct("kind", "identity")).alias("first")
        ).select("first.*", "surrogate")
        accepted = materialize(accepted.dropna(subset="kind"))
        assigned = assigned.unionByName(accepted)
        pending = materialize(pending.join(accepted, ["kind", "identity"], "left_anti"))
        if pending.isEmpty():
            return assigned


def _generate_surrogate(
    secret_key: str, attempt: int, name_mapping: dict[str, str]
) -> Column:
    def derive_seed(kind: Column, identity: Column, counter: int) -> Column:
        message = F.concat_ws(
            "\0", F.lit(secret_key), kind, identity, F.lit(str(counter))
        )
        return F.sha2(F.concat(F.lit(secret_key), F.sha2(message, 256)), 256)

    kind = F.col("kind")
    frame_pattern = _case_by_entity_type(
        lambda entity_type: F.lit(rf"\A{entity_type.frame}\z")
    )
    seed = derive_seed(kind, F.col("identity"), attempt)
    prefix, body, suffix = (
        F.regexp_extract_all("identity", frame_pattern, group)[0] for group in (1, 2, 3)
    )
    pad_char = F.coalesce(F.regexp_substr(body, F.lit(r"[\p{L}\p{N}]")), F.lit("0"))
    padding = F.repeat(pad_char, max(0, attempt + 1 - FORMAT_PRESERVING_ATTEMPTS))
    # Wrap the value in a single-element array so that it is evaluated once rather than once per entity type.
    value = F.array(
        F.concat(prefix, scramble_text(F.concat(body, padding), seed), suffix)
    )
    value = F.transform(
        value,
        lambda scrambled: _case_by_entity_type(
            lambda entity_type: entity_type.finish(scrambled)
        ),
    )[0]
    fake_name = generate_fake_name(
        F.col("identity"),
        F.coalesce("role", F.lit(FAMILY)),
        suffix,
        seed,
        1 + attempt // 2,
    )

    # An email address like anna.whitlock@ is built from the surrogates of those two names.
    given, separator, family = (
        F.regexp_extract("identity", r"\A(\p{L}+)([._-])(\p{L}+)@", group)
        for group in (1, 2, 3)
    )
    fake_family = generate_fake_name(
        family, F.lit(FAMILY), F.lit(""), derive_seed(F.lit(NAME.name), family, 0), 1
    )
    fake_email = F.concat(
        lookup_in_map(name_mapping, given, "string"),
        separator,
        fake_family,
        F.regexp_substr(value, F.lit("@.*")),
    )
    return F.coalesce(
        F.when(kind == NAME.name, fake_name).when(kind == EMAIL.name, fake_email), value
    )


def _build_given_name_mapping(groups: Sequence[str], secret_key: str) -> dict[str, str]:
    """Map each given name to the next in its group, in HMAC order. The mapping is one-to-one with no fixed points."""
    name_mapping, key = {}, secret_key.encode()
    for group in groups:
        names = sorted(
            set(group.lower().split()),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        if len(names) < 2 or name_mapping.keys() & names:
            raise ValueError(
                "Each group needs at least two given names, and no name may be in two groups."
            )
        name_mapping |= zip(names, names[1:] + names[:1])
    return name_mapping


def _slot_pattern() -> Column:
    return _case_by_entity_type(lambda entity_type: F.lit(entity_type.slot))


def _case_by_entity_type(build_expr: Callable[[EntityType], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("kind") == kind.name, build_expr(kind))
            for kind in (*_SYNTHESIZED_ENTITY_TYPES, GIVEN_NAME)
        )
    )
