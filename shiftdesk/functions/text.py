"""Column expressions for cleaning, tokenizing and formatting emails and ticket comments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Forward and reply prefixes, in the order they are removed from a subject.
SUBJECT_PREFIXES = ("FW: ", "FW:", "RE: ", "RE:")
# Removed before tokenizing: a mail client's escaped carriage return, line feeds, dots and commas.
NOISE_SUBSTRINGS = ("_x000d_", "\n", ".", ",")
# Markup characters that the issue tracker puts around attachment names in comments.
ATTACHMENT_MARKUP = ("[", "]", "!", "^")
# Shown in place of null in customer-facing text.
NULL_PLACEHOLDER = "None"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def to_display_string(value: Column) -> Column:
    """Cast a value to a customer-facing string, replacing null with `NULL_PLACEHOLDER`."""
    return F.coalesce(value.cast("string"), F.lit(NULL_PLACEHOLDER))


def without(text: Column, substrings: Iterable[str]) -> Column:
    """Remove all occurrences of each substring, in the order given."""
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text


def normalize_subject(subject: Column) -> Column:
    """Remove forward and reply prefixes from anywhere in a subject, even inside a word."""
    return without(null_to_empty(subject), SUBJECT_PREFIXES)


def strip_signature(body: Column, sign_offs: Iterable[str]) -> Column:
    """Return the text before the earliest sign-off phrase."""
    for phrase in sign_offs:
        body = F.substring_index(body, phrase, 1)
    return body


def tokenize(body: Column, sign_off: str) -> Column:
    """Split an email body into lowercase tokens, excluding the signature.

    Space is the only delimiter. Line feeds are removed, joining the adjacent words, while tabs and most
    punctuation stay in the token. Existing lexicon weights were tuned on exactly this tokenization.
    """
    text = strip_signature(F.lower(null_to_empty(body)), [sign_off])
    return F.array_remove(F.split(without(text, NOISE_SUBSTRINGS), " "), "")


def strip_markup(comment: Column) -> Column:
    """Remove attachment markup characters from a comment."""
    return without(comment, ATTACHMENT_MARKUP)


def render_record(fields: Mapping[str, Column], tag: str) -> Column:
    """Render one `label: value` line per field, removing `tag` from the values."""
    lines = (
        F.concat(
            F.lit(f"{label}: "), without(to_display_string(value), [tag]), F.lit("\n")
        )
        for label, value in fields.items()
    )
    return F.concat(*lines)
