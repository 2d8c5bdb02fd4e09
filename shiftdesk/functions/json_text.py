"""Strict JSON parsing. By default, Spark accepts single quotes and ignores trailing content after the first value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(text: Column) -> Column:
    """Check whether the entire string is a single valid JSON value. Return false for null.

    The string is parsed as the first element of a two-element array. The second is a sentinel: a checksum that the
    string cannot itself contain. The parser reaches it only if the value is complete and has no trailing content.
    """
    checksum = F.xxhash64(text).cast("string")
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(F.array(checksum))


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse a JSON object with the given schema. Fields that are missing or have the wrong type are null."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)
