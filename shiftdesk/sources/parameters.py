"""Named parameters, such as `:after`, in source SQL queries."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal

Value = str | int | float | Decimal | bool | date | datetime | None

# Match quoted text, comments and `::` casts as whole tokens, so colons inside them are not treated as parameters.
_PARAMETER_PATTERN = re.compile(
    r"""'[^']*'|"[^"]*"|`[^`]*`|--[^\n]*|/\*.*?\*/|::|:(?P<name>[A-Za-z_]\w*)""",
    re.DOTALL,
)


class MissingParameterError(ValueError):
    """Raised when a query references a parameter that has no value."""


def get_used_parameters(
    statement: str, params: Mapping[str, Value]
) -> dict[str, Value]:
    """Return the subset of `params` that the statement references."""
    names = {match["name"] for match in _PARAMETER_PATTERN.finditer(statement)} - {None}
    if missing := sorted(names - params.keys()):
        raise MissingParameterError(
            f"The query needs a value for {', '.join(missing)}."
        )
    return {name: params[name] for name in sorted(names)}


def inline_parameters(statement: str, params: Mapping[str, Value]) -> str:
    """Replace each parameter with a SQL literal, since Spark's JDBC reader does not support bind parameters."""
    literals = {
        name: literal(value)
        for name, value in get_used_parameters(statement, params).items()
    }
    return _PARAMETER_PATTERN.sub(
        lambda match: literals.get(match["name"], match[0]), statement
    )


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Raises `ValueError` if no representation is safe in every SQL dialect."""
    if value is None or isinstance(value, bool):
        return {None: "NULL", True: "TRUE", False: "FALSE"}[value]
    if isinstance(value, (int, float, Decimal)) and math.isfinite(value):
        # Parenthesize so that a negative number after a minus sign does not start a `--` comment.
        return f"({value})"
    # Dialects disagree on whether a backslash escapes a quote, so backslashes cannot be escaped portably.
    if isinstance(value, (str, date)) and not re.search(r"[\\\0]", str(value)):
        return "'" + str(value).replace("'", "''") + "'"
    raise ValueError(
        f"This {type(value).__name__} cannot be written as a literal that every database reads alike."
    )
