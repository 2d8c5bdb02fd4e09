"""Range-partition a database query into evenly sized ranges for parallel reads.

The database computes quantiles of the split columns over the selected rows, so gaps and skewed values do not
unbalance the ranges. Rows are ordered lexicographically by the split columns, nulls first, so even a heavily skewed
value in the first column is split further by the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from contextlib import suppress
from itertools import groupby, pairwise

from shiftdesk.sources.parameters import Value, literal

# A range boundary as (column, value) pairs, where each value is a SQL literal or `None` for null.
SplitPoint = Sequence[tuple[str, str | None]]


def build_quantile_query(relation: str, columns: Sequence[str], num_ranges: int) -> str:
    """Build SQL that returns the number and first row of each of `num_ranges` equal buckets of a table or named subquery."""
    if not all(re.fullmatch(r"[^\W\d]\w*", column) for column in columns):
        raise ValueError(
            f"Split columns must be plain names, unlike some of {list(columns)}."
        )
    column_list = ", ".join(columns)
    order_by = ", ".join(
        f"CASE WHEN {column} IS NULL THEN 0 ELSE 1 END, {column}" for column in columns
    )
    bucketed_sql = f"SELECT NTILE({num_ranges}) OVER (ORDER BY {order_by}) AS range_no, {column_list} FROM {relation}"
    row_number = f"ROW_NUMBER() OVER (PARTITION BY range_no ORDER BY {order_by})"
    ranked_sql = f"SELECT range_no, {column_list}, {row_number} AS range_place FROM ({bucketed_sql}) parts"
    return f"SELECT range_no, {column_list} FROM ({ranked_sql}) placed WHERE range_place = 1"


def build_range_predicates(
    columns: Sequence[str], quantiles: Iterable[Sequence[Value]]
) -> list[str]:
    """Build mutually exclusive, exhaustive range predicates from the result rows of `build_quantile_query`.

    The first and last ranges are unbounded, so rows inserted later are not missed. A single range gives no predicates.
    """
    lower_bounds = [
        values
        for values, _ in groupby(values for _, *values in sorted(map(tuple, quantiles)))
    ]
    split_points = []
    for values in lower_bounds[1:]:
        # Skip split points that have no safe SQL literal; this only merges two adjacent ranges.
        with suppress(ValueError):
            split_points.append(
                [
                    (name, None if value is None else literal(value))
                    for name, value in zip(columns, values)
                ]
            )
    if not split_points:
        return []
    inner_predicates = [
        f"{_greater_or_equal(lower)} AND {_less_than(upper)}"
        for lower, upper in pairwise(split_points)
    ]
    return [
        _less_than(split_points[0]),
        *inner_predicates,
        _greater_or_equal(split_points[-1]),
    ]


def _less_than(split_point: SplitPoint) -> str:
    (column, value), *rest = split_point
    less_conditions = (
        [] if value is None else [f"{column} IS NULL", f"{column} < {value}"]
    )
    return _any_of(
        *less_conditions,
        *([f"{_equal(column, value)} AND {_less_than(rest)}"] if rest else []),
    )


def _greater_or_equal(split_point: SplitPoint) -> str:
    (column, value), *rest = split_point
    greater_condition = (
        f"{column} IS NOT NULL" if value is None else f"{column} > {value}"
    )
    return _any_of(
        greater_condition,
        (
            f"{_equal(column, value)} AND {_greater_or_equal(rest)}"
            if rest
            else _equal(column, value)
        ),
    )


def _equal(column: str, value: str | None) -> str:
    return f"{column} IS NULL" if value is None else f"{column} = {value}"


def _any_of(*conditions: str) -> str:
    return f"({' OR '.join(conditions) or '1 = 0'})"
