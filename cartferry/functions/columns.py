"""Column helpers for combining conditions and labelling rows."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal, avoiding the JVM call and plan node that ``F.lit`` adds for every element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, list(conditions) or [F.lit(True)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        operator.add,
        [F.when(condition, 1).otherwise(0) for condition in conditions] or [F.lit(0)],
    )


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )


def is_one_of(column: ColumnOrName, codes: Iterable[int]) -> Column:
    """Test membership like ``isin``, but return false instead of null for null input."""
    column = as_column(column)
    return column.isNotNull() & column.isin(*codes)
