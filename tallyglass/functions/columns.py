"""Small helpers for naming columns and building expressions."""

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    transform,
    when,
)

ColumnLike = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Append underscores to ``name`` until it doesn't collide with ``existing_names``, ignoring case."""
    lowercase_names = set(map(str.lower, existing_names))
    while name.lower() in lowercase_names:
        name += "_"
    return name


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column. Expressions are returned unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build a single array literal, regardless of the number of values."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def let(value: ColumnLike, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression referenced inside an array lambda is otherwise re-evaluated for every element, which
    makes the cost quadratic in the array length.
    """
    return transform(array(as_column(value)), lambda bound_value: body(bound_value))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters reuse the column instead of recomputing it.

    Predicate pushdown inlines a column's expression into every filter, but does not cross a generator.
    """
    return explode(array(value))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Returns true if there are none."""
    return reduce(and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Returns false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true. Explode it to evaluate several filters in one scan."""
    matches = [
        when(cond, array(lit(name))).otherwise(array())
        for name, cond in conditions.items()
    ]
    return concat(*matches)
