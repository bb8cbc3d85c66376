"""Evenly spaced sequences computed from a row's 0-based position."""

from pyspark.sql import Column
from pyspark.sql.functions import lit

from tallyglass.functions.columns import ColumnLike, as_column


def stepped(position: ColumnLike, start: float, step: float) -> Column:
    """Generate the arithmetic sequence ``start + position * step``."""
    return as_column(position) * step + start


def linspace(position: ColumnLike, count: int, start: float, stop: float) -> Column:
    """Generate ``count`` evenly spaced values over ``[start, stop]``. Returns ``start`` if ``count`` is 1."""
    return as_column(position) * float(stop - start) / lit(max(count - 1, 1)) + start
