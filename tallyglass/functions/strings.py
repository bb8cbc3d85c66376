"""Split, extract and recode string columns. Missing parts return null instead of raising an error."""

import re
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    repeat,
    split,
    substr,
    substring,
    substring_index,
    try_element_at,
    when,
)

from tallyglass.functions.columns import ColumnLike, as_column


def split_to_columns(
    text: ColumnLike, names: Sequence[str], separator: str | None = None
) -> dict[str, Column]:
    """Split ``text`` and map ``names`` to the leading parts, for use with ``withColumns``.

    ``separator`` is matched literally and parts are not trimmed. Splits on whitespace by default.
    """
    if separator is None:
        parts = regexp_extract_all(as_column(text), lit(r"(?U)\S+"), 0)
    else:
        parts = split(as_column(text), re.escape(separator))
    return {name: get(parts, index) for index, name in enumerate(names)}


def extract_groups(
    text: ColumnLike, pattern: str, names: Sequence[str]
) -> dict[str, Column]:
    """Map ``names`` to the capture groups of the first match of ``pattern``. All are null if there is no match."""
    text = as_column(text)
    return {
        name: when(text.rlike(pattern), regexp_extract(text, pattern, group))
        for group, name in enumerate(names, start=1)
    }


def concat_strings(parts: Sequence[ColumnLike], separator: str = "") -> Column:
    """Concatenate the parts with ``separator``. Unlike ``concat_ws``, returns null if any part is null."""
    exprs = [as_column(parts[0])]
    for part in parts[1:]:
        exprs += [lit(separator), as_column(part)]
    return concat(*exprs)


def strip_non_ascii(text: ColumnLike, replacement: str = "") -> Column:
    """Remove or replace each run of non-ASCII characters, without transliterating."""
    return regexp_replace(as_column(text), r"\P{ASCII}+", re.escape(replacement))


def map_values(column: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Recode values using ``mapping``. Unmapped values become null."""
    map_literals = [lit(item) for pair in mapping.items() for item in pair]
    return try_element_at(create_map(*map_literals), as_column(column))


def replace_values(column: ColumnLike, mapping: Mapping[Any, Any]) -> Column:
    """Recode values using ``mapping``. Unmapped values are left unchanged."""
    column = as_column(column)
    return when(column.isin(*mapping), map_values(column, mapping)).otherwise(column)


def prefix_category(text: ColumnLike, default: str) -> Column:
    """Return the first character as a category, or ``default`` for null and empty strings."""
    text = as_column(text)
    return when(text != "", substring(text, 1, 1)).otherwise(default)


def extract_keyword(text: ColumnLike, keywords: Sequence[str]) -> Column:
    """Extract the leftmost keyword that appears in ``text`` as a whole word (no adjacent letters)."""
    alternation = "|".join(re.escape(keyword) for keyword in keywords)
    return regexp_substr(
        as_column(text), lit(rf"(?<!\p{{L}})(?:{alternation})(?!\p{{L}})")
    )


def normalize_units(
    text: ColumnLike, base_unit: str, divisors: Mapping[str, float]
) -> Column:
    """Parse a quantity such as ``141.2lbs`` and convert it to ``base_unit``.

    ``divisors`` maps each other unit to its amount per base unit. Converted amounts are truncated to
    whole numbers, amounts already in the base unit are unchanged, and anything else returns null.
    """

    def extract_amount(unit: str) -> Column:
        pattern = rf"\A[0-9]+(?:\.[0-9]+)?(?={re.escape(unit)}\z)"
        return regexp_substr(as_column(text), lit(pattern)).cast("double")

    converted = [extract_amount(unit) / divisor for unit, divisor in divisors.items()]
    return coalesce(
        extract_amount(base_unit), *[amount - amount % 1 for amount in converted]
    )


def format_decimal(number: ColumnLike) -> Column:
    """Format a float with at least one decimal place and without scientific notation."""
    number = as_column(number)
    text = number.cast("string")
    digits = regexp_replace(text, r"[-.]|0*E.*", "")
    point_pos = substring_index(text, "E", -1).cast("int") + 1
    padded = concat(digits, repeat(lit("0"), point_pos + 1 - length(digits)))
    large_text = concat(
        left(padded, point_pos), lit("."), substr(padded, point_pos + 1)
    )
    small_text = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    expanded = concat(
        when(number < 0, "-").otherwise(""),
        when(point_pos > 0, large_text).otherwise(small_text),
    )
    return when(text.contains("E"), expanded).otherwise(text)
