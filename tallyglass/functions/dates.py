"""Date and timestamp parsing for columns with mixed formats."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    regexp_extract,
    regexp_replace,
    try_to_date,
    when,
)

from tallyglass.functions.columns import ColumnLike, as_column, let

# Regex for each date format field. Year 0000 is excluded because the calendar has no year 0.
_FIELD_SHAPES = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}
# Matches a space and a 24-hour time at the end of a string: H:mm, HH:mm:ss or HH:mm:ss.SSSSSS.
_TIME_OF_DAY = (
    r" (?:(?:[01]?\d|2[0-3]):[0-5]\d|(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{6})?)\z"
)


def _format_to_regex(date_format: str) -> str:
    def token_to_regex(match: re.Match) -> str:
        return (
            _FIELD_SHAPES.get(match[0], ".+")
            if match[0].isalpha()
            else re.escape(match[0])
        )

    if re.search("[HhKkmsS]", re.sub("'[^']*'", "", date_format)):
        raise ValueError(
            f"{date_format} has a time of day, which a date would lose. Use parse_timestamps."
        )
    return (
        r"\A"
        + re.sub(r"([A-Za-z])\1*|.", token_to_regex, date_format.replace("'", ""))
        + r"\z"
    )


def parse_dates(text: ColumnLike, formats: Sequence[str]) -> Column:
    """Parse a date using the first Spark format in ``formats`` that matches the entire, untrimmed string.

    Unmatched strings and invalid dates return null. Each format is guarded by a regex check, because
    a failed parse is far more expensive than a failed match.
    """
    text = as_column(text)
    return coalesce(
        *[
            when(text.rlike(_format_to_regex(fmt)), try_to_date(text, fmt))
            for fmt in formats
        ]
    )


def parse_timestamps(text: ColumnLike, date_formats: Sequence[str]) -> Column:
    """Parse a date, optionally followed by one space and a 24-hour time, as ``timestamp_ntz``.

    The time may have minute, second or microsecond precision and defaults to midnight. Other strings return
    null. The session time zone is ignored, so daylight saving transitions don't affect the result.
    """
    text = as_column(text)
    date = let(
        regexp_replace(text, _TIME_OF_DAY, ""),
        lambda date_text: parse_dates(date_text, date_formats),
    )
    return concat(date.cast("string"), regexp_extract(text, _TIME_OF_DAY, 0)).try_cast(
        "timestamp_ntz"
    )
