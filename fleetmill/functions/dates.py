"""Day-first date parsing and date arithmetic.

Timestamps are timezone-naive wall-clock times, and no expression here depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    floor,
    lit,
    month,
    nullif,
    regexp_replace,
    sequence,
    transform,
    translate,
    trunc,
    year,
)

from fleetmill.functions.text import WHITESPACE_PATTERN, strip

SECONDS_PER_HOUR = 3600.0
SECONDS_PER_DAY = 86400.0

# Matches the years 1678 to 2261, the range supported by tools that use nanosecond timestamps.
_YEAR_PATTERN = r"2[01]\d\d|1[7-9]\d\d|167[89]|16[89]\d|22[0-5]\d|226[01]"
_DAY_FIRST_PATTERN = rf"(\d\d?+)([/.-])(\d\d?+)\2({_YEAR_PATTERN})"
_YEAR_FIRST_PATTERN = rf"({_YEAR_PATTERN})-(\d\d?+)-(\d\d?+)"
# Fractional seconds are accepted only after this marker, which a DateFormatRule must insert.
_FRACTION_MARKER = "\N{DECIMAL SEPARATOR KEY SYMBOL}"
_TIME_PATTERN = r"( \d\d?+:\d\d(?::\d\d{decimals})?+)"
_ISO_REPLACEMENT = "$4$5-$3$6-$1$7$8"
_EMPTY_ISO_RESULT = "--"


class DateFormatRule(NamedTuple):
    """A regex and replacement that rewrite an additional date format into a supported one."""

    pattern: str
    replacement: str


DATE_FORMAT_RULES = {
    "two_digit_year": DateFormatRule(r"\A(\d\d?/\d\d?/)(\d\d)(?!\d)", r"$1\20$2"),
    "t_before_time": DateFormatRule(r"(?<=\d)T(?=\d)", " "),
    "decimal_seconds": DateFormatRule(r"(?<=:\d\d)\.(?=\d+\z)", _FRACTION_MARKER),
}


def parse_date(text: Column, further_forms: Sequence[DateFormatRule] = ()) -> Column:
    """Parse D/M/YYYY, D.M.YYYY, D-M-YYYY or YYYY-M-D, with an optional H:MM[:SS]. Return null for anything else.

    A single regex rewrites every format to an ISO string, and the cast then rejects invalid dates and times.
    The rules in ``further_forms`` are applied to the trimmed text first, in order.
    """
    text = strip(text) if further_forms else text
    for rule in further_forms:
        text = regexp_replace(text, *rule)
    time_pattern = _TIME_PATTERN.format(
        decimals=rf"(?:{_FRACTION_MARKER}\d{{1,6}}+)?+" if further_forms else ""
    )
    date_or_catchall_pattern = rf"(?s)\A(?:{WHITESPACE_PATTERN}*+(?:{_DAY_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN}){time_pattern}?{WHITESPACE_PATTERN}*+\z|.*+)"
    iso_text = regexp_replace(text, date_or_catchall_pattern, _ISO_REPLACEMENT)
    iso_text = translate(iso_text, _FRACTION_MARKER, ".") if further_forms else iso_text
    return nullif(iso_text, lit(_EMPTY_ISO_RESULT)).try_cast("timestamp_ntz")


def year_and_month(timestamp: Column | str) -> tuple[Column, Column]:
    """Extract ``year`` and ``month`` columns from a date or timestamp."""
    return year(timestamp).alias("year"), month(timestamp).alias("month")


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("decimal(20, 6)").cast("double")


def hours_between(start: Column, end: Column) -> Column:
    return seconds_between(start, end) / SECONDS_PER_HOUR


def whole_days_between(start: Column, end: Column) -> Column:
    """Return elapsed 24-hour days, floored: two hours spanning midnight gives 0, and minus one hour gives -1."""
    return floor(seconds_between(start, end) / SECONDS_PER_DAY)


def month_start(timestamp: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def month_sequence(start: Column, end: Column) -> Column:
    """Return an array with the first day of each month from ``start`` to ``end``, including both months."""
    return transform(
        sequence(lit(0), calendar_months_between(start, end)),
        lambda n: add_months(month_start(start), n),
    )


def day_sequence(start: Column, end: Column) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return transform(
        sequence(lit(0), datediff(end, start)), lambda n: date_add(start, n)
    )
