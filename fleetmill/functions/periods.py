"""Parse and validate posting periods (month and year) entered as free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    lower,
    make_date,
    str_to_map,
    struct,
    transform,
    try_element_at,
    when,
)

from fleetmill.functions.dates import DateFormatRule, parse_date
from fleetmill.functions.numbers import to_whole_number
from fleetmill.functions.text import WHITESPACE_PATTERN, extract_full_match
from fleetmill.settings import PLAUSIBLE_YEARS, YearRange

# Month names in calendar order. Three-letter abbreviations and 'sept' are also accepted.
SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre"
ENGLISH_MONTHS = "january february march april may june july august september october november december"
MONTH_NUMBERS = {
    spelling: number
    for month_names in (SPANISH_MONTHS, ENGLISH_MONTHS)
    for number, name in enumerate(month_names.split(), start=1)
    for spelling in (name, name[:3])
} | {"sept": 9}


def _period_struct(month: Column, year: Column) -> Column:
    return struct(month.alias("month"), year.alias("year"))


def month_from_name(text: Column) -> Column:
    """Parse a month number from an integer or a case-insensitive month name, optionally followed by a year."""
    month_lookup = str_to_map(
        lit(",".join(f"{name}:{number}" for name, number in MONTH_NUMBERS.items()))
    )
    name = extract_full_match(
        lower(text), rf"([a-z]++)(?:{WHITESPACE_PATTERN}++\d{{4}})?"
    )
    return coalesce(
        try_element_at(month_lookup, name).cast("int"), to_whole_number(text)
    )


def split_period(text: Column, date_forms: Sequence[DateFormatRule] = ()) -> Column:
    """Parse a ``month``/``year`` struct from a date, '3.2021', '03/2021', '2021-3', 'enero 2021', 'marzo' or '3'.

    Also accepts '10.202', which is how a numeric cell stores 10.2020. Values are not validated or repaired.
    """
    date = parse_date(text, date_forms)
    month = coalesce(
        F.month(date),
        extract_full_match(text, r"(\d\d?)(?:\.\d{3,4}|/\d{4})").cast("int"),
        extract_full_match(text, r"\d{4}-(\d\d?)").cast("int"),
        month_from_name(text),
    )
    year = coalesce(
        F.year(date),
        extract_full_match(text, r"\d\d?\.(\d{3,4})").cast("int"),
        extract_full_match(text, r"(\d{4})-\d\d?").cast("int"),
        extract_full_match(
            lower(text),
            rf"(?:\d\d?/|(?:{'|'.join(MONTH_NUMBERS)}){WHITESPACE_PATTERN}++)(\d{{4}})",
        ).cast("int"),
    )
    return _period_struct(month, year)


def repair_year(year: Column) -> Column:
    """Restore the trailing zero that a spreadsheet dropped from a year: 202 becomes 2020."""
    return when(year.between(100, 999), year * 10).otherwise(year)


def resolve_period(
    date: Column,
    month_text: Column,
    year_text: Column,
    date_forms: Sequence[DateFormatRule] = (),
) -> Column:
    """Return an order's ``month``/``year`` struct from its date, falling back to its month and year cells."""

    def parse_period_cells(month_cell: Column) -> Column:
        parsed_period = split_period(month_cell, date_forms)
        return _period_struct(
            parsed_period["month"],
            coalesce(to_whole_number(year_text), parsed_period["year"]),
        )

    # The higher-order function keeps this large fallback expression out of codegen. If inlined, the generated
    # method is too large for the JVM to compile, and parsing orders takes more than twice as long.
    fallback = transform(array(month_text), parse_period_cells)[0]
    return when(
        date.isNotNull(), _period_struct(F.month(date), F.year(date))
    ).otherwise(fallback)


def has_valid_period(years: YearRange = PLAUSIBLE_YEARS) -> Column:
    """Return true for rows whose ``year`` is in range and whose ``month`` is 1 to 12. Never returns null."""
    return coalesce(years.holds(col("year")) & col("month").between(1, 12), lit(False))


def period_start(years: YearRange = PLAUSIBLE_YEARS) -> Column:
    """Return the first day of a row's ``year`` and ``month``, or null if the period is invalid."""
    return when(has_valid_period(years), make_date("year", "month", lit(1)))
