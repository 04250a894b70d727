"""Numeric string parsing and sums that are independent of row order."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, rint, when

from fleetmill.functions.text import extract_full_match

_NUMBER_PATTERN = r"([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)"
_MILLION = 1e6
_BILLION = 1e9


def to_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. A plain cast would also accept '1d', 'inf' and 'NaN'."""
    number = extract_full_match(text, _NUMBER_PATTERN).cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def to_whole_number(text: Column) -> Column:
    """Parse an integer with magnitude below one billion, or return null. Accepts spreadsheet values like '3.0'."""
    number = extract_full_match(text, _NUMBER_PATTERN).cast("double")
    return when((F.abs(number) < _BILLION) & (number % 1 == 0), number).cast("int")


def decimal_sum(value: Column | str) -> Column:
    """Aggregate function: sum weights or amounts, returning null if there are no values.

    Floating-point rounding error depends on row order, so a month whose credit notes offset its trips could total
    slightly above zero in one run but not the next. Integer millionths sum exactly (up to nine billion units), so
    they are summed separately from the remainder, which is zero for values with up to six decimal places.
    """
    return from_millionths(
        *map(F.sum, split_millionths(col(value) if isinstance(value, str) else value))
    )


def split_millionths(value: Column) -> tuple[Column, Column]:
    """Split a number into integer millionths and a remainder."""
    millionths = when(F.abs(value) < _BILLION, rint(value * _MILLION)).otherwise(0.0)
    return millionths, value - millionths / _MILLION


def from_millionths(millionths: Column, remainder: Column) -> Column:
    return millionths / _MILLION + remainder


def total(value: Column | str) -> Column:
    """Aggregate function: like ``decimal_sum``, but return 0 if there are no values."""
    return coalesce(decimal_sum(value), lit(0.0))
