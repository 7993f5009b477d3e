"""Numeric parsing. Unparseable text returns null and never raises, with or without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+(?:\.[0-9]+)?\s*\z"

# Matches an unsigned decimal number anywhere in a string.
NUMBER_PATTERN = r"[0-9]+\.?[0-9]*"


def read_integer(text: Column, data_type: str = "int") -> Column:
    """Parse ``text`` as an integer, rounding halves away from zero.

    ``' 7 '``, ``'+7'``, ``'007'`` and ``'6.5'`` all parse to 7. Exponents, units, blanks and values
    that overflow ``data_type`` return null.
    """
    return F.when(
        text.rlike(INTEGER_PATTERN), text.try_cast("decimal(20,0)").try_cast(data_type)
    )


def parse_integer_range(text: Column) -> tuple[Column, Column]:
    """Parse the first two hyphen-separated integers in ``text``, preserving their order."""
    lower = F.substring_index(text, "-", 1)
    upper = F.get(F.split(text, "-"), 1)
    return read_integer(lower), read_integer(upper)


def extract_numbers(text: Column | str) -> Column:
    """Extract all numbers from free text as doubles. Signs, commas and words act as separators."""
    return F.regexp_extract_all(text, F.lit(NUMBER_PATTERN), 0).cast("array<double>")


def array_bounds(numbers: Column | str) -> tuple[Column, Column]:
    """Return the minimum and maximum of an array, both null if it is empty."""
    return F.array_min(numbers), F.array_max(numbers)


def midpoint(lower: Column, upper: Column) -> Column:
    """Return the mean of two bounds without integer overflow, or null if either is null."""
    return (lower.cast("double") + upper) / 2.0


def round_to(value: Column, digits: int) -> Column:
    """Round ``value`` to ``digits`` decimal places, with halves rounded away from zero."""
    scale = 10.0**digits
    return F.round(value * scale) / scale


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)
