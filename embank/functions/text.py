"""Case folding and strict parsing of strings as codes, dates, numbers and booleans."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    left,
    length,
    lit,
    lower,
    octet_length,
    split_part,
    translate,
    when,
)

from embank.functions.binding import let

JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters, including accented capitals, unchanged."""
    # lower() is several times faster than translate(), but would also lowercase accented capitals.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def drop_last_chars(text: Column, count: int) -> Column:
    """Remove the last ``count`` characters from a string."""
    return left(text, length(text) - count)


def extract_code(value: Column) -> Column:
    """Extract the code from a lookup reference such as ``refurgence:2``, or an empty string if there is no colon."""
    return split_part(value, lit(":"), lit(2))


def is_finite(number: Column) -> Column:
    """Check whether a double is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def as_date(text: Column) -> Column:
    """Parse a valid calendar date in exact ``yyyy-MM-dd`` format, returning null otherwise."""
    return when(
        matches(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def as_number(text: Column) -> Column:
    """Parse a finite number in JSON syntax as a double, returning null otherwise."""
    finite_number = let(
        text.try_cast("double"), lambda number: when(is_finite(number), number)
    )
    return when(matches(text, JSON_NUMBER), finite_number)


def as_integer(text: Column) -> Column:
    """Parse 1 to 18 digits with an optional minus sign as a long, returning null otherwise."""
    return when(matches(text, "-?[0-9]{1,18}"), text.try_cast("long"))


def as_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false`` as a boolean, returning null otherwise."""
    return when(text.isin("true", "false"), text == "true")
