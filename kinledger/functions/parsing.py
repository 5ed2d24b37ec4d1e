"""Parsers for dates, times and numbers in free-text fields. Unparseable values become null.

Each parser checks a regex before casting: a failed cast costs an exception per row, and dirty values are common.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_like,
    regexp_replace,
    split_part,
    substring,
    substring_index,
    when,
)

_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_TIME_12_HOUR = r"^(0?[1-9]|1[0-2]|00):[0-5][0-9] ?[aApP][mM]?\z"
_WHOLE_NUMBER = r"^[0-9]{1,18}\z"
_DECIMAL_NUMBER = r"^([0-9]++\.?[0-9]*|\.[0-9]+)\z"
_A_DIGIT_AND_AT_MOST_ONE_DOT = r"^(?=[^0-9]*+[0-9])[^.]*+\.?[^.]*+\z"


def _matches(text: Column | str, pattern: str) -> Column:
    return regexp_like(text, lit(pattern))


def _two_digits(text: Column | str, position: int) -> Column:
    return substring(text, position, 2).try_cast("int")


def leading_date(text: Column | str) -> Column:
    """Parse the first ten characters as a valid yyyy-MM-dd date."""
    return when(_matches(text, _DATE), substring(text, 1, 10).try_cast("date"))


def time_seconds(text: Column | str) -> Column:
    """Parse a 24-hour HH:mm:ss time into seconds since midnight."""
    return when(
        _matches(text, _TIME),
        _two_digits(text, 1) * 3600 + _two_digits(text, 4) * 60 + _two_digits(text, 7),
    )


def clock_minutes(text: Column | str) -> Column:
    """Parse a 12-hour time such as '9:05a', '12:30 PM' or '00:15 am' (00 means 12) into minutes since midnight."""
    hour = substring_index(text, ":", 1).try_cast("int") % 12
    minute = _two_digits(substring_index(text, ":", -1), 1)
    pm_offset = when(_matches(text, "[pP]"), 12 * 60).otherwise(0)
    return when(_matches(text, _TIME_12_HOUR), hour * 60 + minute + pm_offset)


def distance_miles(text: Column | str) -> Column:
    """Parse a distance such as '12 mi' or '1,200' as a double, ignoring everything except digits and dots."""
    number = regexp_replace(text, "[^0-9.]+", "").try_cast("double")
    return when(_matches(text, _A_DIGIT_AND_AT_MOST_ONE_DOT), number)


def whole_number(text: Column) -> Column:
    """Parse the text as a bigint if it consists only of 1 to 18 digits."""
    return when(_matches(text, _WHOLE_NUMBER), text.try_cast("bigint"))


def decimal_number(text: Column) -> Column:
    """Parse the text as a double if it consists only of digits and at most one decimal point."""
    return when(_matches(text, _DECIMAL_NUMBER), text.try_cast("double"))


def digits_as_number(text: Column | str) -> Column:
    """Parse all digits in the text as one bigint, returning null if there are none or the value overflows 64 bits."""
    return when(
        _matches(text, "[0-9]"), regexp_replace(text, "[^0-9]+", "").try_cast("bigint")
    )


def split_part_as_number(text: Column | str, separator: str, position: int) -> Column:
    """Split the text and parse the digits of the part at the 1-based `position` as a number."""
    return digits_as_number(split_part(text, lit(separator), lit(position)))


def parenthesized_number(text: Column | str) -> Column:
    """The number between the first '(' that a digit follows and the last ')': 41 for 'Unit 2 Elm (41)'."""
    return whole_number(regexp_extract(text, r"(?s)\(([0-9].*)\)", 1))
