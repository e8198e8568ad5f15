"""Strict string parsing. Unlike Spark's casts, these parsers do not trim, round or fill in partial input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    substring_index,
    trim,
    when,
)

_INTEGER = "-?[0-9]+"
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"

# The only accepted format for each type.
_FORMATS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": rf"{_INTEGER}(\.[0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": f"{_DATE} {_TIME}",
}
_PLAYING_TIME_PATTERN = "[0-9]+(:[0-9]+)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_strictly(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed, out of range or an invalid date."""
    if data_type == "string":
        return text
    value = when(is_full_match(text, _FORMATS[data_type]), text.try_cast(data_type))
    return finite_or_null(value) if data_type == "double" else value


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def is_playing_time(text: Column) -> Column:
    """Check whether ``text`` is a playing time in ``M`` or ``M:S`` format."""
    return is_full_match(text, _PLAYING_TIME_PATTERN)


def parse_playing_minutes(text: Column) -> Column:
    """Parse a playing time into minutes, returning null for invalid input."""
    parts = split(text, ":")
    seconds = coalesce(get(parts, 1).cast("double"), lit(0.0))
    return when(is_playing_time(text), get(parts, 0).cast("double") + seconds / 60)


def extract_domain(host: Column) -> Column:
    """Return the last two labels of a hostname, lowercased and without surrounding spaces, port or trailing dot."""
    without_port = regexp_replace(lower(trim(host)), r":[0-9]+\z", "")
    return substring_index(regexp_replace(without_port, r"\.\z", ""), ".", -2)
