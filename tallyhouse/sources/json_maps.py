"""JSON serialization for activity maps: strict parsing of external data and lossless export."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    flatten,
    forall,
    from_json,
    get,
    map_entries,
    struct,
    transform,
    when,
)

from tallyhouse.functions.parsing import parse_strictly
from tallyhouse.sources.schemas import to_ddl

_DATE_FORMAT = "yyyy-MM-dd"

# Spark's JSON parser ignores trailing text and coerces non-string values to strings, so validate the
# structure first. Possessive quantifiers keep matching linear and avoid a backtracking stack.
_WHITESPACE = r"[ \t\n\r]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"' + _WHITESPACE
_ARRAY = rf"\[{_WHITESPACE}(?:{_STRING}(?:,{_WHITESPACE}{_STRING})*+)?+\]{_WHITESPACE}"
_MEMBER = rf"{_STRING}:{_WHITESPACE}{_ARRAY}"
_OBJECT_OF_STRING_ARRAYS = rf"\A{_WHITESPACE}\{{{_WHITESPACE}(?:{_MEMBER}(?:,{_WHITESPACE}{_MEMBER})*+)?+\}}{_WHITESPACE}\z"


def parse_activity_json(text: Column) -> Column:
    """Parse a JSON object of date arrays into ``(key, dates)`` entries, returning null for any other input.

    Duplicate keys produce separate entries, so no dates are lost.
    """
    raw_entries = when(
        text.rlike(_OBJECT_OF_STRING_ARRAYS),
        map_entries(from_json(text, "map<string,array<string>>")),
    )
    parsed_entries = transform(
        raw_entries,
        lambda entry: struct(
            entry["key"].alias("key"),
            transform(entry["value"], lambda day: parse_strictly(day, "date")).alias(
                "dates"
            ),
        ),
    )
    # Filter a single-element array to validate the entries without evaluating them twice.
    validated = F.filter(
        array(parsed_entries),
        lambda x: forall(flatten(x["dates"]), lambda day: day.isNotNull()),
    )
    return get(validated, 0)


def write_json_lines(rows: DataFrame, path: str) -> None:
    """Write ``rows`` to a new directory in JSON Lines format."""
    rows.write.json(path, dateFormat=_DATE_FORMAT)


def read_json_lines(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read a JSON Lines directory with an explicit schema, failing on any malformed record."""
    return spark.read.json(
        path, schema=to_ddl(schema), dateFormat=_DATE_FORMAT, mode="FAILFAST"
    )
