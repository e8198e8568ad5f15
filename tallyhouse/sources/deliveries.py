"""Parse text deliveries: numbered, tab-separated lines that each hold one row for a source table.

A line is valid if its field count matches the table's schema and every field is either the null marker
or a valid value of its column's type. Fields are not trimmed, unquoted or unescaped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    replace,
    split,
    when,
)

from tallyhouse.functions.parsing import parse_strictly
from tallyhouse.sources.schemas import SOURCE_TABLES

NULL_MARKER = r"\N"
LOADED = "loaded"

# Percent-encode line breaks, and the escape character itself, to keep each record on one line.
_LINE_ESCAPES = {"%": "%25", "\n": "%0A", "\r": "%0D"}


def parse_lines(lines: DataFrame, table: str) -> DataFrame:
    """Parse the lines for ``table`` into typed columns, adding ``status`` and ``bad_column``.

    The status is ``field_count``, ``bad_value`` or ``loaded``; ``bad_column`` names the first
    column that fails to parse as its declared type.
    """
    schema = SOURCE_TABLES[table]
    raw_fields = {name: get("fields", index) for index, name in enumerate(schema)}
    parsed_fields = {
        name: when(text != NULL_MARKER, parse_strictly(text, schema[name]))
        for name, text in raw_fields.items()
    }
    invalid_columns = [
        when(col(name).isNull() & (text != NULL_MARKER), name)
        for name, text in raw_fields.items()
        if schema[name] != "string"
    ]
    count_matches = array_size("fields").eqNullSafe(len(schema))
    status = (
        when(~count_matches, "field_count")
        .when(col("bad_column").isNotNull(), "bad_value")
        .otherwise(LOADED)
    )
    return (
        lines.filter(col("target_table") == table)
        # Wrapping the split in explode stops later filters from inlining it and re-evaluating it for every field.
        .withColumn("fields", explode(array(split("line_text", "\t"))))
        .withColumns(parsed_fields)
        .withColumn("bad_column", when(count_matches, coalesce(*invalid_columns)))
        .withColumn("status", status)
        .drop("fields")
    )


def parse_valid_rows(lines: DataFrame, table: str) -> DataFrame:
    """Return the valid lines for ``table`` as typed rows, each with its ``line_id``."""
    return (
        parse_lines(lines, table)
        .filter(col("status") == LOADED)
        .select("line_id", *SOURCE_TABLES[table])
    )


def get_rejected_lines(lines: DataFrame, table: str) -> DataFrame:
    """Return the lines for ``table`` that fail to parse, with their raw text and rejection reason."""
    return (
        parse_lines(lines, table)
        .filter(col("status") != LOADED)
        .select(*lines.columns, "status", "bad_column")
    )


def get_unknown_table_lines(lines: DataFrame) -> DataFrame:
    """Return the lines whose target table is null or unknown, with the same schema as ``get_rejected_lines``."""
    is_unknown = col("target_table").isNull() | ~col("target_table").isin(
        *SOURCE_TABLES
    )
    return lines.filter(is_unknown).selectExpr(
        "*", "'unknown_table' AS status", "CAST(NULL AS string) AS bad_column"
    )


def write_landing_files(lines: DataFrame, table: str, path: str) -> None:
    """Write the lines for ``table`` to a new directory of text files, as tab-separated line ID and escaped text."""
    escaped_text = _replace_all(col("line_text"), _LINE_ESCAPES.items())
    lines.filter(col("target_table") == table).select(
        concat_ws("\t", "line_id", escaped_text)
    ).write.text(path)


def read_landing_files(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read and unescape the lines written by ``write_landing_files``."""
    parts = split("value", "\t", 2)
    unescape_pairs = [
        (escape, character) for character, escape in reversed(_LINE_ESCAPES.items())
    ]
    return spark.read.text(path).select(
        get(parts, 0).cast("bigint").alias("line_id"),
        lit(table).alias("target_table"),
        _replace_all(get(parts, 1), unescape_pairs).alias("line_text"),
    )


def _replace_all(text: Column, replacements) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text
