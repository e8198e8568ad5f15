"""Reusable DuckDB SQL fragments for parsing and validating a text delivery."""

from tallyhouse.sources.schemas import SOURCE_TABLES

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN
    + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?",
}


def _cast_field_sql(position: int, data_type: str) -> str:
    return rf"TRY_CAST(nullif(fields[{position}], '\N') AS {data_type.removesuffix('_ntz')})"


def _is_valid_field_sql(position: int, data_type: str) -> str:
    cast_expr = _cast_field_sql(position, data_type)
    range_check = (
        f"year({cast_expr}) > 0"
        if data_type in ("date", "timestamp_ntz")
        else f"isfinite({cast_expr})"
    )
    format_check = (
        f"regexp_full_match(fields[{position}], '{_TYPE_PATTERNS[data_type]}')"
    )
    return rf"(fields[{position}] = '\N' OR ({format_check} AND {range_check}) IS TRUE)"


def line_outcomes_sql(table: str) -> str:
    """Return SQL that selects the lines for ``table`` with their ``fields``, ``bad_column`` and ``status``."""
    columns = SOURCE_TABLES[table]
    invalid_field_cases = " ".join(
        f"WHEN NOT {_is_valid_field_sql(position, data_type)} THEN '{name}'"
        for position, (name, data_type) in enumerate(columns.items(), 1)
        if data_type != "string"
    )
    return f"""(
    SELECT *, CASE WHEN NOT complete THEN NULL {invalid_field_cases} END AS bad_column,
           CASE WHEN NOT complete THEN 'field_count' WHEN bad_column IS NULL
               THEN 'loaded' ELSE 'bad_value' END AS status
    FROM (SELECT *, string_split(line_text, chr(9)) AS fields,
        len(fields) IS NOT DISTINCT FROM {len(columns)} AS complete
          FROM dump_lines WHERE target_table = '{table}'))"""


def readable_rows_sql(table: str) -> str:
    """Return SQL that parses the valid lines for ``table`` into typed rows."""
    select_list = ", ".join(
        f"{_cast_field_sql(position, data_type)} AS {name}"
        for position, (name, data_type) in enumerate(SOURCE_TABLES[table].items(), 1)
    )
    return f"(SELECT line_id, {select_list} FROM {line_outcomes_sql(table)} WHERE status = 'loaded')"


def upserted_table_sql(table: str, key: str, condition: str = "true") -> str:
    """Return SQL for a source table upserted with the latest valid line per ``key`` that meets ``condition``."""
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key.split(", "))
    return f"""(
    WITH corrections AS (
        SELECT * EXCLUDE (line_id) FROM {readable_rows_sql(table)} WHERE {key_not_null} AND {condition}
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {key}))
    SELECT * FROM {table} ANTI JOIN corrections USING ({key})
    UNION ALL BY NAME SELECT * FROM corrections)"""


def appended_table_sql(table: str) -> str:
    """Return SQL for a source table with its valid delivery lines appended."""
    return f"(FROM {table} UNION ALL BY NAME SELECT * EXCLUDE (line_id) FROM {readable_rows_sql(table)})"
