"""Helpers for building small inputs and comparing results."""

import json
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import RAW_TABLES
from tallyhouse.sources.tables import Table, TableSpec, Warehouse

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def jan(day: int) -> date:
    return date(2023, 1, day)


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def write_source_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write raw tables to Parquet from dict rows. Missing columns are null and omitted tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in RAW_TABLES:
        write_rows(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in RAW_TABLES[table_name].items()
        }
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_rows(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def make_table_opener(
    spark: SparkSession, warehouse_dir: str
) -> Callable[[TableSpec], Table]:
    """Return a function that opens a table through a new Warehouse instance, as a separate process would."""
    return lambda spec: Warehouse(spark, warehouse_dir)[spec]


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("part-*.parquet"))


def create_duckdb_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect(config={"threads": 1})
    for name in RAW_TABLES:
        path = Path(source_dir, f"{name}.parquet")
        connection.read_parquet(
            f"{path}/**/*.parquet" if path.is_dir() else str(path)
        ).create_view(name)
    return connection


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string. After an action, this is the final executed plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def hit(
    day: date, user_id: int | None = 1, host: str | None = "h", **overrides
) -> dict:
    """Build a web event whose event and received timestamps default to noon on the given day."""
    noon = datetime(day.year, day.month, day.day, 12)
    return {
        "user_id": user_id,
        "device_id": 1,
        "host": host,
        "event_time": noon,
        "received_at": noon,
    } | overrides


def parse_map_strict(text):
    """Parse a JSON activity map into (browser, date) pairs, or return None if it is invalid."""

    def parse_iso_date(value):
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            raise ValueError(value)
        return date.fromisoformat(value)

    try:
        entries = json.loads(text, object_pairs_hook=tuple)
        if isinstance(entries, tuple) and all(
            isinstance(days, list) for _, days in entries
        ):
            return [
                (browser, parse_iso_date(day))
                for browser, days in entries
                for day in days
            ]
    except (TypeError, ValueError):
        pass
    return None


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    columns = [
        (
            [value if value is None else sorted(value) for value in column.to_pylist()]
            if pa.types.is_map(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert rows match in any order, within a float tolerance. Tables must also match in column names and types."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    if isinstance(expected, pa.Table):
        assert _get_column_types(actual) == _get_column_types(
            expected
        ), f"{actual.schema}\n!=\n{expected.schema}"
        if _tables_equal(actual, expected):
            return
    actual_rows = to_sorted_rows(actual)
    expected_rows = (
        to_sorted_rows(expected)
        if isinstance(expected, pa.Table)
        else sorted(expected, key=_sort_key)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or _values_close(left, right), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _tables_equal(actual: pa.Table, expected: pa.Table) -> bool:
    """Check exact equality, ignoring row order. This is a fast path for large tables that need no float tolerance."""
    connection = (
        duckdb.connect(config={"threads": 1})
        .register("actual", actual)
        .register("expected", expected)
    )
    return (
        actual.num_rows == expected.num_rows
        and not connection.sql(
            "FROM actual EXCEPT ALL FROM expected LIMIT 1"
        ).fetchall()
    )


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, round(value, 6))
    return (0,) if value is None else (1, value)


def _values_close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return _values_close(list(left.items()), list(right.items()))
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
