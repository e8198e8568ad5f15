"""Data quality checks. Parquet enforces no constraints, so unique keys, domains and foreign keys are checked by query.

A rule maps a name to a SQL condition that is true for violating rows. As with a CHECK constraint, a
condition that evaluates to null is not a violation.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.containers import sorted_entries

# Each profiled value is stored in one of these typed columns. Unlisted types are profiled as text.
_PROFILE_SLOTS = {
    "whole": "bigint",
    "fractional": "double",
    "moment": "timestamp_ntz",
    "text": "string",
}
_SLOT_OF_TYPE = {
    "int": "whole",
    "bigint": "whole",
    "double": "fractional",
    "date": "moment",
    "timestamp_ntz": "moment",
}


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their row count ``cnt`` and any extra aggregates."""
    return (
        rows.groupBy(*keys).agg(count("*").alias("cnt"), *extra_aggs).filter("cnt > 1")
    )


def find_orphan_keys(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null ``orphan_key`` with no parent and its ``child_rows`` count, aggregated before the join."""
    grouped = child.filter(col(child_key).isNotNull()).groupBy(
        col(child_key).alias("orphan_key")
    )
    parent_keys = parent.select(col(parent_key).alias("orphan_key")).distinct()
    child_counts = grouped.agg(count("*").alias("child_rows"))
    return child_counts.join(parent_keys, "orphan_key", "left_anti")


def broken_rules(rules: Mapping[str, str | Column]) -> Column:
    """Return an array column with the names of the rules that each row violates."""
    return array_compact(
        array(
            *[when(_to_condition(condition), name) for name, condition in rules.items()]
        )
    )


def check_constraints(
    rows: DataFrame, rules: Mapping[str, str | Column], key: Sequence[str] = ()
) -> DataFrame:
    """Count ``violations`` and ``rows_checked`` for each ``rule_name`` in a single pass.

    Passing ``key`` adds a ``duplicate_key`` rule, which counts the rows beyond the first for each key.
    """
    violation_counts = [
        count_if(_to_condition(condition)).alias(name)
        for name, condition in rules.items()
    ]
    totals = rows.groupBy(*key).agg(count("*").alias("rows_checked"), *violation_counts)
    if key:
        duplicate_count = total(col("rows_checked") - 1).alias("duplicate_key")
        totals = totals.agg(
            *[total(name).alias(name) for name in ["rows_checked", *rules]],
            duplicate_count,
        )
    return totals.unpivot("rows_checked", None, "rule_name", "violations").select(
        "rule_name", "violations", "rows_checked"
    )


def table_diff(
    left: DataFrame,
    right: DataFrame,
    labels: tuple[str, str] = ("left_only", "right_only"),
) -> DataFrame:
    """Return the distinct rows found in only one table, labeled by ``side``, using a single shuffle.

    The comparison is null-safe. Maps are compared by content and returned as sorted entry arrays.
    """
    side = when(col("_in_left"), labels[0]).otherwise(labels[1])
    return (
        _union_with_side_flags(left, right)
        .filter("_in_left != _in_right")
        .select(*left.columns, side.alias("side"))
    )


def count_overlap(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return a single row of distinct row counts: ``in_both``, ``left_only`` and ``right_only``."""
    return _union_with_side_flags(left, right).selectExpr(
        "count_if(_in_left AND _in_right) AS in_both",
        "count_if(NOT _in_right) AS left_only",
        "count_if(NOT _in_left) AS right_only",
    )


def array_length_histogram(
    rows: DataFrame, column: str, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Count ``rows`` per group and ``array_length``, along with any extra aggregates."""
    return rows.groupBy(*group_cols, array_size(column).alias("array_length")).agg(
        count("*").alias("rows"), *extra_aggs
    )


def profile_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count, exact distinct count and time range, scanning each table once.

    Columns are unpivoted into narrow rows and counted by value. Computing all the distinct counts in one
    aggregate would instead copy the whole row once per column.
    """
    table_columns = [
        (table, column) for table, df in tables.items() for column in df.columns
    ]
    spark = next(iter(tables.values())).sparkSession
    # Seed each column with a zero-weight null so that empty tables are still reported.
    cells = spark.range(0, len(table_columns), 1, 1).selectExpr(
        "int(id) AS position", "0 AS weight"
    )
    for table, df in tables.items():
        cell_exprs = [
            _profile_cell_sql(table_columns.index((table, column)), column, data_type)
            for column, data_type in df.dtypes
        ]
        unpivoted = df.selectExpr(
            f"stack({len(cell_exprs)}, {', '.join(cell_exprs)}) AS (position, {', '.join(_PROFILE_SLOTS)})",
            "1 AS weight",
        )
        cells = cells.unionByName(unpivoted, allowMissingColumns=True)

    is_null = expr(" AND ".join(f"{slot} IS NULL" for slot in _PROFILE_SLOTS))
    table_name, column_name = (
        lit(list(names))[col("position")] for names in zip(*table_columns)
    )
    profile = (
        cells.groupBy("position", *_PROFILE_SLOTS)
        .agg(F.sum("weight").alias("weight"))
        .groupBy("position")
        .agg(
            F.sum("weight").alias("row_count"),
            F.sum(when(is_null, col("weight"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.min("moment").alias("earliest"),
            F.max("moment").alias("latest"),
        )
    )
    return profile.select(
        table_name.alias("table_name"),
        column_name.alias("column_name"),
        *profile.columns[1:],
    )


def _union_with_side_flags(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union and deduplicate both tables on the columns of ``left``, flagging which sides contain each row."""
    columns = [
        sorted_entries(col(name)).alias(name) if dtype.startswith("map<") else name
        for name, dtype in left.dtypes
    ]
    unioned = left.select(*columns, lit(True).alias("_left")).union(
        right.select(*columns, lit(False))
    )
    return unioned.groupBy(*left.columns).agg(
        expr("max(_left) AS _in_left"), expr("max(NOT _left) AS _in_right")
    )


def _profile_cell_sql(position: int, column: str, data_type: str) -> str:
    target_slot = _SLOT_OF_TYPE.get(data_type, "text")
    values = [
        f"CAST({f'`{column}`' if slot == target_slot else 'NULL'} AS {slot_type})"
        for slot, slot_type in _PROFILE_SLOTS.items()
    ]
    return ", ".join([str(position), *values])


def _to_condition(condition: str | Column) -> Column:
    return expr(condition) if isinstance(condition, str) else condition
