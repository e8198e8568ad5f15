"""Reduced fact tables: one row per key and month, with one array element per day.

Elements are written by index, so loading a day twice or out of order cannot shift later days.
``through`` is the last loaded day: arrays for its month end on that day, and earlier months are complete.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    date_add,
    dayofmonth,
    expr,
    lit,
    posexplode,
)

from tallyhouse.functions.aggregates import collect_sorted_map
from tallyhouse.operators.joins import join_to_state

# Maps each array column of the reduced table to its source daily metric.
METRIC_ARRAYS = {"hit_array": "hits", "unique_visitors_array": "unique_visitors"}


def daily_metrics(events: DataFrame, key: str, visitor_col: str) -> DataFrame:
    """Count ``hits`` and exact ``unique_visitors`` per key and ``visit_date``.

    The first shuffle is by key, day and visitor, so a hot key is spread across all tasks.
    """
    return (
        events.filter(col(key).isNotNull() & col("event_date").isNotNull())
        .groupBy(key, col("event_date").alias("visit_date"))
        .agg(
            count("*").alias("hits"),
            count_distinct(visitor_col).alias("unique_visitors"),
        )
    )


def reduce_month_backfill(daily: DataFrame, key: str, through: date) -> DataFrame:
    """Backfill all months in one pass over ``daily``. Equivalent to running ``reduce_month_step`` for each day."""
    monthly = _group_by_month(daily.filter(col("visit_date") <= through), key)
    days_sql = f"sequence(1, {_days_loaded_sql(through)})"
    array_exprs = [
        f"transform({days_sql}, slot -> coalesce(_days[slot].{metric}, 0)) AS {array_col}"
        for array_col, metric in METRIC_ARRAYS.items()
    ]
    return monthly.selectExpr(key, "month_start", *array_exprs)


def reduce_month_step(
    state: DataFrame, daily: DataFrame, key: str, day: date, through: date | None = None
) -> DataFrame:
    """Return the month of ``day`` with that day overwritten. New keys get leading zeros and inactive keys get 0.

    ``state`` may hold only that month's rows, without ``month_start``; if it is bucketed by the key,
    it is not shuffled. Pass ``through`` when reloading a day earlier than the last loaded day.
    """
    month_start = day.replace(day=1)
    if "month_start" in state.columns:
        state = state.filter(col("month_start") == month_start).drop("month_start")
    day_metrics = _group_by_month(daily.filter(col("visit_date") == day), key)
    joined = join_to_state(state, day_metrics, key).withColumn(
        "month_start", lit(month_start)
    )
    return _merge_days(
        joined,
        key,
        through or day,
        f"IF(slot = {day.day}, coalesce({{new}}, 0), {{old}})",
    )


def replace_days(
    state: DataFrame, daily: DataFrame, key: str, through: date
) -> DataFrame:
    """Upsert the rows of ``daily`` into the arrays, leaving all other elements unchanged."""
    return _merge_days(
        _join_daily_to_state(state, daily, key), key, through, "coalesce({new}, {old})"
    )


def reload_days(
    state: DataFrame, daily: DataFrame, key: str, end_date: date, through: date
) -> DataFrame:
    """Overwrite all days through ``end_date``, using 0 where ``daily`` has no row. Later days are unchanged."""
    merge_template = f"IF(date_add(month_start, slot - 1) <= DATE '{end_date}', coalesce({{new}}, 0), {{old}})"
    return _merge_days(
        _join_daily_to_state(state, daily.filter(col("visit_date") <= end_date), key),
        key,
        through,
        merge_template,
    )


def add_days(state: DataFrame, daily: DataFrame, key: str, through: date) -> DataFrame:
    """Add the counts in ``daily`` to the existing values. Its visitors must not have been counted already."""
    return _merge_days(
        _join_daily_to_state(state, daily, key),
        key,
        through,
        "{old} + coalesce({new}, 0)",
    )


def expand_days(reduced: DataFrame, key: str) -> DataFrame:
    """Explode the monthly arrays back into daily metrics, including days with no activity."""
    exploded = reduced.select(
        key,
        "month_start",
        posexplode(arrays_zip(*METRIC_ARRAYS)).alias("_index", "_slot"),
    )
    metrics = [
        col("_slot")[array_col].cast("bigint").alias(metric)
        for array_col, metric in METRIC_ARRAYS.items()
    ]
    return exploded.select(
        key, date_add("month_start", col("_index")).alias("visit_date"), *metrics
    )


def sum_positions(
    reduced: DataFrame,
    group_cols: Sequence[str],
    column: str,
    length: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Sum the first ``length`` array positions element-wise per group. Positions missing from every row are null."""
    sums = ", ".join(f"sum(get(`{column}`, {index}))" for index in range(length))
    return reduced.groupBy(*group_cols).agg(
        *extra_aggs, expr(f"array({sums})").alias(column)
    )


def _join_daily_to_state(state: DataFrame, daily: DataFrame, key: str) -> DataFrame:
    return state.join(_group_by_month(daily, key), [key, "month_start"], "full")


def _merge_days(
    joined: DataFrame, key: str, through: date, merge_template: str
) -> DataFrame:
    """Merge the joined state and daily metrics element-wise, using a SQL template over ``{old}`` and ``{new}``.

    The old value is never null; the new value is null where ``daily`` has no row. Rows left with no hits are dropped.
    """

    def build_array_expr(array_col: str, metric: str) -> str:
        value = merge_template.format(
            old=f"coalesce(get({array_col}, slot - 1), 0)", new=f"_days[slot].{metric}"
        )
        length = f"greatest({_days_loaded_sql(through)}, array_size({array_col}))"
        return f"transform(sequence(1, {length}), slot -> {value}) AS {array_col}"

    array_exprs = [
        build_array_expr(array_col, metric)
        for array_col, metric in METRIC_ARRAYS.items()
    ]
    return joined.selectExpr(key, "month_start", *array_exprs).filter(
        "array_max(hit_array) > 0"
    )


def _group_by_month(daily: DataFrame, key: str) -> DataFrame:
    """Aggregate to one row per key and month, with a ``_days`` map from day of month to metrics."""
    metrics = expr(
        f"struct({', '.join(f'int({metric}) AS {metric}' for metric in METRIC_ARRAYS.values())})"
    )
    month_start = expr("trunc(visit_date, 'month') AS month_start")
    return daily.groupBy(key, month_start).agg(
        collect_sorted_map(dayofmonth("visit_date"), metrics).alias("_days")
    )


def _days_loaded_sql(through: date) -> str:
    return f"day(least(last_day(month_start), DATE '{through}'))"
