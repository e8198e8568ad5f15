"""Date lists: daily snapshots that store each key's active dates in ascending order.

Events must have an ``event_date``. Dates are deduplicated, so the size of a list is bounded by the
number of calendar days, regardless of the key's event count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from tallyhouse.functions.aggregates import collect_sorted_set
from tallyhouse.functions.containers import append_items
from tallyhouse.operators.joins import join_to_state


@dataclass(frozen=True)
class DateListLayout:
    """Column names of a date-list table, plus the key column of its source events."""

    key: str
    dates: str
    snapshot: str
    event_key: str


USER_DATES = DateListLayout(
    key="user_id",
    dates="dates_active",
    snapshot="user_current_date",
    event_key="user_id",
)
HOST_DATES = DateListLayout(
    key="host_name",
    dates="host_activity_datelist",
    snapshot="check_current_date",
    event_key="host",
)


def active_days(events: DataFrame, layout: DateListLayout) -> DataFrame:
    """Select the key and date of each event, dropping rows where either is null."""
    has_key_and_date = col(layout.event_key).isNotNull() & col("event_date").isNotNull()
    return events.filter(has_key_and_date).select(
        col(layout.event_key).alias(layout.key), "event_date"
    )


def collect_dates(events: DataFrame, layout: DateListLayout) -> DataFrame:
    """Collect each key's distinct active dates into a sorted array."""
    return (
        active_days(events, layout)
        .groupBy(layout.key)
        .agg(collect_sorted_set("event_date").alias(layout.dates))
    )


def dates_as_of(events: DataFrame, layout: DateListLayout, day: date) -> DataFrame:
    """Build the snapshot for ``day`` directly from all events on or before that date."""
    return collect_dates(events.filter(col("event_date") <= day), layout).withColumn(
        layout.snapshot, lit(day)
    )


def cumulate_dates(
    previous: DataFrame, events: DataFrame, layout: DateListLayout, day: date
) -> DataFrame:
    """Advance the previous day's snapshot: append ``day`` for active keys and carry inactive keys forward."""
    active_keys = (
        active_days(events.filter(col("event_date") == day), layout)
        .select(layout.key)
        .distinct()
    )
    return join_to_state(
        previous, active_keys.withColumn("_gained", array(lit(day))), layout.key
    ).select(
        layout.key,
        append_items(col(layout.dates), col("_gained")).alias(layout.dates),
        lit(day).alias(layout.snapshot),
    )


def cumulate_user_dates(previous: DataFrame, events: DataFrame, day: date) -> DataFrame:
    """Build the next user snapshot, excluding anonymous events."""
    return cumulate_dates(previous, events, USER_DATES, day)


def cumulate_host_dates(previous: DataFrame, events: DataFrame, day: date) -> DataFrame:
    """Build the next host snapshot, including anonymous events."""
    return cumulate_dates(previous, events, HOST_DATES, day)


def merge_date_lists(date_lists: DataFrame, layout: DateListLayout) -> DataFrame:
    """Merge partial date lists into one per key. The lists may overlap and arrive in any order."""
    days = date_lists.select(layout.key, explode(layout.dates).alias("_day"))
    return days.groupBy(layout.key).agg(collect_sorted_set("_day").alias(layout.dates))


def expand_snapshots(
    date_lists: DataFrame, layout: DateListLayout, start: date | Column, end: date
) -> DataFrame:
    """Expand complete date lists into daily snapshots from ``start`` to ``end``, without a shuffle.

    The prefix ending at an active date is the snapshot for every day until the next active date.
    """
    first_day = greatest(col("_day"), lit(start))
    last_day = least(date_sub(get(layout.dates, col("_index") + 1), 1), lit(end))
    return (
        date_lists.select("*", posexplode(layout.dates).alias("_index", "_day"))
        .filter(first_day <= last_day)
        .withColumns(
            {
                "_days": sequence(first_day, last_day),
                layout.dates: F.slice(layout.dates, 1, col("_index") + 1),
            }
        )
        .withColumn(layout.snapshot, explode("_days"))
        .drop("_index", "_day", "_days")
    )


def backfill_dates(
    events: DataFrame, layout: DateListLayout, start: date, end: date
) -> DataFrame:
    """Backfill snapshots from ``start`` to ``end`` in one pass. Equivalent to running ``cumulate_dates`` daily."""
    return expand_snapshots(dates_as_of(events, layout, end), layout, start, end)


def date_spine(
    keys: DataFrame, start: date, end: date, column: str = "calendar_date"
) -> DataFrame:
    """Repeat each row for every date from ``start`` to ``end``, inclusive."""
    days = (
        sequence(lit(start), lit(end)) if start <= end else array().cast("array<date>")
    )
    return keys.withColumn(column, explode(days))


def snapshot_lookup(
    table: DataFrame,
    key: str,
    period_col: str,
    at: date | int | None = None,
    keys: DataFrame | Sequence | None = None,
) -> DataFrame:
    """Filter a snapshot table by period, keys or both. ``keys`` is a short list or a DataFrame of any size."""
    if at is not None:
        table = table.filter(col(period_col) == at)
    if isinstance(keys, DataFrame):
        return table.join(keys.select(key).distinct(), key, "left_semi")
    return table if keys is None else table.filter(col(key).isin(list(keys)))


def streak_summary(snapshot: DataFrame, layout: DateListLayout) -> DataFrame:
    """Summarize each key's streaks of consecutive dates and its longest gap, in one pass over the date list."""

    def update_streaks(acc: Column, day: Column) -> Column:
        gap_days = datediff(day, acc["last_day"]) - 1
        is_consecutive = gap_days.eqNullSafe(0)
        length = when(is_consecutive, acc["length"] + 1).otherwise(1)
        start = when(
            length > acc["longest_streak"], date_sub(day, length - 1)
        ).otherwise(acc["longest_start"])
        return struct(
            day.alias("last_day"),
            length.alias("length"),
            (acc["streaks"] + (~is_consecutive).cast("int")).alias("streaks"),
            greatest(length, acc["longest_streak"]).alias("longest_streak"),
            start.alias("longest_start"),
            greatest(gap_days, acc["longest_gap"]).alias("longest_gap"),
        )

    initial_state = expr(
        """struct(CAST(NULL AS date) AS last_day, 0 AS length, 0 AS streaks, 0 AS longest_streak,
                  CAST(NULL AS date) AS longest_start, 0 AS longest_gap)"""
    )
    return snapshot.withColumn(
        "_runs", aggregate(layout.dates, initial_state, update_streaks)
    ).select(
        layout.key,
        size(layout.dates).alias("active_days"),
        "_runs.streaks",
        "_runs.longest_streak",
        "_runs.longest_start",
        when(col("_runs.last_day") == col(layout.snapshot), col("_runs.length"))
        .otherwise(0)
        .alias("current_streak"),
        "_runs.longest_gap",
    )
