"""Activity maps: one row per user, mapping each browser to its active dates in ascending order."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_values,
    sequence,
    struct,
    transform,
    when,
)

from tallyhouse.functions.aggregates import collect_sorted_map, collect_sorted_set
from tallyhouse.functions.bitmaps import dates_to_bitmap
from tallyhouse.functions.containers import merge_date_maps, sorted_entries
from tallyhouse.operators.joins import join_to_state, lookup_join

ACTIVITY_MAP = "device_activity_datelist"


def with_browsers(rows: DataFrame, devices: DataFrame) -> DataFrame:
    """Join rows with a non-null ``user_id`` to ``devices``, producing one row per distinct browser of the device."""
    browsers = (
        devices.filter("browser_type IS NOT NULL")
        .select("device_id", "browser_type")
        .distinct()
    )
    return lookup_join(rows.filter("user_id IS NOT NULL"), browsers, "device_id")


def browser_days(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the active dates of each user and browser. Events are aggregated by user and device before the join."""
    by_device = events.groupBy("user_id", "device_id").agg(
        collect_set("event_date").alias("_days")
    )
    return with_browsers(by_device, devices).selectExpr(
        "user_id", "browser_type", "explode(_days) AS event_date"
    )


def first_event_per_day(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the earliest event per browser, user and day, breaking ties by ascending device, host and URL.

    Only a device's earliest event of the day can qualify, so the rest are dropped before the join.
    """
    event = struct("event_time", "device_id", "host", "url")
    dated_events = events.filter("event_date IS NOT NULL")
    by_device = dated_events.groupBy("user_id", "event_date", "device_id").agg(
        F.min(event).alias("_first")
    )
    return (
        with_browsers(by_device, devices)
        .groupBy("user_id", "event_date", "browser_type")
        .agg(F.min("_first").alias("_first"))
        .select("browser_type", "user_id", "event_date", "_first.*")
    )


def collect_activity_map(daily_activity: DataFrame) -> DataFrame:
    """Aggregate ``user_id``, ``browser_type`` and ``event_date`` rows into activity maps, ignoring duplicates."""
    date_lists = daily_activity.groupBy("user_id", "browser_type").agg(
        collect_sorted_set("event_date").alias("dates_active")
    )
    return date_lists.groupBy("user_id").agg(
        collect_sorted_map("browser_type", "dates_active").alias(ACTIVITY_MAP)
    )


def build_activity_map(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Build activity maps from all the given events."""
    return collect_activity_map(browser_days(events, devices))


def merge_activity_map(
    state: DataFrame, delta: DataFrame, key: str = "user_id"
) -> DataFrame:
    """Deep-merge ``delta`` into ``state``, inserting new users and browsers and unioning the dates of existing ones.

    Deltas may overlap, be replayed or arrive out of order.
    """
    merged = merge_date_maps(col(ACTIVITY_MAP), col("_gained"))
    joined = join_to_state(state, delta.withColumnRenamed(ACTIVITY_MAP, "_gained"), key)
    return joined.select(key, merged.alias(ACTIVITY_MAP))


def get_changed_maps(
    state: DataFrame, delta: DataFrame, key: str = "user_id"
) -> DataFrame:
    """Return the maps ``merge_activity_map`` would insert or update. The state is not shuffled if ``delta`` is small."""
    matched_state = state.join(delta.select(key), key, "left_semi")
    joined = delta.withColumnRenamed(ACTIVITY_MAP, "_gained").join(
        matched_state, key, "left"
    )
    merged = merge_date_maps(col(ACTIVITY_MAP), col("_gained"))
    has_changed = ~sorted_entries(merged).eqNullSafe(sorted_entries(col(ACTIVITY_MAP)))
    return joined.filter(has_changed).select(key, merged.alias(ACTIVITY_MAP))


def compare_activity_maps(
    events: DataFrame, devices: DataFrame, side_filters: Mapping[str, Column]
) -> DataFrame:
    """Find users whose maps differ between two named event filters, in a single scan of the events.

    For each such user, return one row per ``side`` that has a map, with its sorted ``entries``.
    """
    by_device = events.groupBy("user_id", "device_id").agg(
        *[
            collect_set(when(condition, col("event_date"))).alias(side)
            for side, condition in side_filters.items()
        ]
    )
    daily_activity = with_browsers(by_device, devices).select(
        "user_id", "browser_type", inline(arrays_zip(*side_filters))
    )
    date_lists = daily_activity.groupBy("user_id", "browser_type").agg(
        *[collect_sorted_set(side).alias(side) for side in side_filters]
    )
    entries_template = "sort_array(collect_list(struct(browser_type, {0} AS dates)) FILTER (WHERE size({0}) > 0)) AS {0}"
    maps = date_lists.groupBy("user_id").agg(
        *[expr(entries_template.format(side)) for side in side_filters]
    )
    return (
        maps.filter(" != ".join(side_filters))
        .unpivot("user_id", list(side_filters), "side", "entries")
        .filter("size(entries) > 0")
    )


def explode_activity_map(state: DataFrame) -> DataFrame:
    """Explode activity maps into one row per user and browser."""
    return state.select(
        "user_id", explode(ACTIVITY_MAP).alias("browser_type", "dates_active")
    )


def activity_vector(state: DataFrame, start: date, end: date) -> DataFrame:
    """Build each user's ``datelist_int`` array: per day from ``start`` to ``end``, 1 if any browser was active, else 0."""
    if start > end:
        raise ValueError(f"the window starts on {start}, after its end on {end}")
    date_range = sequence(lit(start), lit(end))
    # The explode forces Spark to flatten each user's dates once rather than once per day.
    user_dates = state.select(
        "user_id", explode(array(flatten(map_values(ACTIVITY_MAP)))).alias("_dates")
    )
    vector = transform(
        date_range, lambda day: array_contains("_dates", day).cast("int")
    )
    return user_dates.select("user_id", vector.alias("datelist_int"))


def category_bitmap(state: DataFrame, start: date, as_of: date) -> DataFrame:
    """Return one row per user and browser, with the active dates and their bitmap, ``datelist_int``."""
    return explode_activity_map(state).withColumn(
        "datelist_int", dates_to_bitmap(col("dates_active"), start, as_of)
    )
