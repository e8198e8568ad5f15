"""Monthly user activity bitmaps and the metrics derived from them."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, count, count_if, expr, lit, when

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.bitmaps import (
    NEWEST_BIT,
    bit_string,
    day_bit,
    validate_window_days,
)
from tallyhouse.operators.bitmaps import activity_bitmap, activity_flags, roll_bitmaps
from tallyhouse.operators.date_lists import USER_DATES, collect_dates, date_spine
from tallyhouse.periods import (
    DAY,
    LATEST_DAY,
    MAX_DAYS_PER_MONTH,
    MONTH_END,
    MONTH_START,
    get_date_range,
)
from tallyhouse.plans.amendments import load_amended_events
from tallyhouse.plans.model import USER_BITMAPS
from tallyhouse.plans.users.date_lists import get_user_snapshot
from tallyhouse.sources.tables import Warehouse

_SATURDAY = 5


def user_bitmaps(
    spark: SparkSession, source_dir: str, target_dir: str | None, start: date, day: date
) -> DataFrame:
    """Return the user snapshot for ``day``, with ``activity_bits`` covering ``start`` through ``day``."""
    return activity_bitmap(
        get_user_snapshot(spark, source_dir, target_dir, day),
        "dates_active",
        start,
        day,
    )


def user_activity_flags(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = MONTH_START,
    day: date = MONTH_END,
) -> DataFrame:
    """Encode each user's monthly activity as a 32-bit bitmap and flag monthly, weekly and daily active users.

    Windows longer than 32 days are rejected.
    """
    bitmaps = user_bitmaps(spark, source_dir, target_dir, start, day).drop(
        "user_current_date"
    )
    return activity_flags(
        bitmaps.withColumn("bit_string", bit_string(col("activity_bits")))
    )


def user_day_spine(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = MONTH_START,
    day: date = MONTH_END,
) -> DataFrame:
    """Return one row per user and day of a month, including inactive days, with each day's bit value."""
    bit_value = col("activity_bits").bitwiseAND(day_bit(col("calendar_date"), day))
    spine = date_spine(
        user_bitmaps(spark, source_dir, target_dir, start, day), start, day
    )
    return spine.select(
        "user_id",
        "calendar_date",
        (bit_value != 0).alias("is_active"),
        bit_value.alias("bit_value"),
    )


def active_days_histogram(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = MONTH_START,
    day: date = MONTH_END,
) -> DataFrame:
    """Count users by their number of active days in a month."""
    num_days = validate_window_days(start, day)
    weekday_mask = sum(
        1 << (NEWEST_BIT - age)
        for age in range(num_days)
        if (day - DAY * age).weekday() < _SATURDAY
    )
    bits = col("activity_bits")
    counts = (
        activity_flags(user_bitmaps(spark, source_dir, target_dir, start, day))
        .groupBy(bit_count(bits).alias("own_days"))
        .agg(
            count("*").alias("users"),
            count_if((bits != 0) & (bits.bitwiseAND(weekday_mask) == 0)).alias(
                "weekend_only_users"
            ),
            count_if("dim_weekly_active").alias("weekly_active_users"),
        )
    )
    # Explode each count into all lower buckets for the cumulative total. An empty max bucket completes the range.
    max_bucket = spark.range(0, 1, 1, 1).select(lit(num_days).alias("own_days"))
    is_exact_bucket = col("active_days") == col("own_days")
    return (
        counts.unionByName(max_bucket, allowMissingColumns=True)
        .withColumn("active_days", expr("explode(sequence(0, own_days))"))
        .groupBy("active_days")
        .agg(
            *[
                total(when(is_exact_bucket, col(name))).alias(name)
                for name in counts.columns[1:]
            ],
            total("users").alias("users_at_least"),
        )
    )


def user_bitmap_daily_roll(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = date(2023, 2, 10),
    day: date = LATEST_DAY,
) -> DataFrame:
    """Maintain a rolling 31-day bitmap per user, advancing it for each day from ``start`` to ``day``.

    This is a compact alternative to the date lists: eight bytes per recently active user per day.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[USER_BITMAPS]
    events = load_amended_events(warehouse, source_dir)
    if not table.exists:
        seed_start = start - DAY * MAX_DAYS_PER_MONTH
        seed_end = start - DAY
        recent_dates = collect_dates(
            events.filter(col("event_date").between(seed_start, seed_end)), USER_DATES
        )
        bitmaps = activity_bitmap(recent_dates, "dates_active", seed_start, seed_end)
        table.write_snapshot(bitmaps.withColumn("as_of_date", lit(seed_end)), seed_end)
    for run_date in get_date_range(start, day):
        table.advance(
            run_date - DAY,
            run_date,
            partial(roll_bitmaps, events=events, layout=USER_DATES, day=run_date),
        )
    return table.snapshot(day).selectExpr(
        "user_id",
        "activity_bits",
        "bit_count(activity_bits) AS active_days",
        "as_of_date",
    )
