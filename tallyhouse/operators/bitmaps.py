"""Activity bitmaps over date lists. See ``tallyhouse.functions.bitmaps`` for the encoding."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.functions.bitmaps import (
    BITMAP_DAYS,
    active_within,
    shift_bitmap_one_day,
    dates_to_bitmap,
    recent_mask,
)
from tallyhouse.operators.date_lists import DateListLayout, active_days
from tallyhouse.operators.joins import join_to_state
from tallyhouse.periods import MAX_DAYS_PER_MONTH, DAYS_PER_WEEK


def activity_bitmap(
    snapshot: DataFrame, dates_col: str, start: date, as_of: date
) -> DataFrame:
    """Add ``activity_bits`` for the window from ``start`` to ``as_of``. Windows over 32 days raise an error."""
    return snapshot.withColumn(
        "activity_bits", dates_to_bitmap(col(dates_col), start, as_of)
    )


def activity_flags(bitmaps: DataFrame) -> DataFrame:
    """Add flags for activity at any point in the window, in the last 7 days, and on the last day."""
    lookback_days = {
        "dim_monthly_active": BITMAP_DAYS,
        "dim_weekly_active": DAYS_PER_WEEK,
        "dim_daily_active": 1,
    }
    return bitmaps.withColumns(
        {
            name: active_within(col("activity_bits"), days)
            for name, days in lookback_days.items()
        }
    )


def roll_bitmaps(
    previous: DataFrame,
    events: DataFrame,
    layout: DateListLayout,
    day: date,
    days: int = MAX_DAYS_PER_MONTH,
) -> DataFrame:
    """Compute the rolling bitmaps for ``day`` from its events and the previous day's bitmaps.

    Keys with no activity left in the window are dropped, so the state does not grow with history.
    """
    active_keys = (
        active_days(events.filter(col("event_date") == day), layout)
        .select(layout.key)
        .distinct()
    )
    shifted_bits = coalesce(shift_bitmap_one_day(col("activity_bits"), days), lit(0))
    return (
        join_to_state(
            previous, active_keys.withColumn("_today", lit(recent_mask(1))), layout.key
        )
        .select(
            layout.key,
            shifted_bits.bitwiseOR(coalesce("_today", lit(0))).alias("activity_bits"),
        )
        .filter("activity_bits != 0")
    )
