"""Activity bitmaps: up to 32 days packed into one integer. Bit 31 is the snapshot day, bit 30 the day before.

Bitmaps are stored as bigint because bit 31 is the sign bit of an int.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    datediff,
    lit,
    lpad,
    shiftright,
)

BITMAP_DAYS = 32
NEWEST_BIT = BITMAP_DAYS - 1


def validate_window_days(start: date, as_of: date) -> int:
    """Return the window length in days, raising ``ValueError`` if it does not fit in a bitmap."""
    days = (as_of - start).days + 1
    if not 1 <= days <= BITMAP_DAYS:
        raise ValueError(
            f"a bitmap holds 1 to {BITMAP_DAYS} days, but {start} to {as_of} is {days}"
        )
    return days


def recent_mask(days: int) -> int:
    """Return the bitmask for the most recent ``days`` days."""
    return ((1 << days) - 1) << (BITMAP_DAYS - days)


def day_bit(day: Column, as_of: date) -> Column:
    """Return the bit value for ``day``, which must fall within the window ending on ``as_of``."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), NEWEST_BIT - datediff(lit(as_of), day)
    )


def dates_to_bitmap(dates: Column, start: date, as_of: date) -> Column:
    """Encode the ``dates`` between ``start`` and ``as_of``, inclusive, as a bitmap."""
    validate_window_days(start, as_of)
    return aggregate(
        F.filter(dates, lambda day: day.between(start, as_of)),
        lit(0).cast("bigint"),
        lambda bitmap, day: bitmap.bitwiseOR(day_bit(day, as_of)),
    )


def shift_bitmap_one_day(bitmap: Column, days: int) -> Column:
    """Advance a bitmap by one day, dropping the day that falls outside a window of ``days`` days."""
    return shiftright(bitmap, 1).bitwiseAND(recent_mask(days))


def active_within(bitmap: Column, days: int) -> Column:
    """Check whether any bit is set for the most recent ``days`` days."""
    return bitmap.bitwiseAND(recent_mask(days)) != 0


def bit_string(bitmap: Column) -> Column:
    """Format a bitmap as 32 binary digits, most recent day first."""
    return lpad(F.bin(bitmap), BITMAP_DAYS, "0")
