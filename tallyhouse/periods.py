"""Default load and reporting periods, and calendar helpers."""

from datetime import date, timedelta

FIRST_YEAR = 1970
LATEST_YEAR = 1989
LATEST_SEASON = 2022

FIRST_DAY = date(2022, 12, 19)
LATEST_DAY = date(2023, 2, 12)
MONTH_START = date(2023, 1, 1)
MONTH_END = date(2023, 1, 31)

DAY = timedelta(days=1)
DAYS_PER_WEEK = 7
MAX_DAYS_PER_MONTH = 31


def get_date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + DAY * offset for offset in range((end_date - start_date).days + 1)
    ]


def month_of(day: date) -> date:
    """Return the first day of the month containing ``day``."""
    return day.replace(day=1)


def is_month_end(day: date) -> bool:
    """Return whether ``day`` is the last day of its month."""
    return (day + DAY).day == 1
