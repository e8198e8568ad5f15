"""Cumulative host activity date lists and snapshot retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.date_lists import HOST_DATES
from tallyhouse.periods import (
    FIRST_DAY,
    LATEST_DAY,
    MONTH_END,
    DAYS_PER_WEEK,
    get_date_range,
    is_month_end,
)
from tallyhouse.plans.amendments import load_amended_events
from tallyhouse.plans.common import clean_and_report_superseded_files
from tallyhouse.plans.daily import run_daily_load, store_all_dates
from tallyhouse.plans.model import HOSTS
from tallyhouse.sources.tables import Table, Warehouse


def expire_snapshots(table: Table, keep_latest: int = DAYS_PER_WEEK) -> list[date]:
    """Drop daily snapshots except month ends and the ``keep_latest`` most recent, and return the expired dates.

    Every snapshot contains the full history, so storage grows quadratically with the days retained, and the
    latest snapshot can rebuild any other. Files written by this run are deleted immediately; files from
    earlier runs stay on disk and are listed by ``Table.unused_folders``.
    """
    if keep_latest < 1:
        raise ValueError("the latest snapshot must be kept")
    expired_dates = [
        day for day in table.periods[:-keep_latest] if not is_month_end(day)
    ]
    table.drop(expired_dates)
    table.reclaim()
    return expired_dates


def hosts_cumulated_daily_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = MONTH_END,
) -> DataFrame:
    """Incrementally load one day into each host's list of active dates, and return the stored snapshot."""
    warehouse = Warehouse(spark, target_dir)
    return run_daily_load(
        warehouse[HOSTS], load_amended_events(warehouse, source_dir), HOST_DATES, day
    )


def hosts_cumulated_backfill(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = FIRST_DAY,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Backfill every daily snapshot of the host date lists in one pass over the events."""
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[HOSTS]
    store_all_dates(
        table, load_amended_events(warehouse, source_dir), HOST_DATES, start, day
    )
    return table.read(get_date_range(start, day))


def snapshot_retention(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = FIRST_DAY,
    day: date = LATEST_DAY,
    keep_latest: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Expire host snapshots except month ends and the ``keep_latest`` most recent, and return the retained rows.

    A new table is first backfilled from ``start`` to ``day``. Expired snapshots from earlier runs are dropped
    from the table but their files stay on disk: the job warns and lists them in the ``superseded_files`` table.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[HOSTS]
    if not table.exists:
        store_all_dates(
            table, load_amended_events(warehouse, source_dir), HOST_DATES, start, day
        )
    expire_snapshots(table, keep_latest)
    clean_and_report_superseded_files(warehouse, [table])
    return table.read()
