"""Cumulative user date lists: daily snapshots of every user seen so far and their active dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.operators.date_lists import (
    USER_DATES,
    dates_as_of,
    snapshot_lookup,
    streak_summary,
)
from tallyhouse.periods import (
    DAY,
    FIRST_DAY,
    LATEST_DAY,
    MONTH_END,
    MONTH_START,
    get_date_range,
)
from tallyhouse.plans.amendments import load_amended_events
from tallyhouse.plans.common import UserIds, resolve_user_ids, is_received_by
from tallyhouse.plans.daily import (
    restate_date_list_snapshots,
    run_daily_load,
    store_all_dates,
)
from tallyhouse.plans.model import USERS
from tallyhouse.sources.raw import load_events
from tallyhouse.sources.tables import Warehouse


def get_user_snapshot(
    spark: SparkSession, source_dir: str, target_dir: str | None, day: date
) -> DataFrame:
    """Read the snapshot for ``day`` from the warehouse if ``target_dir`` is set; otherwise compute it from events."""
    if target_dir:
        return Warehouse(spark, target_dir)[USERS].snapshot(day)
    return dates_as_of(load_events(spark, source_dir), USER_DATES, day)


def users_cumulated_daily_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = MONTH_END,
) -> DataFrame:
    """Incrementally load one day into each user's list of active dates and return the stored snapshot."""
    warehouse = Warehouse(spark, target_dir)
    return run_daily_load(
        warehouse[USERS], load_amended_events(warehouse, source_dir), USER_DATES, day
    )


def users_cumulated_backfill(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = FIRST_DAY,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Backfill the daily snapshots of the user date lists in a single pass over the events."""
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[USERS]
    store_all_dates(
        table, load_amended_events(warehouse, source_dir), USER_DATES, start, day
    )
    return table.read(get_date_range(start, day))


def users_cumulated_late_restatement(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = MONTH_START,
    day: date = MONTH_END,
) -> DataFrame:
    """Restate the user snapshots affected by late-arriving events and return the changed rows.

    An event is late if it had not arrived by the end of ``day``. If the table does not exist, it is first
    backfilled from ``start`` to ``day`` using only on-time events.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[USERS]
    events = load_amended_events(warehouse, source_dir)
    if not table.exists:
        store_all_dates(
            table, events.filter(is_received_by(day)), USER_DATES, start, day
        )
    restated = restate_date_list_snapshots(
        table, events.filter(~is_received_by(day)), USER_DATES
    )
    dates_added = expr("size(filter(gained, day -> day <= user_current_date))")
    return restated.withColumn("dates_added", dates_added).selectExpr(
        "user_id",
        "user_current_date",
        "dates_active",
        "IF(dates_added = size(dates_active), 'inserted', 'updated') AS change_type",
        "dates_added",
    )


def user_snapshot_lookup(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date | None = MONTH_END,
    keys: UserIds | None = None,
    keys_from: str | None = "device_activity_import",
) -> DataFrame:
    """Look up the stored snapshot rows for the given users as of ``day``.

    User IDs come from ``keys``, falling back to the raw table ``keys_from``. If both are None, all users are
    returned. If ``day`` is None, all stored days are returned. If the table does not exist, it is first
    backfilled for the lookup date and one day on either side.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[USERS]
    if not table.exists:
        seed_date = day or MONTH_END
        store_all_dates(
            table,
            load_amended_events(warehouse, source_dir),
            USER_DATES,
            seed_date - DAY,
            seed_date + DAY,
        )
    user_ids = resolve_user_ids(spark, source_dir, keys, keys_from)
    return snapshot_lookup(
        table.read(), "user_id", "user_current_date", at=day, keys=user_ids
    )


def user_activity_streaks(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Compute each user's longest and current streaks of consecutive active days, and longest inactivity gap."""
    return streak_summary(
        get_user_snapshot(spark, source_dir, target_dir, day), USER_DATES
    )
