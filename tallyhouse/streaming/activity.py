"""Stream web events into the user activity tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, element_at, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.activity_maps import explode_activity_map, build_activity_map
from tallyhouse.operators.date_lists import (
    USER_DATES,
    active_days,
    collect_dates,
    merge_date_lists,
)
from tallyhouse.periods import MAX_DAYS_PER_MONTH, DAYS_PER_WEEK
from tallyhouse.plans.amendments import load_amended_source
from tallyhouse.plans.model import USER_DATE_LOG, USER_DEVICES
from tallyhouse.plans.users.devices import upsert_activity_maps
from tallyhouse.sources.raw import with_event_date
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import (
    BATCH_BYTES,
    MicroBatch,
    open_source_stream,
    start_stream,
)


def stream_activity_map(
    events: DataFrame,
    devices: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts events into the per-user browser activity maps."""
    table = warehouse[USER_DEVICES]

    def upsert_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            upsert_activity_maps(
                table, build_activity_map(batch.rows, devices), batch.receipt
            )

    return start_stream(
        with_event_date(events).select("user_id", "device_id", "event_date"),
        warehouse,
        table.spec.name,
        upsert_batch,
        every,
    )


def stream_date_lists(
    events: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    unite_after: int = 16,
) -> StreamingQuery:
    """Start a streaming query that appends to the per-user date lists read by ``get_current_user_flags``.

    Each micro-batch appends only its own lists, so the write cost does not grow with the table. The lists
    are merged by compaction once the table spans more than ``unite_after`` directories.
    """
    table = warehouse[USER_DATE_LOG]

    def append_batch(batch: MicroBatch) -> None:
        batch.append_once(table, collect_dates(batch.rows, USER_DATES))
        table.compact(
            unite_after, lambda date_lists: merge_date_lists(date_lists, USER_DATES)
        )

    return start_stream(
        active_days(with_event_date(events), USER_DATES),
        warehouse,
        table.spec.name,
        append_batch,
        every,
    )


def get_current_user_flags(warehouse: Warehouse) -> DataFrame:
    """Return each user's current date list, with activity flags as of the latest active date across all users.

    Flags are computed at read time, so they also expire for users with no new events.
    """
    date_lists = warehouse[USER_DATE_LOG].read()
    last_active_date = element_at("dates_active", -1)
    as_of_date = lit(date_lists.agg(F.max(last_active_date)).first()[0]).cast("date")
    lookback_days = {
        "dim_daily_active": 1,
        "dim_weekly_active": DAYS_PER_WEEK,
        "dim_monthly_active": MAX_DAYS_PER_MONTH,
    }
    flags = {
        name: datediff(as_of_date, last_active_date) < days
        for name, days in lookback_days.items()
    }
    return merge_date_lists(date_lists, USER_DATES).withColumns(
        {"as_of_date": as_of_date, **flags}
    )


def stream_user_devices(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream new events into the browser activity maps and return one row per user and browser."""
    warehouse = Warehouse(spark, target_dir)
    events = open_source_stream(
        warehouse, USER_DEVICES, source_dir, "web_events", inbox, batch_bytes
    )
    stream_activity_map(
        events, load_amended_source(warehouse, source_dir, "devices"), warehouse
    ).awaitTermination()
    return explode_activity_map(warehouse[USER_DEVICES].read())


def stream_user_date_lists(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream new events into the per-user date lists and return the lists with their activity flags."""
    warehouse = Warehouse(spark, target_dir)
    events = open_source_stream(
        warehouse, USER_DATE_LOG, source_dir, "web_events", inbox, batch_bytes
    )
    stream_date_lists(events, warehouse).awaitTermination()
    return get_current_user_flags(warehouse)
