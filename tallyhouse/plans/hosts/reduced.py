"""The reduced host fact table: one row per host and month, with arrays of daily hits and visitors."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, trunc, when

from tallyhouse.operators.quality import array_length_histogram
from tallyhouse.operators.reduced import (
    METRIC_ARRAYS,
    daily_metrics,
    reduce_month_backfill,
    reduce_month_step,
    reload_days,
    replace_days,
)
from tallyhouse.periods import (
    DAY,
    LATEST_DAY,
    MONTH_END,
    MONTH_START,
    get_date_range,
    month_of,
)
from tallyhouse.plans.amendments import load_amended_events
from tallyhouse.plans.common import (
    IntegrityError,
    collect_distinct_periods,
    loaded_through,
    build_progress_metadata,
    is_received_by,
)
from tallyhouse.plans.model import HOST_MONTHS
from tallyhouse.session import materialize
from tallyhouse.sources.raw import load_events
from tallyhouse.sources.tables import MissingSnapshotError, Table, Warehouse


def aggregate_host_daily_metrics(events: DataFrame) -> DataFrame:
    """Count hits and unique visitors per host and day."""
    return daily_metrics(
        events.withColumnRenamed("host", "host_name"), "host_name", "user_id"
    )


def get_host_monthly_activity(
    spark: SparkSession, source_dir: str, target_dir: str | None, through: date
) -> DataFrame:
    """Read the reduced table from the warehouse if ``target_dir`` is given, otherwise compute it from the events."""
    if target_dir:
        table = Warehouse(spark, target_dir)[HOST_MONTHS]
        if loaded_through(table) != through:
            raise MissingSnapshotError(
                f"{HOST_MONTHS.name} is loaded through {loaded_through(table)}, not {through}"
            )
        return table.read()
    return reduce_month_backfill(
        aggregate_host_daily_metrics(load_events(spark, source_dir)),
        "host_name",
        through,
    )


def store_all_months(table: Table, events: DataFrame, last: date) -> None:
    """Backfill all days through ``last`` in one pass over the events, preserving any later days already loaded."""
    through = max(loaded_through(table) or last, last)
    if through == last:
        table.write(
            reduce_month_backfill(
                aggregate_host_daily_metrics(events), "host_name", last
            ),
            notes=build_progress_metadata(last),
        )
        return
    daily = materialize(
        aggregate_host_daily_metrics(events.filter(col("event_date") <= last))
    )
    months = {month for month in table.periods if month <= last}
    months.update(collect_distinct_periods(daily, trunc("visit_date", "month")))
    table.write(
        reload_days(table.read(months), daily, "host_name", last, through), months
    )


def load_reduced_day(table: Table, daily: DataFrame, day: date) -> None:
    """Upsert one day into the monthly arrays, reading only that month's rows and that day of ``daily``.

    ``daily`` is the output of ``aggregate_host_daily_metrics``. Gaps raise ``MissingSnapshotError`` because a
    skipped day would permanently appear inactive. A new table must start on the first of a month.
    """
    last_loaded_date = loaded_through(table) or month_of(day) - DAY
    if last_loaded_date < day - DAY:
        raise MissingSnapshotError(
            f"{table.spec.name} lacks the days from {last_loaded_date + DAY} to {day - DAY}"
        )
    month = month_of(day)
    through = max(last_loaded_date, day)
    upsert_day = partial(
        reduce_month_step, daily=daily, key="host_name", day=day, through=through
    )
    if month in table.periods:
        table.advance(month, month, upsert_day, build_progress_metadata(through))
    else:
        table.write_snapshot(
            upsert_day(table.read([month])), month, build_progress_metadata(through)
        )


def restate_months(table: Table, events: DataFrame, late_events: DataFrame) -> None:
    """Recompute metrics for each host and day with late-arriving events, and overwrite those array elements.

    Distinct visitor counts are not additive, so ``events`` must include both on-time and late events.
    """
    through = loaded_through(table)
    late_events_in_range = late_events.filter(
        col("host").isNotNull() & (col("event_date") <= through)
    )
    stale_keys = materialize(
        late_events_in_range.selectExpr(
            "host AS host_name", "event_date AS visit_date"
        ).distinct()
    )
    if days := collect_distinct_periods(stale_keys, "visit_date"):
        # If the stale keys are small enough to broadcast, Spark pushes this semi join below the aggregation.
        recomputed_metrics = aggregate_host_daily_metrics(
            events.filter(col("event_date").isin(days))
        ).join(stale_keys, stale_keys.columns, "left_semi")
        months = {month_of(day) for day in days}
        table.write(
            replace_days(table.read(months), recomputed_metrics, "host_name", through),
            months,
        )


def check_array_lengths(reduced: DataFrame) -> None:
    """Raise ``IntegrityError`` if hit array lengths differ within a month."""
    lengths = array_length_histogram(reduced, "hit_array", ["month_start"]).collect()
    if len(lengths) > len({row.month_start for row in lengths}):
        raise IntegrityError(
            f"the arrays of a month differ in length: {sorted(map(tuple, lengths))}"
        )


def host_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count hits and exact unique visitors per host and day."""
    return aggregate_host_daily_metrics(load_events(spark, source_dir))


def host_activity_reduced_daily_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = MONTH_START,
    day: date = date(2023, 1, 10),
) -> DataFrame:
    """Incrementally load the monthly host arrays from ``start`` to ``day``, and return the stored table.

    Daily metrics are aggregated in one pass over the events. Reloading a day overwrites its array elements.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[HOST_MONTHS]
    days = get_date_range(start, day)
    daily = aggregate_host_daily_metrics(
        load_amended_events(warehouse, source_dir)
    ).filter(col("visit_date").between(start, day))
    if len(days) > 1:
        daily = materialize(daily)
    for load_date in days:
        load_reduced_day(table, daily, load_date)
    table.reclaim()
    check_array_lengths(table.read(map(month_of, days)))
    return table.read()


def host_activity_reduced_backfill(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Backfill the monthly host arrays for all months in one pass over the events."""
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[HOST_MONTHS]
    store_all_months(table, load_amended_events(warehouse, source_dir), day)
    return table.read()


def host_activity_late_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = MONTH_END,
) -> DataFrame:
    """Update the stored monthly arrays with events that had not arrived by the end of ``day``.

    A new table is first backfilled as of that cutoff. Returns the table with each row's ``change_type``.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[HOST_MONTHS]
    events = load_amended_events(warehouse, source_dir)
    if not table.exists:
        store_all_months(table, events.filter(is_received_by(day)), day)
    metric_arrays = struct(*METRIC_ARRAYS)
    previous_metrics = table.read().select(
        *HOST_MONTHS.key, metric_arrays.alias("before")
    )
    restate_months(table, events, events.filter(~is_received_by(day)))
    change_type = (
        when(col("before").isNull(), "inserted")
        .when(col("before") != metric_arrays, "updated")
        .otherwise("unchanged")
    )
    return (
        table.read()
        .join(previous_metrics, list(HOST_MONTHS.key), "left")
        .select(*HOST_MONTHS.columns, change_type.alias("change_type"))
    )
