"""Backfill the days missed by the daily loads."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.aggregates import total
from tallyhouse.operators.activity_maps import explode_activity_map, build_activity_map
from tallyhouse.operators.date_lists import HOST_DATES, USER_DATES, DateListLayout
from tallyhouse.operators.reduced import METRIC_ARRAYS, expand_days
from tallyhouse.periods import DAY, get_date_range, month_of
from tallyhouse.plans.amendments import load_amended_events, load_amended_source
from tallyhouse.plans.common import (
    audit,
    build_date_spine,
    loaded_through,
    build_progress_metadata,
)
from tallyhouse.plans.daily import (
    load_daily_date_lists,
    restate_date_list_snapshots,
    seed_dates,
)
from tallyhouse.plans.hosts.reduced import (
    check_array_lengths,
    aggregate_host_daily_metrics,
    load_reduced_day,
    restate_months,
    store_all_months,
)
from tallyhouse.plans.model import HOST_MONTHS, HOSTS, USER_DEVICES, USERS
from tallyhouse.plans.users.devices import upsert_activity_maps
from tallyhouse.session import materialize, run_concurrently, temporary_stages
from tallyhouse.sources.tables import MissingSnapshotError, Table, TableSpec, Warehouse

# SQL expressions for the date an event is loaded: its event date, or the later of its event and arrival dates.
DUE_ON_EVENT_DATE = "event_date"
DUE_ON_ARRIVAL_DATE = (
    "IF(event_date IS NULL, NULL, greatest(event_date, date(received_at)))"
)


@dataclass(frozen=True)
class _DailyLoad:
    """Callbacks to seed a table, load one day's events, and restate earlier days for late events before that load."""

    spec: TableSpec
    seed: Callable[[Table, DataFrame, date], None]
    step: Callable[[Table, DataFrame, date], None]
    last_finished: Callable[[Table], date | None]
    restate: Callable[[Table, DataFrame, DataFrame], object] | None = None


def _build_date_list_load(spec: TableSpec, layout: DateListLayout) -> _DailyLoad:
    return _DailyLoad(
        spec,
        seed=lambda table, events, day: seed_dates(table, events, layout, day),
        step=lambda table, events, day: load_daily_date_lists(
            table, events, layout, day
        ),
        last_finished=lambda table: max(table.periods, default=None),
        restate=lambda table, _, late_events: restate_date_list_snapshots(
            table, late_events, layout
        ),
    )


def _build_daily_loads(devices: DataFrame | None) -> list[_DailyLoad]:
    """Build the date list and monthly array loads, plus the activity map load if ``devices`` is provided."""

    def load_activity_maps(table: Table, events: DataFrame, day: date) -> None:
        upsert_activity_maps(
            table,
            build_activity_map(events.filter(col("event_date") <= day), devices),
            build_progress_metadata(day),
        )

    def load_monthly_arrays(table: Table, events: DataFrame, day: date) -> None:
        load_reduced_day(table, aggregate_host_daily_metrics(events), day)

    loads = [
        _build_date_list_load(USERS, USER_DATES),
        _build_date_list_load(HOSTS, HOST_DATES),
        _DailyLoad(
            HOST_MONTHS,
            store_all_months,
            load_monthly_arrays,
            loaded_through,
            restate_months,
        ),
    ]
    return (
        loads
        if devices is None
        else [
            *loads,
            _DailyLoad(
                USER_DEVICES, load_activity_maps, load_activity_maps, loaded_through
            ),
        ]
    )


def catch_up(
    warehouse: Warehouse,
    events: DataFrame,
    through: date,
    devices: DataFrame | None = None,
    due_date_expr: str = DUE_ON_EVENT_DATE,
    max_steps: int | None = None,
) -> list[tuple[date, str]]:
    """Backfill every missing day of the daily tables and return the (day, table name) pairs loaded.

    ``due_date_expr`` determines the day on which each event is loaded. A table commits its progress with
    its rows, so an interrupted run resumes at the first incomplete table and day. ``max_steps`` limits
    the number of loads per run. The tables are independent and are loaded concurrently.
    """
    loads = _build_daily_loads(devices)
    missing_steps = []
    for load in loads:
        last_loaded_date = load.last_finished(warehouse[load.spec])
        if last_loaded_date is None:
            raise MissingSnapshotError(
                f"{load.spec.name} has no snapshot to start from"
            )
        missing_steps += [
            (day, load.spec.name)
            for day in get_date_range(last_loaded_date + DAY, through)
        ]
    steps = sorted(missing_steps, key=lambda step: step[0])[:max_steps]
    if not steps:
        return steps
    events_with_due_date = events.selectExpr(
        "user_id", "device_id", "host", "event_date", f"{due_date_expr} AS due"
    )

    def backfill_table(load: _DailyLoad, partitioned_events: DataFrame) -> None:
        table = warehouse[load.spec]
        for day in (day for day, table_name in steps if table_name == load.spec.name):
            daily_events = partitioned_events.filter(col("due") == day)
            if load.restate and due_date_expr != DUE_ON_EVENT_DATE:
                load.restate(
                    table, events_with_due_date.filter(col("due") <= day), daily_events
                )
            load.step(table, daily_events, day)

    # Scan the event log once and partition it by due date, so each step reads only its own partition.
    with temporary_stages(warehouse.spark):
        staged_events = materialize(
            events_with_due_date.filter(col("due").between(steps[0][0], steps[-1][0])),
            partition_by="due",
        )
        run_concurrently(
            warehouse.spark,
            [partial(backfill_table, load, staged_events) for load in loads],
        )
    return steps


def _seed_new_tables(
    warehouse: Warehouse, loads: Sequence[_DailyLoad], events: DataFrame, day: date
) -> None:
    unseeded_loads = [
        load for load in loads if load.last_finished(warehouse[load.spec]) is None
    ]
    run_concurrently(
        warehouse.spark,
        [
            partial(load.seed, warehouse[load.spec], events, day)
            for load in unseeded_loads
        ],
    )


def daily_loads_catch_up(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = date(2023, 1, 30),
    day: date = date(2023, 2, 2),
    max_steps: int | None = None,
) -> DataFrame:
    """Backfill the daily user, host and reduced tables and return daily totals from ``start``.

    New tables are first seeded through the day before ``start``. Activity maps are also backfilled if a build
    has recorded their last loaded date. ``max_steps`` limits the number of loads; the next run resumes from there.
    """
    warehouse = Warehouse(spark, target_dir)
    events = load_amended_events(warehouse, source_dir)
    devices = (
        load_amended_source(warehouse, source_dir, "devices")
        if loaded_through(warehouse[USER_DEVICES])
        else None
    )
    _seed_new_tables(warehouse, _build_daily_loads(devices), events, start - DAY)
    catch_up(warehouse, events, day, devices, max_steps=max_steps)
    return _compute_daily_totals(warehouse, start, day)


def warehouse_daily_run(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = date(2023, 1, 31),
    day: date = date(2023, 2, 2),
) -> DataFrame:
    """Incrementally load all four activity tables through ``day``, including late-arriving events.

    After each day, the tables match a full rebuild from the events due by then. New tables are first
    seeded with the events due before ``start``. Audits the tables and returns their rows as of ``day``.
    """
    warehouse = Warehouse(spark, target_dir)
    events = load_amended_events(warehouse, source_dir)
    devices = load_amended_source(warehouse, source_dir, "devices")
    _seed_new_tables(
        warehouse,
        _build_daily_loads(devices),
        events.filter(expr(DUE_ON_ARRIVAL_DATE) < start),
        start - DAY,
    )
    catch_up(warehouse, events, day, devices, DUE_ON_ARRIVAL_DATE)
    warehouse.tidy()

    users, hosts, user_devices, host_months = (
        warehouse[spec] for spec in (USERS, HOSTS, USER_DEVICES, HOST_MONTHS)
    )
    audits = [
        partial(audit, users, [day]),
        partial(audit, hosts, [day]),
        partial(audit, user_devices),
        partial(audit, host_months),
    ]
    run_concurrently(spark, [*audits, partial(check_array_lengths, host_months.read())])
    dfs_by_table = {
        users: users.snapshot(day),
        hosts: hosts.snapshot(day).withColumnRenamed(HOST_DATES.dates, "dates_active"),
        user_devices: explode_activity_map(user_devices.read()),
        host_months: host_months.read(),
    }
    combined_df = _union_by_name(
        [
            df.withColumn("table_name", lit(table.spec.name))
            for table, df in dfs_by_table.items()
        ]
    )
    return combined_df.select(
        "table_name",
        "user_id",
        "browser_type",
        *HOST_MONTHS.key,
        "dates_active",
        *METRIC_ARRAYS,
    )


def _compute_daily_totals(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    days = get_date_range(start, end)
    dfs = [
        build_date_spine(warehouse.spark, start, end, "load_date"),
        warehouse[USERS]
        .read(days)
        .selectExpr(
            "user_current_date AS load_date",
            "1 AS users",
            "size(dates_active) AS user_dates",
        ),
        warehouse[HOSTS]
        .read(days)
        .selectExpr(
            "check_current_date AS load_date",
            "1 AS hosts",
            "size(host_activity_datelist) AS host_dates",
        ),
        expand_days(warehouse[HOST_MONTHS].read(map(month_of, days)), "host_name")
        .filter(col("visit_date").between(start, end))
        .selectExpr(
            "visit_date AS load_date", "hits", "unique_visitors AS host_visitors"
        ),
    ]
    combined_df = _union_by_name(dfs)
    return combined_df.groupBy("load_date").agg(
        *[total(name).alias(name) for name in combined_df.columns[1:]]
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
