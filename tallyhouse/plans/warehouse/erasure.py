"""Erase users from the activity tables, as if their hits had never been logged."""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    col,
    expr,
    flatten,
    lit,
    map_values,
    size,
    struct,
    trunc,
)

from tallyhouse.functions.aggregates import collect_sorted_set, total
from tallyhouse.functions.containers import array_total, sorted_entries
from tallyhouse.operators.activity_maps import ACTIVITY_MAP, build_activity_map
from tallyhouse.operators.date_lists import HOST_DATES, USER_DATES
from tallyhouse.operators.reduced import METRIC_ARRAYS, replace_days
from tallyhouse.periods import MONTH_END, MONTH_START
from tallyhouse.plans import model
from tallyhouse.plans.amendments import (
    load_events_including_erased,
    load_amended_events,
    load_amended_source,
)
from tallyhouse.plans.common import (
    UserIds,
    collect_distinct_periods,
    resolve_user_ids,
    loaded_through,
    build_progress_metadata,
    clean_and_report_superseded_files,
)
from tallyhouse.plans.daily import store_all_dates
from tallyhouse.plans.hosts.reduced import (
    aggregate_host_daily_metrics,
    store_all_months,
)
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.tables import Table, Warehouse

_ERASURES = "erasures"
# Tables in which each row belongs to a single user.
_USER_TABLES = (
    model.USERS,
    model.USER_DEVICES,
    model.USER_DATE_LOG,
    model.USER_BITMAPS,
    model.USER_DEVICES_QUARANTINE,
    model.WEB_HITS,
    model.WEB_HITS_QUARANTINE,
    model.EVENT_FACT,
    model.EVENT_FACT_QUARANTINE,
    model.LATE_EVENTS,
    model.HOST_VISITORS,
    model.RESTORED_TABLES["web_events"],
    model.DELIVERED_ROWS["web_events"],
)


def erase_users(
    warehouse: Warehouse, source_dir: str, user_ids: DataFrame
) -> list[Table]:
    """Erase the given users from the existing tables and return those tables.

    ``user_ids`` holds distinct ``user_id`` values. They are stored first, so all subsequent loads and
    streams exclude them. Each table records its last applied erasure, so the next run can resume an
    interrupted one. Host tables are processed first, because the users' delivered hits are needed to
    identify the affected hosts.
    """
    erasure_log = warehouse[model.ERASED_USERS]
    latest_erasure_id = erasure_log.notes.get(_ERASURES, 0)
    new_user_ids = materialize(
        user_ids.join(erasure_log.read(), "user_id", "left_anti")
    )
    if not new_user_ids.isEmpty():
        latest_erasure_id += 1
        erasure_log.append(
            new_user_ids.withColumn("erasure", lit(latest_erasure_id)),
            {_ERASURES: latest_erasure_id},
        )

    def get_pending_user_ids(last_applied_id: int) -> DataFrame:
        return (
            erasure_log.read()
            .filter(col("erasure") > last_applied_id)
            .select("user_id")
        )

    def get_pending_host_metrics(last_applied_id: int) -> DataFrame:
        return _recompute_affected_host_metrics(
            warehouse, source_dir, get_pending_user_ids(last_applied_id)
        )

    def apply_erasure(
        table: Table, handler: Callable[[Table, DataFrame], None], pending_df: DataFrame
    ) -> None:
        handler(table, pending_df)
        table.annotate({_ERASURES: latest_erasure_id})

    host_handlers = {
        warehouse[model.HOSTS]: _remove_idle_days,
        warehouse[model.HOST_MONTHS]: _replace_slots,
    }
    user_handlers = {warehouse[spec]: Table.replace for spec in _USER_TABLES}
    for handlers, get_pending in (
        (host_handlers, get_pending_host_metrics),
        (user_handlers, get_pending_user_ids),
    ):
        last_applied_ids = {
            table: table.notes.get(_ERASURES, 0) for table in handlers if table.exists
        }
        stale_tables = {
            table: last_id
            for table, last_id in last_applied_ids.items()
            if last_id < latest_erasure_id
        }
        # Tables at the same erasure ID share pending changes. The IDs differ only after an interrupted run or a new load.
        pending_by_id = {
            last_id: get_pending(last_id) for last_id in set(stale_tables.values())
        }
        run_concurrently(
            warehouse.spark,
            [
                partial(
                    apply_erasure,
                    table,
                    handlers[table],
                    pending_by_id[stale_tables[table]],
                )
                for table in stale_tables
            ],
        )
    return [table for table in host_handlers | user_handlers if table.exists]


def warehouse_user_erasure(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    keys: UserIds | None = None,
    keys_from: str | None = None,
    start: date = MONTH_START,
    day: date = MONTH_END,
) -> DataFrame:
    """Erase users from all stored snapshots and activity maps, and remove their hits from the host tables.

    User IDs come from ``keys``, or else from the raw table ``keys_from``; a persistent warehouse requires
    one of the two. Without ``target_dir``, a temporary warehouse is loaded from ``start`` to ``day``, and
    the users to erase default to those in the legacy tracker's import.

    Files from earlier runs that still contain erased rows are listed in ``superseded_files``. Raw tables,
    quarantined text lines, visitor sketches and daily closes are not modified. For each period of the four
    activity tables, returns the deleted, remaining and changed row counts and the total remaining dates or hits.
    """
    user_ids = resolve_user_ids(
        spark,
        source_dir,
        keys,
        keys_from or (None if target_dir else "device_activity_import"),
    )
    if user_ids is None:
        raise ValueError("name the users to erase, by keys or keys_from")
    warehouse = Warehouse(spark, target_dir)
    if not target_dir:
        _load_activity(warehouse, source_dir, start, day)

    report_columns = {
        warehouse[model.HOSTS]: (col(HOST_DATES.dates), size(HOST_DATES.dates)),
        warehouse[model.USER_DEVICES]: (
            sorted_entries(ACTIVITY_MAP),
            size(flatten(map_values(ACTIVITY_MAP))),
        ),
        warehouse[model.HOST_MONTHS]: (
            struct(*METRIC_ARRAYS),
            array_total(col("hit_array")),
        ),
    }
    user_snapshots = warehouse[model.USERS]
    before = {table: table.read() for table in (user_snapshots, *report_columns)}
    erased_tables = erase_users(warehouse, source_dir, user_ids)
    changes = [
        _changes(
            table, before[table], *report_columns[table], loaded_through(table) or day
        )
        for table in report_columns
    ]
    deletions = _count_deletions(
        user_snapshots, before[user_snapshots], size(USER_DATES.dates)
    )
    report = materialize(reduce(DataFrame.unionByName, changes, deletions))
    clean_and_report_superseded_files(warehouse, erased_tables)
    return report


def _load_activity(
    warehouse: Warehouse, source_dir: str, start: date, day: date
) -> None:
    events = load_amended_events(warehouse, source_dir).filter(col("event_date") <= day)
    activity_maps = build_activity_map(
        events, load_amended_source(warehouse, source_dir, "devices")
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                store_all_dates, warehouse[model.USERS], events, USER_DATES, start, day
            ),
            partial(
                store_all_dates, warehouse[model.HOSTS], events, HOST_DATES, start, day
            ),
            partial(
                warehouse[model.USER_DEVICES].write,
                activity_maps,
                notes=build_progress_metadata(day),
            ),
            partial(store_all_months, warehouse[model.HOST_MONTHS], events, day),
        ],
    )


def _recompute_affected_host_metrics(
    warehouse: Warehouse, source_dir: str, user_ids: DataFrame
) -> DataFrame:
    """Recompute the remaining hits and visitors for each host and day with activity from the erased users."""
    erased_events = load_events_including_erased(warehouse, source_dir).join(
        user_ids, "user_id", "left_semi"
    )
    affected_keys = materialize(
        erased_events.selectExpr("host AS host_name", "event_date AS visit_date")
        .dropna()
        .distinct()
    )
    events = load_amended_events(warehouse, source_dir).filter(
        col("event_date").isin(collect_distinct_periods(affected_keys, "visit_date"))
    )
    return materialize(
        affected_keys.join(
            aggregate_host_daily_metrics(events), affected_keys.columns, "left"
        ).fillna(0)
    )


def _replace_slots(table: Table, recount: DataFrame) -> None:
    last_loaded_date = loaded_through(table)
    updates = recount.filter(
        (col("visit_date") <= last_loaded_date)
        & trunc("visit_date", "month").isin(table.periods)
    )
    months = collect_distinct_periods(updates, trunc("visit_date", "month"))
    table.write(
        replace_days(table.read(months), updates, "host_name", last_loaded_date), months
    )


def _remove_idle_days(table: Table, recount: DataFrame) -> None:
    idle_dates = (
        recount.filter("hits = 0")
        .groupBy("host_name")
        .agg(collect_sorted_set("visit_date").alias("idle"))
    )
    active_dates = array_except(HOST_DATES.dates, "idle")
    updated_hosts = (
        table.read()
        .join(idle_dates, "host_name")
        .withColumn(HOST_DATES.dates, active_dates)
    )
    table.replace(
        idle_dates.select("host_name"), updated_hosts.filter(size(HOST_DATES.dates) > 0)
    )


def _changes(
    table: Table, before: DataFrame, content: Column, measure: Column, day: date
) -> DataFrame:
    spec = table.spec
    after = table.read().select(
        *spec.key, content.alias("new"), measure.alias("measure")
    )
    return (
        before.select(*spec.key, content.alias("old"))
        .join(after, list(spec.key), "left")
        .withColumns(
            {
                "table_name": lit(spec.name),
                "period_date": col(spec.period) if spec.period else lit(day),
            }
        )
        .groupBy("table_name", "period_date")
        .agg(
            expr("count_if(new IS NULL) AS rows_deleted"),
            expr("count(new) AS rows_left"),
            expr("count_if(new != old) AS rows_changed"),
            total("measure").alias("total_left"),
        )
    )


def _count_deletions(table: Table, before: DataFrame, measure: Column) -> DataFrame:
    """Build the ``_changes`` report for delete-only snapshots, using row counts instead of a join."""
    period = col(table.spec.period).alias("period_date")
    after = table.read().select(
        period, lit(True).alias("is_left"), measure.alias("measure")
    )
    return (
        before.select(period, lit(False).alias("is_left"))
        .unionByName(after, allowMissingColumns=True)
        .groupBy(lit(table.spec.name).alias("table_name"), "period_date")
        .agg(
            expr("count_if(NOT is_left) - count_if(is_left) AS rows_deleted"),
            expr("count_if(is_left) AS rows_left"),
            expr("bigint(0) AS rows_changed"),
            total("measure").alias("total_left"),
        )
    )
