"""Apply a delivery of late-arriving and corrected source rows across the warehouse."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat,
    count,
    expr,
    flatten,
    lit,
    map_values,
    size,
    when,
)

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.containers import array_total
from tallyhouse.operators.activity_maps import (
    ACTIVITY_MAP,
    browser_days,
    collect_activity_map,
)
from tallyhouse.operators.date_lists import HOST_DATES, USER_DATES, DateListLayout
from tallyhouse.operators.reduced import METRIC_ARRAYS
from tallyhouse.periods import LATEST_DAY, LATEST_YEAR
from tallyhouse.plans.actors.restatement import restate_actor_tables
from tallyhouse.plans.amendments import (
    accept_delivery,
    build_delivery_checkpoint,
    has_required_fields,
    get_pending_rows,
    load_amended_events,
    load_amended_source,
    exclude_erased_users,
)
from tallyhouse.plans.common import loaded_through, quarantine_once
from tallyhouse.plans.daily import restate_date_list_snapshots
from tallyhouse.plans.games.corrections import restate_game_fact, restate_game_lines
from tallyhouse.plans.hosts.reduced import restate_months
from tallyhouse.plans.model import (
    ACTORS,
    ACTORS_HISTORY,
    CORE_TABLES,
    DELIVERED_ROWS,
    DELIVERY_QUARANTINE,
    GAME_FACT,
    HOST_MONTHS,
    HOSTS,
    USER_DEVICES,
    USERS,
)
from tallyhouse.plans.users.devices import upsert_activity_maps
from tallyhouse.plans.warehouse.build import build_tables, latest_rows
from tallyhouse.session import materialize, run_concurrently, temporary_stages
from tallyhouse.sources.deliveries import LOADED, get_unknown_table_lines, parse_lines
from tallyhouse.sources.raw import load_table, with_event_date
from tallyhouse.sources.schemas import SOURCE_TABLES
from tallyhouse.sources.tables import Table, Warehouse

_NO_TABLE = "unknown"


def apply_delivery(warehouse: Warehouse, source_dir: str, lines: DataFrame) -> None:
    """Store a delivery's valid lines, quarantine the rest, and restate every existing table.

    Each table checkpoints the deliveries applied to it. The next run therefore completes an interrupted
    one, even if it applies a different delivery, and no table is restated twice for the same lines.
    """
    spark = warehouse.spark
    with temporary_stages(spark):
        lines_by_table = _partition_by_table(lines)
        quarantine_task = partial(
            quarantine_once,
            warehouse[DELIVERY_QUARANTINE],
            _get_lines_to_quarantine(lines_by_table),
        )
        accept_tasks = [
            partial(accept_delivery, warehouse, lines_by_table[name], name)
            for name in DELIVERED_ROWS
        ]
        run_concurrently(spark, [quarantine_task, *accept_tasks])
    run_concurrently(
        spark,
        [
            partial(restate_actor_tables, warehouse, source_dir),
            partial(restate_game_lines, warehouse),
            partial(restate_game_fact, warehouse, source_dir),
            partial(_restate_date_lists, warehouse, warehouse[USERS], USER_DATES),
            partial(_restate_date_lists, warehouse, warehouse[HOSTS], HOST_DATES),
            partial(_restate_maps, warehouse, source_dir),
            partial(_restate_months, warehouse, source_dir),
        ],
    )


def warehouse_apply_deliveries(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    delivery_dir: str | None = None,
    first_line: int | None = None,
    last_line: int | None = None,
) -> DataFrame:
    """Apply a delivery to all seven tables so that its changes persist across later deliveries and reloads.

    Reads ``dump_lines`` from ``delivery_dir``, falling back to ``source_dir``, optionally limited to the ids
    from ``first_line`` to ``last_line``. A new warehouse is built first. Returns the row count and a content
    total of the latest rows for each table and entity (actor, player, user or host).
    """
    warehouse = Warehouse(spark, target_dir)
    if not any(warehouse[spec].exists for spec in CORE_TABLES):
        build_tables(warehouse, source_dir, LATEST_YEAR, LATEST_DAY)
    lines = load_table(spark, delivery_dir or source_dir, "dump_lines")
    lower_bound, upper_bound = (
        coalesce(lit(line_id), "line_id") for line_id in (first_line, last_line)
    )
    apply_delivery(
        warehouse,
        source_dir,
        lines.filter(col("line_id").between(lower_bound, upper_bound)),
    )
    return _compute_entity_totals(warehouse)


def _partition_by_table(lines: DataFrame) -> dict[str, DataFrame]:
    """Partition lines by source table (or ``_NO_TABLE``) in one pass, so each table reads only its own partition."""
    # ``target_table`` can hold any value, and only known table names are safe as partition directory names.
    partition_key = when(
        col("target_table").isin(*SOURCE_TABLES), col("target_table")
    ).otherwise(_NO_TABLE)
    partitioned_lines = materialize(
        lines.withColumn("_table", partition_key), partition_by="_table"
    )
    return {
        name: partitioned_lines.filter(col("_table") == name).drop("_table")
        for name in (*SOURCE_TABLES, _NO_TABLE)
    }


def _get_lines_to_quarantine(lines_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Return the lines that are malformed, lack required fields, or target an unused or unknown table."""

    def get_rejected_for_table(name: str) -> DataFrame:
        lines = lines_by_table[name]
        skip_reason = (
            when(~has_required_fields(name), "incomplete")
            if name in DELIVERED_ROWS
            else lit("unused_table")
        )
        status = when(col("status") == LOADED, skip_reason).otherwise(col("status"))
        lines_with_status = parse_lines(lines, name).select(
            *lines.columns, status.alias("status"), "bad_column"
        )
        return lines_with_status.filter("status IS NOT NULL")

    return reduce(
        DataFrame.unionByName,
        map(get_rejected_for_table, SOURCE_TABLES),
        get_unknown_table_lines(lines_by_table[_NO_TABLE]),
    )


def _get_pending_hits(warehouse: Warehouse, table: Table) -> DataFrame:
    return with_event_date(
        exclude_erased_users(
            warehouse, get_pending_rows(warehouse, table, "web_events")
        )
    )


def _restate_date_lists(
    warehouse: Warehouse, table: Table, layout: DateListLayout
) -> None:
    if checkpoint := build_delivery_checkpoint(warehouse, table, "web_events"):
        restate_date_list_snapshots(table, _get_pending_hits(warehouse, table), layout)
        table.annotate(checkpoint)


def _restate_months(warehouse: Warehouse, source_dir: str) -> None:
    table = warehouse[HOST_MONTHS]
    if checkpoint := build_delivery_checkpoint(warehouse, table, "web_events"):
        restate_months(
            table,
            load_amended_events(warehouse, source_dir),
            _get_pending_hits(warehouse, table),
        )
        table.annotate(checkpoint)


def _restate_maps(warehouse: Warehouse, source_dir: str) -> None:
    """Update the activity maps by joining new events to all devices and new devices to all events."""
    table = warehouse[USER_DEVICES]
    if checkpoint := build_delivery_checkpoint(
        warehouse, table, "web_events", "devices"
    ):
        active_days = browser_days(
            _get_pending_hits(warehouse, table),
            load_amended_source(warehouse, source_dir, "devices"),
        )
        new_devices = get_pending_rows(warehouse, table, "devices")
        new_device_events = load_amended_events(warehouse, source_dir).join(
            new_devices, "device_id", "left_semi"
        )
        active_days = active_days.union(browser_days(new_device_events, new_devices))
        if last_loaded_date := loaded_through(table):
            active_days = active_days.filter(col("event_date") <= last_loaded_date)
        upsert_activity_maps(table, collect_activity_map(active_days), checkpoint)


def _compute_entity_totals(warehouse: Warehouse) -> DataFrame:
    def aggregate_by_entity(
        table: Table, entity_key: str, measure: Column
    ) -> DataFrame:
        grouped = latest_rows(table).groupBy(
            lit(table.spec.name).alias("table_name"),
            col(entity_key).cast("string").alias("entity_key"),
        )
        return grouped.agg(
            count("*").alias("row_count"), total(measure).alias("content_total")
        )

    table_measures = [
        (ACTORS, "actorid", array_total(array_compact("films.votes"))),
        (
            ACTORS_HISTORY,
            "actorid",
            expr("IF(quality_class = 'star', end_date - start_date + 1, 0)"),
        ),
        (GAME_FACT, "dim_player_id", col("m_pts")),
        (USERS, "user_id", size(USER_DATES.dates)),
        (HOSTS, "host_name", size(HOST_DATES.dates)),
        (USER_DEVICES, "user_id", size(flatten(map_values(ACTIVITY_MAP)))),
        (HOST_MONTHS, "host_name", array_total(concat(*METRIC_ARRAYS))),
    ]
    return reduce(
        DataFrame.union,
        [
            aggregate_by_entity(warehouse[spec], entity_key, measure)
            for spec, entity_key, measure in table_measures
        ],
    )
