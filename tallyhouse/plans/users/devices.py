"""User activity maps: one row per user, mapping each browser to its active dates."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_count, col, count, expr, inline, when

from tallyhouse.functions.containers import sorted_entries
from tallyhouse.operators.activity_maps import (
    ACTIVITY_MAP,
    explode_activity_map,
    activity_vector,
    browser_days,
    build_activity_map,
    category_bitmap,
    get_changed_maps,
    collect_activity_map,
    compare_activity_maps,
    first_event_per_day,
    merge_activity_map,
)
from tallyhouse.operators.quality import count_overlap, table_diff
from tallyhouse.periods import MONTH_END, MONTH_START
from tallyhouse.plans.amendments import (
    load_amended_events,
    load_amended_source,
    exclude_erased_users,
)
from tallyhouse.plans.common import (
    IntegrityError,
    UserIds,
    audit,
    resolve_user_ids,
    is_received_by,
)
from tallyhouse.plans.model import USER_DEVICES, USER_DEVICES_QUARANTINE
from tallyhouse.session import new_checkpoint_path, materialize, run_concurrently
from tallyhouse.sources.json_maps import (
    parse_activity_json,
    read_json_lines,
    write_json_lines,
)
from tallyhouse.sources.raw import load_events, load_table
from tallyhouse.sources.tables import Table, Warehouse

log = logging.getLogger(__name__)

# Inclusive start and end dates of a batch. None means unbounded on that side.
DateRange = tuple[date | None, date | None]


def get_activity_maps(
    spark: SparkSession, source_dir: str, target_dir: str | None
) -> DataFrame:
    """Read the activity maps from the warehouse if ``target_dir`` is set; otherwise compute them from events."""
    if target_dir:
        return Warehouse(spark, target_dir)[USER_DEVICES].require()
    return build_activity_map(
        load_events(spark, source_dir), load_table(spark, source_dir, "devices")
    )


def upsert_activity_maps(
    table: Table, updates: DataFrame, notes: Mapping | None = None
) -> None:
    """Upsert a batch of activity maps, rewriting only the files that contain a changed map."""
    if not table.exists:
        table.write(updates, notes=notes)
        return
    changed_maps = materialize(get_changed_maps(table.read(), updates))
    table.replace(changed_maps.select("user_id"), changed_maps, notes=notes)


def is_in_date_ranges(batches: Sequence[DateRange]) -> Column:
    """Return a predicate that is true when ``event_date`` falls in any of the date ranges."""
    predicates = [
        f"event_date BETWEEN DATE '{start or date.min}' AND DATE '{end or date.max}'"
        for start, end in batches
    ]
    return expr(" OR ".join(["false", *predicates]))


def verify_maps(
    table: Table, events: DataFrame, devices: DataFrame, batches: Sequence[DateRange]
) -> None:
    """Reconcile the stored maps with the event log in both directions, for the dates and users in ``batches``.

    Missing dates and duplicate users raise an error. Dates found only in the table may come from an import,
    so their count is logged as a warning and recorded in the table's notes under ``verified``.
    """
    recomputed = browser_days(events.filter(is_in_date_ranges(batches)), devices)
    stored = table.read().join(
        events.filter(is_in_date_ranges(batches)).select("user_id").distinct(),
        "user_id",
        "left_semi",
    )
    stored_days = explode_activity_map(stored).selectExpr(
        "user_id", "browser_type", "explode(dates_active) AS event_date"
    )
    overlap = count_overlap(stored_days.filter(is_in_date_ranges(batches)), recomputed)
    _, (_, num_extra, num_missing) = run_concurrently(
        table.spark, [lambda: audit(table, rows=stored), overlap.first]
    )
    table.annotate(
        {"verified": {"stored_only": num_extra, "recomputed_only": num_missing}}
    )
    if num_missing:
        raise IntegrityError(
            f"the maps differ from the event log: {num_missing} days are missing from {table.spec.name}"
        )
    if num_extra:
        log.warning(
            "%s has %d days that the event log lacks", table.spec.name, num_extra
        )


def diff_activity_maps(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Return the maps from each side that are missing or different on the other, as sorted ``entries``."""
    differences = table_diff(stored, recomputed, ("stored_only", "recomputed_only"))
    entries = col(ACTIVITY_MAP).cast(
        "array<struct<browser_type:string,dates:array<date>>>"
    )
    return differences.select("user_id", "side", entries.alias("entries"))


def user_devices_upsert(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    batches: Sequence[DateRange] = ((None, None),),
    verify: bool = True,
) -> DataFrame:
    """Upsert batches of events into the stored activity maps. Batches may overlap.

    If ``verify`` is set, the dates and users in the batches are then reconciled with the event log. Returns one
    row per user and browser.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[USER_DEVICES]
    events = load_amended_events(warehouse, source_dir)
    devices = load_amended_source(warehouse, source_dir, "devices")
    for batch in batches:
        upsert_activity_maps(
            table,
            build_activity_map(events.filter(is_in_date_ranges([batch])), devices),
        )
    warehouse.tidy()
    if verify:
        verify_maps(table, events, devices, batches)
    return explode_activity_map(table.read())


def _get_or_create_maps_table(warehouse: Warehouse, source_dir: str) -> Table:
    """Return the activity map table, building it from the full event log if it does not exist."""
    table = warehouse[USER_DEVICES]
    if not table.exists:
        events = load_amended_events(warehouse, source_dir)
        devices = load_amended_source(warehouse, source_dir, "devices")
        table.write(build_activity_map(events, devices))
    return table


def user_devices_lookup(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    keys: UserIds | None = None,
    keys_from: str = "device_activity_import",
) -> DataFrame:
    """Look up the stored maps for the user IDs in ``keys``, falling back to those in the raw table ``keys_from``.

    Users without a map are omitted. If the table does not exist, it is first built from the full event log.
    """
    maps = _get_or_create_maps_table(Warehouse(spark, target_dir), source_dir).read()
    return maps.join(
        resolve_user_ids(spark, source_dir, keys, keys_from), "user_id", "left_semi"
    )


def user_devices_import_merge(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Parse the JSON activity maps exported by a legacy tracker and deep-merge them into the stored maps.

    If any part of a row is invalid, the entire row is quarantined. Returns one row per user and browser.
    """
    warehouse = Warehouse(spark, target_dir)
    table = _get_or_create_maps_table(warehouse, source_dir)
    quarantine = warehouse[USER_DEVICES_QUARANTINE]
    imported = exclude_erased_users(
        warehouse, load_table(spark, source_dir, "device_activity_import")
    )
    entries = parse_activity_json(col(ACTIVITY_MAP))
    reject_reason = when(col("user_id").isNull(), "null_user").when(
        entries.isNull(), "unreadable_map"
    )
    imported_days = (
        imported.filter("user_id IS NOT NULL")
        .select("user_id", inline(entries))
        .selectExpr("user_id", "key AS browser_type", "explode(dates) AS event_date")
    )
    run_concurrently(
        spark,
        [
            lambda: quarantine.write(
                imported.withColumn("reason", reject_reason).filter(
                    "reason IS NOT NULL"
                )
            ),
            lambda: table.merge(
                lambda stored: merge_activity_map(
                    stored, collect_activity_map(imported_days)
                )
            ),
        ],
    )
    return explode_activity_map(table.read())


def user_devices_json_export(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Export all activity maps as JSON Lines to a new directory, then read them back and return the result."""
    export_dir = export_dir or new_checkpoint_path(spark, "export")
    write_json_lines(get_activity_maps(spark, source_dir, target_dir), export_dir)
    return read_json_lines(spark, export_dir, USER_DEVICES.columns)


def user_devices_reconcile(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = MONTH_END,
) -> DataFrame:
    """Return a two-way content diff between the stored maps and maps recomputed through ``day``.

    Without ``target_dir``, the stored side is simulated from the events received by the end of ``day``.
    """
    is_in_range = col("event_date") <= day
    is_on_time = is_received_by(day)
    if target_dir:
        warehouse = Warehouse(spark, target_dir)
        events = load_amended_events(warehouse, source_dir)
        devices = load_amended_source(warehouse, source_dir, "devices")
        return diff_activity_maps(
            warehouse[USER_DEVICES].require(),
            build_activity_map(events.filter(is_in_range), devices),
        )
    events = load_events(spark, source_dir)
    devices = load_table(spark, source_dir, "devices")
    return compare_activity_maps(
        events, devices, {"stored_only": is_on_time, "recomputed_only": is_in_range}
    )


def user_devices_datelist_int(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = MONTH_START,
    day: date = MONTH_END,
) -> DataFrame:
    """Convert each user's activity map to a binary vector with one element per day of a month."""
    return activity_vector(get_activity_maps(spark, source_dir, target_dir), start, day)


def user_browser_bitmaps(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = MONTH_START,
    day: date = MONTH_END,
) -> DataFrame:
    """Encode a month of activity as one integer bitmap per user and browser."""
    bitmaps = category_bitmap(
        get_activity_maps(spark, source_dir, target_dir), start, day
    )
    return bitmaps.withColumn("active_days", bit_count("datelist_int"))


def first_event_per_browser_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate events by browser, user and day, keeping the earliest."""
    return first_event_per_day(
        load_events(spark, source_dir), load_table(spark, source_dir, "devices")
    )


def browser_overlap(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """For each pair of browsers, count the shared users and those who used both on the same day.

    Pairs are generated from the few entries in each user's map, which avoids a self-join and produces no
    unused pairs. Pairing an entry with itself gives the total user count for that browser.
    """
    entries = get_activity_maps(spark, source_dir, target_dir).select(
        sorted_entries(col(ACTIVITY_MAP)).alias("entries")
    )
    counts = (
        entries.selectExpr("entries", "posexplode(entries) AS (index, a)")
        .selectExpr("a", "explode(slice(entries, index + 1, size(entries))) AS b")
        .groupBy(col("a.key").alias("browser_a"), col("b.key").alias("browser_b"))
        .agg(
            count("*").alias("shared_users"),
            expr("count_if(arrays_overlap(a.value, b.value)) AS same_day_users"),
        )
    )
    num_users = "max(IF(browser_a = browser_b, shared_users, 0))"
    union_size = f"{num_users} OVER (PARTITION BY browser_a) + {num_users} OVER (PARTITION BY browser_b) - shared_users"
    return counts.withColumn("jaccard", col("shared_users") / expr(union_size)).filter(
        "browser_a != browser_b"
    )
