"""Source tables with all deliveries applied and erased users removed.

Every load reads its sources through this module, so a reload cannot undo a delivery or an erasure. The raw
tables themselves are never modified.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators.facts import dedupe_rows, upsert_rows
from tallyhouse.operators.joins import null_safe_anti_join
from tallyhouse.plans.model import DELIVERED_ROWS, ERASED_USERS
from tallyhouse.session import materialize
from tallyhouse.sources.deliveries import parse_valid_rows
from tallyhouse.sources.raw import load_events, load_table, with_event_date
from tallyhouse.sources.schemas import SOURCE_TABLES
from tallyhouse.sources.tables import Table, Warehouse

# For these tables, a delivered row replaces all rows with the same key. Other tables are append-only.
UPSERT_KEYS = {
    "actor_films": ("actorid", "filmid"),
    "games": ("game_id",),
    "game_details": ("game_id", "team_id", "player_id"),
}
_REQUIRED_COLUMNS = UPSERT_KEYS | {"games": ("game_id", "game_date_est")}
_DELIVERIES_KEY = "deliveries"


def load_amended_source(warehouse: Warehouse, source_dir: str, name: str) -> DataFrame:
    """Load a raw table with its delivered rows upserted or appended."""
    raw = load_table(warehouse.spark, source_dir, name)
    delivery_table = warehouse[DELIVERED_ROWS[name]]
    if not delivery_table.exists:
        return raw
    rows = deduplicate_delivered_rows(delivery_table.read(), name)
    if name in UPSERT_KEYS:
        return upsert_rows(raw, rows, UPSERT_KEYS[name]).select(*raw.columns)
    return raw.union(rows)


def load_events_including_erased(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Load the raw and delivered events, including those of erased users."""
    events = load_events(warehouse.spark, source_dir)
    delivery_table = warehouse[DELIVERED_ROWS["web_events"]]
    if not delivery_table.exists:
        return events
    return events.unionByName(
        with_event_date(
            deduplicate_delivered_rows(delivery_table.read(), "web_events")
        ),
        allowMissingColumns=True,
    )


def load_amended_events(warehouse: Warehouse, source_dir: str) -> DataFrame:
    """Load the raw and delivered events, excluding those of erased users."""
    return exclude_erased_users(
        warehouse, load_events_including_erased(warehouse, source_dir)
    )


def exclude_erased_users(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Filter out rows whose ``user_id`` has been erased."""
    erased_users = warehouse[ERASED_USERS]
    return (
        rows.join(erased_users.read(), "user_id", "left_anti").select(*rows.columns)
        if erased_users.exists
        else rows
    )


def deduplicate_delivered_rows(delivered_rows: DataFrame, name: str) -> DataFrame:
    """Keep the latest row per key, ordered by delivery and line ID. Sources without a key keep all rows."""
    if name in UPSERT_KEYS:
        delivered_rows = dedupe_rows(
            delivered_rows, UPSERT_KEYS[name], ["delivery", "line_id"]
        )
    return delivered_rows.select(*SOURCE_TABLES[name])


def has_required_fields(name: str) -> Column:
    """Return a predicate that checks that all key columns and, for games, the date are non-null."""
    return expr(
        " AND ".join(
            [
                "true",
                *[
                    f"{column} IS NOT NULL"
                    for column in _REQUIRED_COLUMNS.get(name, ())
                ],
            ]
        )
    )


def accept_delivery(
    warehouse: Warehouse,
    lines: DataFrame,
    name: str,
    unless_in: DataFrame | None = None,
) -> None:
    """Append the valid lines for one source table as a new delivery, excluding the keys in ``unless_in``.

    Lines already accepted with the same ID and content are skipped. Replaying an old delivery is
    therefore idempotent: it neither duplicates its hits nor overrides later deliveries.
    """
    table = warehouse[DELIVERED_ROWS[name]]
    rows = parse_valid_rows(lines, name).filter(has_required_fields(name))
    if unless_in is not None:
        rows = rows.join(unless_in, unless_in.columns, "left_anti")
    if "user_id" in rows.columns:
        rows = exclude_erased_users(warehouse, rows)
    if table.exists:
        rows = materialize(null_safe_anti_join(rows, table.read(), rows.columns))
        if rows.isEmpty():
            return
    delivery_number = table.notes.get(_DELIVERIES_KEY, 0) + 1
    table.append(
        rows.withColumn("delivery", lit(delivery_number)),
        {_DELIVERIES_KEY: delivery_number},
    )


def get_pending_rows(warehouse: Warehouse, table: Table, name: str) -> DataFrame:
    """Return the deduplicated rows delivered for source ``name`` since the last delivery checkpoint of ``table``."""
    delivered_rows = warehouse[DELIVERED_ROWS[name]].read()
    return deduplicate_delivered_rows(
        delivered_rows.filter(
            col("delivery") > table.notes.get(f"{_DELIVERIES_KEY} of {name}", 0)
        ),
        name,
    )


def have_same_pending_deliveries(
    warehouse: Warehouse, tables: Sequence[Table], name: str
) -> bool:
    """Return whether all ``tables`` have the same non-empty set of pending deliveries for source ``name``."""
    checkpoints = {
        table.notes.get(f"{_DELIVERIES_KEY} of {name}", 0) for table in tables
    }
    return len(checkpoints) == 1 and all(
        build_delivery_checkpoint(warehouse, table, name) for table in tables
    )


def build_delivery_checkpoint(
    warehouse: Warehouse, table: Table, *names: str
) -> dict[str, int]:
    """Build the checkpoint to store after applying the sources' pending rows to ``table``. Empty if none are pending."""
    latest_deliveries = {
        f"{_DELIVERIES_KEY} of {name}": warehouse[DELIVERED_ROWS[name]].notes.get(
            _DELIVERIES_KEY, 0
        )
        for name in names
    }
    return {
        key: number
        for key, number in latest_deliveries.items()
        if table.exists and table.notes.get(key, 0) < number
    }
