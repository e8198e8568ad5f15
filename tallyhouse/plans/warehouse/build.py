"""Full build of the seven core tables."""

import logging
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tallyhouse.operators.activity_maps import build_activity_map
from tallyhouse.operators.date_lists import HOST_DATES, USER_DATES
from tallyhouse.periods import LATEST_DAY, LATEST_YEAR
from tallyhouse.plans.actors.dimension import backfill_actors
from tallyhouse.plans.actors.history import build_actor_history
from tallyhouse.plans.amendments import load_amended_events, load_amended_source
from tallyhouse.plans.common import audit, loaded_through, build_progress_metadata
from tallyhouse.plans.daily import seed_dates
from tallyhouse.plans.games.fact import report_repeated_keys, write_game_fact
from tallyhouse.plans.hosts.reduced import store_all_months
from tallyhouse.plans.model import (
    ACTORS,
    ACTORS_HISTORY,
    GAME_FACT,
    HOST_MONTHS,
    HOSTS,
    USER_DEVICES,
    USERS,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import check_sources
from tallyhouse.sources.tables import Table, TableSpec, Warehouse

log = logging.getLogger(__name__)

_BUILT_FOR = "built_for"
_SNAPSHOT_TABLES = (ACTORS, ACTORS_HISTORY, USERS, HOSTS)


class BuildError(RuntimeError):
    """Raised when a table's build job fails. Earlier tables are complete and are skipped on a rerun."""

    def __init__(self, table_name: str):
        super().__init__(f"the job for {table_name} failed")
        self.table_name = table_name


def _get_build_jobs(
    warehouse: Warehouse, source_dir: str, year: int, day: date
) -> list[tuple[TableSpec, Callable]]:
    """Return (table spec, build job) pairs in dependency order. Actor history depends on the stored actors table."""
    films, devices = (
        load_amended_source(warehouse, source_dir, name)
        for name in ("actor_films", "devices")
    )
    events = load_amended_events(warehouse, source_dir).filter(col("event_date") <= day)

    def write_actor_history(table: Table) -> None:
        table.write_snapshot(
            build_actor_history(
                warehouse[ACTORS].read().filter(col("current_year") <= year), year
            ),
            year,
        )

    return [
        (ACTORS, lambda table: backfill_actors(table, films, year)),
        (ACTORS_HISTORY, write_actor_history),
        (GAME_FACT, lambda _: write_game_fact(warehouse, source_dir)),
        (USERS, lambda table: seed_dates(table, events, USER_DATES, day)),
        (HOSTS, lambda table: seed_dates(table, events, HOST_DATES, day)),
        (
            USER_DEVICES,
            lambda table: table.write(
                build_activity_map(events, devices), notes=build_progress_metadata(day)
            ),
        ),
        (HOST_MONTHS, lambda table: store_all_months(table, events, day)),
    ]


def latest_rows(table: Table) -> DataFrame:
    """The latest snapshot of a table that has snapshots, and all rows of any other."""
    return table.read(table.periods[-1:] if table.spec in _SNAPSHOT_TABLES else None)


def _check_not_loaded_past(table: Table, year: int, day: date) -> None:
    watermark = (
        max(table.periods, default=None)
        if table.spec in _SNAPSHOT_TABLES
        else loaded_through(table)
    )
    if watermark and watermark > (day if isinstance(watermark, date) else year):
        raise ValueError(
            f"{table.spec.name} is already loaded through {watermark}; build earlier states in a new folder"
        )


def build_tables(
    warehouse: Warehouse, source_dir: str, year: int, day: date
) -> list[Table]:
    """Validate the sources, build any tables not yet built for ``year`` and ``day``, and return all seven."""
    check_sources(
        warehouse.spark,
        source_dir,
        ["actor_films", "game_details", "games", "web_events", "devices"],
    )
    jobs = _get_build_jobs(warehouse, source_dir, year, day)
    for spec, _ in jobs:
        _check_not_loaded_past(warehouse[spec], year, day)
    build_id = f"{year}/{day}"
    for spec, run_job in jobs:
        table = warehouse[spec]
        if table.notes.get(_BUILT_FOR) == [build_id, table.revision]:
            log.info("%s is already built for %s", spec.name, build_id)
            continue
        try:
            run_job(table)
        except Exception as error:
            raise BuildError(spec.name) from error
        table.annotate({_BUILT_FOR: [build_id, table.revision]})
        log.info("built %s", spec.name)
    return [warehouse[spec] for spec, _ in jobs]


def warehouse_build(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Build and audit all seven warehouse tables for the given load year and day.

    Source schemas are validated before anything is written. The build stops at the first failed job.
    A rerun skips tables already built for this year and day, unless another load has since modified them.
    Raises ``ValueError`` if the warehouse is already loaded past ``year`` or ``day``. Returns the row count
    of each table, counting only the latest snapshot for snapshot tables.
    """
    warehouse = Warehouse(spark, target_dir)
    tables = build_tables(warehouse, source_dir, year, day)
    audits = [partial(audit, table, rows=latest_rows(table)) for table in tables]
    run_concurrently(spark, [partial(report_repeated_keys, warehouse), *audits])

    def count_rows(table: Table) -> DataFrame:
        return latest_rows(table).agg(
            lit(table.spec.name).alias("table_name"), count("*").alias("row_count")
        )

    return reduce(DataFrame.union, map(count_rows, tables))
