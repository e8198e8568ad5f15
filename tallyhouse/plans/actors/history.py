"""SCD Type 2 history of actor tier and activity status. Each load year stores the full history to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.operators.dimensions import dimension_as_of
from tallyhouse.operators.history import label_streaks, scd2_backfill, scd2_increment
from tallyhouse.operators.joins import lookup_join
from tallyhouse.periods import LATEST_YEAR
from tallyhouse.plans.actors.dimension import (
    ACTOR_DIMENSION,
    actor_changes,
    build_actor_snapshots_without_films,
)
from tallyhouse.plans.amendments import load_amended_source
from tallyhouse.plans.common import audit
from tallyhouse.plans.model import ACTORS, ACTORS_HISTORY
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.tables import Table, Warehouse

TRACKED_COLUMNS = ("quality_class", "is_active")
KNOWN_ACTOR_RULE = {"unknown_actor": "actorid IS NOT NULL AND has_films IS NULL"}


def build_actor_history(snapshots: DataFrame, year: int) -> DataFrame:
    """Build the history for load year ``year`` from all snapshots up to it. Name changes do not create versions."""
    history = scd2_backfill(
        snapshots, ["actorid"], "current_year", TRACKED_COLUMNS, overwritten=["actor"]
    )
    return history.withColumnRenamed("actor", "actor_name").withColumn(
        "current_year", lit(year)
    )


def load_history_year(table: Table, snapshot: DataFrame, year: int) -> None:
    """Write the history for load year ``year``, reading only the previous load year and the new snapshot."""
    renamed_snapshot = snapshot.withColumnRenamed("actor", "actor_name")
    history = scd2_increment(
        table.snapshot(year - 1),
        renamed_snapshot,
        ["actorid"],
        TRACKED_COLUMNS,
        year,
        overwritten=["actor_name"],
    )
    table.write_snapshot(history.withColumn("current_year", lit(year)), year)


def mark_known_actors(history: DataFrame, films: DataFrame) -> DataFrame:
    """Add the ``has_films`` flag used by ``KNOWN_ACTOR_RULE``: true for actors in ``films``, otherwise null."""
    known_actors = films.select("actorid").distinct().withColumn("has_films", lit(True))
    return lookup_join(history, known_actors, "actorid", "left")


def audit_history(table: Table, films: DataFrame, year: int) -> dict[str, int]:
    """Audit one load year, including a referential integrity check of its actors against ``films``."""
    return audit(
        table,
        rows=mark_known_actors(table.snapshot(year), films),
        more_rules=KNOWN_ACTOR_RULE,
    )


def actors_history_backfill(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Backfill the full SCD Type 2 actor history in one run and store it under its load year."""
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[ACTORS_HISTORY]
    films = load_amended_source(warehouse, source_dir, "actor_films")
    table.write_snapshot(
        build_actor_history(build_actor_snapshots_without_films(films, year), year),
        year,
    )
    audit_history(table, films, year)
    return table.snapshot(year)


def actors_history_increment(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = 1973,
) -> DataFrame:
    """Incrementally load one year of the SCD Type 2 actor history from the new snapshot.

    A new table is first backfilled through the previous year. The snapshot is read from the warehouse's
    actors table when available. Returns the stored history for ``year``, which matches a full backfill.
    """
    warehouse = Warehouse(spark, target_dir)
    films = load_amended_source(warehouse, source_dir, "actor_films")
    table = warehouse[ACTORS_HISTORY]
    actors = warehouse[ACTORS]
    if not table.exists:
        table.write_snapshot(
            build_actor_history(
                build_actor_snapshots_without_films(films, year - 1), year - 1
            ),
            year - 1,
        )
    snapshot = (
        actors.snapshot(year)
        if year in actors.periods
        else dimension_as_of(actor_changes(films), ACTOR_DIMENSION, year)
    )
    load_history_year(table, snapshot, year)
    audit_history(table, films, year)
    return table.snapshot(year)


def actor_streak_labels(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Flag the years in which an actor's tier or activity status changes, and assign zero-based streak IDs."""
    snapshots = build_actor_snapshots_without_films(
        load_table(spark, source_dir, "actor_films"), year
    )
    return label_streaks(
        snapshots.select("actorid", "current_year", *TRACKED_COLUMNS),
        ["actorid"],
        "current_year",
        TRACKED_COLUMNS,
    )
