"""Restate the actor tables after a delivery of late-arriving films and corrected ratings.

Only actors in the delivery are rebuilt. The latest record for each actor and film is upserted as a
full row. Delivered records are persisted in the warehouse, so later loads and deliveries build on them.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quality import table_diff
from tallyhouse.operators.sieve import Sieve
from tallyhouse.periods import LATEST_YEAR
from tallyhouse.plans.actors.dimension import (
    build_actor_snapshots,
    build_actor_snapshots_without_films,
    backfill_actors,
)
from tallyhouse.plans.actors.history import TRACKED_COLUMNS, build_actor_history
from tallyhouse.plans.amendments import (
    accept_delivery,
    have_same_pending_deliveries,
    build_delivery_checkpoint,
    get_pending_rows,
    load_amended_source,
)
from tallyhouse.plans.model import ACTORS, ACTORS_HISTORY
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.tables import Table, Warehouse


def restate_actor_tables(warehouse: Warehouse, source_dir: str) -> None:
    """Restate the snapshots and history, scanning the films only once if both have the same pending deliveries."""
    tables, careers = [warehouse[ACTORS], warehouse[ACTORS_HISTORY]], None
    if have_same_pending_deliveries(warehouse, tables, "actor_films"):
        careers = _get_affected_actor_films(
            warehouse, source_dir, _get_pending_actors(warehouse, tables[0])
        )
    steps = [
        partial(restate, warehouse, source_dir, careers)
        for restate in (restate_actors, restate_history)
    ]
    run_concurrently(warehouse.spark, steps)


def restate_actors(
    warehouse: Warehouse, source_dir: str, careers: DataFrame | None = None
) -> DataFrame:
    """Rebuild actors with pending film changes in every stored snapshot, and return their IDs.

    ``careers`` is an optional precomputed DataFrame of all film rows for only the affected actors.
    """

    def build_snapshots(films: DataFrame, years: list[int]) -> DataFrame:
        return build_actor_snapshots(films, years[-1]).filter(
            col("current_year").isin(years)
        )

    return _restate(warehouse, warehouse[ACTORS], source_dir, build_snapshots, careers)


def restate_history(
    warehouse: Warehouse, source_dir: str, careers: DataFrame | None = None
) -> DataFrame:
    """Rebuild the history of actors with pending film changes in every stored load year, and return their IDs.

    See ``restate_actors`` for the ``careers`` parameter.
    """

    def build_histories(films: DataFrame, years: list[int]) -> DataFrame:
        return reduce(
            DataFrame.union,
            [
                build_actor_history(
                    build_actor_snapshots_without_films(films, year), year
                )
                for year in years
            ],
        )

    return _restate(
        warehouse, warehouse[ACTORS_HISTORY], source_dir, build_histories, careers
    )


def _restate(
    warehouse: Warehouse,
    table: Table,
    source_dir: str,
    build_rows: Callable[[DataFrame, list[int]], DataFrame],
    careers: DataFrame | None,
) -> DataFrame:
    affected_actors = _get_pending_actors(warehouse, table)
    if checkpoint := build_delivery_checkpoint(warehouse, table, "actor_films"):
        if careers is None:
            careers = _get_affected_actor_films(warehouse, source_dir, affected_actors)
        table.replace(
            affected_actors, build_rows(careers, table.periods), notes=checkpoint
        )
    return affected_actors


def _get_pending_actors(warehouse: Warehouse, table: Table) -> DataFrame:
    return (
        get_pending_rows(warehouse, table, "actor_films").select("actorid").distinct()
    )


def _get_affected_actor_films(
    warehouse: Warehouse, source_dir: str, affected_actors: DataFrame
) -> DataFrame:
    films = load_amended_source(warehouse, source_dir, "actor_films")
    candidate_rows = Sieve.of_keys(films, affected_actors, ["actorid"]).suspects(films)
    return materialize(
        lookup_join(candidate_rows, affected_actors, "actorid", "left_semi")
    )


def actors_history_restatement(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Restate the stored actor history to include late-arriving films and corrected ratings.

    A new table is first backfilled from the uncorrected films. Returns the removed and added versions.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[ACTORS_HISTORY]
    if not table.exists:
        films = load_amended_source(warehouse, source_dir, "actor_films")
        table.write_snapshot(
            build_actor_history(build_actor_snapshots_without_films(films, year), year),
            year,
        )

    old_history = table.snapshot(year)
    accept_delivery(
        warehouse, load_table(spark, source_dir, "dump_lines"), "actor_films"
    )
    affected_actors = restate_history(warehouse, source_dir)
    version_columns = [*TRACKED_COLUMNS, "start_date", "end_date"]

    def select_affected_versions(history: DataFrame) -> DataFrame:
        return history.join(affected_actors, "actorid", "left_semi").select(
            "actorid", *version_columns
        )

    changes = table_diff(
        select_affected_versions(old_history),
        select_affected_versions(table.snapshot(year)),
        ("removed", "added"),
    )
    return changes.select("actorid", col("side").alias("change_type"), *version_columns)


def actors_snapshot_restatement(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Restate the stored yearly actor snapshots to include late-arriving films and corrected ratings.

    Without this, the next yearly load would carry stale film data forward. A new table is first backfilled
    through ``year``. Returns each inserted, updated or deleted snapshot row, with its old and new
    tier and film count.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[ACTORS]
    if not table.exists:
        backfill_actors(
            table, load_amended_source(warehouse, source_dir, "actor_films"), year
        )

    old_snapshots = table.read()
    accept_delivery(
        warehouse, load_table(spark, source_dir, "dump_lines"), "actor_films"
    )
    affected_actors = materialize(restate_actors(warehouse, source_dir))

    def prepare_for_diff(snapshots: DataFrame, alias: str) -> DataFrame:
        films = col("films")
        comparison_struct = struct(
            "actor",
            array_size(films).alias("films"),
            _hash_films(films).alias("digest"),
            *TRACKED_COLUMNS,
        )
        candidate_rows = Sieve.of_keys(
            snapshots, affected_actors, ["actorid"]
        ).suspects(snapshots)
        # Use an inner join: Spark would push a semi join below the hash projection and shuffle the full film arrays.
        return candidate_rows.select(*ACTORS.key, comparison_struct.alias(alias)).join(
            affected_actors, "actorid"
        )

    return (
        prepare_for_diff(old_snapshots, "old")
        .join(prepare_for_diff(table.read(), "new"), list(ACTORS.key), "full")
        .filter("NOT old <=> new")
        .selectExpr(
            *ACTORS.key,
            "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS change_type",
            "old.quality_class AS old_quality_class",
            "new.quality_class AS new_quality_class",
            "old.films AS old_films",
            "new.films AS new_films",
        )
    )


def _hash_films(films: Column) -> Column:
    """Return the SHA-256 of a films array for change detection. Adding 0.0 makes -0.0 and 0.0 hash identically."""
    canonical_films = transform(
        films, lambda film: film.withField("rating", film["rating"] + 0.0)
    )
    return unhex(sha2(to_json(canonical_films), 256))
