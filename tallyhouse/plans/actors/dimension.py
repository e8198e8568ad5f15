"""Cumulative actors dimension: yearly snapshots of every actor to date, with their films and quality tier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from tallyhouse.functions.tiers import classify_mean
from tallyhouse.operators.dimensions import (
    Dimension,
    backfill_attributes,
    backfill_from_items,
    classify_tier,
    cumulate_dimension,
    dimension_as_of,
)
from tallyhouse.periods import FIRST_YEAR, LATEST_YEAR
from tallyhouse.plans.amendments import load_amended_source
from tallyhouse.plans.common import audit
from tallyhouse.plans.model import ACTORS
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.tables import Table, Warehouse

ACTOR_DIMENSION = Dimension(
    key="actorid",
    period="current_year",
    items="films",
    carried=("actor", "quality_class"),
)


def actor_changes(films: DataFrame) -> DataFrame:
    """Aggregate by actor and year: the films sorted by ID, the maximum actor name and the tier of the mean rating."""
    film = struct("filmid", struct("film", "votes", "rating", "filmid").alias("item"))
    return (
        films.filter(col("film_year") >= FIRST_YEAR)
        .groupBy("actorid", col("film_year").alias("current_year"))
        .agg(
            sort_array(collect_list(film))["item"].alias("films"),
            F.max("actor").alias("actor"),
            classify_mean(col("rating")).alias("quality_class"),
        )
    )


def build_actor_snapshots(films: DataFrame, through: int) -> DataFrame:
    """Build all yearly snapshots up to and including ``through``."""
    return backfill_from_items(films, actor_changes, ACTOR_DIMENSION, through)


def build_actor_snapshots_without_films(films: DataFrame, through: int) -> DataFrame:
    """Build all yearly snapshots up to and including ``through``, omitting the ``films`` column."""
    return backfill_attributes(actor_changes(films), ACTOR_DIMENSION, through)


def get_actor_snapshot(
    spark: SparkSession, source_dir: str, target_dir: str | None, year: int
) -> DataFrame:
    """Read the snapshot for ``year`` from the warehouse if ``target_dir`` is set, otherwise build it from source."""
    if target_dir:
        return Warehouse(spark, target_dir)[ACTORS].snapshot(year)
    return dimension_as_of(
        actor_changes(load_table(spark, source_dir, "actor_films")),
        ACTOR_DIMENSION,
        year,
    )


def seed_actors(table: Table, films: DataFrame, year: int) -> None:
    """Write the snapshot for ``year`` from all films to date, as the baseline for incremental loads."""
    table.write_snapshot(
        dimension_as_of(actor_changes(films), ACTOR_DIMENSION, year), year
    )


def backfill_actors(table: Table, films: DataFrame, through: int) -> None:
    """Write all snapshots up to and including ``through`` in a single pass over the films."""
    table.write(build_actor_snapshots(films, through), range(FIRST_YEAR, through + 1))


def load_actors_year(table: Table, films: DataFrame, year: int) -> None:
    """Write the snapshot for ``year``, reading only the previous snapshot and that year's films."""
    if year == FIRST_YEAR:
        seed_actors(table, films, year)
        return
    changes = actor_changes(films)
    table.advance(
        year - 1,
        year,
        lambda previous: cumulate_dimension(previous, changes, ACTOR_DIMENSION, year),
    )


def actors_yearly_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = 1975,
) -> DataFrame:
    """Incrementally load one year of the actors dimension from the previous snapshot and that year's films.

    A new table is first seeded with the previous year's snapshot. Returns the stored snapshot for ``year``.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[ACTORS]
    films = load_amended_source(warehouse, source_dir, "actor_films")
    if not table.exists and year > FIRST_YEAR:
        seed_actors(table, films, year - 1)
    load_actors_year(table, films, year)
    audit(table, [year])
    return table.snapshot(year)


def actors_snapshot_backfill(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Backfill all yearly snapshots of the actors dimension through a given year, in a single pass over the films."""
    warehouse = Warehouse(spark, target_dir)
    backfill_actors(
        warehouse[ACTORS],
        load_amended_source(warehouse, source_dir, "actor_films"),
        year,
    )
    return warehouse[ACTORS].read(range(FIRST_YEAR, year + 1))


def actor_year_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign a quality tier per actor and year, based on the exact mean rating of that year's films."""
    films = load_table(spark, source_dir, "actor_films").filter("film_year IS NOT NULL")
    tiers = classify_tier(films, "actorid", "film_year", "rating")
    return tiers.toDF(
        "actorid", "film_year", "films", "rated_films", "avg_rating", "quality_class"
    )
