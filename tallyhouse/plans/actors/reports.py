"""Reports built on the actors dimension and its history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lag,
    last,
    lit,
    posexplode,
    row_number,
)

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.parsing import finite_or_null
from tallyhouse.functions.tiers import QUALITY_TIERS, classify_mean
from tallyhouse.operators.history import join_as_of, scd2_backfill
from tallyhouse.periods import FIRST_YEAR, LATEST_YEAR
from tallyhouse.plans.actors.dimension import (
    get_actor_snapshot,
    build_actor_snapshots_without_films,
)
from tallyhouse.plans.actors.history import TRACKED_COLUMNS
from tallyhouse.plans.model import ACTORS_HISTORY
from tallyhouse.sources.raw import load_table
from tallyhouse.sources.tables import Warehouse


def actor_career_summary(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Compute each actor's career statistics from the films array in one snapshot, without a shuffle."""
    snapshot = get_actor_snapshot(spark, source_dir, target_dir, year)
    return (
        snapshot.withColumn(
            "rated",
            F.filter("films", lambda film: finite_or_null(film["rating"]).isNotNull()),
        )
        .withColumn("voted", expr("filter(rated, film -> film.votes > 0)"))
        .selectExpr(
            "actorid",
            "size(films) AS film_count",
            "aggregate(films.votes, 0L, (so_far, votes) -> so_far + coalesce(votes, 0)) AS total_votes",
            """try_divide(aggregate(voted, 0D, (so_far, film) -> so_far + film.rating * film.votes),
                          aggregate(voted, 0L, (so_far, film) -> so_far + film.votes)) AS weighted_rating""",
            "try_element_at(rated, 1).rating AS first_rating",
            "try_element_at(rated, -1).rating AS latest_rating",
            """array_min(transform(rated, film -> struct(-film.rating, film.votes IS NULL, -bigint(film.votes),
                                                         film.filmid AS filmid))).filmid AS best_filmid""",
        )
    )


def actor_films_unnest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Explode a snapshot into one row per actor and film, with the actor's current tier."""
    snapshot = get_actor_snapshot(spark, source_dir, target_dir, year)
    films = snapshot.select(
        "actorid", posexplode("films").alias("index", "item"), *TRACKED_COLUMNS
    )
    return films.selectExpr(
        "actorid",
        "index + 1 AS film_number",
        "item.filmid",
        "item.film",
        "item.votes",
        "item.rating",
        *TRACKED_COLUMNS,
    )


def actor_tier_transitions(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Count year-over-year actor transitions between tiers."""
    actor_window = Window.partitionBy("actorid").orderBy("current_year")
    return (
        build_actor_snapshots_without_films(
            load_table(spark, source_dir, "actor_films"), year
        )
        .withColumn("to_class", coalesce("quality_class", lit("unrated")))
        .withColumn("from_class", lag("to_class", 1, "new").over(actor_window))
        .groupBy("current_year", "from_class", "to_class")
        .agg(count("*").alias("actors"), count_if("is_active").alias("active_actors"))
        .withColumn(
            "share",
            col("actors")
            / F.sum("actors").over(Window.partitionBy("current_year", "from_class")),
        )
    )


def top_actors_per_year(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR, places: int = 10
) -> DataFrame:
    """Return the top active actors by cumulative career votes for each year and tier.

    Spark also applies the limit before the shuffle, so each task emits only its local top N rows per group.
    """
    actor_window = Window.partitionBy("actorid").orderBy("current_year")
    rank_window = Window.partitionBy("current_year", "quality_class").orderBy(
        desc("career_votes"), "actorid"
    )
    active_years = (
        load_table(spark, source_dir, "actor_films")
        .filter(col("film_year").between(FIRST_YEAR, year))
        .groupBy("actorid", col("film_year").alias("current_year"))
        .agg(classify_mean(col("rating")).alias("tier"), total("votes").alias("votes"))
    )
    return (
        active_years.withColumns(
            {
                "quality_class": last("tier", ignorenulls=True).over(actor_window),
                "career_votes": F.sum("votes").over(actor_window),
            }
        )
        .filter("quality_class IS NOT NULL")
        .select(
            "current_year",
            "quality_class",
            row_number().over(rank_window).alias("place"),
            "actorid",
            "career_votes",
        )
        .filter(col("place") <= places)
    )


def film_cast_tiers_as_of(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    year: int = LATEST_YEAR,
) -> DataFrame:
    """Count each film's cast by tier as of the year before its release, using the SCD Type 2 history."""
    films = load_table(spark, source_dir, "actor_films")
    if target_dir:
        history = Warehouse(spark, target_dir)[ACTORS_HISTORY].snapshot(year)
    else:
        history = scd2_backfill(
            build_actor_snapshots_without_films(films, year),
            ["actorid"],
            "current_year",
            ["quality_class"],
        )
    roles = films.filter(col("film_year").between(FIRST_YEAR, year)).withColumn(
        "year_before", col("film_year") - 1
    )
    tier = col("quality_class")
    return (
        join_as_of(roles, history, ["actorid"], "year_before", ["quality_class"])
        .groupBy("filmid", "film_year")
        .agg(
            count("*").alias("cast_size"),
            *[count_if(tier == name).alias(f"{name}_actors") for name in QUALITY_TIERS],
            count_if(tier.isNull()).alias("untiered_actors"),
        )
    )
