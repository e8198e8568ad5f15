"""Co-star graph analysis. All films are included, regardless of year or cast size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tallyhouse.operators.graphs import hop_distances, influence_scores
from tallyhouse.operators.overlaps import find_cooccurring_pairs
from tallyhouse.sources.raw import load_table


def _load_cast_memberships(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(spark, source_dir, "actor_films").selectExpr(
        "actorid AS member", "filmid AS group", "film_year AS period"
    )


def frequent_costars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the pairs of actors who have made at least two films together."""
    return find_cooccurring_pairs(_load_cast_memberships(spark, source_dir)).toDF(
        "actorid_a", "actorid_b", "shared_films", "first_year", "last_year"
    )


def costar_distance(
    spark: SparkSession, source_dir: str, source_actorid: str | None = None
) -> DataFrame:
    """Compute each actor's shortest-path distance from a source actor, by default the one with the most films.

    The distance is null for actors who are unreachable in the co-star graph.
    """
    memberships = _load_cast_memberships(spark, source_dir)
    film_counts = memberships.groupBy("member").count()
    if source_actorid is None:
        source_actorid = film_counts.agg(
            expr("min(struct(-count, member)).member")
        ).first()[0]
    source_actor = lit(source_actorid).cast("string")
    distances = hop_distances(
        memberships, spark.range(0, 1, 1, 1).select(source_actor.alias("member"))
    )
    return film_counts.join(distances, "member", "left").select(
        col("member").alias("actorid"), source_actor.alias("source_actorid"), "distance"
    )


def costar_influence_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each actor's centrality in the co-star graph. Scores have a mean of 1."""
    return influence_scores(
        _load_cast_memberships(spark, source_dir).drop("period")
    ).toDF("actorid", "films", "score")
