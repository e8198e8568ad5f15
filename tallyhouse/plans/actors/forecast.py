"""Forecast actor ratings from their rating history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log1p

from tallyhouse.functions.parsing import finite_or_null
from tallyhouse.functions.tiers import exact_mean
from tallyhouse.operators.regression import fit_linear
from tallyhouse.periods import LATEST_YEAR
from tallyhouse.session import materialize
from tallyhouse.sources.raw import load_table

# Shrinkage prior: at this many rated films, an actor's mean and the global mean have equal weight.
_PRIOR_FILMS = 3
_RECENT_YEARS = 3
_RATING_SCALE_MIDPOINT = 5.5


def _build_actor_year_features(films: DataFrame, year: int) -> DataFrame:
    """Return one row per rated actor-year, with ``actual_rating`` and features aggregated over prior years."""
    actor_years = (
        films.filter(col("film_year") <= year)
        .groupBy("actorid", "film_year")
        .agg(
            count("*").alias("films"),
            count(finite_or_null(col("rating"))).alias("rated"),
            exact_mean(col("rating")).alias("actual_rating"),
        )
        .withColumn("points", col("rated") * col("actual_rating"))
    )
    actor_window = Window.partitionBy("actorid").orderBy(
        col("film_year").cast("bigint")
    )
    lookback_windows = {
        "earlier": actor_window.rangeBetween(Window.unboundedPreceding, -1),
        "recent": actor_window.rangeBetween(-_RECENT_YEARS, -1),
    }
    feature_columns = {
        f"{span}_{metric}": coalesce(F.sum(metric).over(window), lit(0))
        for span, window in lookback_windows.items()
        for metric in ("films", "rated", "points")
    }
    return actor_years.withColumns(feature_columns).filter("rated > 0")


def _shrunk_deviation_from_mean(global_mean: float, span: str) -> Column:
    """Return the actor's mean rating over ``span`` minus the global mean, shrunk towards zero for small samples."""
    return (col(f"{span}_points") - global_mean * col(f"{span}_rated")) / (
        col(f"{span}_rated") + _PRIOR_FILMS
    )


def actor_rating_forecast(
    spark: SparkSession, source_dir: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Return the predicted and actual mean rating of each actor with a rated film in the given year.

    Fits a linear regression on all earlier actor-years, using career-to-date and recent rating features.
    If there are no earlier ratings to train on, the prediction falls back to the rating scale's midpoint.
    """
    actor_years = materialize(
        _build_actor_year_features(load_table(spark, source_dir, "actor_films"), year)
    )
    training_data = actor_years.filter(col("film_year") < year)
    sample_count, global_mean = training_data.selectExpr(
        "count(*)", f"coalesce(sum(points) / sum(rated), {_RATING_SCALE_MIDPOINT}D)"
    ).first()
    prediction = lit(global_mean)
    if sample_count:
        features = [
            _shrunk_deviation_from_mean(global_mean, "earlier"),
            _shrunk_deviation_from_mean(global_mean, "recent"),
            log1p("earlier_films"),
        ]
        prediction = fit_linear(training_data, features, "actual_rating")
    return actor_years.filter(col("film_year") == year).select(
        "actorid",
        "earlier_films",
        "actual_rating",
        F.round(prediction, 6).alias("predicted_rating"),
    )
