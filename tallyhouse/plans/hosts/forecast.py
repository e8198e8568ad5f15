"""Daily traffic forecasts per host."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_distinct,
    datediff,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyhouse.functions.aggregates import collect_sorted_map
from tallyhouse.operators.date_lists import date_spine
from tallyhouse.periods import DAY, LATEST_DAY, DAYS_PER_WEEK
from tallyhouse.session import materialize
from tallyhouse.sources.raw import load_events


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Return each weekday's mean hits relative to the average, Monday first. Add-one smoothing avoids zero factors."""
    avg_daily_hits = F.sum("count") / count_distinct("event_date")
    hits_by_weekday = dict(
        history.groupBy(F.weekday("event_date")).agg(avg_daily_hits).collect()
    )
    smoothed = [hits_by_weekday.get(weekday, 0) + 1 for weekday in range(DAYS_PER_WEEK)]
    return [DAYS_PER_WEEK * count / sum(smoothed) for count in smoothed]


def _weighted_median(samples: Column) -> Column:
    """Return the first value whose cumulative weight reaches half of the total.

    ``samples`` must be an array of (``value``, ``weight``) structs sorted by ascending value.
    """

    def merge_sample(acc: Column, sample: Column) -> Column:
        next_acc = struct(
            (acc["left"] - sample["weight"]).alias("left"),
            sample["value"].alias("value"),
        )
        return when(acc["left"] > 0, next_acc).otherwise(acc)

    half_weight = (
        aggregate(samples, lit(0.0), lambda acc, sample: acc + sample["weight"]) / 2
    )
    return aggregate(
        samples,
        struct(half_weight.alias("left"), lit(0.0).alias("value")),
        merge_sample,
    )["value"]


def host_traffic_forecast(
    spark: SparkSession,
    source_dir: str,
    day: date = LATEST_DAY,
    half_life_days: float = 10.0,
) -> DataFrame:
    """Return predicted and actual daily hits per host for the week ending on ``day``.

    The model multiplies a per-host level by a weekday seasonality factor, both fitted on all days before that
    week. The level is a weighted median, which minimizes absolute error and is robust to one-day spikes.
    Sample weights decay exponentially with a half-life of ``half_life_days``.
    """
    cutoff = day - DAY * DAYS_PER_WEEK
    events = load_events(spark, source_dir).filter(
        col("host").isNotNull() & (col("event_date") <= day)
    )
    daily_hits = materialize(
        events.groupBy(col("host").alias("host_name"), "event_date").count()
    )
    weekday_factors = lit(
        _compute_weekday_factors(daily_hits.filter(col("event_date") <= cutoff))
    )

    def get_hits(date_col: Column) -> Column:
        return coalesce(try_element_at("hits", date_col), lit(0))

    def build_weighted_sample(date_col: Column) -> Column:
        weight = F.pow(0.5, datediff(lit(cutoff), date_col) / half_life_days)
        return struct(
            (get_hits(date_col) / weekday_factors[F.weekday(date_col)]).alias("value"),
            weight.alias("weight"),
        )

    host_levels = (
        daily_hits.groupBy("host_name")
        .agg(
            F.min("event_date").alias("opened"),
            collect_sorted_map("event_date", "count").alias("hits"),
        )
        .filter(col("opened") <= cutoff)
        .withColumn(
            "samples",
            sort_array(
                transform(sequence("opened", lit(cutoff)), build_weighted_sample)
            ),
        )
        .withColumn("level", _weighted_median(col("samples")))
    )
    return date_spine(host_levels, cutoff + DAY, day, "forecast_date").select(
        "host_name",
        "forecast_date",
        get_hits(col("forecast_date")).alias("actual_hits"),
        (col("level") * weekday_factors[F.weekday("forecast_date")]).alias(
            "predicted_hits"
        ),
    )
