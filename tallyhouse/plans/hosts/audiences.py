"""Host audience metrics: unique visitors, hits per visitor, and audience overlap between hosts."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx, trunc

from tallyhouse.functions.sketches import distinct_sketch, estimate_union
from tallyhouse.operators.overlaps import find_similar_groups
from tallyhouse.plans.amendments import load_amended_events
from tallyhouse.plans.model import HOST_SKETCHES
from tallyhouse.sources.raw import load_events
from tallyhouse.sources.tables import Warehouse

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def _select_host_visits(events: DataFrame) -> DataFrame:
    events = events.filter("host IS NOT NULL AND event_date IS NOT NULL")
    return events.selectExpr("host AS host_name", "event_date AS visit_date", "user_id")


def approx_host_monthly_visitors(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Estimate each host's monthly unique visitors by merging its stored daily sketches.

    If ``day`` is given, write only that day's sketches and reuse the stored ones for other days.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[HOST_SKETCHES]
    sketches = (
        _select_host_visits(load_amended_events(warehouse, source_dir))
        .groupBy("host_name", "visit_date")
        .agg(count("*").alias("hits"), distinct_sketch("user_id").alias("visitors"))
    )
    if day:
        table.write_snapshot(sketches.filter(col("visit_date") == day), day)
    else:
        table.write(sketches)
    return (
        table.read()
        .groupBy("host_name", trunc("visit_date", "month").alias("month_start"))
        .agg(
            F.sum("hits").alias("hits"),
            estimate_union("visitors").alias("approx_visitors"),
        )
    )


def approx_visitor_hit_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily hits per visitor for each host."""
    quantiles = percentile_approx(
        "count", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        _select_host_visits(load_events(spark, source_dir))
        .filter("user_id IS NOT NULL")
        .groupBy("host_name", "visit_date", "user_id")
        .count()
        .groupBy("host_name")
        .agg(
            count("*").alias("visitor_days"),
            F.max("count").alias("max_hits"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def similar_host_audiences(
    spark: SparkSession, source_dir: str, min_jaccard: float = 0.5, min_users: int = 5
) -> DataFrame:
    """Find all host pairs whose visitor sets have high Jaccard similarity, such as mirrors and related hosts."""
    audiences = (
        load_events(spark, source_dir)
        .selectExpr("user_id AS member", "host AS group")
        .dropna()
        .distinct()
    )
    pairs = find_similar_groups(
        audiences, Fraction(min_jaccard).limit_denominator(1000), min_users
    )
    return pairs.toDF("host_a", "host_b", "shared_users", "jaccard")
