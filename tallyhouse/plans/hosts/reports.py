"""Host traffic reports computed from the reduced table's arrays, without rescanning the events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    expr,
    lit,
    unix_date,
)

from tallyhouse.functions.containers import array_total
from tallyhouse.functions.parsing import extract_domain
from tallyhouse.operators.quality import array_length_histogram
from tallyhouse.operators.reduced import expand_days, sum_positions
from tallyhouse.periods import (
    DAY,
    FIRST_DAY,
    LATEST_DAY,
    MAX_DAYS_PER_MONTH,
    DAYS_PER_WEEK,
)
from tallyhouse.plans.hosts.reduced import get_host_monthly_activity


def hit_array_length_check(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Count hosts and sum hits by month and array length. Each month should have a single array length."""
    total_hits = F.sum(array_total(col("hit_array"))).alias("total_hits")
    lengths = array_length_histogram(
        get_host_monthly_activity(spark, source_dir, target_dir, day),
        "hit_array",
        ["month_start"],
        total_hits,
    )
    return lengths.withColumnRenamed("rows", "hosts")


def host_first_days_hits(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = date(2023, 2, 2),
    days: int = 3,
) -> DataFrame:
    """Return daily hits for the first ``days`` days of each month, per host and overall (null ``host_name``)."""
    monthly_activity = get_host_monthly_activity(
        spark, source_dir, target_dir, day
    ).withColumn("host_name", expr("explode(array(host_name, NULL))"))
    return sum_positions(
        monthly_activity, ["host_name", "month_start"], "hit_array", days
    ).withColumnRenamed("hit_array", "first_days_hits")


def site_monthly_rollup(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Roll up monthly hit arrays from host to site level by summing them element-wise."""
    monthly_activity = get_host_monthly_activity(
        spark, source_dir, target_dir, day
    ).withColumn("site", extract_domain(col("host_name")))
    return (
        sum_positions(
            monthly_activity,
            ["site", "month_start"],
            "hit_array",
            MAX_DAYS_PER_MONTH,
            count("*").alias("hosts"),
        )
        .withColumn("hit_array", array_compact("hit_array"))
        .withColumn("total_hits", array_total(col("hit_array")))
        .withColumn(
            "peak_day", expr("int(array_position(hit_array, array_max(hit_array)))")
        )
    )


def host_traffic_spikes(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = FIRST_DAY + DAY * DAYS_PER_WEEK,
    day: date = LATEST_DAY,
    min_hits: int = 20,
    factor: int = 3,
) -> DataFrame:
    """Find days when a host's hits reach ``min_hits`` and exceed ``factor`` times its prior 7-day average."""
    prior_week_window = (
        Window.partitionBy("host_name")
        .orderBy(unix_date("visit_date"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    hits = col("hits")
    prior_week_hits = col("earlier_hits")
    return (
        expand_days(
            get_host_monthly_activity(spark, source_dir, target_dir, day), "host_name"
        )
        .withColumn(
            "earlier_hits", coalesce(F.sum(hits).over(prior_week_window), lit(0))
        )
        .filter(
            (col("visit_date") >= start)
            & (hits >= min_hits)
            & (hits * DAYS_PER_WEEK > prior_week_hits * factor)
        )
        .select(
            "host_name",
            "visit_date",
            "hits",
            "unique_visitors",
            (prior_week_hits / DAYS_PER_WEEK).alias("baseline"),
        )
    )
