"""Daily engagement reports.

The latest snapshot contains each user's full history, so these reports never read earlier snapshots.
Users are pre-aggregated by activity pattern, and only those small aggregates are exploded across dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from tallyhouse.functions.aggregates import collect_sorted_map, total
from tallyhouse.functions.sketches import distinct_sketch, estimate_union
from tallyhouse.operators.activity_maps import browser_days
from tallyhouse.operators.date_lists import date_spine
from tallyhouse.periods import (
    DAY,
    FIRST_DAY,
    LATEST_DAY,
    MAX_DAYS_PER_MONTH,
    DAYS_PER_WEEK,
)
from tallyhouse.plans.common import build_date_spine
from tallyhouse.plans.users.date_lists import get_user_snapshot
from tallyhouse.session import materialize
from tallyhouse.sources.raw import load_events, load_table


def _explode_active_days(snapshot: DataFrame) -> DataFrame:
    """Return one row per user and active ``day``, with the user's first, previous and next active day."""
    return snapshot.selectExpr(
        "dates_active", "posexplode(dates_active) AS (index, day)"
    ).selectExpr(
        "day",
        "dates_active[0] AS first_day",
        "get(dates_active, index - 1) AS previous_day",
        "get(dates_active, index + 1) AS next_day",
    )


def _expand_to_snapshot_dates(
    counts: DataFrame, valid_through: Column, start: date, end: date
) -> DataFrame:
    """Explode each row to every ``snapshot_date`` from its ``day`` to ``valid_through``, adding its ``age`` in days.

    Output is limited to ``start`` through ``end``. A date spine adds one placeholder row for each of those dates.
    """
    first_date = greatest("day", lit(start))
    last_date = least(valid_through, lit(end))
    return (
        counts.filter(first_date <= last_date)
        .withColumn("snapshot_date", explode(sequence(first_date, last_date)))
        .withColumn("age", datediff("snapshot_date", "day"))
        .unionByName(
            build_date_spine(counts.sparkSession, start, end, "snapshot_date"),
            allowMissingColumns=True,
        )
    )


def active_user_counts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = FIRST_DAY,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day.

    Each user is counted only by their most recent active day, so counts are additive and need no distinct count.
    """
    valid_days = least(datediff("next_day", "day"), lit(MAX_DAYS_PER_MONTH)).alias(
        "reach"
    )
    counts = (
        _explode_active_days(get_user_snapshot(spark, source_dir, target_dir, day))
        .groupBy("day", valid_days)
        .count()
    )
    windows = {
        "daily_active": 1,
        "weekly_active": DAYS_PER_WEEK,
        "monthly_active": MAX_DAYS_PER_MONTH,
    }
    return (
        _expand_to_snapshot_dates(counts, expr("date_add(day, reach - 1)"), start, day)
        .groupBy("snapshot_date")
        .agg(
            *[
                total(when(col("age") < days, col("count"))).alias(name)
                for name, days in windows.items()
            ]
        )
        .withColumn("stickiness", try_divide("daily_active", "monthly_active"))
    )


def user_growth_accounting(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = FIRST_DAY,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users for each day."""
    counts = (
        _explode_active_days(get_user_snapshot(spark, source_dir, target_dir, day))
        .groupBy("day")
        .agg(
            expr("count(*) AS active"),
            expr("count_if(previous_day IS NULL) AS new"),
            expr("count_if(previous_day = day - 1) AS retained"),
        )
    )
    return (
        _expand_to_snapshot_dates(counts, lit(day), start, day)
        .groupBy("snapshot_date")
        .agg(
            *[
                total(expr(f"IF(age = 0, {name}, 0)")).alias(name)
                for name in ("active", "new", "retained")
            ],
            total(expr("IF(age = 1, active, 0)")).alias("active_before"),
            total("new").alias("known"),
        )
        .selectExpr(
            "snapshot_date",
            "new AS new_users",
            "retained AS retained_users",
            "active - new - retained AS resurrected_users",
            "active_before - retained AS churned_users",
            "known - active - (active_before - retained) AS stale_users",
        )
    )


def cohort_retention(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = FIRST_DAY,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Compute day-N retention for each daily cohort of new users."""
    cohorts = (
        _explode_active_days(get_user_snapshot(spark, source_dir, target_dir, day))
        .filter(col("first_day") >= start)
        .groupBy(
            col("first_day").alias("cohort_date"),
            datediff("day", "first_day").alias("days_since"),
        )
        .count()
        .groupBy("cohort_date")
        .agg(collect_sorted_map("days_since", "count").alias("active"))
    )
    return (
        cohorts.withColumn(
            "days_since", explode(sequence(lit(0), datediff(lit(day), "cohort_date")))
        )
        .selectExpr(
            "cohort_date",
            "days_since",
            "active[0] AS cohort_size",
            "coalesce(active[days_since], 0) AS active_users",
        )
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def approx_rolling_active_users(
    spark: SparkSession,
    source_dir: str,
    start: date = FIRST_DAY,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Estimate rolling weekly and monthly active users per browser and day by merging daily sketches.

    Each sketch is exploded only to the 31 dates whose windows include it. Activity outside all windows
    adds its browser to the output but contributes no users.
    """
    is_in_range = col("event_date").between(start - DAY * (MAX_DAYS_PER_MONTH - 1), day)
    sketches = materialize(
        browser_days(
            load_events(spark, source_dir), load_table(spark, source_dir, "devices")
        )
        .groupBy(
            "browser_type", when(is_in_range, col("event_date")).alias("active_date")
        )
        .agg(distinct_sketch(when(is_in_range, col("user_id"))).alias("users"))
    )
    exploded_sketches = (
        sketches.withColumn("age", explode(lit(list(range(MAX_DAYS_PER_MONTH)))))
        .withColumn("snapshot_date", date_add("active_date", "age"))
        .filter(col("snapshot_date").between(start, day))
    )
    spine = date_spine(
        sketches.select("browser_type").distinct(), start, day, "snapshot_date"
    )
    windows = {
        "approx_weekly_active": DAYS_PER_WEEK,
        "approx_monthly_active": MAX_DAYS_PER_MONTH,
    }
    return (
        exploded_sketches.unionByName(spine, allowMissingColumns=True)
        .groupBy("browser_type", "snapshot_date")
        .agg(
            *[
                estimate_union(when(col("age") < days, col("users"))).alias(name)
                for name, days in windows.items()
            ]
        )
    )
