"""Churn and segmentation models trained on user activity history."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, datediff, expr, lit, log1p, transform

from tallyhouse.functions.aggregates import total
from tallyhouse.functions.bitmaps import NEWEST_BIT, validate_window_days
from tallyhouse.operators.regression import fit_logistic, materialize_for_training
from tallyhouse.periods import DAY, LATEST_DAY, MONTH_END, MONTH_START, DAYS_PER_WEEK
from tallyhouse.plans.users.bitmaps import user_bitmaps
from tallyhouse.plans.users.date_lists import get_user_snapshot
from tallyhouse.session import materialize

_ACTIVITY_FEATURE_COLUMNS = (
    "idle_days",
    "known_days",
    "active_days",
    "last_week",
    "last_four_weeks",
)


def _build_labeled_activity_features(snapshot: DataFrame, day: date) -> DataFrame:
    """Build each user's features as of ``day``, labeled ``churned`` if they were inactive the following week."""
    ages = transform(
        "dates_active", lambda active_date: datediff(lit(day), active_date)
    )
    return (
        snapshot.filter(col("dates_active")[0] <= day)
        .select("user_id", ages.alias("ages"))
        .withColumn("past", expr("filter(ages, age -> age >= 0)"))
        .selectExpr(
            "user_id",
            "array_min(past) AS idle_days",
            "array_max(past) + 1 AS known_days",
            "size(past) AS active_days",
            f"size(filter(past, age -> age < {DAYS_PER_WEEK})) AS last_week",
            f"size(filter(past, age -> age < {4 * DAYS_PER_WEEK})) AS last_four_weeks",
            f"NOT exists(ages, age -> age BETWEEN -{DAYS_PER_WEEK} AND -1) AS churned",
        )
    )


def _build_churn_features() -> list[Column]:
    idle_gap_ratio = expr("idle_days * active_days / (known_days - idle_days)")
    return [
        *map(log1p, _ACTIVITY_FEATURE_COLUMNS),
        expr("active_days / known_days"),
        log1p(idle_gap_ratio),
    ]


def user_churn_model(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date = LATEST_DAY,
) -> DataFrame:
    """Predict each user's churn probability for the week ending on ``day``, using only earlier activity.

    A logistic regression is trained on the preceding week. Users with identical features and labels form one
    weighted example, so the training set does not scale with the user count. ``churned`` is the observed label.
    """
    cutoff = day - DAY * DAYS_PER_WEEK
    snapshot = materialize(get_user_snapshot(spark, source_dir, target_dir, day))
    training_features = _build_labeled_activity_features(
        snapshot, cutoff - DAY * DAYS_PER_WEEK
    )
    examples = materialize_for_training(
        training_features.groupBy(*_ACTIVITY_FEATURE_COLUMNS, "churned").count()
    )
    num_users, num_churned = examples.agg(
        total("count"), total(expr("IF(churned, count, 0)"))
    ).first()
    probability = lit((num_churned + 1) / (num_users + 2))
    if 0 < num_churned < num_users:
        probability = fit_logistic(
            examples, _build_churn_features(), "churned", weight="count"
        )
    return _build_labeled_activity_features(snapshot, cutoff).select(
        "user_id", "churned", F.round(probability, 6).alias("churn_probability")
    )


def user_activity_segments(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    start: date = MONTH_START,
    day: date = MONTH_END,
    segments: int = 4,
) -> DataFrame:
    """Cluster a month's active users by daily activity pattern using k-means.

    Each distinct pattern is one weighted point, so the many single-visit users add almost no training cost.
    """
    bits_sql = ", ".join(
        f"double(getbit(activity_bits, {NEWEST_BIT - age}))"
        for age in range(validate_window_days(start, day))
    )
    feature_vector = array_to_vector(expr(f"array({bits_sql})"))
    bitmaps = user_bitmaps(spark, source_dir, target_dir, start, day).select(
        "user_id", "activity_bits"
    )
    users = materialize(bitmaps).filter("activity_bits != 0")
    if users.isEmpty():
        predictions = users.withColumn("segment", lit(0))
    else:
        points = materialize_for_training(
            users.groupBy("activity_bits").count()
        ).sortWithinPartitions("activity_bits")
        k_means = KMeans(
            k=segments,
            weightCol="count",
            predictionCol="segment",
            solver="row",
            seed=1,
            tol=1e-3,
        )
        model = k_means.fit(points.withColumn("features", feature_vector))
        predictions = model.transform(users.withColumn("features", feature_vector))
    return predictions.select(
        "user_id", bit_count("activity_bits").alias("active_days"), "segment"
    )
