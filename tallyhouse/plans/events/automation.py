"""Bot detection, used to exclude automated traffic from activity and visitor counts.

A *visitor* is a user or, for anonymous hits, a device.
"""

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quality import broken_rules
from tallyhouse.plans.hosts.reduced import aggregate_host_daily_metrics
from tallyhouse.session import materialize
from tallyhouse.sources.raw import load_events, load_table

_VISITOR_KEY = ("visitor_type", "visitor_id")
_BOT_NAME_PATTERN = "(?i)bot|crawl|spider"
_BOT_SCORE_THRESHOLD = 0.5

# Signal -> (midpoint, weight). On its own, a signal scores at most its weight, and half of that at its midpoint.
SIGNALS = {
    "hits_per_day": (100, 0.8),
    "hosts_per_day": (20, 0.9),
    "hours_per_day": (16, 0.7),
    "robot_browser_share": (0.5, 0.4),
}


def _add_visitor_key(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "*",
        "IF(user_id IS NULL, 'device', 'user') AS visitor_type",
        "coalesce(user_id, device_id) AS visitor_id",
    )


def score_visitors(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return one row per visitor with its signals, a ``score`` from 0 to 1, ``is_automated`` and ``reasons``.

    Signals are treated as independent evidence (noisy-OR). They are averaged over the visitor's active
    days, so the score does not grow with the length of the log.
    """
    bot_devices = devices.filter(
        col("browser_type").rlike(_BOT_NAME_PATTERN)
    ).selectExpr("device_id", "true AS is_robot")
    activity = (
        _add_visitor_key(events)
        .filter("visitor_id IS NOT NULL AND event_date IS NOT NULL")
        .groupBy(*_VISITOR_KEY, "event_date", "device_id", "host")
        .agg(
            count("*").alias("hits"),
            expr("bit_or(shiftleft(1, hour(event_time))) AS hour_bits"),
        )
    )
    daily_metrics = (
        lookup_join(activity, bot_devices.distinct(), "device_id", "left")
        .groupBy(*_VISITOR_KEY, "event_date")
        .agg(
            F.sum("hits").alias("hits"),
            count_distinct("host").alias("hosts"),
            expr("bit_count(bit_or(hour_bits)) AS hours"),
            expr("sum(IF(is_robot, hits, 0)) AS robot_hits"),
        )
    )
    visitors = daily_metrics.groupBy(*_VISITOR_KEY).agg(
        F.sum("hits").alias("hits"),
        count("*").alias("active_days"),
        *[avg(name).alias(f"{name}_per_day") for name in ("hits", "hosts", "hours")],
        (F.sum("robot_hits") / F.sum("hits")).alias("robot_browser_share"),
    )
    human_probabilities = [
        1 - weight + weight / (1 + F.pow(col(name) / midpoint, 4))
        for name, (midpoint, weight) in SIGNALS.items()
    ]
    return visitors.withColumn(
        "score", 1 - reduce(mul, human_probabilities)
    ).withColumns(
        {
            "is_automated": col("score") >= _BOT_SCORE_THRESHOLD,
            "reasons": broken_rules(
                {name: col(name) >= midpoint for name, (midpoint, _) in SIGNALS.items()}
            ),
        }
    )


def exclude_automated_visitors(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Filter out events from visitors flagged as automated in ``scores``."""
    automated_visitors = materialize(
        scores.filter("is_automated").select(*_VISITOR_KEY)
    )
    return lookup_join(
        _add_visitor_key(events), automated_visitors, _VISITOR_KEY, "left_anti"
    ).drop(*_VISITOR_KEY)


def automated_traffic_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score users and anonymous devices for bot-like behaviour: hits, distinct hosts, active hours and browser name."""
    return score_visitors(
        load_events(spark, source_dir), load_table(spark, source_dir, "devices")
    )


def host_daily_human_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count daily hits and unique visitors per host, excluding automated traffic."""
    return aggregate_host_daily_metrics(
        exclude_automated_visitors(
            load_events(spark, source_dir),
            automated_traffic_detection(spark, source_dir),
        )
    )
