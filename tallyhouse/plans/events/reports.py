"""Reports on the raw event log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, struct, when, xxhash64

from tallyhouse.sources.raw import load_events


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how late each day's events arrive, to size the lookback window for restatements.

    ``new_users`` counts the users whose first-arriving event for that date was ``days_late`` days late.
    """
    arrivals = (
        load_events(spark, source_dir)
        .filter("event_date IS NOT NULL AND received_at IS NOT NULL")
        .groupBy(
            "event_date",
            "user_id",
            expr("greatest(datediff(date(received_at), event_date), 0) AS days_late"),
        )
        .count()
        .withColumn(
            "soonest",
            F.min("days_late").over(Window.partitionBy("event_date", "user_id")),
        )
    )
    day_window = Window.partitionBy("event_date")
    return (
        arrivals.groupBy("event_date", "days_late")
        .agg(
            F.sum("count").alias("hits"),
            expr("count_if(user_id IS NOT NULL AND days_late = soonest) AS new_users"),
        )
        .withColumn(
            "share_arrived",
            F.sum("hits").over(day_window.orderBy("days_late"))
            / F.sum("hits").over(day_window),
        )
    )


def approx_heavy_hitters(
    spark: SparkSession, source_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the pages that receive at least ``min_share`` of all hits, without shuffling the long tail.

    The first pass builds a fixed-size frequent-items sketch, which has no false negatives. The second
    pass counts only those candidates, so the reported hit counts are exact.
    """
    pages = (
        load_events(spark, source_dir)
        .select("host", "url")
        .dropna()
        .withColumn("page", xxhash64("host", "url"))
    )
    candidates = pages.freqItems(["page"], support=min_share * 0.8).first()[0]
    candidate_page = when(
        expr(f"page IN ({', '.join(map(str, candidates)) or 'NULL'})"),
        struct("host", "url"),
    )
    # All other pages share one null group, so the aggregation yields at most len(candidates) + 1 rows.
    return (
        pages.groupBy(candidate_page.alias("page"))
        .agg(count("*").alias("approx_hits"))
        .agg(
            collect_list(struct("page", "approx_hits")).alias("counted"),
            F.sum("approx_hits").alias("total_hits"),
        )
        .selectExpr("inline(counted)", "total_hits")
        .filter(
            col("page").isNotNull()
            & (col("approx_hits") / col("total_hits") >= min_share)
        )
        .select("page.*", "approx_hits", "total_hits")
    )
