"""Facts at hit and session grain. Rows that differ only in ``received_at`` are duplicates of the same hit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sequences import assign_sessions
from tallyhouse.plans.amendments import load_amended_events, load_amended_source
from tallyhouse.plans.model import EVENT_FACT, EVENT_FACT_QUARANTINE, HIT_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.raw import load_events
from tallyhouse.sources.tables import Warehouse


def build_event_fact(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Build one row per hit with its raw row count and browser. Uses one browser per device to avoid join fan-out."""
    hits = (
        events.filter("event_time IS NOT NULL")
        .groupBy(*HIT_COLUMNS, "event_date")
        .agg(
            F.min("received_at").alias("first_received_at"), count("*").alias("copies")
        )
    )
    browsers = devices.groupBy("device_id").agg(
        F.min("browser_type").alias("browser_type")
    )
    return lookup_join(hits, browsers, "device_id", "left")


def web_events_fact_load(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Write the event log as a deduplicated fact table with each hit's browser, partitioned by day.

    If ``day`` is given, only that day is overwritten. A full load also quarantines rows with a null ``event_time``.
    """
    warehouse = Warehouse(spark, target_dir)
    table = warehouse[EVENT_FACT]
    quarantine = warehouse[EVENT_FACT_QUARANTINE]
    events = load_amended_events(warehouse, source_dir)
    rows = build_event_fact(
        events, load_amended_source(warehouse, source_dir, "devices")
    )
    if day:
        table.write_snapshot(rows.filter(col("event_date") == day), day)
    else:
        run_concurrently(
            spark,
            [
                lambda: table.write(rows),
                lambda: quarantine.write(events.filter("event_time IS NULL")),
            ],
        )
    return table.read()


def user_sessions(
    spark: SparkSession, source_dir: str, idle_minutes: int = 30
) -> DataFrame:
    """Aggregate the event log to one row per user session, splitting on gaps longer than ``idle_minutes``."""
    hits = (
        load_events(spark, source_dir)
        .filter("user_id IS NOT NULL AND event_time IS NOT NULL")
        .select(*HIT_COLUMNS)
        .distinct()
    )
    return (
        assign_sessions(hits, "user_id", "event_time", idle_minutes)
        .groupBy("user_id", "session_start")
        .agg(
            F.max("event_time").alias("session_end"),
            count("*").alias("hits"),
            count_distinct("host").alias("hosts"),
            expr("min(IF(event_time = session_start, url, NULL)) AS entry_url"),
        )
    )
