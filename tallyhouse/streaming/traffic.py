"""Streaming jobs that load web events into the hits table and the per-host aggregate tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id, trunc, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import null_safe_anti_join
from tallyhouse.operators.reduced import add_days
from tallyhouse.periods import month_of
from tallyhouse.plans.common import (
    collect_distinct_periods,
    loaded_through,
    build_progress_metadata,
)
from tallyhouse.plans.model import (
    HOST_DAILY_CLOSE,
    HOST_MONTHS,
    HOST_VISITORS,
    LATE_EVENTS,
    WEB_HITS,
    WEB_HITS_QUARANTINE,
)
from tallyhouse.session import materialize, run_concurrently
from tallyhouse.sources.raw import with_event_date
from tallyhouse.sources.tables import Warehouse
from tallyhouse.streaming.runner import (
    BATCH_BYTES,
    MicroBatch,
    check_not_batch_only,
    open_source_stream,
    start_stream,
)


def _prepare_host_events(events: DataFrame) -> DataFrame:
    valid_df = with_event_date(events).filter(
        "host IS NOT NULL AND event_date IS NOT NULL"
    )
    return valid_df.withColumns(
        {"host_name": col("host"), "visit_date": col("event_date")}
    )


def _split_dates_and_undated_events(events: DataFrame) -> tuple[list[date], DataFrame]:
    """Return the distinct event dates and all events with a null ``event_time``, in a single pass.

    Dated events have their other columns set to null, so they aggregate to one row per day. Identical undated
    events are counted per task, so exploding a count never produces more rows than a single task read.
    """
    is_undated = col("event_time").isNull()
    masked_cols = [
        when(is_undated, col(name)).alias(name)
        for name in (*WEB_HITS_QUARANTINE.columns, "_task")
    ]
    counts_df = materialize(
        events.withColumn("_task", spark_partition_id())
        .groupBy("event_date", *masked_cols)
        .count()
    )
    undated_df = counts_df.filter("_task IS NOT NULL").withColumn(
        "_copy", expr("explode(sequence(1, count))")
    )
    return collect_distinct_periods(
        counts_df.filter("_task IS NULL"), "event_date"
    ), undated_df.select(*WEB_HITS_QUARANTINE.columns)


def stream_deduplicated_hits(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends deduplicated hits. Duplicates share a date, so only the batch's dates are read."""
    table = warehouse[WEB_HITS]
    quarantine_table = warehouse[WEB_HITS_QUARANTINE]

    def process_batch(batch: MicroBatch) -> None:
        event_dates, undated_df = _split_dates_and_undated_events(batch.rows)

        def append_new_hits() -> None:
            if batch.is_new_to(table):
                dated_df = batch.rows.filter("event_time IS NOT NULL").select(
                    *WEB_HITS.columns
                )
                table.append(
                    null_safe_anti_join(
                        dated_df, table.read(event_dates), WEB_HITS.key, distinct=True
                    ),
                    batch.receipt,
                )

        run_concurrently(
            warehouse.spark,
            [append_new_hits, lambda: batch.append_once(quarantine_table, undated_df)],
        )

    return start_stream(
        with_event_date(events),
        warehouse,
        table.spec.name,
        process_batch,
        trigger_interval,
    )


def stream_host_monthly_activity(
    events: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges events into each host's monthly activity arrays.

    Distinct counts are not additive across batches, so a state table partitioned by day tracks the visitors
    already counted. It is written last, because a replayed batch must see the state from before that batch.
    """
    table = warehouse[HOST_MONTHS]
    visitors_table = warehouse[HOST_VISITORS]
    check_not_batch_only(table)
    visitor_cols = list(HOST_VISITORS.columns)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(visitors_table):
            return
        visits_df = materialize(
            batch.rows.groupBy(*visitor_cols).agg(count("*").alias("hits"))
        )
        visit_dates = collect_distinct_periods(visits_df, "visit_date")
        if not visit_dates:
            return
        known_users_df = visits_df.filter("user_id IS NOT NULL").select(*visitor_cols)
        new_visitors_df = materialize(
            null_safe_anti_join(
                known_users_df, visitors_table.read(visit_dates), visitor_cols
            )
        )
        if batch.is_new_to(table):
            daily_df = (
                visits_df.drop("user_id")
                .unionByName(new_visitors_df, allowMissingColumns=True)
                .groupBy("host_name", "visit_date")
                .agg(
                    F.sum("hits").alias("hits"),
                    count("user_id").alias("unique_visitors"),
                )
            )
            # Also rewrite the last loaded month, since its arrays must be extended as the latest date advances.
            affected_dates = [
                day for day in (*visit_dates, loaded_through(table)) if day
            ]
            months = {month_of(day) for day in affected_dates}
            latest_date = max(affected_dates)
            updated_df = add_days(
                table.read(months), daily_df, "host_name", latest_date
            )
            table.write(
                updated_df, months, batch.receipt | build_progress_metadata(latest_date)
            )
        visitors_table.append(new_visitors_df, batch.receipt)

    return start_stream(
        _prepare_host_events(events).select(*visitor_cols),
        warehouse,
        table.spec.name,
        process_batch,
        trigger_interval,
    )


def stream_daily_close(
    events: DataFrame,
    warehouse: Warehouse,
    grace_days: int = 1,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that counts daily hits per host and copies late events to a separate table.

    Lateness is based on a row's event and received dates, not a watermark, so results do not depend on batching.
    """
    table = warehouse[HOST_DAILY_CLOSE]
    late_events_table = warehouse[LATE_EVENTS]
    count_conditions = {
        "hits": "on_time",
        "anonymous_hits": "on_time AND user_id IS NULL",
        "late_hits": "NOT on_time",
    }
    group_cols = [*HOST_DAILY_CLOSE.key, "month_start"]
    indicator_exprs = [
        f"bigint({condition}) AS {name}" for name, condition in count_conditions.items()
    ]

    def process_batch(batch: MicroBatch) -> None:
        def update_daily_counts() -> None:
            if batch.is_new_to(table):
                months = collect_distinct_periods(batch.rows, "month_start")
                combined_df = table.read(months).unionByName(
                    batch.rows.selectExpr(*group_cols, *indicator_exprs)
                )
                totals_df = combined_df.groupBy(*group_cols).agg(
                    *[F.sum(name).alias(name) for name in count_conditions]
                )
                table.write(totals_df, months, batch.receipt)

        run_concurrently(
            warehouse.spark,
            [
                update_daily_counts,
                lambda: batch.append_once(
                    late_events_table, batch.rows.filter("NOT on_time")
                ),
            ],
        )

    stream_df = _prepare_host_events(events).withColumns(
        {
            "on_time": expr(
                f"(datediff(date(received_at), visit_date) <= {grace_days}) IS TRUE"
            ),
            "month_start": trunc("visit_date", "month"),
        }
    )
    return start_stream(
        stream_df, warehouse, table.spec.name, process_batch, trigger_interval
    )


def stream_event_dedupe(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream new events into a table partitioned by day, deduplicating redelivered hits."""
    warehouse = Warehouse(spark, target_dir)
    events = open_source_stream(
        warehouse, WEB_HITS, source_dir, "web_events", inbox, batch_bytes
    )
    stream_deduplicated_hits(events, warehouse).awaitTermination()
    return warehouse[WEB_HITS].read()


def stream_host_activity_reduced(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream new events into each host's monthly arrays of hits and exact unique visitor counts."""
    warehouse = Warehouse(spark, target_dir)
    events = open_source_stream(
        warehouse, HOST_MONTHS, source_dir, "web_events", inbox, batch_bytes
    )
    stream_host_monthly_activity(events, warehouse).awaitTermination()
    return warehouse[HOST_MONTHS].read()


def stream_host_daily_close(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream new events into daily hit counts per host, recording events more than a day late separately."""
    warehouse = Warehouse(spark, target_dir)
    events = open_source_stream(
        warehouse, HOST_DAILY_CLOSE, source_dir, "web_events", inbox, batch_bytes
    )
    stream_daily_close(events, warehouse).awaitTermination()
    return warehouse[HOST_DAILY_CLOSE].read().drop("month_start")
