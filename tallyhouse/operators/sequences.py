"""Skew-aware window computations that never process a hot key in a single task.

A window partitioned by key sorts all of a key's rows in one task. That is the cheapest plan for regular
keys, so they use it. Keys with more than ``hot_key_threshold`` rows are instead windowed per *segment*
(``_stretch``): a day, or part of a large day. Each segment is aggregated to one summary row, a second window runs
over the summaries, and the carry-over from earlier segments is joined back. Both paths give the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    flatten,
    floor,
    greatest,
    hour,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    minute,
    reverse,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unix_date,
    when,
)

from tallyhouse.functions.containers import last_items
from tallyhouse.operators.joins import find_hot_keys, lookup_join
from tallyhouse.session import materialize, get_shuffle_partitions

HOT_KEY_ROW_THRESHOLD = 10_000


def find_consecutive_runs(
    rows: DataFrame,
    key: str,
    day: str,
    tie_breakers: Sequence[str],
    value_col: str,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Return one row per key and maximal run of consecutive rows with equal ``value_col`` (null-safe gaps and islands).

    Each row has the 1-based ``run`` number, the value, ``start_date``, ``end_date``, ``length`` and ``is_last``.
    """

    def compute_runs(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(day, *tie_breakers)
        starts_run = ~struct(value_col).eqNullSafe(lag(struct(value_col)).over(window))
        return (
            df.withColumns(
                {"_starts": starts_run, "_final": lead(day).over(window).isNull()}
            )
            .withColumn("run", count_if("_starts").over(_cumulative_window(window)))
            .groupBy(*partition_cols, "run", value_col)
            .agg(
                F.min(day).alias("start_date"),
                F.max(day).alias("end_date"),
                count("*").alias("length"),
                bool_or("_final").alias("is_last"),
            )
        )

    def compute_by_segment(df: DataFrame) -> DataFrame:
        partial_runs = compute_runs(
            _add_range_partition_id(df, key, day, tie_breakers), key, "_stretch"
        )
        segments = partial_runs.groupBy(key, "_stretch").agg(
            min_by(struct(value_col), "run").alias("_first"),
            max_by(struct(value_col), "run").alias("_last"),
            count("*").alias("_pieces"),
        )
        segment_window = Window.partitionBy(key).orderBy("_stretch")
        continues_run = (
            col("_first").eqNullSafe(lag("_last").over(segment_window)).cast("int")
        )
        offsets = segments.withColumn(
            "_new_runs", col("_pieces") - continues_run
        ).select(
            key,
            "_stretch",
            (
                F.sum("_new_runs").over(_cumulative_window(segment_window))
                - col("_pieces")
            ).alias("_offset"),
            lead("_stretch").over(segment_window).isNull().alias("_final_stretch"),
        )
        return (
            partial_runs.join(offsets, [key, "_stretch"])
            .groupBy(key, (col("_offset") + col("run")).alias("run"), value_col)
            .agg(
                F.min("start_date").alias("start_date"),
                F.max("end_date").alias("end_date"),
                F.sum("length").alias("length"),
                expr("bool_or(is_last AND _final_stretch) AS is_last"),
            )
        )

    return _apply_with_skew_handling(
        rows,
        key,
        hot_key_threshold,
        lambda df: compute_runs(df, key),
        compute_by_segment,
    )


def add_rolling_metrics(
    rows: DataFrame,
    key: str,
    day: str,
    tie_breakers: Sequence[str],
    value_col: str,
    span: int,
    hot_key_threshold: int = HOT_KEY_ROW_THRESHOLD,
) -> DataFrame:
    """Add ``running_total``, ``moving_mean`` over ``span`` rows, and ``days_since_previous``.

    ``value_col`` must contain non-null integers.
    """

    def add_window_columns(df: DataFrame, *partition_cols: str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(day, *tie_breakers)
        return df.withColumns(
            {
                "_position": row_number().over(window),
                "_total": F.sum(value_col).over(_cumulative_window(window)),
                "_recent": F.sum(value_col).over(
                    window.rowsBetween(1 - span, Window.currentRow)
                ),
                "_previous_day": lag(day).over(window),
                "_in_tail": lead(day, span).over(window).isNull(),
            }
        )

    def select_metrics(totals: DataFrame) -> DataFrame:
        return totals.select(
            *rows.columns,
            col("_total").alias("running_total"),
            (col("_recent") / least("_position", lit(span))).alias("moving_mean"),
            datediff(day, "_previous_day").alias("days_since_previous"),
        )

    def compute_by_segment(df: DataFrame) -> DataFrame:
        partial_totals = add_window_columns(
            _add_range_partition_id(df, key, day, tie_breakers), key, "_stretch"
        )
        tail = sort_array(
            collect_list(when(col("_in_tail"), struct("_position", value_col)))
        )[value_col]
        segments = partial_totals.groupBy(key, "_stretch").agg(
            F.sum(value_col).alias("_sum"), tail.alias("_tail")
        )
        segment_window = Window.partitionBy(key).orderBy("_stretch")
        carry_over = segments.select(
            key,
            "_stretch",
            (
                F.sum("_sum").over(_cumulative_window(segment_window)) - col("_sum")
            ).alias("_earlier_total"),
            lag("_stretch.day").over(segment_window).alias("_earlier_day"),
            last_items(
                flatten(
                    collect_list("_tail").over(segment_window.rowsBetween(-span, -1))
                ),
                span,
            ).alias("_tail"),
        )
        lookback_values = F.slice(
            reverse("_tail"), 1, greatest(span - col("_position"), lit(0))
        )
        adjusted_cols = {
            "_position": col("_position") + size(lookback_values),
            "_total": col("_total") + col("_earlier_total"),
            "_recent": aggregate(
                lookback_values, col("_recent"), lambda acc, x: acc + x
            ),
            "_previous_day": coalesce("_previous_day", "_earlier_day"),
        }
        return select_metrics(
            partial_totals.join(carry_over, [key, "_stretch"]).withColumns(
                adjusted_cols
            )
        )

    return _apply_with_skew_handling(
        rows,
        key,
        hot_key_threshold,
        lambda df: select_metrics(add_window_columns(df, key)),
        compute_by_segment,
    )


def assign_sessions(
    rows: DataFrame, key: str, time_col: str, timeout_minutes: int
) -> DataFrame:
    """Add ``session_start``. A session ends when the gap between two rows exceeds ``timeout_minutes``.

    Rows are grouped into time buckets of that length. Rows in one bucket always share a session, so only each
    bucket's first and last timestamps enter the window, whose size is bounded by the time range for any key.
    """
    timestamp = col(time_col)
    epoch_minute = (
        unix_date(timestamp.cast("date")).cast("bigint") * 1440
        + hour(timestamp) * 60
        + minute(timestamp)
    )
    bucketed = rows.withColumn("_slot", floor(epoch_minute / timeout_minutes))
    buckets = bucketed.groupBy(key, "_slot").agg(
        F.min(time_col).alias("_first"), F.max(time_col).alias("_last")
    )
    window = Window.partitionBy(key).orderBy("_slot")
    continues_session = col("_first") <= lag("_last").over(window) + expr(
        f"INTERVAL {timeout_minutes} MINUTES"
    )
    new_session_start = when(continues_session, None).otherwise(col("_first"))
    session_start = last(new_session_start, ignorenulls=True).over(
        _cumulative_window(window)
    )
    return lookup_join(
        bucketed,
        buckets.select(key, "_slot", session_start.alias("session_start")),
        [key, "_slot"],
    ).drop("_slot")


def _add_range_partition_id(
    rows: DataFrame, key: str, day: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Add the segment ID ``_stretch``, which increases with the sort order. Range partitioning splits large days."""
    partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), key, day, *tie_breakers
    )
    segment_id = struct(col(day).alias("day"), spark_partition_id().alias("part"))
    return materialize(partitioned.withColumn("_stretch", segment_id))


def _apply_with_skew_handling(
    rows: DataFrame,
    key: str,
    hot_key_threshold: int,
    transform_regular_keys: Callable[[DataFrame], DataFrame],
    transform_hot_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    rows = materialize(rows.filter(col(key).isNotNull()))
    hot_keys = find_hot_keys(rows, [key], hot_key_threshold)
    if hot_keys is None:
        return transform_regular_keys(rows)
    regular_result = transform_regular_keys(
        lookup_join(rows, hot_keys, key, "left_anti")
    )
    return regular_result.unionByName(
        transform_hot_keys(lookup_join(rows, hot_keys, key, "left_semi"))
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
