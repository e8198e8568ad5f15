"""Type-2 slowly changing dimensions (SCD2).

A history table has one row per key and run of periods with unchanged *tracked* attributes. ``start_date`` and
``end_date`` are integer periods and both are inclusive. Attribute comparisons are null-safe throughout.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    struct,
    when,
)

from tallyhouse.functions.aggregates import max_struct
from tallyhouse.operators.joins import lookup_join


def label_streaks(
    snapshots: DataFrame,
    keys: Sequence[str],
    period_col: str,
    tracked: Sequence[str],
    split_at_gaps: bool = False,
) -> DataFrame:
    """Add ``change_indicator`` and ``streak_identifier``, which are both 0 on a key's first snapshot.

    Requires one snapshot per key and period, so the number of periods bounds each window partition's size.
    """
    key_window = Window.partitionBy(*keys).orderBy(period_col)
    values = struct(*tracked)
    has_changed = values != lag(values).over(key_window)
    if split_at_gaps:
        has_changed |= col(period_col) - lag(period_col).over(key_window) > 1
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flagged = snapshots.withColumn(
        "change_indicator", when(has_changed, 1).otherwise(0)
    )
    return flagged.withColumn(
        "streak_identifier", F.sum("change_indicator").over(running_window)
    )


def scd2_backfill(
    snapshots: DataFrame,
    keys: Sequence[str],
    period_col: str,
    tracked: Sequence[str],
    overwritten: Sequence[str] = (),
    split_at_gaps: bool = False,
) -> DataFrame:
    """Build the full SCD2 history in one shuffle. The value sequence A, B, A produces three rows.

    ``overwritten`` attributes are type 1: they never start a new version, and all of a key's rows
    take the latest value.
    """
    full_window = (
        Window.partitionBy(*keys)
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        label_streaks(snapshots, keys, period_col, tracked, split_at_gaps)
        .withColumns({name: last(name).over(full_window) for name in overwritten})
        .groupBy(*keys, "streak_identifier", *overwritten, *tracked)
        .agg(F.min(period_col).alias("start_date"), F.max(period_col).alias("end_date"))
        .drop("streak_identifier")
    )


def classify_changes(
    open_rows: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Label each key ``new``, ``unchanged``, ``changed`` or ``absent``, with its old and new values."""
    old = open_rows.select(*keys, struct(*tracked).alias("old"))
    new = snapshot.select(*keys, struct(*tracked).alias("new"))
    change_type = (
        when(col("old").isNull(), "new")
        .when(col("new").isNull(), "absent")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("changed")
    )
    values = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in tracked
    ]
    return old.join(new, list(keys), "full").select(
        *keys, change_type.alias("change_type"), *values
    )


def scd2_increment(
    history: DataFrame,
    snapshot: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    period: int,
    overwritten: Sequence[str] = (),
) -> DataFrame:
    """Merge the next period's snapshot, which must have one row per key, into an SCD2 history.

    A row is open if its ``end_date`` is the previous period or null. An open row that matches the
    snapshot is extended and keeps its ``start_date``. An unmatched snapshot row starts a new version.
    All other rows are retained, including those whose keys are missing from the snapshot.
    """
    values = struct(*tracked).alias("_values")
    is_open = coalesce("end_date", lit(period - 1)) == period - 1
    old = history.filter(is_open).select(
        *keys, *overwritten, values, "start_date", lit(True).alias("_stored")
    )
    new = snapshot.select(*keys, values, lit(True).alias("_current"))
    merged = old.join(new, [*keys, "_values"], "full").select(
        *keys,
        *overwritten,
        "_values.*",
        when(col("_stored"), col("start_date")).otherwise(period).alias("start_date"),
        when(col("_current"), period).otherwise(period - 1).alias("end_date"),
    )
    updated_history = merged.unionByName(
        history.filter(~is_open).select(merged.columns)
    )
    if not overwritten:
        return updated_history
    latest = col("_latest")
    return (
        lookup_join(
            updated_history,
            snapshot.select(*keys, struct(*overwritten).alias("_latest")),
            keys,
            "left",
        )
        .withColumns(
            {
                name: when(latest.isNull(), col(name)).otherwise(latest[name])
                for name in overwritten
            }
        )
        .drop("_latest")
    )


def expand_intervals(history: DataFrame, period_col: str) -> DataFrame:
    """Explode each history row into one row per period covered. Rows that end before they start are dropped."""
    covered_periods = expr("explode(sequence(start_date, end_date))")
    return history.filter("start_date <= end_date").withColumn(
        period_col, covered_periods
    )


def join_as_of(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    period_col: str,
    tracked: Sequence[str],
) -> DataFrame:
    """Add the tracked values in effect during each row's period, or nulls if there are none.

    Expanding the intervals makes this point-in-time join an equi-join, with no range condition to test per pair.
    """
    versions = expand_intervals(history, period_col).select(*keys, period_col, *tracked)
    return lookup_join(rows, versions, [*keys, period_col], "left")


def audit_intervals(
    history: DataFrame, keys: Sequence[str], tracked: Sequence[str], through: str
) -> DataFrame:
    """Count the periods with ``gaps``, ``overlaps`` and ``conflicts`` for each key.

    ``through`` names the column with the last period that should be covered, and is part of the grouping key.
    """
    values = struct(*tracked)
    coverage = (
        expand_intervals(history, "_period")
        .groupBy(*keys, through, "_period")
        .agg(
            count("*").alias("_rows"),
            (F.min(values) != F.max(values)).alias("_conflict"),
        )
    )
    return coverage.groupBy(*keys, through).agg(
        (col(through) - F.min("_period") + 1 - count("*")).alias("gaps"),
        count_if(col("_rows") > 1).alias("overlaps"),
        count_if("_conflict").alias("conflicts"),
    )


def repair_intervals(
    history: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Rebuild a minimal history without overlaps. The latest ``start_date`` takes precedence; gaps are preserved."""
    latest_versions = (
        expand_intervals(history, "_period")
        .groupBy(*keys, "_period")
        .agg(max_struct("start_date", "end_date", *tracked).alias("_winner"))
        .select(*keys, "_period", *[f"_winner.{name}" for name in tracked])
    )
    return scd2_backfill(latest_versions, keys, "_period", tracked, split_at_gaps=True)
