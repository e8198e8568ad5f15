"""Cumulative dimensions: one snapshot per period, containing all of each key's items to date.

The input is always a table of *changes*: one row per key and period in which the key has items,
holding that period's items and attributes. Raw rows are thus aggregated before any join or window,
and a key has at most one row per period regardless of its item count.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    last,
    lead,
    lit,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tallyhouse.functions.containers import append_items
from tallyhouse.functions.parsing import finite_or_null
from tallyhouse.functions.tiers import QUALITY_TIERS, exact_mean, classify_mean
from tallyhouse.operators.joins import find_hot_keys, join_to_state

ITEMS_PER_TASK = 200_000


@dataclass(frozen=True)
class Dimension:
    """Column names of a cumulative dimension. Snapshots also have an ``is_active`` column.

    ``period`` is an integer and ``items`` an array. ``carried`` attributes are forward-filled when null.
    """

    key: str
    period: str
    items: str
    carried: tuple[str, ...] = ()


def classify_tier(
    items: DataFrame,
    key: str,
    period_col: str,
    measure_col: str,
    tiers: Mapping[str, float | None] = QUALITY_TIERS,
) -> DataFrame:
    """Compute the ``items`` and ``measured_items`` counts, the ``mean`` and its ``tier`` per key and period."""
    value = col(measure_col)
    return items.groupBy(key, period_col).agg(
        count("*").alias("items"),
        count(finite_or_null(value)).alias("measured_items"),
        exact_mean(value).alias("mean"),
        classify_mean(value, tiers).alias("tier"),
    )


def cumulate_dimension(
    previous: DataFrame, changes: DataFrame, dimension: Dimension, period: int
) -> DataFrame:
    """Build the snapshot for ``period`` by merging its changes into the previous one. All keys are retained."""
    period_changes = changes.filter(col(dimension.period) == period)
    return join_to_state(
        previous.alias("old"), period_changes.alias("new"), dimension.key
    ).select(
        dimension.key,
        append_items(
            col(f"old.{dimension.items}"), col(f"new.{dimension.items}")
        ).alias(dimension.items),
        *[
            coalesce(f"new.{name}", f"old.{name}").alias(name)
            for name in dimension.carried
        ],
        lit(period).alias(dimension.period),
        col(f"new.{dimension.period}").isNotNull().alias("is_active"),
    )


def dimension_as_of(changes: DataFrame, dimension: Dimension, period: int) -> DataFrame:
    """Build the snapshot for ``period`` directly from all changes up to and including that period."""
    changes_to_date = changes.filter(col(dimension.period) <= period).withColumnRenamed(
        dimension.period, "_since"
    )
    return _aggregate_snapshots(
        changes_to_date.withColumn(dimension.period, lit(period)), dimension
    )


def backfill_dimension(
    changes: DataFrame, dimension: Dimension, through: int, spread: bool = True
) -> DataFrame:
    """Backfill snapshots from each key's first period to ``through``.

    Equivalent to running ``cumulate_dimension`` for each period. With ``spread``, each change is replicated to
    every period that includes it, so a hot key's snapshots are built in different tasks. Otherwise, changes are
    collected under the last period only, and all of a key's snapshots are sliced from that array.
    """
    period = col(dimension.period)
    changes_to_date = changes.filter(period <= through).withColumnRenamed(
        dimension.period, "_since"
    )
    target_periods = sequence(col("_since") if spread else lit(through), lit(through))
    exploded = changes_to_date.withColumn(dimension.period, explode(target_periods))
    collected = collect_list(struct("_since", dimension.items, *dimension.carried))
    histories = exploded.groupBy(dimension.key, dimension.period).agg(
        array_sort(
            collected,
            lambda left, right: (left["_since"] - right["_since"]).cast("int"),
        ).alias("_changes"),
        (period if spread else F.min("_since")).alias("_first"),
    )
    return _expand_snapshots(histories, dimension)


def backfill_from_items(
    items: DataFrame,
    build_changes: Callable[[DataFrame], DataFrame],
    dimension: Dimension,
    through: int,
    items_per_task: int = ITEMS_PER_TASK,
) -> DataFrame:
    """Aggregate raw items with ``build_changes``, then run ``backfill_dimension`` on the result.

    Only hot keys, those with more than a tenth of ``items_per_task`` items, are spread across tasks.
    """
    hot_keys = find_hot_keys(items, [dimension.key], items_per_task // 10)
    non_hot_items = (
        items if hot_keys is None else items.join(hot_keys, dimension.key, "left_anti")
    )
    # Adaptive query execution sizes tasks by their input, but these tasks write many times what they read.
    if num_full_tasks := items.count() // items_per_task:
        parallelism = items.sparkSession.sparkContext.defaultParallelism
        non_hot_items = non_hot_items.repartition(
            max(num_full_tasks + 1, parallelism), dimension.key
        )
    snapshots = backfill_dimension(
        build_changes(non_hot_items), dimension, through, spread=False
    )
    if hot_keys is None:
        return snapshots
    hot_changes = build_changes(items.join(hot_keys, dimension.key, "left_semi"))
    return snapshots.union(backfill_dimension(hot_changes, dimension, through))


def _expand_snapshots(histories: DataFrame, dimension: Dimension) -> DataFrame:
    """Slice each row's sorted ``_changes`` into snapshots from ``_first`` to the row's period, without a shuffle."""
    period = col(dimension.period)
    changes = col("_changes")

    def slice_to_period(name: str) -> Column:
        return F.slice(
            changes[name],
            1,
            size(F.filter(changes["_since"], lambda since: since <= period)),
        )

    return histories.withColumn(
        dimension.period, explode(sequence("_first", period))
    ).select(
        dimension.key,
        flatten(slice_to_period(dimension.items)).alias(dimension.items),
        *[
            try_element_at(array_compact(slice_to_period(name)), lit(-1)).alias(name)
            for name in dimension.carried
        ],
        dimension.period,
        array_contains(changes["_since"], period).alias("is_active"),
    )


def _aggregate_snapshots(changes: DataFrame, dimension: Dimension) -> DataFrame:
    """Aggregate changes into one snapshot row per key and period. ``_since`` is each change's original period."""
    sorted_changes = sort_array(collect_list(struct("_since", dimension.items)))
    snapshots = changes.groupBy(dimension.key, dimension.period).agg(
        flatten(sorted_changes[dimension.items]).alias(dimension.items),
        *[
            max_by(name, when(col(name).isNotNull(), col("_since"))).alias(name)
            for name in dimension.carried
        ],
        (F.max("_since") == col(dimension.period)).alias("is_active"),
    )
    return snapshots.select(
        dimension.key,
        dimension.items,
        *dimension.carried,
        dimension.period,
        "is_active",
    )


def backfill_attributes(
    changes: DataFrame, dimension: Dimension, through: int
) -> DataFrame:
    """Backfill snapshots like ``backfill_dimension``, but without the items column.

    The rows are small, so each change is simply forward-filled until the next one.
    """
    period = col(dimension.period)
    key_window = Window.partitionBy(dimension.key).orderBy(dimension.period)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    states = changes.filter(period <= through).select(
        dimension.key,
        *[
            last(name, ignorenulls=True).over(running_window).alias(name)
            for name in dimension.carried
        ],
        period.alias("_since"),
        lead(period, 1, through + 1).over(key_window).alias("_next"),
    )
    return (
        states.withColumn(
            dimension.period, expr("explode(sequence(_since, _next - 1))")
        )
        .withColumn("is_active", period == col("_since"))
        .drop("_since", "_next")
    )
