"""Distributed prefix sums (running totals) over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tallyhouse.session import materialize


def with_prefix_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    sum_exprs: Mapping[str, Column],
) -> DataFrame:
    """Add a column for each entry in ``sum_exprs`` with its sum over the preceding rows of the group.

    Rows are range-partitioned evenly, so a large group is spread over many tasks. Each partition computes
    local prefix sums and adds the subtotals of the preceding partitions; a group has at most one subtotal
    per partition. ``rows`` is read twice, and the ``group_cols`` columns must not be null.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    subtotal_keys = [*group_cols, "_range"]
    offset_window = Window.partitionBy(*group_cols).orderBy("_range")
    local_window = Window.partitionBy(*subtotal_keys).orderBy(*order_cols)

    subtotals_df = partitioned_df.groupBy(*subtotal_keys).agg(
        *[F.sum(value).alias(name) for name, value in sum_exprs.items()]
    )
    offsets_df = subtotals_df.withColumns(
        {name: _exclusive_prefix_sum(col(name), offset_window) for name in sum_exprs}
    )
    prefix_sums = {
        name: col(name) + _exclusive_prefix_sum(value, local_window)
        for name, value in sum_exprs.items()
    }
    return (
        partitioned_df.join(offsets_df, subtotal_keys)
        .withColumns(prefix_sums)
        .drop("_range")
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
