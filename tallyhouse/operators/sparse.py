"""A sparse matrix for iterative matrix-vector multiplication that shuffles only the vectors.

Each entry is a row with a key on each of two axes, such as an actor and a film. Entries are partitioned and
sorted once per axis. Hot keys are salted into buckets (the ``strip`` column), which go to different tasks.
Entries and vectors store each key's number of salt buckets in the ``<axis>_strips`` column.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count, expr

from tallyhouse.session import get_shuffle_partitions

ENTRIES_PER_TASK = 1_000_000


def build_strip_count_agg(axis: str, entries_per_task: int) -> Column:
    """Build the aggregate for the salt bucket count ``<axis>_strips``, for entries grouped by their ``axis`` key."""
    return ceil(count("*") / entries_per_task).alias(f"{axis}_strips")


@dataclass(frozen=True)
class SparseMatrix:
    """Matrix entries, stored as one partitioned and sorted copy per axis."""

    layouts: Mapping[str, DataFrame]

    def meet(self, vector: DataFrame, axis: str) -> DataFrame:
        """Inner join the entries to ``vector``, which has one row per key on ``axis``.

        Always uses a sort-merge join, in which only the vector needs to be shuffled and sorted.
        """
        replicated = vector.withColumn(
            "strip", expr(f"explode(sequence(0, {axis}_strips - 1))")
        ).drop(f"{axis}_strips")
        return self.layouts[axis].join(replicated.hint("merge"), [axis, "strip"])


@contextmanager
def laid_out(
    entries: DataFrame, one: str, other: str, entries_per_task: int
) -> Iterator[SparseMatrix]:
    """Cache materialized ``entries`` along both axes until exit. After executor loss, partitions are rebuilt from files."""
    num_partitions = max(
        get_shuffle_partitions(entries.sparkSession),
        1 + entries.count() // entries_per_task,
    )

    def build_layout(axis: str, other_axis: str) -> DataFrame:
        salted = entries.withColumn(
            "strip", expr(f"pmod(xxhash64({other_axis}), {axis}_strips)")
        ).drop(f"{axis}_strips")
        return (
            salted.repartition(num_partitions, axis, "strip")
            .sortWithinPartitions(axis, "strip")
            .persist()
        )

    layouts = {one: build_layout(one, other), other: build_layout(other, one)}
    try:
        # With adaptive query execution, Spark only knows a cache's partitioning once it is materialized.
        for cached in layouts.values():
            cached.count()
        yield SparseMatrix(layouts)
    finally:
        for cached in layouts.values():
            cached.unpersist()
