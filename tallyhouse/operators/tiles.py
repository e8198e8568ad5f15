"""A block-partitioned sparse matrix whose matrix-vector products join and shuffle arrays instead of single entries.

Keys on each of the two axes are hashed into *blocks*, and a key's *slot* is its index within the block. Entries
with the same pair of blocks form a *tile*, so a hot key is spread across a whole row of tiles. Each tile
receives its block of the vector as one array, in which each entry looks up its vector element by index.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.session import get_shuffle_partitions

ENTRIES_PER_TILE = 4_000_000
_ENTRIES_PER_ROW = 200_000


def compute_block_count(entries: DataFrame, entries_per_tile: int) -> int:
    """Return the block count per axis: enough to bound tile size, and to use all cores unless the matrix is small."""
    num_entries = entries.count()
    num_cores = entries.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        math.sqrt(
            max(
                1,
                num_entries / entries_per_tile,
                min(num_cores, num_entries / _ENTRIES_PER_ROW),
            )
        )
    )


def get_block_index_columns(axis: str) -> list[str]:
    """Return the names of the block and slot columns for ``axis``."""
    return [f"{axis}_block", f"{axis}_slot"]


def add_block_indices(keys: DataFrame, axis: str, blocks: int) -> DataFrame:
    """Add block and slot columns to ``keys``, which must have one row per value of the ``axis`` column."""
    block, slot = get_block_index_columns(axis)
    with_block = keys.withColumn(block, pmod(xxhash64(axis), lit(blocks)).cast("int"))
    return with_block.withColumn(
        slot, row_number().over(Window.partitionBy(block).orderBy(axis)) - 1
    )


@dataclass(frozen=True)
class TiledMatrix:
    """Matrix tiles, packed once per axis for multiplication by a vector along that axis."""

    layouts: Mapping[str, DataFrame]
    blocks: int

    def times(self, vector: DataFrame, axis: str) -> DataFrame:
        """Multiply by ``vector`` along ``axis``. A vector has a row for every key, with its block, slot and ``value``."""
        (other_axis,) = self.layouts.keys() - {axis}
        (block, slot), (target_block, target_slot) = get_block_index_columns(
            axis
        ), get_block_index_columns(other_axis)
        sorted_elements = sort_array(collect_list(struct(slot, "value")))
        packed = vector.groupBy(block).agg(sorted_elements["value"].alias("factors"))
        replicated = packed.withColumn(
            target_block, expr(f"explode(sequence(0, {self.blocks - 1}))")
        )
        products = (
            "zip_with(line.slots, line.values, (slot, value) -> value * factors[slot])"
        )
        sums = f"transform(lines, line -> aggregate({products}, 0D, (total, product) -> total + product)) AS sums"
        joined = self.layouts[axis].join(
            replicated.hint("shuffle_hash"), [block, target_block]
        )
        partial_sums = joined.selectExpr(
            target_block, f"lines.{target_slot} AS {target_slot}", sums
        ).repartition(target_block)
        exploded = partial_sums.select(
            target_block, inline(arrays_zip(target_slot, "sums"))
        )
        return exploded.groupBy(target_block, target_slot).agg(
            F.sum("sums").alias("value")
        )


@contextmanager
def tiled(
    entries: DataFrame, one: str, other: str, blocks: int
) -> Iterator[TiledMatrix]:
    """Cache materialized ``entries`` as tiles until exit. Each entry has a ``value``, and a block and slot per axis."""
    num_partitions = max(get_shuffle_partitions(entries.sparkSession), 2 * blocks**2)
    rows_per_tile = 1 + entries.count() // (blocks**2 * _ENTRIES_PER_ROW)

    def build_layout(axis: str, other_axis: str) -> DataFrame:
        (block, slot), (target_block, target_slot) = get_block_index_columns(
            axis
        ), get_block_index_columns(other_axis)
        entry = expr(f"struct({slot} AS slot, coalesce(double(value), 0D) AS value)")
        sparse_row = expr(
            f"struct({target_slot}, cells.slot AS slots, cells.value AS values)"
        )
        return (
            entries.repartition(num_partitions, block, target_block)
            .groupBy(block, target_block, target_slot)
            .agg(collect_list(entry).alias("cells"))
            .groupBy(
                block, target_block, (col(target_slot) % rows_per_tile).alias("row")
            )
            .agg(collect_list(sparse_row).alias("lines"))
            .persist()
        )

    layouts = {one: build_layout(one, other), other: build_layout(other, one)}
    try:
        # With adaptive query execution, Spark only knows a cache's partitioning once it is materialized.
        for cached in layouts.values():
            cached.count()
        yield TiledMatrix(layouts, blocks)
    finally:
        for cached in layouts.values():
            cached.unpersist()
